"""Change detection and SCD Type 2 validity periods from a series of full loads of one table.

``loads`` has one row per key and load, with the load timestamp in ``loaded_at``. The size of a
window partitioned by key is therefore bounded by the number of loads.
"""

from pyspark.sql import DataFrame

from shopstrata.functions.sql import column_list, concat_matching_names, quoted
from shopstrata.operators.frames import derive, project
from shopstrata.operators.joins import lookup_join


def build_load_calendar(loads: DataFrame) -> DataFrame:
    """Return one row per load, with the timestamps of the previous and next loads."""
    return derive(
        loads.select("loaded_at").distinct(),
        previous_load="lag(loaded_at) OVER (ORDER BY loaded_at)",
        next_load="lead(loaded_at) OVER (ORDER BY loaded_at)",
    )


def _tracked_columns(loads: DataFrame, key: str) -> list[str]:
    return [column for column in loads.columns if column not in (key, "loaded_at")]


def _with_adjacent_loads(loads: DataFrame, calendar: DataFrame, key: str) -> DataFrame:
    """Add each key's values in the current, previous and next load, or null where the key is absent."""
    values_struct = f"struct({column_list(_tracked_columns(loads, key))})"
    with_calendar = lookup_join(
        project(loads, key, "loaded_at", now=values_struct),
        calendar,
        "loaded_at",
        "inner",
    )
    key_window = f"OVER (PARTITION BY {quoted(key)} ORDER BY loaded_at)"
    return derive(
        with_calendar,
        before=f"IF(lag(loaded_at) {key_window} = previous_load, lag(now) {key_window}, NULL)",
        after=f"IF(lead(loaded_at) {key_window} = next_load, lead(now) {key_window}, NULL)",
    )


def diff_loads(loads: DataFrame, calendar: DataFrame, key: str) -> DataFrame:
    """Return the keys 'added', 'removed' or 'changed' by each load, and the columns that changed."""
    changed_columns = concat_matching_names(
        {
            column: f"now.{quoted(column)} IS DISTINCT FROM before.{quoted(column)}"
            for column in sorted(_tracked_columns(loads, key))
        }
    )
    upsert_expr = """CASE WHEN previous_load IS NULL THEN NULL WHEN before IS NULL THEN 'added'
                         WHEN before IS DISTINCT FROM now THEN 'changed' END"""
    delete_expr = "IF(next_load IS NOT NULL AND after IS NULL, 'removed', NULL)"
    events = _with_adjacent_loads(loads, calendar, key).selectExpr(
        quoted(key),
        f"{changed_columns} AS changed_columns",
        f"stack(2, loaded_at, {upsert_expr}, next_load, {delete_expr}) AS (loaded_at, change_type)",
    )
    return project(
        events.filter("change_type IS NOT NULL"),
        "loaded_at",
        key,
        "change_type",
        changed_columns="IF(change_type = 'changed', changed_columns, NULL)",
    )


def build_validity_periods(
    loads: DataFrame, calendar: DataFrame, key: str
) -> DataFrame:
    """Collapse consecutive loads in which a key is unchanged into one validity period.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current period.
    """
    boundaries = derive(
        _with_adjacent_loads(loads, calendar, key),
        opens="before IS DISTINCT FROM now",
        closes="after IS DISTINCT FROM now",
    ).filter("opens OR closes")
    # Only boundary rows remain, so a period closes either on its opening row or on the next row.
    next_boundary = (
        f"lead(next_load) OVER (PARTITION BY {quoted(key)} ORDER BY loaded_at)"
    )
    periods = derive(
        boundaries, valid_to=f"IF(closes, next_load, {next_boundary})"
    ).filter("opens")
    return periods.selectExpr(
        quoted(key), "loaded_at AS valid_from", "valid_to", "now.*"
    )
