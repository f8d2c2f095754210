"""Table change sets, represented as signed rows.

A change set has the table's columns plus ``_sign``: 1 for an insert and -1 for a delete. An update
is one of each. The same change set can incrementally update both the table and its aggregates.
If the existing rows have a ``_folder`` column, it is carried over to the deletes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopstrata.functions.sql import column_list
from shopstrata.operators.dedup import (
    SurvivorRule,
    drop_incomplete,
    smallest_row,
    unpack_struct,
)
from shopstrata.operators.frames import derive, project, summarize, union_all

_METADATA_COLUMNS = ("_sign", "_folder")


def drop_change_metadata(changes: DataFrame) -> DataFrame:
    """Drop the change metadata, leaving only the table's columns."""
    return changes.drop(*_METADATA_COLUMNS)


def _location_aggregates(existing_df: DataFrame) -> dict[str, str]:
    return {"_folder": "max(_folder)"} if "_folder" in existing_df.columns else {}


def compute_upsert_changes(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    survivor_rule: SurvivorRule = smallest_row,
) -> DataFrame:
    """Compute the change set for an upsert, using ``survivor_rule`` to pick one row per key.

    Existing rows must be unique per key; incoming rows may contain duplicates. Incoming rows that are
    superseded or already stored produce no change, so the upsert is idempotent and order-independent.
    Every row is shuffled once. Existing rows with no incoming key can be filtered out beforehand.
    """
    candidates = union_all(
        [
            derive(drop_incomplete(existing_df, key_cols), _sign="-1"),
            derive(incoming_df, _sign="1"),
        ]
    )
    columns = drop_change_metadata(candidates).columns
    value_cols = [column for column in columns if column not in key_cols]
    merged_df = summarize(
        candidates,
        key_cols,
        _after=survivor_rule(value_cols),
        _before=f"max(IF(_sign < 0, struct({column_list(value_cols)}), NULL))",
        _is_contested="bool_or(_sign > 0)",
        **_location_aggregates(existing_df),
    )
    return (
        derive(
            merged_df,
            _after=f"struct({', '.join(unpack_struct(value_cols, (), '_after'))})",
        )
        .filter("_is_contested AND _after IS DISTINCT FROM _before")
        .selectExpr("*", "explode(map(1, _after, -1, _before)) AS (_sign, _row)")
        .filter("_row IS NOT NULL")
        .selectExpr(
            *unpack_struct(columns, key_cols, "_row"),
            "_sign",
            *_location_aggregates(existing_df),
        )
    )


def difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the change set from ``before`` to ``after``. Each input must contain distinct rows."""
    signed_df = union_all(
        [derive(before, _sign="-1"), derive(drop_change_metadata(after), _sign="1")]
    )
    net_changes = summarize(
        signed_df,
        drop_change_metadata(before).columns,
        _sign="int(sum(_sign))",
        **_location_aggregates(before),
    )
    return net_changes.filter("_sign <> 0")


def with_changes(
    df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``df`` with the change set applied."""
    unchanged_df = df.join(
        project(changes.filter("_sign < 0"), *key_cols), list(key_cols), "left_anti"
    )
    return union_all([drop_change_metadata(changes.filter("_sign > 0")), unchanged_df])
