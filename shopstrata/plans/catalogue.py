"""Product catalogue history, built from periodic full loads."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from shopstrata.functions.money import sum_as_double
from shopstrata.operators.changes import difference
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.frames import observe_metrics, project, summarize, union_all
from shopstrata.operators.history import (
    build_load_calendar,
    diff_loads,
    build_validity_periods,
)
from shopstrata.operators.joins import lookup_as_of
from shopstrata.plans.layers import DerivedLayers
from shopstrata.plans.silver import translate_categories, get_valid_rows
from shopstrata.runtime import ScratchSpace
from shopstrata.sources.extract import Extract
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import CATEGORY_NAMES, PRODUCTS
from shopstrata.sources.tables import Table

AUDIT_TIMESTAMPS = ("2021-12-31", "2022-07-01", "2023-03-15", "2030-01-01")


def _validate_stored_loads(table: Table, loads: DataFrame) -> None:
    """Raise ``ValueError`` unless each load exactly matches its version in the table's history."""
    load_timestamps = [
        loaded_at for (loaded_at,) in loads.select("loaded_at").distinct().collect()
    ]
    if not load_timestamps:
        return
    stored = union_all(
        table.read(as_of=ts).filter(f"loaded_at = TIMESTAMP_NTZ '{ts}'")
        for ts in load_timestamps
    )
    if mismatched := sorted(
        difference(stored, loads).select("loaded_at").distinct().collect()
    ):
        formatted_timestamps = ", ".join(str(loaded_at) for (loaded_at,) in mismatched)
        raise ValueError(
            f"the loads of {formatted_timestamps} would rewrite the history of {table.path}"
        )


def write_snapshots(table: Table, loads: DataFrame) -> None:
    """Overwrite the table with each load, oldest first, as a version valid from its load timestamp.

    A rerun writes only new loads. History is immutable, so a load that is backfilled or differs
    from its stored version is rejected before anything is written.
    """
    table.create(loads.schema)
    is_new = f"loaded_at > TIMESTAMP_NTZ '{table.version().valid_from}'"
    _validate_stored_loads(table, loads.filter(f"NOT {is_new}"))
    with ScratchSpace(table.spark) as scratch:
        # Sort by load so that each version's job can skip the files and row groups of other loads.
        sorted_loads = loads.filter(is_new).orderBy(
            "loaded_at", xxhash64(*loads.columns)
        )
        pending, observation = observe_metrics(
            sorted_loads, moments="collect_set(string(loaded_at))"
        )
        pending = scratch.keep(pending)
        for loaded_at in sorted(
            map(datetime.fromisoformat, observation.get["moments"])
        ):
            table.overwrite(
                pending.filter(f"loaded_at = TIMESTAMP_NTZ '{loaded_at}'"),
                valid_from=loaded_at,
            )


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[str] = AUDIT_TIMESTAMPS,
) -> DataFrame:
    """Read the catalogue as of each ISO timestamp; timestamps before the first load return no rows."""
    table = Lakehouse(spark, out_dir).table("bronze", "product_catalogue")
    write_snapshots(table, Extract(spark, data_dir).feed("product_loads"))
    return union_all(
        table.read(as_of=ts).selectExpr(f"TIMESTAMP_NTZ '{ts}' AS as_of", "*")
        for ts in map(datetime.fromisoformat, moments)
    )


def _clean_snapshots(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Return the loads cleaned with the silver product rules, and the load calendar.

    The calendar covers all loads, including those with no valid rows.
    """
    loads = extract.feed("product_loads")
    category_names = extract.declared(CATEGORY_NAMES.name)
    products = translate_categories(
        get_valid_rows(loads, PRODUCTS), category_names, "loaded_at"
    )
    return deduplicate_by_key(
        products, ["product_id", "loaded_at"]
    ), build_load_calendar(loads)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that each load added, removed or changed, compared after cleaning.

    Each load is compared with the previous load. For changed products, ``changed_columns`` lists
    the columns that differ.
    """
    return diff_loads(*_clean_snapshots(Extract(spark, data_dir)), "product_id")


def product_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 product dimension that preserves history as validity periods.

    A period spans consecutive loads in which the product is unchanged. ``valid_to`` is exclusive,
    and null for the product versions in the latest load.
    """
    periods = build_validity_periods(
        *_clean_snapshots(Extract(spark, data_dir)), "product_id"
    )
    return Lakehouse(spark, out_dir).publish("gold", "product_history", periods)


def sales_by_category_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by product category as of the purchase time.

    Sales with no purchase timestamp, or whose product was not in the catalogue at that time, are
    counted as unlisted under a null category.
    """
    extract = Extract(spark, data_dir)
    periods = build_validity_periods(*_clean_snapshots(extract), "product_id")
    sales_with_category = lookup_as_of(
        DerivedLayers(extract).gold("fact_sales"),
        project(periods, "product_id", "valid_from", "valid_to", "category"),
        on="product_id",
        at="order_purchase_timestamp",
    )
    return summarize(
        sales_with_category,
        ["year", "month", "category"],
        item_count="count(*)",
        unlisted_count="count_if(valid_from IS NULL)",
        revenue=sum_as_double("price"),
    )
