"""Stable surrogate keys for the three dimensions, so every sale joins to exactly one row in each."""

from pyspark.sql import DataFrame

from shopstrata.functions.sql import literal
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals
from shopstrata.runtime import for_each_table
from shopstrata.sources.lakehouse import Lakehouse

# Maps each dimension to its natural key and its foreign key column in the keyed fact table.
DIMENSIONS = {
    "dim_products": ("product_id", "product_key"),
    "dim_sellers": ("seller_id", "seller_key"),
    "dim_customers": ("customer_id", "customer_key"),
}
UNKNOWN_MEMBER_KEY = 0


def _write_keyed_dimension(lake: Lakehouse, name: str) -> None:
    """Write a dimension, preserving existing surrogate keys and assigning new ones above the maximum."""
    (natural_key, _), table = DIMENSIONS[name], lake.table("keyed", name)
    table.create(f"surrogate_key bigint, {natural_key} string")
    dimension = deduplicate_by_key(lake.read("gold", name), [natural_key])
    existing_keys = (
        table.read()
        .select("surrogate_key", natural_key)
        .filter(f"surrogate_key <> {UNKNOWN_MEMBER_KEY}")
    )
    max_key = (
        summarize(existing_keys, [], highest="max(surrogate_key)").first().highest
        or UNKNOWN_MEMBER_KEY
    )

    source_ids = union_all(
        lake.read("gold", source).select(natural_key) for source in (name, "fact_sales")
    )
    new_ids = (
        source_ids.dropna().distinct().join(existing_keys, natural_key, "left_anti")
    )
    new_keys = project(
        add_running_totals(new_ids, [], [natural_key], n="1"),
        natural_key,
        surrogate_key=f"n + {max_key}",
    )
    members = union_all(
        [
            existing_keys,
            new_keys,
            lake.spark.sql(f"SELECT bigint({UNKNOWN_MEMBER_KEY}) AS surrogate_key"),
        ]
    )
    with_attributes = members.join(
        derive(dimension, is_placeholder="false"), natural_key, "left"
    )
    table.overwrite(
        derive(with_attributes, is_placeholder="coalesce(is_placeholder, true)")
    )


def assign_surrogate_keys(lake: Lakehouse) -> None:
    """Publish the stored dimensions and sales fact with integer surrogate keys, under ``keyed/``.

    A natural key that appears only in sales gets a placeholder (inferred) member, which keeps its
    surrogate key when the dimension row arrives. Sales with a null natural key reference the unknown
    member (key 0). Members are never deleted and keys never change, so the job is safe to rerun
    after every refresh or merge.
    """
    for_each_table(
        lake.spark, "keys", DIMENSIONS, lambda name: _write_keyed_dimension(lake, name)
    )
    sales = lake.read("gold", "fact_sales")
    columns = [*(foreign_key for _, foreign_key in DIMENSIONS.values()), *sales.columns]
    for name, (natural_key, foreign_key) in DIMENSIONS.items():
        sales = lookup_join(
            sales,
            project(
                lake.read("keyed", name), natural_key, **{foreign_key: "surrogate_key"}
            ),
            natural_key,
        )
        sales = derive(
            sales, **{foreign_key: f"coalesce({foreign_key}, {UNKNOWN_MEMBER_KEY})"}
        )
    lake.monthly("keyed", "fact_sales", "order_date", has_calendar=True).overwrite(
        sales.select(*columns)
    )


def describe_members(lake: Lakehouse) -> DataFrame:
    """List the members of each keyed ``dimension`` with their surrogate key and ``sales_rows`` count."""

    def describe_dimension(name: str) -> DataFrame:
        natural_key, foreign_key = DIMENSIONS[name]
        fact_keys = project(lake.read("keyed", "fact_sales"), surrogate_key=foreign_key)
        sales_counts = summarize(fact_keys, ["surrogate_key"], sales_rows="count(*)")
        return project(
            lake.read("keyed", name).join(sales_counts, "surrogate_key", "left"),
            dimension=literal(name),
            natural_id=natural_key,
            surrogate_key="surrogate_key",
            is_placeholder="is_placeholder",
            sales_rows="coalesce(sales_rows, 0)",
        )

    return union_all(map(describe_dimension, DIMENSIONS))
