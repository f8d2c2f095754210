"""Approximate aggregations that use small, mergeable sketches to avoid shuffling every id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, when

from shopstrata.functions.sql import all_not_null, literal
from shopstrata.operators.frames import (
    derive,
    aliased_columns,
    project,
    summarize,
    union_all,
)
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import FINITE_PRICE, sales_with_attributes
from shopstrata.sources.lakehouse import Lakehouse

PERCENTILES = (25, 50, 75, 90, 99)
# 2^14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14


def approx_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per category for each month, each year and all time.

    One sketch is stored per category and month. Longer periods are computed by merging sketches,
    without rescanning the sales.
    """
    sales = sales_with_attributes(
        open_layers(spark, data_dir), "category", "customer_unique_id"
    )
    monthly_sketches = summarize(
        sales.filter(all_not_null("year", "customer_unique_id")),
        ["category", "year", "month"],
        items="count(*)",
        # Hash first because HLL sketches ignore empty strings, which are valid ids here.
        buyers=f"hll_sketch_agg(xxhash64(customer_unique_id), {SKETCH_BITS})",
    )
    sketches = Lakehouse(spark, out_dir).publish(
        "summaries", "monthly_buyers", monthly_sketches
    )
    grouping_sets = [["category", "year", "month"], ["category", "year"], ["category"]]
    return sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *aliased_columns(
            item_count="sum(items)",
            buyer_estimate="hll_sketch_estimate(hll_union_agg(buyers))",
        )
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price percentiles with a relative rank error of at most 0.001."""
    sales = sales_with_attributes(open_layers(spark, data_dir), "category").filter(
        FINITE_PRICE
    )
    fractions = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    category_quantiles = summarize(
        sales,
        ["category"],
        item_count="count(*)",
        prices=f"percentile_approx(price, array({fractions}), 1000)",
    )
    price_by_percentile = f"map_from_arrays(array{PERCENTILES}, prices)"
    exploded_df = category_quantiles.selectExpr(
        "*", f"explode({price_by_percentile}) AS (percentile, price)"
    )
    return project(exploded_df, "category", "percentile", "item_count", "price")


def _find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that make up at least ``share`` of a column's non-null values.

    A Misra-Gries summary with 2 / share counters finds the candidates. A second scan counts each
    candidate exactly and puts all other values in a single null group.
    """
    values = project(df, id_value=column).filter("id_value IS NOT NULL")
    candidates = values.freqItems(["id_value"], share / 2).scalar()
    masked_values = values.select(
        when(array_contains(candidates, values.id_value), values.id_value)
    )
    value_counts = derive(
        summarize(
            masked_values.toDF("id_value"), ["id_value"], row_estimate="count(*)"
        ),
        total_rows="sum(row_estimate) OVER ()",
    )
    heavy_hitters = value_counts.filter(
        f"id_value IS NOT NULL AND row_estimate >= {share} * total_rows"
    )
    return heavy_hitters.selectExpr(f"{literal(column)} AS column_name", "*")


def approx_top_sellers_products(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the most frequent sellers and products in raw order lines, without counting every id."""
    order_lines = open_layers(spark, data_dir).bronze("order_items")
    return union_all(
        _find_heavy_hitters(order_lines, column, share)
        for column in ("seller_id", "product_id")
    )
