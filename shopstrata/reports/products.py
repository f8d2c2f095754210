"""Product reports: revenue rankings, ABC classification and market basket analysis."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.money import exact_sum
from shopstrata.functions.sql import all_not_null, ratio
from shopstrata.operators.cooccurrence import frequent_pairs
from shopstrata.operators.frames import project, summarize
from shopstrata.operators.running import add_running_totals, top_n_per_group
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import sales_with_attributes
from shopstrata.runtime import materialize


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by revenue for each category and year.

    ``position`` starts at 1, and ties are broken by ascending product id.
    """
    sales = sales_with_attributes(open_layers(spark, data_dir), "category")
    products = summarize(
        sales.filter(all_not_null("year", "product_id")),
        ["year", "category", "product_id"],
        item_count="count(*)",
        revenue=exact_sum("price"),
    )
    ranked_df = top_n_per_group(
        products, ["year", "category"], "revenue DESC, product_id", count
    )
    return project(
        ranked_df,
        "year",
        "category",
        "position",
        "product_id",
        "item_count",
        revenue="double(revenue)",
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A for the first 80 percent, B the next 15, C the rest.

    Products are ranked by revenue, then id. The class is based on the cumulative share of the
    preceding products, so a product that crosses a threshold stays in the higher class.
    """
    sales = (
        open_layers(spark, data_dir).gold("fact_sales").filter("product_id IS NOT NULL")
    )
    products = summarize(sales, ["product_id"], revenue=exact_sum("price"))
    ranked_df = add_running_totals(
        products, [], ["-revenue", "product_id"], position="1", so_far="revenue"
    )
    return project(
        ranked_df,
        "product_id",
        revenue="double(revenue)",
        position="position",
        cumulative_share=ratio("so_far", "so_far_total"),
        abc_class="""CASE WHEN 100 * (so_far - revenue) < 80 * so_far_total THEN 'A'
                          WHEN 100 * (so_far - revenue) < 95 * so_far_total THEN 'B' ELSE 'C' END""",
    )


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Find product pairs bought together in at least ``min_orders`` orders and compute their lift.

    A lift of 1 indicates independent purchases. Each product is counted once per order, and there
    is no limit on order size.
    """
    sales = (
        open_layers(spark, data_dir).gold("fact_sales").filter("product_id IS NOT NULL")
    )
    basket_items = materialize(
        project(sales, basket="order_id", item="product_id").distinct()
    )
    basket_count = basket_items.select("basket").distinct().count()
    return project(
        frequent_pairs(basket_items, min_orders),
        product_a="item_a",
        product_b="item_b",
        pair_orders="pair_baskets",
        a_orders="a_baskets",
        b_orders="b_baskets",
        lift=f"double(pair_baskets) * {basket_count} / (double(a_baskets) * b_baskets)",
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find frequent category itemsets of any size using FP-Growth.

    An itemset needs at least ``min_orders`` orders and a support of at least ``1 / one_in``.
    Categories are deduplicated per order, so basket size is bounded by the category lookup size.
    """
    sales = sales_with_attributes(open_layers(spark, data_dir), "category").filter(
        "category IS NOT NULL"
    )
    baskets = materialize(
        summarize(sales, ["order_id"], items="collect_set(category)").select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_orders:
        itemsets = project(baskets.filter("false"), "items", freq="0L")
    else:
        # Subtract 0.5 so floating-point error cannot shift the count threshold by one.
        min_count = max(min_orders, math.ceil(basket_count / one_in)) - 0.5
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        itemsets = (
            FPGrowth(minSupport=min_count / basket_count, numPartitions=num_partitions)
            .fit(baskets)
            .freqItemsets
        )
    return project(
        itemsets,
        categories="array_join(sort_array(items), ',')",
        set_size="size(items)",
        order_count="freq",
        support=ratio("freq", str(basket_count)),
    )
