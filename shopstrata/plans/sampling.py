"""A small, referentially consistent sample of the star schema for development and reporting tools."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import literal
from shopstrata.operators.frames import project, summarize, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.layers import open_layers
from shopstrata.runtime import for_each_table
from shopstrata.sources.lakehouse import Lakehouse

ROW_COUNT_COLUMNS = {
    "fact_sales": "sales_rows",
    "fact_payments": "payment_rows",
    "fact_reviews": "review_rows",
}
# The join key between each related table and the sampled sales.
JOIN_KEYS = {
    "fact_payments": "order_id",
    "fact_reviews": "order_id",
    "dim_products": "product_id",
    "dim_customers": "customer_id",
    "dim_sellers": "seller_id",
}


def star_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a sample of complete orders and their related rows, and return row counts per order.

    Sampling uses a hash of the order id, so it is deterministic and a sampled order stays in the
    sample as the data grows.
    """
    layers = open_layers(spark, data_dir)
    lake = Lakehouse(spark, out_dir)
    sample_filter = f"xxhash64(order_id, 'sample') / pow(2, 64) + 0.5 <= {fraction}"
    sales = lake.publish(
        "sample", "fact_sales", layers.gold("fact_sales").filter(sample_filter)
    )

    def write_related_table(name: str) -> None:
        df = layers.gold(name).filter(
            sample_filter if JOIN_KEYS[name] == "order_id" else "true"
        )
        matched_df = lookup_join(
            df, sales.select(JOIN_KEYS[name]).distinct(), JOIN_KEYS[name], "left_semi"
        )
        lake.table("sample", name).overwrite(project(matched_df, *df.columns))

    for_each_table(spark, "sample", JOIN_KEYS, write_related_table)
    sampled_facts = union_all(
        project(lake.read("sample", name), "order_id", fact=literal(name))
        for name in ROW_COUNT_COLUMNS
    )
    count_exprs = {
        column: f"count_if(fact = {literal(name)})"
        for name, column in ROW_COUNT_COLUMNS.items()
    }
    return summarize(sampled_facts, ["order_id"], **count_exprs)
