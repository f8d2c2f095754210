"""Gold layer: a star schema with three dimensions and three fact tables, using natural keys.

Only ``fact_sales`` references the dimensions. Payments and reviews link to it through ``order_id``
at a different grain, so aggregate each fact table to one row per order before joining them.
"""

import logging
from collections.abc import Callable, Collection, Iterable
from functools import cache
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import calendar_parts
from shopstrata.functions.sql import literal
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.frames import project, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.profile import profile_column_counts
from shopstrata.plans.silver import build_silver
from shopstrata.runtime import ScratchSpace, for_each_table
from shopstrata.sources.exports import export
from shopstrata.sources.extract import Extract
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import (
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCT_MEASURES,
)
from shopstrata.sources.tables import Table

log = logging.getLogger(__name__)

SALES_KEY = ("order_id", "order_item_id", "customer_id")


def rename_geolocation_columns(geolocation: DataFrame) -> DataFrame:
    """Rename the geolocation columns to the names used in the dimensions."""
    column_mapping = {
        field: f"geolocation_{field}" for field in ("lat", "lng", "city", "state")
    }
    return project(
        geolocation, zip_code="geolocation_zip_code_prefix", **column_mapping
    )


def build_zip_lookup(geolocation: DataFrame) -> DataFrame:
    """Deduplicate to one row per zip prefix, keeping the smallest by lat, lng, city and state as text."""
    return deduplicate_by_key(rename_geolocation_columns(geolocation), ["zip_code"])


def with_location(df: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add the city, state and coordinates for each row's ``zip_code``, or nulls if it has no match."""
    enriched = lookup_join(df, build_zip_lookup(geolocation), "zip_code")
    return project(enriched, *df.columns, "city", "state", "lat", "lng")


def product_dimension(products: DataFrame) -> DataFrame:
    """Build the product dimension with each product's English category and measures."""
    return project(products, "product_id", "category", *PRODUCT_MEASURES)


def customer_dimension(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the customer dimension, geocoded by zip prefix rather than the customer-entered address."""
    customer_keys = project(
        customers,
        "customer_id",
        "customer_unique_id",
        zip_code="customer_zip_code_prefix",
    )
    return with_location(customer_keys, geolocation)


def seller_dimension(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Build the seller dimension, geocoded by zip prefix in the same way as customers."""
    return with_location(
        project(sellers, "seller_id", zip_code="seller_zip_code_prefix"), geolocation
    )


def join_lines_to_orders(items: DataFrame, orders: DataFrame, *kept: str) -> DataFrame:
    """Inner-join order lines to orders. An order with two customers yields each of its lines twice.

    Columns not declared in the manifest are dropped unless listed in ``kept``.
    """
    lines = project(
        items,
        *ORDER_ITEMS.columns,
        *(column for column in kept if column in items.columns),
    )
    headers = project(
        orders,
        *ORDERS.columns,
        *(column for column in kept if column in orders.columns),
    )
    return lookup_join(lines, headers, "order_id", "inner")


def sales_fact(items: DataFrame, orders: DataFrame, *kept: str) -> DataFrame:
    """Build the sales fact from order lines with a matching order of any status, dated by purchase time."""
    return project(
        join_lines_to_orders(items, orders, *kept),
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "price",
        "freight_value",
        "order_status",
        *ORDERS.typed_columns,
        *kept,
        **calendar_parts("order_purchase_timestamp"),
    )


def review_fact(reviews: DataFrame) -> DataFrame:
    """Build the review fact, including reviews with no matching order."""
    return project(reviews, *ORDER_REVIEWS.columns)


def payment_fact(payments: DataFrame) -> DataFrame:
    """Build the payment fact, including payments with no matching order."""
    return project(payments, *ORDER_PAYMENTS.columns)


class GoldModel(NamedTuple):
    """Definition of a gold table.

    Attributes:
        derive: The transformation that builds the table.
        inputs: The names of the silver tables passed to ``derive``.
        dated_by: The date column used to partition by month, so reads and merges can prune partitions.
        bucketed_by: The key column used to hash-bucket a table that receives incremental changes.
            Applies only if ``dated_by`` is not set.
    """

    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    dated_by: str | None = None
    bucketed_by: str | None = None

    def rows(self, read_silver: Callable[[str], DataFrame]) -> DataFrame:
        """Build the table's DataFrame, reading each input by name with ``read_silver``."""
        return self.derive(*map(read_silver, self.inputs))


GOLD_MODELS = {
    "dim_products": GoldModel(product_dimension, ("products",)),
    "dim_customers": GoldModel(customer_dimension, ("customers", "geolocation")),
    "dim_sellers": GoldModel(seller_dimension, ("sellers", "geolocation")),
    "fact_sales": GoldModel(
        sales_fact, ("order_items", "orders"), dated_by="order_date"
    ),
    "fact_reviews": GoldModel(review_fact, ("order_reviews",), bucketed_by="review_id"),
    "fact_payments": GoldModel(payment_fact, ("order_payments",)),
}


def get_gold_table(lake: Lakehouse, name: str) -> Table:
    """Return a gold table configured with its model's storage layout."""
    model = GOLD_MODELS[name]
    if model.dated_by:
        return lake.monthly("gold", name, model.dated_by, has_calendar=True)
    return (
        lake.bucketed("gold", name, model.bucketed_by)
        if model.bucketed_by
        else lake.table("gold", name)
    )


def build_gold(
    lake: Lakehouse, table_names: Iterable[str] = GOLD_MODELS
) -> dict[str, int]:
    """Overwrite the gold tables from the stored silver tables and return their row counts."""
    scratch = ScratchSpace(lake.spark)
    zip_lookup_lock = Lock()

    @cache
    def get_zip_lookup() -> DataFrame:
        return scratch.keep(
            build_zip_lookup(lake.read("silver", GEOLOCATION.name))
        ).toDF(*GEOLOCATION.columns)

    def read_silver(name: str) -> DataFrame:
        if name != GEOLOCATION.name:
            return lake.read("silver", name)
        # Deduplicate geolocation once and share the result between the customer and seller dimensions.
        with zip_lookup_lock:
            return get_zip_lookup()

    def write_table(name: str) -> int:
        row_count = get_gold_table(lake, name).overwrite(
            GOLD_MODELS[name].rows(read_silver)
        )
        log.info("gold %s: %d rows", name, row_count)
        return row_count

    with scratch:
        return for_each_table(lake.spark, "gold", table_names, write_table)


def export_gold(lake: Lakehouse, export_dir: str) -> None:
    """Export each stored gold table to ``<export_dir>/<table>`` as Parquet for external tools."""
    for_each_table(
        lake.spark,
        "export",
        GOLD_MODELS,
        lambda name: export(lake.read("gold", name), export_dir, name),
    )


def describe_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Report each exported column's type, row count and null count, reading the Parquet paths directly."""

    def describe_table(name: str) -> DataFrame:
        df = spark.read.parquet(f"{export_dir}/{name}")
        type_expr = f"array({', '.join(literal(data_type) for _, data_type in df.dtypes)})[position - 1] AS data_type"
        return profile_column_counts(df, name).selectExpr(
            "table_name", "column_name", type_expr, "row_count", "null_count"
        )

    return union_all(map(describe_table, GOLD_MODELS))


def build_gold_from_extract(
    lake: Lakehouse, extract: Extract, table_names: Collection[str] = GOLD_MODELS
) -> Lakehouse:
    """Build the given gold tables from an extract, building their silver dependencies first."""
    silver_tables = dict.fromkeys(
        table for name in table_names for table in GOLD_MODELS[name].inputs
    )
    build_silver(lake, extract.delivered, silver_tables)
    build_gold(lake, table_names)
    return lake


def _build_and_read_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    return build_gold_from_extract(
        Lakehouse(spark, out_dir), Extract(spark, data_dir), [name]
    ).read("gold", name)


def gold_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full star schema and report row and null counts for each stored column."""
    lake = build_gold_from_extract(Lakehouse(spark, out_dir), Extract(spark, data_dir))
    counts = union_all(
        profile_column_counts(lake.read("gold", name), name) for name in GOLD_MODELS
    )
    return counts.drop("position")


def dim_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension: one row per product, including products with no sales."""
    return _build_and_read_table(spark, data_dir, out_dir, "dim_products")


def dim_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension, geocoded with one location per zip prefix."""
    return _build_and_read_table(spark, data_dir, out_dir, "dim_customers")


def dim_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the seller dimension, geocoded with one location per zip prefix."""
    return _build_and_read_table(spark, data_dir, out_dir, "dim_sellers")


def fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the sales fact: order lines with their order's customer, status, timestamps and date."""
    return _build_and_read_table(spark, data_dir, out_dir, "fact_sales")


def fact_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the review fact with scores, comments and timestamps."""
    return _build_and_read_table(spark, data_dir, out_dir, "fact_reviews")


def fact_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the payment fact with type, instalments and value."""
    return _build_and_read_table(spark, data_dir, out_dir, "fact_payments")
