"""Individual cleaning and modelling steps, each run in isolation on a table it applies to.

Use these to debug a silver or gold row by inspecting a step's output before later steps change
it. Steps that convert a value return it alongside the original string.
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions import parsing, text
from shopstrata.functions.dates import calendar_parts
from shopstrata.operators.changes import compute_upsert_changes, with_changes
from shopstrata.operators.dedup import (
    drop_incomplete,
    deduplicate_by_key,
    latest_row,
    enforce_unique_key,
)
from shopstrata.operators.frames import project
from shopstrata.plans import gold, silver
from shopstrata.plans.layers import open_layers
from shopstrata.sources.extract import Extract
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
)


def _read_bronze(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_layers(spark, data_dir).bronze(name)


def table_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw orders to a bronze table, and read its current version back."""
    return Lakehouse(spark, out_dir).publish(
        "bronze", "orders", _read_bronze(spark, data_dir, "orders")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw customer columns used by the customer dimension."""
    return project(
        _read_bronze(spark, data_dir, "customers"),
        *CUSTOMERS.key,
        "customer_zip_code_prefix"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw geolocation columns to match the dimensions."""
    return gold.rename_geolocation_columns(_read_bronze(spark, data_dir, "geolocation"))


def transform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the typed columns of raw order lines in place, without dropping any rows."""
    return silver.parse_columns(
        _read_bronze(spark, data_dir, "order_items"), ORDER_ITEMS
    )


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed payments whose value is neither null nor negative."""
    payments = silver.parse_columns(
        _read_bronze(spark, data_dir, "order_payments"), ORDER_PAYMENTS
    )
    return payments.filter(ORDER_PAYMENTS.check)


def filter_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews whose id is 32 lower-case hex digits."""
    return _read_bronze(spark, data_dir, "order_reviews").filter(ORDER_REVIEWS.check)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw orders with a null order id or customer id."""
    return drop_incomplete(_read_bronze(spark, data_dir, "orders"), ORDERS.key)


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw geolocation rows with a null in any column."""
    return drop_incomplete(_read_bronze(spark, data_dir, "geolocation"))


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product's category name, translation and number of candidate translations."""
    layers = open_layers(spark, data_dir)
    translations = layers.bronze("category_name_translate")
    extra_columns = ("product_category_name", "translations")
    translated_df = silver.translate_categories(
        layers.bronze("products"), translations, *extra_columns
    )
    return project(translated_df, "product_id", "category", *extra_columns)


def join_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's own city and state alongside those looked up by zip prefix."""
    layers = open_layers(spark, data_dir)
    sellers = layers.silver("sellers").withColumnRenamed(
        "seller_zip_code_prefix", "zip_code"
    )
    return gold.with_location(sellers, layers.silver("geolocation"))


def join_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join order lines to their orders, keeping all columns of both."""
    layers = open_layers(spark, data_dir)
    return gold.join_lines_to_orders(
        layers.silver("order_items"), layers.silver("orders")
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the smallest raw order line per key, compared as strings; null counts as a key value."""
    return deduplicate_by_key(
        _read_bronze(spark, data_dir, "order_items"), ORDER_ITEMS.key
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from raw geolocation."""
    return _read_bronze(spark, data_dir, "geolocation").distinct()


def enforce_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce a non-null, unique key on raw customers, with no other cleaning."""
    return enforce_unique_key(_read_bronze(spark, data_dir, "customers"), CUSTOMERS.key)


def group_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geolocation row that represents each zip prefix in the dimensions."""
    return gold.build_zip_lookup(open_layers(spark, data_dir).silver("geolocation"))


def row_count_audit(
    spark: SparkSession, data_dir: str, table: str = "order_items"
) -> DataFrame:
    """Clean one table into a scratch lakehouse, and return the row count at each step."""
    audit = silver.write_silver_table(
        Lakehouse(spark), open_layers(spark, data_dir).bronze, table
    )
    return silver.audit_report(spark, {table: audit})


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into the raw catalogue, and return the latest version of each product."""
    extract = Extract(spark, data_dir)
    catalogue = enforce_unique_key(extract.declared("products"), PRODUCTS.key)
    loads = enforce_unique_key(
        extract.feed("product_loads"), (*PRODUCTS.key, "loaded_at")
    )
    changes = compute_upsert_changes(
        catalogue, loads, PRODUCTS.key, latest_row("loaded_at")
    )
    return with_changes(catalogue, changes, PRODUCTS.key)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw purchase time alongside its parsed timestamp."""
    column = "order_purchase_timestamp"
    orders = _read_bronze(spark, data_dir, "orders")
    return project(orders, "order_id", column, parsed=parsing.parse_timestamp(column))


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw product weight alongside its parsed integer."""
    column = "product_weight_g"
    products = _read_bronze(spark, data_dir, "products")
    return project(products, "product_id", column, parsed=parsing.parse_int(column))


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price alongside its parsed double."""
    lines = _read_bronze(spark, data_dir, "order_items")
    return project(
        lines, *ORDER_ITEMS.key, "price", parsed=parsing.parse_double("price")
    )


def _transform_city(spark: SparkSession, data_dir: str, city_expr: str) -> DataFrame:
    return project(
        _read_bronze(spark, data_dir, "customers"),
        "customer_id",
        "customer_city",
        city=city_expr,
    )


def fold_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city with accents removed."""
    return _transform_city(spark, data_dir, text.fold_accents("customer_city"))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city with leading and trailing spaces trimmed."""
    return _transform_city(spark, data_dir, "trim(customer_city)")


def lower_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city in lower case."""
    return _transform_city(spark, data_dir, "lower(customer_city)")


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's city, normalised as in the silver layer."""
    return _transform_city(spark, data_dir, text.normalize_text("customer_city"))


def _extract_purchase_date_part(
    spark: SparkSession, data_dir: str, part: str
) -> DataFrame:
    column = "order_purchase_timestamp"
    orders = silver.parse_columns(_read_bronze(spark, data_dir, "orders"), ORDERS)
    return project(orders, "order_id", column, **{part: calendar_parts(column)[part]})


def date_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order's purchase date, as used in sales reporting."""
    return _extract_purchase_date_part(spark, data_dir, "order_date")


def year_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order's purchase year, as used in sales reporting."""
    return _extract_purchase_date_part(spark, data_dir, "year")


def month_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order's purchase month, as used in sales reporting."""
    return _extract_purchase_date_part(spark, data_dir, "month")


def weekday_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw order's purchase weekday, from 1 (Sunday) to 7 (Saturday)."""
    return _extract_purchase_date_part(spark, data_dir, "weekday")
