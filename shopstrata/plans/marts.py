"""Data marts built on the star schema: enriched sales, order totals and the date dimension."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import elapsed_days
from shopstrata.functions.money import exact_sum
from shopstrata.operators.calendar import build_date_spine
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.gold import SALES_KEY, with_location, sales_fact
from shopstrata.plans.layers import Layers, StoredLayers, open_layers
from shopstrata.sources.exports import export
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import PRODUCT_MEASURES

# The attributes available from each dimension, mapped to their column names in that dimension.
PRODUCT_ATTRIBUTES = {name: name for name in ("category", *PRODUCT_MEASURES)}
SELLER_ATTRIBUTES = {
    "seller_zip": "zip_code",
    "seller_city": "city",
    "seller_state": "state",
}
CUSTOMER_ATTRIBUTES = {
    "customer_unique_id": "customer_unique_id",
    "customer_zip": "zip_code",
    "customer_city": "city",
    "customer_state": "state",
}

# Order lifecycle stages in sequence, mapped to their timestamp columns.
ORDER_STAGES = {
    "purchased": "order_purchase_timestamp",
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": "order_delivered_customer_date",
}

# Spark sorts NaN above infinity, so this excludes both.
FINITE_PRICE = "price < double('Infinity')"
VALID_SCORE = "review_score BETWEEN 1 AND 5"
LOW_SCORE = "review_score <= 2"


def with_attributes(df: DataFrame, layers: Layers, *attributes: str) -> DataFrame:
    """Add attributes by product, customer and seller id, joining only the dimensions needed.

    The row count is preserved: an unmatched id gives nulls, and a customer id that maps to
    several ``customer_unique_id`` values uses the smallest.
    """

    def get_requested_columns(available: dict[str, str]) -> dict[str, str]:
        return {
            name: column for name, column in available.items() if name in attributes
        }

    if columns := get_requested_columns(CUSTOMER_ATTRIBUTES):
        customers = project(
            layers.silver_by("customers", "customer_id"),
            "customer_id",
            "customer_unique_id",
            zip_code="customer_zip_code_prefix",
        )
        if not set(columns.values()) <= set(customers.columns):
            customers = with_location(customers, layers.silver("geolocation"))
        df = lookup_join(
            df, project(customers, "customer_id", **columns), "customer_id"
        )
    if columns := get_requested_columns(PRODUCT_ATTRIBUTES):
        products = project(layers.gold("dim_products"), "product_id", **columns)
        df = lookup_join(df, products, "product_id")
    if columns := get_requested_columns(SELLER_ATTRIBUTES):
        sellers = project(layers.gold("dim_sellers"), "seller_id", **columns)
        df = lookup_join(df, sellers, "seller_id")
    return df


def sales_with_attributes(layers: Layers, *attributes: str) -> DataFrame:
    """Return the sales fact enriched with the given dimension attributes.

    If the fact is not stored, lines and orders are enriched before being joined to each other, so
    that neither is carried through the other's dimension joins.
    """
    if isinstance(layers, StoredLayers):
        return with_attributes(layers.gold("fact_sales"), layers, *attributes)
    order_attributes = [name for name in CUSTOMER_ATTRIBUTES if name in attributes]
    line_attributes = [
        name for name in PRODUCT_ATTRIBUTES | SELLER_ATTRIBUTES if name in attributes
    ]
    lines = with_attributes(layers.silver("order_items"), layers, *line_attributes)
    orders = with_attributes(layers.silver("orders"), layers, *order_attributes)
    return sales_fact(lines, orders, *order_attributes, *line_attributes)


def order_headers(layers: Layers) -> DataFrame:
    """Return one row per order, with its smallest customer id and delivery time and delay in days."""
    orders = project(
        layers.silver_by("orders", "order_id"),
        "order_id",
        "customer_id",
        "order_status",
        purchased_at="order_purchase_timestamp",
        delivered_at="order_delivered_customer_date",
        estimated_at="order_estimated_delivery_date",
    )
    return derive(
        orders,
        delivery_days=elapsed_days("purchased_at", "delivered_at"),
        delay_days="IF(delivered_at >= purchased_at, datediff(delivered_at, estimated_at), NULL)",
    )


def order_line_totals(layers: Layers) -> DataFrame:
    """Aggregate lines by order into an item count and exact decimal revenue and freight totals."""
    return summarize(
        layers.silver("order_items"),
        ["order_id"],
        item_count="count(*)",
        revenue=exact_sum("price"),
        freight=exact_sum("freight_value"),
    )


def order_payments(layers: Layers) -> DataFrame:
    """Return the total ``paid`` for each order with payments, as an exact decimal."""
    return summarize(
        layers.gold("fact_payments"), ["order_id"], paid=exact_sum("payment_value")
    )


def scored_reviews(layers: Layers) -> DataFrame:
    """Return the reviews with a valid score, from 1 to 5."""
    return layers.gold("fact_reviews").filter(VALID_SCORE)


def order_review_scores(layers: Layers) -> DataFrame:
    """Return the mean ``review_score`` for each reviewed order."""
    return summarize(
        scored_reviews(layers), ["order_id"], review_score="avg(review_score)"
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each order's lines, payments and reviews without join fan-out.

    Every fact is aggregated to one row per order first, so the joins are one-to-one and reuse the
    partitioning of those aggregates.
    """
    layers = open_layers(spark, data_dir)
    orders = order_headers(layers)
    for totals in (
        order_line_totals(layers),
        order_payments(layers),
        order_review_scores(layers),
    ):
        orders = orders.join(totals, "order_id", "left")
    orders = with_attributes(
        orders, layers, "customer_unique_id", "customer_zip", "customer_state"
    )
    return orders.selectExpr(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "customer_zip AS zip_code",
        "customer_state AS state",
        "order_status",
        "purchased_at",
        "delivered_at",
        "estimated_at",
        "coalesce(item_count, 0) AS item_count",
        *(
            f"double(coalesce({total}, 0)) AS {total}"
            for total in ("revenue", "freight", "paid")
        ),
        "review_score",
        "delivery_days",
        "delay_days",
    )


def sales_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export sales with product, customer and seller attributes, partitioned by year and month.

    The export has exactly the rows of the sales fact and overwrites the plain Parquet dataset
    ``exports/sales_wide``. Sales with a null date go to a separate partition.
    """
    attributes = ("category", *CUSTOMER_ATTRIBUTES, *SELLER_ATTRIBUTES)
    wide_df = project(
        sales_with_attributes(open_layers(spark, data_dir), *attributes),
        *SALES_KEY,
        "product_id",
        "seller_id",
        "order_status",
        "order_date",
        "year",
        "month",
        "price",
        "freight_value",
        *attributes,
    )
    return export(
        wide_df,
        f"{Lakehouse(spark, out_dir).root}/exports",
        "sales_wide",
        ["year", "month"],
    )


def dim_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the date dimension: every day from the first sale to the last, without gaps."""
    dates = project(
        build_date_spine(open_layers(spark, data_dir).gold("fact_sales"), "order_date"),
        "order_date",
        year="year(order_date)",
        quarter="quarter(order_date)",
        month="month(order_date)",
        day="day(order_date)",
        weekday="dayofweek(order_date)",
        is_weekend="dayofweek(order_date) IN (1, 7)",
    )
    return Lakehouse(spark, out_dir).publish("gold", "dim_dates", dates)
