"""Detect anomalies that pass cleaning because each value is valid in isolation."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import elapsed_hours
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.quantiles import exact_quantiles
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import (
    FINITE_PRICE,
    ORDER_STAGES,
    order_line_totals,
    order_payments,
)
from shopstrata.runtime import materialize


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order stages whose timestamp is earlier than that of the previous recorded stage.

    Stages with a null timestamp are skipped, and equal timestamps are allowed. An order can appear
    once for each stage.
    """
    stage_exprs = [
        f"IF({column} IS NULL, NULL, struct('{stage}' AS stage, {column} AS time))"
        for stage, column in ORDER_STAGES.items()
    ]
    stage_pairs = ", ".join(
        f"{stage_exprs[i]}, coalesce({', '.join(reversed(stage_exprs[:i]))})"
        for i in range(1, len(stage_exprs))
    )
    orders = open_layers(spark, data_dir).silver("orders")
    transitions = orders.selectExpr(
        "order_id",
        "customer_id",
        f"stack({len(stage_exprs) - 1}, {stage_pairs}) AS (this, previous)",
    )
    return project(
        transitions.filter("this.time < previous.time"),
        "order_id",
        "customer_id",
        stage="this.stage",
        previous_stage="previous.stage",
        hours_early=elapsed_hours("this.time", "previous.time"),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's charges with its payments, including orders present on one side only.

    The charge is prices plus freight. ``difference`` is paid minus charged, exact to the cent.
    """
    layers = open_layers(spark, data_dir)
    charges = project(
        order_line_totals(layers), "order_id", charged="revenue + freight"
    )
    return project(
        charges.join(order_payments(layers), "order_id", "full"),
        "order_id",
        charged="double(charged)",
        paid="double(paid)",
        difference="double(paid - charged)",
        outcome="""CASE WHEN charged IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'no_payment'
                        WHEN paid > charged THEN 'overpaid' WHEN paid < charged THEN 'underpaid'
                        ELSE 'matched' END""",
    )


def price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 5, min_lines: int = 5
) -> DataFrame:
    """Flag lines priced far from their product's median, e.g. due to a missing decimal point.

    A line is flagged if its price is above the exact median times ``factor``, or below the median
    divided by ``factor``. Products with fewer than ``min_lines`` lines have no reliable median and
    are skipped.
    """
    lines = open_layers(spark, data_dir).silver("order_items")
    lines = lines.filter(f"product_id IS NOT NULL AND {FINITE_PRICE}")
    lines = materialize(
        lines.select("order_id", "order_item_id", "product_id", "price")
    )
    median_prices = exact_quantiles(lines, ["product_id"], "price", median_price=0.5)
    eligible_lines = lookup_join(
        lines,
        median_prices.filter(f"value_count >= {min_lines}"),
        "product_id",
        "inner",
    )
    return project(
        eligible_lines.filter(
            f"price > {factor} * median_price OR {factor} * price < median_price"
        ),
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "median_price",
        product_lines="value_count",
    )


def city_spelling_repair(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Replace a blank or slightly misspelt customer city with its zip prefix's most frequent city.

    Frequencies come from geolocation. A city whose Levenshtein distance from the most frequent one
    exceeds ``max_edits`` is treated as a different city and left unchanged.
    """
    layers = open_layers(spark, data_dir)
    zip_cities = project(
        layers.silver("geolocation"),
        zip_code="geolocation_zip_code_prefix",
        city="geolocation_city",
    ).filter("city <> ''")
    city_counts = summarize(zip_cities, ["zip_code", "city"], votes="count(*)")
    most_frequent_cities = summarize(
        city_counts, ["zip_code"], usual_city="min(struct(-votes, city)).city"
    )

    customers = project(
        layers.silver("customers"),
        "customer_id",
        "customer_unique_id",
        zip_code="customer_zip_code_prefix",
        city="customer_city",
    )
    comparison_df = derive(
        lookup_join(customers, most_frequent_cities, "zip_code").drop("zip_code"),
        edit_distance="levenshtein(city, usual_city)",
    )
    needs_repair = f"edit_distance <= {max_edits} OR coalesce(city, '') = ''"
    return derive(comparison_df, repaired_city=f"IF({needs_repair}, usual_city, city)")
