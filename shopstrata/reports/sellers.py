"""Seller ledger and scorecard reports."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.money import exact_sum, to_cents
from shopstrata.functions.sql import all_not_null, ratio
from shopstrata.operators.frames import project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals
from shopstrata.plans.gold import SALES_KEY, join_lines_to_orders
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import order_review_scores


def seller_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-seller sales ledger with entry numbers and running revenue.

    Entries are ordered by purchase timestamp, then by order, line item and customer ID. Sales with
    a null seller or timestamp are excluded. Scales to sellers with any number of sales.
    """
    timestamp_col = "order_purchase_timestamp"
    sales = (
        open_layers(spark, data_dir)
        .gold("fact_sales")
        .filter(all_not_null("seller_id", timestamp_col))
    )
    entries = project(
        sales, "seller_id", *SALES_KEY, timestamp_col, amount=to_cents("price")
    )
    ledger = add_running_totals(
        entries,
        ["seller_id"],
        [timestamp_col, *SALES_KEY],
        entry_number="1",
        running_revenue="amount",
    )
    return project(
        ledger,
        "seller_id",
        "entry_number",
        *SALES_KEY,
        timestamp_col,
        amount="double(amount)",
        running_revenue="double(running_revenue)",
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's sales volume, late carrier handover rate and mean review score.

    A handover is late if the carrier received the order after the line item's shipping limit. Items
    missing either timestamp are excluded from the rate. An order's mean review score counts once
    for each of its sellers.
    """
    layers = open_layers(spark, data_dir)
    order_lines = join_lines_to_orders(
        layers.silver("order_items"), layers.silver("orders")
    )
    is_late = "order_delivered_carrier_date > shipping_limit_date"
    seller_orders = summarize(
        order_lines.filter("seller_id IS NOT NULL"),
        ["seller_id", "order_id"],
        items="count(*)",
        amount=exact_sum("price"),
        handovers=f"count({is_late})",
        late_handovers=f"count_if({is_late})",
    )
    return summarize(
        lookup_join(seller_orders, order_review_scores(layers), "order_id"),
        ["seller_id"],
        item_count="sum(items)",
        order_count="count(*)",
        revenue="double(sum(amount))",
        late_handover_share=ratio("sum(late_handovers)", "sum(handovers)"),
        mean_review="avg(review_score)",
    )
