"""Fulfilment reports: delivery performance, order funnel and backlog."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import elapsed_hours, month_start
from shopstrata.operators.calendar import build_date_spine
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.quantiles import exact_quantiles
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import ORDER_STAGES, order_headers, with_attributes
from shopstrata.runtime import materialize


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and late delivery rates by customer state and month.

    Only orders with a known, non-negative delivery time are included. The median and the 90th
    percentile are exact. ``late_share`` is the fraction delivered after the estimated delivery date.
    """
    layers = open_layers(spark, data_dir)
    delivered_orders = order_headers(layers).filter("delivery_days IS NOT NULL")
    orders = derive(
        with_attributes(delivered_orders, layers, "customer_state"),
        cell=f"struct(customer_state AS state, {month_start('purchased_at')} AS purchase_month)",
    )
    orders = materialize(orders.select("cell", "delivery_days", "delay_days"))
    means = summarize(
        orders,
        ["cell"],
        mean_days="avg(delivery_days)",
        late_share="avg(int(delay_days > 0))",
    )
    quantiles = exact_quantiles(
        orders, ["cell"], "delivery_days", median_days=0.5, p90_days=0.9
    )
    return means.join(quantiles, "cell").selectExpr(
        "cell.*",
        "value_count AS order_count",
        "mean_days",
        "median_days",
        "p90_days",
        "late_share",
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts per stage and mean hours between stages, by purchase month.

    A stage is reached if its timestamp is non-null, regardless of order status. The mean duration
    of a step excludes orders whose timestamps for that step are out of order.
    """
    purchased_at = ORDER_STAGES["purchased"]
    dated_orders = (
        open_layers(spark, data_dir)
        .silver("orders")
        .filter(f"{purchased_at} IS NOT NULL")
    )
    orders = deduplicate_by_key(
        project(dated_orders, "order_id", "customer_id", *ORDER_STAGES.values()),
        ["order_id"],
    )
    steps = zip(
        ("approval", "handover", "transit"),
        pairwise(ORDER_STAGES.values()),
        strict=True,
    )
    return summarize(
        derive(orders, purchase_month=month_start(purchased_at)),
        ["purchase_month"],
        **{
            stage: f"count({timestamp_column})"
            for stage, timestamp_column in ORDER_STAGES.items()
        },
        **{
            f"{step}_hours": f"avg({elapsed_hours(*timestamp_columns)})"
            for step, timestamp_columns in steps
        },
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of open and overdue orders at the end of each day.

    To avoid exploding orders into one row per open day, each order contributes +1 when it opens or
    becomes overdue and -1 when it closes. The backlog is the running total of these daily deltas.
    """
    orders = order_headers(open_layers(spark, data_dir)).filter(
        """purchased_at IS NOT NULL AND (delivered_at < purchased_at) IS NOT TRUE
           AND (order_status IN ('canceled', 'out_of_stock')) IS NOT TRUE"""
    )
    order_intervals = project(
        orders,
        opens="date(purchased_at)",
        closes="date(delivered_at)",
        overdue="nvl2(estimated_at, greatest(date(purchased_at), date_add(estimated_at, 1)), NULL)",
    )
    events = derive(
        order_intervals, overdue="IF(closes <= overdue, NULL, overdue)"
    ).selectExpr(
        """stack(4, opens, 1, 0, 0,
                    closes, 0, 1, 0,
                    overdue, 0, 0, 1,
                    nvl2(overdue, closes, NULL), 0, 0, -1) AS (backlog_date, opened, closed, overdue)"""
    )
    daily_deltas = summarize(
        events,
        ["backlog_date"],
        opened="sum(opened)",
        closed="sum(closed)",
        overdue="sum(overdue)",
    )
    date_spine = build_date_spine(
        project(order_intervals, backlog_date="opens"), "backlog_date"
    )
    # The unpartitioned window has only one row per calendar day.
    running_window = "OVER (ORDER BY backlog_date)"
    return project(
        date_spine.join(daily_deltas, "backlog_date", "left").fillna(0),
        "backlog_date",
        "opened",
        "closed",
        open_orders=f"sum(opened - closed) {running_window}",
        overdue_orders=f"sum(overdue) {running_window}",
    )
