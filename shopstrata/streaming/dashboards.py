"""Streaming aggregates over deduplicated rows.

Each job stores the rows it has counted in its own state table. Merging a micro-batch into that table
yields signed changes, so a duplicate adds nothing and a superseded row is retracted from the
totals. The totals are never recomputed from the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.money import to_cents
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join, split_by_keys
from shopstrata.plans.layers import StoredLayers
from shopstrata.plans.marts import LOW_SCORE, VALID_SCORE, with_attributes
from shopstrata.plans.silver import get_silver_table, get_valid_rows
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import ORDER_ITEMS, ORDER_REVIEWS
from shopstrata.sources.merging import add_to_totals, merge
from shopstrata.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch,
    read_feed,
)


def _compute_daily_sales_deltas(changes: DataFrame, lake: Lakehouse) -> DataFrame:
    """Return item count and revenue deltas for each changed order line, with its order date and category."""
    orders = get_silver_table(lake, "orders")
    matched_orders, _ = split_by_keys(
        orders.read_partitions(orders.partitions_of(changes)),
        project(changes, "order_id"),
    )
    order_dates = project(
        matched_orders, "order_id", order_date="date(order_purchase_timestamp)"
    )
    sales = lookup_join(
        changes, order_dates.filter("order_date IS NOT NULL"), "order_id", "inner"
    )
    return project(
        with_attributes(sales, StoredLayers(lake), "category"),
        "order_date",
        "category",
        item_count="_sign",
        revenue=f"_sign * {to_cents('price')}",
    )


def maintain_daily_sales(
    lake: Lakehouse, inbox: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Incrementally update revenue per day and category as raw order lines arrive.

    Order dates come from silver orders and categories from the product dimension. Both tables
    must remain unchanged for as long as these totals are maintained.
    """
    counted_lines = lake.bucketed("live", "counted_lines", ORDER_ITEMS.bucketed_by)
    totals = lake.table("live", "daily_sales")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        def update_totals(changes: DataFrame) -> None:
            add_to_totals(
                totals,
                _compute_daily_sales_deltas(changes, lake),
                ["order_date", "category"],
                batch_id,
            )

        merge(
            counted_lines,
            get_valid_rows(batch_df, ORDER_ITEMS),
            ORDER_ITEMS.key,
            before_commit=update_totals,
        )

    stream = read_feed(lake.spark, inbox, ORDER_ITEMS.raw_schema, pace)
    return start_foreach_batch(stream, lake, "daily_sales", process_batch, pace)


def daily_sales(lake: Lakehouse) -> DataFrame:
    """Return the current item count and revenue per day and category."""
    totals = lake.read("live", "daily_sales")
    return project(
        totals, "order_date", "category", "item_count", revenue="double(revenue)"
    )


def _compute_weekly_review_deltas(changes: DataFrame) -> DataFrame:
    """Return deltas for the seven weekly sliding windows that contain each changed review's answer date."""
    answered_reviews = changes.filter(
        f"{VALID_SCORE} AND review_answer_timestamp IS NOT NULL"
    )
    measures = {
        "review_count": "sum(_sign)",
        "low_count": f"sum(IF({LOW_SCORE}, _sign, 0))",
        "points": "sum(_sign * review_score)",
    }
    daily_deltas = summarize(
        derive(answered_reviews, day="date(review_answer_timestamp)"),
        ["day"],
        **measures,
    )
    window_deltas = daily_deltas.selectExpr("*", "explode(sequence(0, 6)) AS days_back")
    return project(window_deltas, *measures, week_start="date_sub(day, days_back)")


def maintain_review_trend(
    lake: Lakehouse, inbox: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update review totals over seven-day windows that slide daily, as raw reviews arrive."""
    counted_reviews = lake.bucketed(
        "live", "counted_reviews", ORDER_REVIEWS.bucketed_by
    )
    totals = lake.table("live", "review_trend")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        def update_totals(changes: DataFrame) -> None:
            add_to_totals(
                totals, _compute_weekly_review_deltas(changes), ["week_start"], batch_id
            )

        reviews = get_valid_rows(batch_df, ORDER_REVIEWS)
        merge(counted_reviews, reviews, ORDER_REVIEWS.key, before_commit=update_totals)

    stream = read_feed(lake.spark, inbox, ORDER_REVIEWS.raw_schema, pace)
    return start_foreach_batch(stream, lake, "review_trend", process_batch, pace)


def review_trend(lake: Lakehouse) -> DataFrame:
    """Return the current review count, low-score count and mean score per seven-day sliding window."""
    totals = lake.read("live", "review_trend")
    return project(
        totals,
        "week_start",
        "review_count",
        "low_count",
        mean_score="points / review_count",
    )
