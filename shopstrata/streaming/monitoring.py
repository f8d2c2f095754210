"""Monitor the order change feed for update volume, late arrivals and SLA breaches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstrata.functions.dates import hour_start
from shopstrata.operators.changes import difference
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import FEED_SCHEMAS
from shopstrata.sources.merging import (
    add_to_totals,
    append_batch_idempotent,
    apply_changes,
    merge,
)
from shopstrata.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch,
    read_feed,
)

RESOLVED_STATUSES = ("shipped", "delivered", "canceled", "out_of_stock")
_ALERT_SCHEMA = "order_id string, processing_since timestamp_ntz, deadline timestamp_ntz, resolved_at timestamp_ntz"


def maintain_status_counts(
    lake: Lakehouse,
    inbox: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after_hours: int = 24,
) -> StreamingQuery:
    """Count deduplicated status changes per event-time hour.

    The counts are stored in ``live/status_counts``. Updates received more than ``late_after_hours``
    after their event time are counted separately and appended to ``live/late_updates``. A redelivered
    update is an exact copy, so deduplication only checks the partition for its event month.
    """
    counted_updates = lake.monthly("live", "counted_updates", "changed_at")
    counts = lake.table("live", "status_counts")
    late_updates = lake.table("live", "late_updates")
    is_late = f"received_at > changed_at + INTERVAL {late_after_hours} HOURS"

    def process_batch(updates: DataFrame, batch_id: str) -> None:
        def update_counts(new_updates: DataFrame) -> None:
            append_batch_idempotent(
                late_updates, new_updates.filter(is_late).drop("_sign"), batch_id
            )
            deltas = project(
                new_updates,
                hour_start=hour_start("changed_at"),
                order_status="order_status",
                timely_count=f"int(NOT {is_late})",
                late_count=f"int({is_late})",
            )
            add_to_totals(counts, deltas, ["hour_start", "order_status"], batch_id)

        merge(counted_updates, updates, ["update_id"], before_commit=update_counts)

    stream = read_feed(lake.spark, inbox, FEED_SCHEMAS["order_updates"], pace)
    return start_foreach_batch(stream, lake, "status_counts", process_batch, pace)


def _min_struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'min({column}) AS {column}' for column in columns)})"


def _filter_sla_breaches(progress_changes: DataFrame, allowed_hours: int) -> DataFrame:
    """Return the signed progress changes in which the order is not resolved by its deadline."""
    with_deadline = derive(
        progress_changes, deadline=f"processing_since + INTERVAL {allowed_hours} HOURS"
    )
    return with_deadline.filter(
        "deadline IS NOT NULL AND (resolved_at <= deadline) IS NOT TRUE"
    )


def maintain_overdue_alerts(
    lake: Lakehouse,
    inbox: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    allowed_hours: int = 72,
) -> StreamingQuery:
    """Track approved orders that missed their shipping deadline in ``live/overdue_orders``.

    A bucketed table stores each order's earliest processing and resolution times. Orders without a
    timely resolution go on a watchlist and raise an alert once the feed's maximum event time passes
    their deadline. An alert therefore needs no further event for its order, and a late update that
    shows a timely resolution retracts it. Each batch reads only the monthly partitions of the
    deadlines it changes or passes, and writes only the differences.
    """
    progress = lake.bucketed("live", "order_progress", "order_id")
    feed_clock = lake.table("live", "feed_clock")
    watchlist, alerts = (
        lake.monthly("live", name, "deadline")
        for name in ("order_watchlist", "overdue_orders")
    )

    def process_batch(updates: DataFrame, _batch_id: str) -> None:
        event_times = union_all(
            [
                project(feed_clock.read(), "changed_at", earlier="changed_at"),
                updates.select("changed_at"),
            ]
        )
        prev_max_ts, max_ts = summarize(
            event_times, [], before="max(earlier)", now="max(changed_at)"
        ).first()
        if max_ts is None:
            return

        def update_alerts(changes: DataFrame) -> None:
            candidates = _filter_sla_breaches(changes, allowed_hours)
            months = watchlist.partitions_of(candidates)
            existing = watchlist.read_partitions(months).join(
                candidates, "order_id", "left_semi"
            )
            apply_changes(
                watchlist,
                difference(existing, candidates.filter("_sign > 0")),
                ["order_id"],
            )

            first_month, last_month = (
                ts.year * 100 + ts.month for ts in (prev_max_ts or max_ts, max_ts)
            )
            months.update(range(first_month, last_month + 1))
            overdue = watchlist.read_partitions(months).filter(
                f"deadline < TIMESTAMP_NTZ '{max_ts}'"
            )
            apply_changes(
                alerts,
                difference(alerts.read_partitions(months), overdue),
                ["order_id"],
            )
            feed_clock.overwrite(
                lake.spark.sql(f"SELECT TIMESTAMP_NTZ '{max_ts}' AS changed_at")
            )

        status_times = project(
            updates.filter("order_id IS NOT NULL"),
            "order_id",
            processing_since="IF(order_status = 'processing', changed_at, NULL)",
            resolved_at=f"IF(order_status IN {RESOLVED_STATUSES}, changed_at, NULL)",
        )
        status_times = status_times.filter(
            "coalesce(processing_since, resolved_at) IS NOT NULL"
        )
        merge(progress, status_times, ["order_id"], _min_struct_expr, update_alerts)

    feed_clock.create("changed_at timestamp_ntz")
    watchlist.create(_ALERT_SCHEMA)
    alerts.create(_ALERT_SCHEMA)
    stream = read_feed(lake.spark, inbox, FEED_SCHEMAS["order_updates"], pace)
    return start_foreach_batch(stream, lake, "overdue_orders", process_batch, pace)
