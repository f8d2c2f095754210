"""Streaming jobs that incrementally update bronze, silver and the sales fact table."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopstrata.files import configure_listing_parallelism
from shopstrata.functions.sql import literal
from shopstrata.operators.frames import derive, project, union_all
from shopstrata.plans.bronze import drops_table, land_files
from shopstrata.plans.incremental import merge_into_silver, take_in_changes
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import FEED_SCHEMAS, ORDER_ITEMS, ORDERS, SOURCES
from shopstrata.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_foreach_batch,
    read_feed,
)


def ingest_files(
    lake: Lakehouse,
    inbox: str,
    source_name: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    single_line: bool = False,
) -> StreamingQuery:
    """Append the records of each CSV file that arrives for a source to bronze, exactly once.

    The stream only discovers file paths, at most ``pace.max_files`` at a time. ``land_files`` then
    reads only those files, skipping any that a batch job has ingested in the meantime.
    """
    configure_listing_parallelism(lake.spark)
    files = (
        lake.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", pace.max_files)
        .load(inbox)
        .select("_metadata.file_path")
    )

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        paths = batch_df.coalesce(lake.spark.sparkContext.defaultParallelism).collect()
        land_files(lake, [unquote(path) for (path,) in paths], source_name, single_line)

    drops_table(lake, source_name)
    return start_foreach_batch(
        files, lake, f"ingest_{source_name}", process_batch, pace
    )


def maintain_silver_items(
    lake: Lakehouse, inbox: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Cast, validate and deduplicate raw order lines into silver as they arrive.

    The row retained for each key is the same as in a full refresh, regardless of arrival order.
    Corrections from later CSV files are preserved.
    """

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        merge_into_silver(lake, ORDER_ITEMS.name, batch_df)

    stream = read_feed(lake.spark, inbox, ORDER_ITEMS.raw_schema, pace)
    return start_foreach_batch(stream, lake, "silver_items", process_batch, pace)


def maintain_silver_orders(
    lake: Lakehouse, inbox: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert silver orders from a change feed with late, out-of-order and duplicate events."""

    def process_batch(updates: DataFrame, _batch_id: str) -> None:
        merge_into_silver(lake, ORDERS.name, updates)

    stream = read_feed(lake.spark, inbox, FEED_SCHEMAS["order_updates"], pace)
    return start_foreach_batch(stream, lake, "silver_orders", process_batch, pace)


def maintain_sales_fact(
    lake: Lakehouse,
    orders_inbox: str,
    items_inbox: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Build the sales fact table from streams of raw orders and raw order lines.

    Both are merged into silver, where unmatched rows are retained indefinitely so they can be joined
    later. One query reads both directories, so the fact table has a single writer.
    """
    inboxes = {ORDERS.name: orders_inbox, ORDER_ITEMS.name: items_inbox}

    def process_batch(batch_df: DataFrame, _batch_id: str) -> None:
        source_dfs = {
            name: batch_df.filter(f"source = {literal(name)}") for name in inboxes
        }
        take_in_changes(
            lake,
            {
                name: project(source_dfs[name], *SOURCES[name].columns)
                for name in inboxes
            },
        )

    combined_stream = union_all(
        derive(
            read_feed(lake.spark, inbox, SOURCES[name].raw_schema, pace),
            source=literal(name),
        )
        for name, inbox in inboxes.items()
    )
    return start_foreach_batch(combined_stream, lake, "sales_fact", process_batch, pace)
