"""Read directories as streams and process their micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstrata.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: A trigger interval such as '5 minutes'. None processes the available data, then stops.
        max_files: The maximum number of files per source directory in one micro-batch.
    """

    every: str | None = None
    max_files: int = 10_000


AVAILABLE_NOW = TriggerConfig()


def read_feed(
    spark: SparkSession, inbox: str, schema: str, pace: TriggerConfig
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", pace.max_files)
        .parquet(inbox)
    )


def start_foreach_batch(
    stream: DataFrame,
    lake: Lakehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, str], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its job-qualified batch ID.

    After a crash Spark replays the last batch with the same ID, so ``process_batch`` must either be
    idempotent or record the ID with its output.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(
            lambda batch_df, epoch_id: process_batch(batch_df, f"{job_name}/{epoch_id}")
        )
        .option("checkpointLocation", lake.stream_checkpoint(job_name))
        .trigger(**trigger)
        .start()
    )
