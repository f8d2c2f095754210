"""Spark runtime utilities: session configuration, shared scratch storage and concurrent writes."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shopstrata.files import TemporaryFolder

log = logging.getLogger(__name__)
Result = TypeVar("Result")

# Unlike Spark's default codec, zstd also compresses non-repetitive strings such as IDs.
TABLE_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE avoid sorting with a shuffled hash join when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


class TableJobError(RuntimeError):
    """Raised when a job fails to build one of its tables."""


def session_builder(app_name: str = "shopstrata") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shopstrata-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if provided, otherwise a unique path in the shared directory."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    )


class ScratchSpace(TemporaryFolder):
    """Temporary storage for intermediate tables in the shared directory.

    A materialized table survives executor loss, truncates lineage, supports column pruning, and
    gives Spark size statistics for choosing broadcast joins.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_shared_dir(spark))

    def keep(self, rows: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads the result."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression=compression)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` until the application exits, so derived DataFrames stay readable."""
    scratch = ScratchSpace(rows.sparkSession)
    materialized_df = scratch.keep(rows, compression)
    scratch.remove_at_exit()
    return materialized_df


def for_each_table(
    spark: SparkSession,
    job_name: str,
    table_names: Iterable[str],
    build_table: Callable[[str], Result],
    at_once: int = 8,
) -> dict[str, Result]:
    """Build independent tables as concurrent Spark jobs, so small ones don't leave the cluster idle.

    The first failure cancels the other tables' Spark jobs, skips pending tables, and is raised as a
    ``TableJobError`` that identifies the failed table.
    """
    sc = spark.sparkContext
    job_tag = f"shopstrata-{uuid.uuid4().hex}"
    failures: list[tuple[str, Exception]] = []

    def try_build_table(name: str) -> Result | None:
        if failures:
            return None
        sc.addJobTag(job_tag)
        try:
            return build_table(name)
        except Exception as error:
            failures.append((name, error))
            sc.cancelJobsWithTag(job_tag)
            return None
        finally:
            sc.removeJobTag(job_tag)

    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(try_build_table), name)
            for name in table_names
        }
    if failures:
        name, error = failures[0]
        log.error("%s stopped at table %s", job_name, name)
        raise TableJobError(f"{job_name} stopped at table {name}: {error}") from error
    return {name: future.result() for name, future in futures.items()}
