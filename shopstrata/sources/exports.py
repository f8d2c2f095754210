"""Plain Parquet exports at fixed paths, for tools that cannot read versioned lakehouse tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from shopstrata.files import Folder, TemporaryFolder
from shopstrata.operators.frames import observe_metrics, project
from shopstrata.runtime import TABLE_CODEC

_MARKER = "_EXPORTED_BY_SHOPSTRATA"


def export(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``<root>/<name>`` with ``df`` and return a DataFrame that reads the export.

    Data is written to a staging directory and then renamed, so a failed write leaves the target
    unchanged. The previous export is archived under ``<root>/_replaced``. An existing directory
    without the export marker is never overwritten.
    """
    spark = df.sparkSession
    root_dir = Folder(df.sparkSession, root)
    if root_dir.exists(name) and not root_dir.exists(f"{name}/{_MARKER}"):
        raise FileExistsError(
            f"{root_dir.path}/{name} exists and is not an earlier export"
        )
    with TemporaryFolder(spark, root_dir.path) as staging_dir:
        output_df, observation = observe_metrics(
            df.hint("rebalance", *partition_by) if partition_by else df, size="count(*)"
        )
        output_df.write.partitionBy(*partition_by).parquet(
            staging_dir.path, compression=TABLE_CODEC
        )
        if partition_by and not observation.get["size"]:
            # An empty partitioned write creates no data files, so write an empty one to preserve the schema.
            df.limit(0).write.mode("append").parquet(staging_dir.path)
        staging_dir.publish(_MARKER, b"")
        if root_dir.exists(name):
            root_dir.rename(
                name, f"_replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
        root_dir.rename(staging_dir.name, name)
    return project(
        spark.read.schema(df.schema).parquet(f"{root_dir.path}/{name}"), *df.columns
    )
