"""Lakehouse directory layout: ``<root>/<layer>/<table>``."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.runtime import resolve_output_dir
from shopstrata.sources.tables import BucketedTable, MonthlyTable, Table

# Session config key and default for the number of hash buckets in tables that receive upserts.
BUCKETS_SETTING = "spark.shopstrata.buckets"
DEFAULT_BUCKETS = 8


class Lakehouse:
    """Access to the tables under a root path, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_dir(spark, root)

    def table(self, layer: str, name: str) -> Table:
        """Return a table in a layer such as 'bronze', 'silver' or 'gold'."""
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def monthly(
        self, layer: str, name: str, date_column: str, has_calendar: bool = False
    ) -> MonthlyTable:
        """Return a table whose writes are partitioned by the year and month of ``date_column``."""
        return MonthlyTable(
            self.spark, f"{self.root}/{layer}/{name}", date_column, has_calendar
        )

    def bucketed(self, layer: str, name: str, bucket_column: str) -> BucketedTable:
        """Return a table whose writes are hash-partitioned by ``bucket_column``."""
        n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return BucketedTable(
            self.spark, f"{self.root}/{layer}/{name}", bucket_column, n_buckets
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(layer, name).read()

    def publish(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return a DataFrame that reads the new version."""
        table = self.table(layer, name)
        table.overwrite(df)
        return table.read()

    def stream_checkpoint(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, under the same root as its output tables."""
        return f"{self.root}/streams/{job_name}"
