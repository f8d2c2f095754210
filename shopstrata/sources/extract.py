"""Read an extract delivered as Parquet: ``raw_<source>.parquet`` and ``<feed>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.sources.manifest import FEED_SCHEMAS, SOURCES


class Extract:
    """A directory of raw Parquet tables that can be used in place of the bronze layer."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def delivered(self, source_name: str) -> DataFrame:
        """Read a source with the schema inferred from its files."""
        if source_name not in self._opened:
            path = f"{self.data_dir}/raw_{SOURCES[source_name].name}.parquet"
            self._opened[source_name] = self.spark.read.parquet(path)
        return self._opened[source_name]

    def declared(self, source_name: str) -> DataFrame:
        """Read only the columns declared in the manifest, as strings. Fails if any are missing."""
        source = SOURCES[source_name]
        raw_df = self.delivered(source_name)
        source.require_columns(raw_df.columns)
        return raw_df.selectExpr(
            *(f"string({column}) AS {column}" for column in source.columns)
        )

    def feed(self, name: str) -> DataFrame:
        """Read a feed using its schema from ``FEED_SCHEMAS``."""
        return self.spark.read.schema(FEED_SCHEMAS[name]).parquet(
            f"{self.data_dir}/{name}.parquet"
        )
