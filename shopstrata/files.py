"""File utilities backed by the Hadoop file system that Spark resolves for a path."""

import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing parallelism to a few tasks per core, unless it is already configured.

    By default Spark launches one task per path, and reporting to the driver costs more than the listing.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(32, 2 * spark.sparkContext.defaultParallelism)
        )


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, so that code outside Spark resolves the same location."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._at(""))

    def file_sizes(self) -> dict[str, int]:
        """List files recursively and return their sizes in bytes, keyed by relative path."""
        if not self.exists():
            return {}
        root = self._fs.makeQualified(self._at("")).toUri()
        sizes = {}
        statuses = self._fs.listFiles(self._at(""), True)
        while statuses.hasNext():
            status = statuses.next()
            sizes[root.relativize(status.getPath().toUri()).getPath()] = status.getLen()
        return sizes

    def names(self, pattern: str = "*") -> list[str]:
        """Return the relative paths of entries matching a glob pattern."""
        root = self._fs.makeQualified(self._at("")).toString()
        statuses = self._fs.globStatus(self._at(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{root}/") for status in statuses
        ]

    def parquet_sizes(self, names: Collection[str]) -> dict[str, int]:
        """Return the byte sizes of non-hidden Parquet files under the named entries, keyed by relative path.

        Uses Spark's bulk listing, whereas ``file_sizes`` makes several calls per file.
        """
        if not names:
            return {}
        configure_listing_parallelism(self._spark)
        reader = self._spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        files = reader.load([f"{self.path}/{name}" for name in names]).select(
            "path", "length"
        )
        rows = files.coalesce(self._spark.sparkContext.defaultParallelism).collect()
        root = self._fs.makeQualified(self._at("")).toString()
        return {path.removeprefix(f"{root}/"): size for path, size in rows}

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. The destination must not exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)


class ManagedFolder(Folder):
    """A new, uniquely named directory. This library can delete only these directories and their contents."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, name: str = "") -> None:
        """Recursively delete the directory, or the named entry in it."""
        self._fs.delete(self._at(name), True)


class TemporaryFolder(ManagedFolder):
    """A temporary directory that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "scratch-")

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._at(""))

    def __enter__(self):
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
