"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes it first, so a failed job loses the table. Here every write
goes to a new directory and becomes visible only when a small version file references it::

    <table>/data/_write=<id>/[year=2023/month=5/ or _bucket=7/]part-*.parquet
    <table>/versions/000001.json

Readers never see partial writes, a job can read the table it overwrites, and earlier versions stay
readable until they are purged. A table supports only one writer at a time.
"""

import json
import re
from abc import ABC, abstractmethod
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from shopstrata.files import Folder, ManagedFolder, configure_listing_parallelism
from shopstrata.functions.sql import quoted
from shopstrata.operators.frames import derive, observe_metrics, project, union_all
from shopstrata.runtime import TABLE_CODEC

UNDATED_PARTITION = 0
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Write directories created by this process, keyed by path. ``purge`` may only delete from these.
_own_writes: dict[str, ManagedFolder] = {}


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one committed snapshot of a table.

    Attributes:
        number: The sequential version number, starting at 1.
        valid_from: The ISO timestamp at which this version became current.
        schema: The Spark schema, as JSON.
        folders: The data directories (or individual files), each mapped to its partition, if any.
        batch: The ID of the micro-batch that wrote this version, used to detect replays.
        partitioned_by: The partition expression used for this version.
    """

    number: int
    valid_from: str
    schema: dict
    folders: dict[str, int | None]
    batch: str | None
    partitioned_by: str | None = None


class Table:
    """A versioned Parquet table identified by its path."""

    partition_key: str | None = None
    _reserved_columns = ("_write", "_bucket", "_folder")
    # The ``partitionBy`` columns, mapped to the SQL expressions that derive them.
    _folder_columns: dict[str, str] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._versions = Folder(spark, f"{path}/versions")
        self._data = Folder(spark, f"{path}/data")

    def _is_published(self, version_number: int) -> bool:
        return self._versions.exists(f"{version_number:06}.json")

    def _load(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self._versions.read_text(f"{version_number:06}.json"))
        )

    def _publish(self, version: TableVersion) -> None:
        self._versions.publish(
            f"{version.number:06}.json", json.dumps(asdict(version)).encode()
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._is_published(1)

    def version(self, as_of: datetime | None = None) -> TableVersion | None:
        """Return the latest version (at or before ``as_of``, if given), or None if there is none."""
        # Version numbers are contiguous, so exponential search avoids listing a stream's many versions.
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        version_count = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._is_published(n)
        )
        if as_of is not None:
            version_numbers = range(1, version_count + 1)
            version_count = bisect_right(
                version_numbers,
                _format_timestamp(as_of),
                key=lambda n: self._load(n).valid_from,
            )
        return self._load(version_count) if version_count else None

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def _folders(self) -> dict[str, int | None]:
        """Map the current directories to their partitions, or to None if the partitioning differs."""
        version = self.version()
        if version is None:
            return {}
        same_partitioning = version.partitioned_by == self.partition_key
        return version.folders if same_partitioning else dict.fromkeys(version.folders)

    def columns(self) -> list[str]:
        """Return the column names of the current schema."""
        return StructType.fromJson(self._current().schema).names

    def locations(self) -> list[str]:
        """Return the Parquet paths of the current version, for tools that read them directly."""
        return [f"{self.path}/data/{folder}" for folder in self._current().folders]

    def expired_locations(self, keep_versions: int = 2) -> list[str]:
        """Return the paths unused by the last ``keep_versions`` versions, for a retention job to delete."""
        if keep_versions < 1:
            raise ValueError("the current version must be kept")
        history = [
            self._load(version_number).folders
            for version_number in range(1, self._current().number + 1)
        ]
        retained = set().union(*history[-keep_versions:])
        expired = (
            set().union(*history[:-keep_versions])
            - retained
            - {entry.rpartition("/")[0] for entry in retained}
        )
        return [f"{self.path}/data/{folder}" for folder in sorted(expired)]

    def holds_batch(self, batch: str) -> bool:
        """Return whether the latest version was committed by this micro-batch."""
        version = self.version()
        return version is not None and version.batch == batch

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at ``as_of`` (empty before the first version)."""
        version = self._current() if as_of is None else self.version(as_of)
        return (
            self._scan(version, version.folders)
            if version
            else self._scan(self._current(), [])
        )

    def _scan(
        self, version: TableVersion, folders: Collection[str], **extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths_by_layout = defaultdict(list)
        for folder in folders:
            paths_by_layout[tuple(re.findall(r"(\w+)=", folder))].append(
                f"{self._data.path}/{folder}"
            )
        configure_listing_parallelism(self.spark)
        # All paths in a single scan must have the same partition directory structure.
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        scans = [reader.parquet(*paths) for paths in paths_by_layout.values()]
        scans = scans or [self.spark.read.schema(schema).parquet()]
        return union_all(project(df, *schema.names, **extra_columns) for df in scans)

    def create(self, schema: str | StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            struct_type = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(
                TableVersion(
                    1,
                    _format_timestamp(datetime.min),
                    struct_type.jsonValue(),
                    {},
                    None,
                )
            )

    def overwrite(
        self,
        rows: DataFrame,
        valid_from: datetime | None = None,
        batch: str | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written."""
        return self._commit(rows, {}, valid_from, batch)

    def append(self, rows: DataFrame, batch: str | None = None) -> int:
        """Append rows and return their count. The schema may add columns but not drop or retype them."""
        return self._commit(rows, self._folders(), None, batch)

    def data_files(self) -> dict[str, int]:
        """Return the size in bytes of each Parquet file in the current version."""
        entries = self._folders()
        file_sizes = self._data.parquet_sizes(set(map(_get_write_dir, entries)))
        return {
            file: size
            for file, size in file_sizes.items()
            if _find_matching_entry(file, entries)
        }

    def _entries_without(
        self, files: Collection[str], current_files: Collection[str]
    ) -> dict[str, int | None]:
        """Return the entries without ``files``, expanding affected directories into their remaining files."""
        entries = self._folders()
        affected_entries = {_find_matching_entry(file, entries) for file in files}
        retained = {
            entry: partition
            for entry, partition in entries.items()
            if entry not in affected_entries
        }
        for file in set(current_files).difference(files):
            if entry := _find_matching_entry(file, affected_entries):
                retained[file] = entries[entry]
        return retained

    def compact(self, target_bytes: int = 128 << 20) -> None:
        """Compact each partition's files smaller than half the target size. Stop the table's writer first."""
        entries = self._folders()
        file_sizes = self.data_files()
        small_files_by_partition = defaultdict(dict)
        for file, size in file_sizes.items():
            if 2 * size < target_bytes:
                small_files_by_partition[entries[_find_matching_entry(file, entries)]][
                    file
                ] = size
        if files := {
            file: size
            for group in small_files_by_partition.values()
            if len(group) > 1
            for file, size in group.items()
        }:
            version = self._current()
            n_files = -(-sum(files.values()) // target_bytes)
            # If a directory contains only small files, read it by directory path in a single listing.
            fully_compacted_entries = entries.keys() - {
                _find_matching_entry(file, entries)
                for file in file_sizes.keys() - files
            }
            df = self._scan(
                version,
                {
                    _find_matching_entry(file, fully_compacted_entries) or file
                    for file in files
                },
            )
            self._commit(
                df,
                self._entries_without(files, file_sizes),
                batch=version.batch,
                n_files=n_files,
            )

    def rewrite(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> int:
        """Apply ``transform`` to the files with rows matching ``filter_rows``, and return the matched row count."""
        version = self._current()
        df = self._scan(
            version,
            version.folders,
            _folder="regexp_extract(_metadata.file_path, '.*/(_write=.*)')",
        )
        if match_counts := dict(filter_rows(df).groupBy("_folder").count().collect()):
            rewritten_df = project(
                transform(self._scan(version, match_counts)), *self.columns()
            ).coalesce(len(match_counts))
            self._commit(
                rewritten_df,
                self._entries_without(match_counts, self.data_files()),
                batch=version.batch,
            )
        return sum(match_counts.values())

    def purge(self) -> list[str]:
        """Delete files not referenced by the current version, making earlier versions unreadable.

        Only files written by this process are deleted. Paths of unreferenced files from earlier runs
        are returned for the storage system's retention job to handle.
        """
        entries, skipped_files = self._folders(), []
        write_dirs = set(self._data.names()) - entries.keys()
        for write_dir in write_dirs - set(map(_get_write_dir, entries)):
            if owned_dir := _own_writes.pop(f"{self._data.path}/{write_dir}", None):
                owned_dir.remove()
                write_dirs.remove(write_dir)
        files = set(self._data.parquet_sizes(write_dirs))
        # Temporary files from failed writes are invisible to readers but still contain data.
        for temp_dir in self._data.names("*/_temporary"):
            files.update(
                f"{temp_dir}/{name}"
                for name in Folder(
                    self.spark, f"{self._data.path}/{temp_dir}"
                ).file_sizes()
            )
        for file in sorted(filter(_is_data_file, files)):
            write_dir, _, relative_path = file.partition("/")
            if _find_matching_entry(file, entries):
                continue
            if owned_dir := _own_writes.get(f"{self._data.path}/{write_dir}"):
                owned_dir.remove(relative_path)
            else:
                skipped_files.append(f"{self._data.path}/{file}")
        return skipped_files

    def _commit(
        self,
        rows: DataFrame,
        kept: dict[str, int | None],
        valid_from: datetime | None = None,
        batch: str | None = None,
        n_files: int | None = None,
        unmoved: DataFrame | None = None,
    ) -> int:
        if conflicting_columns := [
            column
            for column in rows.columns
            if column.lower() in self._reserved_columns
        ]:
            raise ValueError(
                f"{self.path} needs the column names {', '.join(conflicting_columns)} for its folders"
            )
        previous = self.version()
        if kept and (
            missing_columns := _get_column_signatures(previous.schema)
            - _get_column_signatures(rows.schema.jsonValue())
        ):
            raise ValueError(
                f"rows added to {self.path} lack its columns {', '.join(sorted(missing_columns))}"
            )
        timestamp = _format_timestamp(valid_from or datetime.now(UTC))
        if previous and timestamp < previous.valid_from:
            if valid_from:
                raise ValueError(
                    f"{self.path} already has a version later than {valid_from}"
                )
            timestamp = previous.valid_from
        version_number = previous.number + 1 if previous else 1

        write_dir = ManagedFolder(
            self.spark, self._data.path, f"_write=v{version_number}_"
        )
        _own_writes[write_dir.path] = write_dir
        output_df = self._arranged(rows, n_files)
        if unmoved is not None:
            output_df = union_all([output_df, derive(unmoved, **self._folder_columns)])
        row_count, new_entries = self._write(output_df, write_dir.name)
        self._publish(
            TableVersion(
                version_number,
                timestamp,
                rows.schema.jsonValue(),
                kept | new_entries,
                batch,
                self.partition_key,
            )
        )
        return row_count

    def _arranged(self, rows: DataFrame, n_files: int | None) -> DataFrame:
        return rows.repartition(n_files) if n_files else rows

    def _write(
        self, rows: DataFrame, write_dir: str
    ) -> tuple[int, dict[str, int | None]]:
        rows, observation = observe_metrics(rows, row_count="count(*)")
        rows.write.parquet(f"{self.path}/data/{write_dir}", compression=TABLE_CODEC)
        return observation.get["row_count"], {write_dir: None}


class PartitionedTable(Table, ABC):
    """A table with one directory per partition in each write, so merges can skip unaffected partitions."""

    max_folders = 16
    # A task keeps up to this many files open and buffers one row group per file in memory.
    max_files_per_task = 16
    row_group_bytes = 16 << 20

    @abstractmethod
    def _folder_name(self, partition: int) -> str:
        """Return the directory name that Spark creates for a partition."""

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {
            partition
            for (partition,) in rows.selectExpr(self.partition_key).distinct().collect()
        }

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the directories that may contain these partitions, adding each row's source ``_folder``."""
        folders = [
            f
            for f, partition in self._folders().items()
            if partition is None or partition in partitions
        ]
        return self._scan(
            self._current(),
            folders,
            _folder="regexp_extract(_metadata.file_path, '.*/(_write=.*)/')",
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given directories from the current version."""
        return self._scan(
            self._current(),
            [
                entry
                for entry in self._folders()
                if _find_matching_entry(entry, folders)
            ],
        )

    def replace_folders(
        self,
        folders: Collection[str],
        rows: DataFrame,
        unmoved: DataFrame | None = None,
    ) -> int:
        """Replace the given directories with ``rows``, leaving all other files untouched.

        ``unmoved`` holds unchanged rows carried over from the replaced directories. They are already
        grouped by partition, so they are rewritten without a shuffle.
        """
        retained = {
            entry: partition
            for entry, partition in self._folders().items()
            if not _find_matching_entry(entry, folders)
        }
        return self._commit(rows, retained, unmoved=unmoved)

    def fragments(self) -> set[str]:
        """Return the directories of partitions fragmented enough by appends to need compaction."""
        folders = self._folders()
        folder_counts = Counter(folders.values())
        return {
            folder
            for folder, partition in folders.items()
            if folder_counts[partition] >= self.max_folders
        }

    def _arranged(self, rows: DataFrame, n_files: int | None) -> DataFrame:
        output_df = derive(rows, **self._folder_columns)
        if n_files:
            return output_df.repartitionByRange(
                n_files, *self._folder_columns, xxhash64(*map(quoted, rows.columns))
            )
        # Unlike repartition, rebalance splits a skewed partition across as many tasks as needed.
        return output_df.hint("rebalance", *self._folder_columns)

    def _write(
        self, rows: DataFrame, write_dir: str
    ) -> tuple[int, dict[str, int | None]]:
        # With Spark's default of one open file, each task sorts its rows by partition and may spill to disk.
        if rows.sparkSession.conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
            # Add 1 because Spark falls back to sorting as soon as it reaches the limit.
            rows.sparkSession.conf.set(
                _MAX_FILE_WRITERS_CONF, self.max_files_per_task + 1
            )
        rows, observation = observe_metrics(
            rows, row_count="count(*)", partitions=f"collect_set({self.partition_key})"
        )
        writer = rows.write.partitionBy(*self._folder_columns).option(
            "parquet.block.size", self.row_group_bytes
        )
        writer.parquet(f"{self.path}/data/{write_dir}", compression=TABLE_CODEC)
        metrics = observation.get
        return metrics["row_count"], {
            f"{write_dir}/{self._folder_name(p)}": p for p in metrics["partitions"]
        }


class MonthlyTable(PartitionedTable):
    """A table partitioned by the year and month of the ``dated_by`` column.

    Partition values are yyyymm, or ``UNDATED_PARTITION`` for null dates. Input columns named ``year``
    and ``month`` are allowed only if ``has_calendar`` declares that they are derived from ``dated_by``.
    """

    def __init__(
        self, spark: SparkSession, path: str, dated_by: str, has_calendar: bool = False
    ):
        super().__init__(spark, path)
        self.partition_key = (
            f"coalesce(year({dated_by}) * 100 + month({dated_by}), {UNDATED_PARTITION})"
        )
        self._folder_columns = {
            part: f"{part}({dated_by})" for part in ("year", "month")
        }
        if not has_calendar:
            self._reserved_columns += tuple(self._folder_columns)

    def _folder_name(self, partition: int) -> str:
        year, month = (
            (_NULL_PARTITION_VALUE, _NULL_PARTITION_VALUE)
            if partition == UNDATED_PARTITION
            else divmod(partition, 100)
        )
        return f"year={year}/month={month}"


class BucketedTable(PartitionedTable):
    """A table hash-partitioned by a key column, so each key always maps to the same partition."""

    def __init__(self, spark: SparkSession, path: str, column: str, buckets: int):
        super().__init__(spark, path)
        self.partition_key = f"pmod(xxhash64({quoted(column)}), {buckets})"
        self._folder_columns = {"_bucket": self.partition_key}
        self._buckets = buckets

    def _arranged(self, rows: DataFrame, n_files: int | None) -> DataFrame:
        # With few buckets, writing one file per bucket from each task is cheaper than a full shuffle.
        if n_files or self._buckets > self.max_files_per_task:
            return super()._arranged(rows, n_files)
        return derive(rows, **self._folder_columns)

    def _folder_name(self, partition: int) -> str:
        return f"_bucket={partition}"


def _find_matching_entry(path: str, entries: Collection[str]) -> str | None:
    """Return the entry matching ``path`` or its parent directory, if any."""
    return next(
        (entry for entry in (path, path.rpartition("/")[0]) if entry in entries), None
    )


def _get_write_dir(path: str) -> str:
    return path.partition("/")[0]


def _is_data_file(path: str) -> bool:
    return path.endswith(".parquet")


def _get_column_signatures(schema: dict) -> set[str]:
    return {field.simpleString() for field in StructType.fromJson(schema)}


def _format_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a sortable ISO string. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.isoformat(timespec="microseconds")
