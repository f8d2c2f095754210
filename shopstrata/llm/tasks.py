"""Run NumPy and Arrow code in Spark tasks, on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shopstrata.runtime import ScratchSpace

SLICE_BYTES = 2 << 20
Batches = Iterator[pa.RecordBatch]

_contexts_with_library = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        scratch = ScratchSpace(spark)
        zip_name = f"{package_dir.name}-{Path(scratch.path).name}.zip"
        scratch.publish(zip_name, zip_buffer.getvalue())
        scratch.remove_at_exit()
        spark.sparkContext.addPyFile(f"{scratch.path}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), from_arrow_schema(schema))


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: pa.Schema
) -> DataFrame:
    """Like ``map_batches``, for a function that yields its results row by row."""
    return map_batches(
        df, lambda batches: rows_to_batches(func(batches), schema), schema
    )


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    _ship_library(df.sparkSession)
    return df.groupBy(*group_cols).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def split_ranges_by_size(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of at most ``max_bytes``; an oversized string gets its own range."""
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield start, end
        start = end


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches by the byte size of a column, since intermediate arrays use many times that much memory."""
    for batch in batches:
        for start, end in split_ranges_by_size(batch[column], max_bytes):
            yield batch.slice(start, end - start)


def iter_tuples(batch: pa.RecordBatch | pa.Table, *columns: str) -> Iterator[tuple]:
    """Iterate over the given columns as row tuples."""
    return zip(*(batch[name].to_pylist() for name in columns))


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Buffer rows into record batches of about ``SLICE_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
