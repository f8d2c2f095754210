"""Helpers to build small extracts, run SQL over them and compare results."""

import csv
import io
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from shopstrata.sources.manifest import FEED_SCHEMAS, SOURCES, Source

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SCHEMAS = {
    f"raw_{name}": source.raw_schema for name, source in SOURCES.items()
} | FEED_SCHEMAS


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named extract schema, padding short rows with nulls."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema((column, ARROW_TYPES[data_type]) for column, data_type in fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_extract(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a complete Parquet extract. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in (dict.fromkeys(SCHEMAS, ()) | tables).items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_extract(data_dir: str) -> dict[str, list[tuple]]:
    """Read every table of an extract as tuples, so tests can modify and rewrite it."""
    return {
        name: as_rows(pq.read_table(f"{data_dir}/{name}.parquet")) for name in SCHEMAS
    }


def nullify_empty_strings(
    tables: Mapping[str, Iterable[Sequence]],
) -> dict[str, list[tuple]]:
    """Return the nine source tables with empty strings as nulls, since CSV cannot distinguish them."""
    names = [f"raw_{name}" for name in SOURCES]
    return {
        name: [tuple(value or None for value in row) for row in tables[name]]
        for name in names
    }


def write_csv_sources(
    output_dir: Path, tables: Mapping[str, Iterable[Sequence]], **dialect
) -> str:
    """Write the nine source tables as CSV files. Omitted tables get a header-only file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, source in SOURCES.items():
        with open(
            output_dir / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, **dialect).writerows(
                [source.columns, *tables.get(f"raw_{name}", ())]
            )
    return str(output_dir)


def write_to_inbox(inbox: Path, name: str, rows: Iterable[Sequence]) -> str:
    """Write rows as a new Parquet file in a stream's input directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), inbox / f"{len(list(inbox.iterdir()))}.parquet"
    )
    return str(inbox)


def read_file_drop_records(
    file_drops: Iterable[Sequence], source: Source
) -> list[tuple]:
    """Parse one source's file drops into records with Python's CSV reader."""
    return [
        (
            file_id,
            arrived_at,
            *(record.get(column) or None for column in source.columns),
        )
        for file_id, name, arrived_at, text in file_drops
        if name == source.name
        for record in csv.DictReader(
            io.StringIO(text.removeprefix("\ufeff"), newline="")
        )
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the extract's tables as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def as_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect an Arrow table or DataFrame as a list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(rows: pa.Table | DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return sorted tuples, with nulls first and doubles compared last at reduced precision."""

    def sort_key(row: tuple):
        exact = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact, [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    rows = (
        as_rows(rows) if isinstance(rows, (pa.Table, DataFrame)) else map(tuple, rows)
    )
    return sorted(rows, key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} instead of {columns[1]}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Override the Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def computed_ahead(request, compute: Callable):
    """Submit ``compute(**parameters)`` for every selected test that uses the requesting fixture.

    On small data a query leaves most cores idle, so several run concurrently. Yields a function
    that blocks until the result for the given parameters is ready and returns it.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        frozenset(test.callspec.params.items()): pool.submit(
            compute, **test.callspec.params
        )
        for test in tests
    }
    try:
        yield lambda **parameters: futures[frozenset(parameters.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession, job_description: str | None = None):
    """Yield a list that is filled on exit with the plan of every query and write run in the block.

    With a ``job_description``, capture only the calling thread and threads that inherit from it.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    start_id = get_last_execution_id()
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    for execution in map(
        status_store.execution, range(start_id + 1, get_last_execution_id())
    ):
        if execution.isDefined() and job_description in (
            None,
            execution.get().description(),
        ):
            plans.append(execution.get().physicalPlanDescription())


def shuffle_sizes(plans: Iterable[str]) -> list[float]:
    """Return the row count of each shuffle in the executed plans, to three significant digits."""
    pattern = r"ShuffleQueryStage \(\d+\), Statistics\(.*?rowCount=([\d.E+]+)\)\n[ :+-]*Exchange"
    return [
        float(row_count) for plan in plans for row_count in re.findall(pattern, plan)
    ]
