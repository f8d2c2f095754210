"""Helpers for building DataFrames from named Spark SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstrata.functions.sql import quoted


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per ``name=expression`` argument."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def project(rows: DataFrame, /, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one computed column per expression."""
    aliased = (f"{sql} AS {quoted(name)}" for name, sql in expressions.items())
    return rows.selectExpr(*map(quoted, kept), *aliased)


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, leaving the other columns unchanged."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def summarize(
    rows: DataFrame, group_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate to one row per group, or to a single row if ``group_by`` is empty."""
    return rows.groupBy(*map(quoted, group_by)).agg(*aliased_columns(**aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the write, without an extra scan.

    Attach them after the plan's last shuffle, where each task is counted once even if it is retried.
    """
    observation = Observation()
    return rows.observe(observation, *aliased_columns(**metrics)), observation


def summary_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
