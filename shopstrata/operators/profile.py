"""Column-level data profiling."""

from pyspark.sql import DataFrame

from shopstrata.functions.sql import literal, quoted
from shopstrata.operators.frames import project, summarize, union_all


def profile_column_counts(df: DataFrame, table_name: str, **metrics: str) -> DataFrame:
    """Return one row per column with its ``position``, ``row_count`` and ``null_count``, in one scan.

    Each additional metric is an aggregate expression with ``{}`` as a placeholder for the column.
    """
    metrics = {"row_count": "count(*)", "null_count": "count(*) - count({})", **metrics}
    column_structs = ", ".join(
        f"struct({literal(column)} AS column_name, {position} AS position, "
        + ", ".join(
            f"{sql.format(quoted(column))} AS {name}" for name, sql in metrics.items()
        )
        + ")"
        for position, column in enumerate(df.columns, 1)
    )
    stats = summarize(df, [], per_column=f"array({column_structs})")
    return stats.selectExpr(
        f"{literal(table_name)} AS table_name", "inline(per_column)"
    )


def profile_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute exact counts, min and max length, and the most frequent value of each text column."""
    unpivoted_dfs, placeholder_rows = [], []
    for name, df in tables.items():
        stack_args = ", ".join(
            f"{literal(column)}, {quoted(column)}" for column in df.columns
        )
        unpivot_expr = f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)"
        unpivoted_dfs.append(
            df.selectExpr(f"{literal(name)} AS table_name", unpivot_expr, "1 AS copies")
        )
        placeholder_rows += [
            f"({literal(name)}, {literal(column)}, 0)" for column in df.columns
        ]
    # Add a zero-count placeholder per column so that empty tables still appear in the result.
    placeholders = unpivoted_dfs[0].sparkSession.sql(
        f"VALUES {', '.join(placeholder_rows)} AS blanks(table_name, column_name, copies)"
    )
    group_by = ["table_name", "column_name"]
    value_counts = summarize(
        union_all([*unpivoted_dfs, placeholders]),
        [*group_by, "value"],
        copies="sum(copies)",
    )
    profile = summarize(
        value_counts,
        group_by,
        row_count="sum(copies)",
        null_count="sum(IF(value IS NULL, copies, 0))",
        distinct_count="count(value)",
        min_length="min(length(value))",
        max_length="max(length(value))",
        top="min(struct(-copies AS rank, value)) FILTER (WHERE value IS NOT NULL)",
    )
    return project(
        profile,
        *profile.columns[:-1],
        top_value="top.value",
        top_count="coalesce(-top.rank, 0)",
    )
