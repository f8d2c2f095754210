"""Running totals and ranks over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shopstrata.functions.sql import column_list, quoted
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.runtime import materialize


def add_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], **amounts: str
) -> DataFrame:
    """Add cumulative sums within each group, or over all rows if ``group_by`` is empty.

    Each ``name=expression`` adds ``name``, the sum up to and including the current row, and
    ``name_total``, the group total. The expression ``"1"`` produces row numbers. ``order_by`` lists
    ascending sort expressions that should uniquely order the rows within a group.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned
    evenly, so a large group spans many partitions. Each partition is summed independently, starting
    from an extra offset row that holds the total of the preceding partitions.
    """
    sort_key = [expr(sql) for sql in (*map(quoted, group_by), *order_by)]
    partitioned = derive(df, **amounts).repartitionByRange(*sort_key)
    # Range boundaries are sampled, so materialize to give both consumers below the same partition IDs.
    partitioned = materialize(derive(partitioned, _range="spark_partition_id()"))

    partition_cols = [*group_by, "_range"]
    group_window = f"PARTITION BY {column_list(group_by)}" if group_by else ""
    offsets = project(
        summarize(
            partitioned, partition_cols, **{name: f"sum({name})" for name in amounts}
        ),
        *partition_cols,
        _carry="true",
        **{
            name: f"sum({name}) OVER ({group_window} ORDER BY _range) - {name}"
            for name in amounts
        },
        **{f"{name}_total": f"sum({name}) OVER ({group_window})" for name in amounts},
    )

    running_window = (
        f"(PARTITION BY {column_list(partition_cols)} ORDER BY _carry NULLS LAST, {', '.join(order_by)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    with_totals = derive(
        union_all([partitioned, offsets]),
        **{name: f"sum({name}) OVER {running_window}" for name in amounts},
        **{
            f"{name}_total": f"first({name}_total) OVER {running_window}"
            for name in amounts
        },
    )
    return with_totals.filter("_carry IS NULL").drop("_range", "_carry")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    in each task before the shuffle, so a large group is never shuffled in full to a single task.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {column_list(group_by)} ORDER BY {order_by})"
    )
    return derive(df, position=row_number_expr).filter(f"position <= {n}")
