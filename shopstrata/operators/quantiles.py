"""Exact quantiles, computed without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopstrata.operators.frames import project, summarize
from shopstrata.operators.running import add_running_totals


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value_expr: str, **fractions: float
) -> DataFrame:
    """Return one row per group with ``value_count`` and one quantile column per ``name=fraction``.

    With a group's n non-null values sorted and indexed from 0, a quantile is the linearly
    interpolated value at position fraction * (n - 1). Spark's ``percentile`` gives the same result
    but keeps all distinct values of a group in one buffer; this ranks them in parallel instead.
    """
    values = project(df, *group_by, _value=value_expr).filter("_value IS NOT NULL")
    value_counts = summarize(values, [*group_by, "_value"], _copies="count(*)")
    ranked = add_running_totals(value_counts, group_by, ["_value"], _rank="_copies")

    interpolation_aggs, quantile_exprs = {}, {}
    for name, fraction in fractions.items():
        position = f"{float(fraction)}D * (_rank_total - 1)"
        low = f"{name}_low"
        high = f"{name}_high"
        weight = f"{name}_weight"
        interpolation_aggs[low] = f"min(IF(_rank > floor({position}), _value, NULL))"
        interpolation_aggs[high] = f"min(IF(_rank > ceil({position}), _value, NULL))"
        interpolation_aggs[weight] = f"max({position} - floor({position}))"
        quantile_exprs[name] = (
            f"IF({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
        )
    bounds = summarize(
        ranked, group_by, value_count="max(_rank_total)", **interpolation_aggs
    )
    return project(bounds, *group_by, "value_count", **quantile_exprs)
