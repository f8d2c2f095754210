"""Date spine generation."""

from pyspark.sql import DataFrame

from shopstrata.operators.frames import summarize


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest ``date_col``; empty if there are no dates."""
    date_range = summarize(
        df, [], first_day=f"min({date_col})", last_day=f"max({date_col})"
    )
    offsets = date_range.selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS days"
    )
    return offsets.selectExpr(f"date_add(first_day, days) AS {date_col}")
