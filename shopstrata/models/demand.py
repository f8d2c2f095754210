"""Forecast weekly units per category by exponential smoothing.

A forecast is the smoothed total of all categories times the category's smoothed share. The total
is stable enough to track recent weeks closely, while the noisier shares need heavier smoothing.

Weeks are numbered from 0 at the start of the forecast. The first aggregation reduces the data to
one row per category and week, regardless of sales volume.
"""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import all_not_null, number, ratio
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import sales_with_attributes
from shopstrata.runtime import materialize

# Candidate decay factors, applied to an observation's weight once per week of age.
TOTAL_DECAYS = (0.0, 0.3, 0.6, 0.8)
SHARE_DECAYS = (0.7, 0.9, 0.97)
# Backtest window for selecting decay factors, with a forecast origin every second week.
BACKTEST_WEEKS = 52

Decays = tuple[float, float]


def _smoothed_level(decay: str) -> str:
    """Build an aggregate for the exponentially weighted mean of weekly units from first sale to ``origin``.

    Weeks without sales have no row but still count towards the total weight.
    """
    weighted_sum = f"sum(IF(week < origin, units * pow({decay}, origin - 1 - week), 0))"
    return f"{weighted_sum} * (1 - {decay}) / (1 - pow({decay}, greatest(origin - min(week), 1)))"


def _compute_forecasts(
    weekly_sales: DataFrame, decays: Iterable[Decays], origins: range, weeks: int
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` per category, decay pair, origin and horizon (``ahead``)."""
    decay_structs = ", ".join(
        f"struct({number(total)} AS total_decay, {number(share)} AS share_decay)"
        for total, share in decays
    )
    grid_df = weekly_sales.selectExpr("*", f"inline(array({decay_structs}))")
    grid_df = grid_df.selectExpr(
        "*", f"explode(array({', '.join(map(str, origins))})) AS origin"
    )
    actuals = ", ".join(
        f"sum(IF(week = origin + {horizon}, units, 0))" for horizon in range(weeks)
    )
    levels = summarize(
        grid_df,
        ["category", "total_decay", "share_decay", "origin"],
        first_week="min(week)",
        recent=_smoothed_level("total_decay"),
        steady=_smoothed_level("share_decay"),
        actuals=f"array({actuals})",
    ).filter("first_week < origin")

    window = "OVER (PARTITION BY total_decay, share_decay, origin)"
    forecast = f"coalesce(sum(recent) {window} * {ratio('steady', f'sum(steady) {window}')}, 0)"
    return derive(levels, forecast=forecast).selectExpr(
        "*", "posexplode(actuals) AS (ahead, actual)"
    )


def _select_best_decays(weekly_sales: DataFrame, weeks: int) -> Decays:
    """Return the decay pair with the lowest absolute error in backtests that end before week 0."""
    candidates = list(product(TOTAL_DECAYS, SHARE_DECAYS))
    backtests = _compute_forecasts(
        weekly_sales, candidates, range(-weeks, -weeks - BACKTEST_WEEKS, -2), weeks
    )
    errors_df = summarize(
        backtests,
        ["total_decay", "share_decay"],
        error="float(sum(abs(forecast - actual)))",
    )
    errors = {(total, share): error for total, share, error in errors_df.collect()}
    return min(candidates, key=lambda decays: errors.get(decays, 0))


def forecast_weeks(sales: DataFrame, start: str, weeks: int) -> DataFrame:
    """Forecast ``weeks`` weeks from the date ``start``, given one row per unit sold."""
    week = f"int(floor(datediff(order_date, DATE '{start}') / 7))"
    weekly_sales = materialize(
        summarize(derive(sales, week=week), ["category", "week"], units="count(*)")
    )
    return project(
        _compute_forecasts(
            weekly_sales, [_select_best_decays(weekly_sales, weeks)], range(1), weeks
        ),
        "category",
        week_start=f"date_add(DATE '{start}', 7 * ahead)",
        actual_units="actual",
        forecast_units="forecast",
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, start: str = "2023-12-04", weeks: int = 4
) -> DataFrame:
    """Forecast each category's weekly units from historical sales and return them alongside actuals."""
    sales = sales_with_attributes(open_layers(spark, data_dir), "category")
    return forecast_weeks(
        sales.filter(all_not_null("category", "order_date")), start, weeks
    )
