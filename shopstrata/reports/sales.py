"""Sales totals by attribute and over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.money import exact_sum, sum_as_double, to_cents
from shopstrata.functions.sql import column_list, ratio
from shopstrata.operators.calendar import build_date_spine
from shopstrata.operators.frames import derive, aliased_columns, project, summarize
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import sales_with_attributes
from shopstrata.runtime import materialize


def _aggregate_sales(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    return summarize(
        sales,
        by,
        item_count="count(*)",
        order_count="count(DISTINCT order_id)",
        revenue=sum_as_double("price"),
        freight=sum_as_double("freight_value"),
    )


def sales_report(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "category", "customer_state", "seller_state"),
) -> DataFrame:
    """Report items, orders, revenue and freight by any fact columns and dimension attributes.

    ``by`` accepts sales fact columns and the attributes listed in ``plans.marts``. Only the
    required dimensions are joined.
    """
    return _aggregate_sales(
        sales_with_attributes(open_layers(spark, data_dir), *by), by
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly items, orders and revenue, against the month before and the year before.

    The ratios divide a month's revenue by that of the other month, and are null if that one sold
    nothing. Undated sales form one row with a null year and month.
    """
    sales = open_layers(spark, data_dir).gold("fact_sales")
    monthly_sales = _aggregate_sales(sales, ["year", "month"]).drop("freight")

    def build_growth_expr(months_back: int) -> str:
        # The window has only one row per month. A RANGE frame handles gaps from months without sales.
        frame = f"RANGE BETWEEN {months_back} PRECEDING AND {months_back} PRECEDING"
        prior_revenue = f"max(revenue) OVER (ORDER BY year * 12 + month {frame})"
        return f"IF(year IS NULL, NULL, {ratio('revenue', prior_revenue)})"

    return derive(
        monthly_sales,
        month_ratio=build_growth_expr(1),
        year_ratio=build_growth_expr(12),
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute every subtotal by year, category and customer state, for drill-down.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (year = 4, category = 2, customer state = 1),
    which distinguishes subtotal nulls from nulls in the data.
    """
    dimensions = ["year", "category", "customer_state"]
    sales = sales_with_attributes(
        open_layers(spark, data_dir), *dimensions, "customer_unique_id"
    )
    unpivot_expr = (
        "stack(2, true, order_id, false, customer_unique_id) AS (is_order, id)"
    )
    totals_by_id = summarize(
        sales.selectExpr(*dimensions, "price", unpivot_expr).filter("id IS NOT NULL"),
        ["is_order", "id", *dimensions],
        items="count_if(is_order)",
        amount=f"{exact_sum('price')} FILTER (WHERE is_order)",
    )
    # Spark's built-in cube would keep every id of every grouping set in memory. Instead, count only the first
    # row of each order or buyer per group. Each grouping set is a prefix of one of three sort orders.
    bits = dict(zip(dimensions, (4, 2, 1)))
    first_row_flags = {}
    for sort_keys in (dimensions[offset:] + dimensions[:offset] for offset in range(3)):
        for n in range(4):
            group = f"struct({column_list(['is_order', *sort_keys[:n]])})"
            prev = f"lag({group}) OVER (PARTITION BY id ORDER BY is_order, {column_list(sort_keys)})"
            first_row_flags.setdefault(
                f"first_{sum(map(bits.get, sort_keys[n:]))}",
                f"{prev} IS DISTINCT FROM {group}",
            )
    explode_expr = f"posexplode(array({column_list(sorted(first_row_flags))})) AS (rolled_up, is_first)"
    subtotals = derive(
        derive(totals_by_id, **first_row_flags).selectExpr(
            *dimensions, "is_order", "items", "amount", explode_expr
        ),
        **{
            dimension: f"IF(rolled_up & {bit} = 0, {dimension}, NULL)"
            for dimension, bit in bits.items()
        },
    )
    return summarize(
        subtotals,
        ["rolled_up", *dimensions],
        item_count="sum(items)",
        order_count="count_if(is_first AND is_order)",
        buyer_count="count_if(is_first AND NOT is_order)",
        revenue="double(sum(amount))",
    )


def _aggregate_daily_seller_sales(sales: DataFrame) -> DataFrame:
    """Return one row per day and seller in a single pass. Rows with a null seller hold the daily totals."""
    grouping_sets = [["order_date", "order_id"], ["order_date", "seller_id"]]
    grouped_sales = sales.groupingSets(
        grouping_sets, "order_date", "order_id", "seller_id"
    )
    return summarize(
        grouped_sales.agg(*aliased_columns(amount="sum(amount)")),
        ["order_date", "seller_id"],
        orders="count(order_id)",
        amount="sum(nvl2(order_id, amount, 0))",
    )


def _count_rolling_active_sellers(
    seller_days: DataFrame, window_days: int
) -> DataFrame:
    """Return the exact distinct seller count over the trailing ``window_days`` days ending on each day.

    Each sale date starts an active interval that lasts until the seller's next sale date, capped at
    ``window_days``. A seller's intervals never overlap, so they can be counted without collecting ids.
    """
    next_sale_date = (
        "lead(order_date) OVER (PARTITION BY seller_id ORDER BY order_date)"
    )
    interval_days = f"least(datediff({next_sale_date}, order_date), {window_days})"
    intervals = summarize(
        derive(seller_days.filter("seller_id IS NOT NULL"), length=interval_days),
        ["order_date", "length"],
        sellers="count(*)",
    )
    active_days = intervals.selectExpr(
        "*", "explode(sequence(0, length - 1)) AS offset"
    )
    active_days = derive(active_days, order_date="date_add(order_date, offset)")
    return summarize(active_days, ["order_date"], sellers="sum(sellers)")


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily time series with 7-day and year-to-date revenue and 28-day active sellers.

    Returns one row per day from the first sale to the last, zero-filling days without sales.
    All trailing windows include the current day.
    """
    sales = (
        open_layers(spark, data_dir).gold("fact_sales").filter("order_date IS NOT NULL")
    )
    seller_days = materialize(
        _aggregate_daily_seller_sales(derive(sales, amount=to_cents("price")))
    )
    daily_totals = summarize(
        seller_days, ["order_date"], orders="sum(orders)", amount="sum(amount)"
    )
    daily_metrics = (
        build_date_spine(seller_days, "order_date")
        .join(daily_totals, "order_date", "left")
        .join(_count_rolling_active_sellers(seller_days, 28), "order_date", "left")
    )
    # These windows have only one row per calendar day.
    windowed_revenue = "double(sum(coalesce(amount, 0)) OVER ({}))".format
    return project(
        daily_metrics,
        "order_date",
        order_count="coalesce(orders, 0)",
        revenue="double(coalesce(amount, 0))",
        revenue_7d=windowed_revenue("ORDER BY order_date ROWS 6 PRECEDING"),
        revenue_ytd=windowed_revenue(
            "PARTITION BY year(order_date) ORDER BY order_date"
        ),
        active_sellers_28d="coalesce(sellers, 0)",
    )
