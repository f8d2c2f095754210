"""Customer reports: RFM scoring, cohort retention and identity resolution.

A buyer is identified by ``customer_unique_id``; each order gets a new ``customer_id``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import month_index, month_start
from shopstrata.functions.sql import all_not_null
from shopstrata.operators.components import connected_components
from shopstrata.operators.dedup import drop_incomplete
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals
from shopstrata.plans.layers import Layers, open_layers
from shopstrata.plans.marts import order_headers, order_line_totals, with_attributes
from shopstrata.runtime import materialize

BUYER_ID_COLUMN = "customer_unique_id"


def _get_buyer_orders(layers: Layers) -> DataFrame:
    """Return orders that have a buyer id and purchase timestamp, with their exact ``revenue``."""
    orders = order_headers(layers).join(order_line_totals(layers), "order_id", "left")
    valid_orders = with_attributes(orders, layers, BUYER_ID_COLUMN).filter(
        all_not_null(BUYER_ID_COLUMN, "purchased_at")
    )
    return project(
        valid_orders, BUYER_ID_COLUMN, "purchased_at", revenue="coalesce(revenue, 0)"
    )


def compute_rfm_metrics(layers: Layers) -> DataFrame:
    """Compute days since the last purchase, order count and exact spend for each buyer.

    Recency is relative to the latest purchase across all buyers, so it does not depend on the run date.
    """
    buyers = materialize(
        summarize(
            _get_buyer_orders(layers),
            [BUYER_ID_COLUMN],
            last_day="unix_date(date(max(purchased_at)))",
            frequency="count(*)",
            monetary="sum(revenue)",
        )
    )
    as_of_day = summarize(buyers, [], today="coalesce(max(last_day), 0)").first().today
    return buyers.selectExpr(
        BUYER_ID_COLUMN,
        f"{as_of_day} - last_day AS recency_days",
        "frequency",
        "monetary",
    )


def _compute_quintile_boundaries(
    buyers: DataFrame, metrics: dict[str, str]
) -> dict[str, list[Decimal]]:
    """Return the exact 20th, 40th, 60th and 80th percentiles of each metric, without interpolation."""
    pairs = ", ".join(
        f"'{name}', CAST({expr} AS DECIMAL(38, 2))" for name, expr in metrics.items()
    )
    values = buyers.selectExpr(f"stack({len(metrics)}, {pairs}) AS (name, merit)")
    value_counts = summarize(values, ["name", "merit"], buyers="count(*)")
    cumulative_counts = add_running_totals(
        value_counts, ["name"], ["merit"], reached="buyers"
    )
    bounds = ", ".join(
        f"min(IF(5 * reached >= {k} * reached_total, merit, NULL))" for k in range(1, 5)
    )
    return dict(
        summarize(cumulative_counts, ["name"], bounds=f"array({bounds})").collect()
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value.

    A score is the quintile given by the share of buyers ranked strictly lower, so ties get equal
    scores. Scoring needs only four exact boundaries per metric.
    """
    buyers = compute_rfm_metrics(open_layers(spark, data_dir))
    metrics = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    bounds = _compute_quintile_boundaries(buyers, metrics)
    scores = {
        name: " + ".join(
            ["1", *(f"int({expr} > {bound})" for bound in bounds.get(name, ()))]
        )
        for name, expr in metrics.items()
    }
    return derive(buyers, **scores, monetary="double(monetary)")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase.

    Returns one row per cohort and month with an order. ``retention`` is the fraction of the cohort
    that ordered in that month.
    """
    orders = derive(
        _get_buyer_orders(open_layers(spark, data_dir)),
        month=month_start("purchased_at"),
    )
    # Aggregate by buyer and month first, so window partitions stay small even for high-volume buyers.
    monthly_activity = derive(
        summarize(orders, [BUYER_ID_COLUMN, "month"], revenue="sum(revenue)"),
        cohort_month=f"min(month) OVER (PARTITION BY {BUYER_ID_COLUMN})",
    )
    cohort_activity = summarize(
        derive(
            monthly_activity,
            months_since=f"{month_index('month')} - {month_index('cohort_month')}",
        ),
        ["cohort_month", "months_since"],
        active_buyers="count(*)",
        revenue="double(sum(revenue))",
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    with_cohort_size = derive(
        cohort_activity,
        cohort_size="max(active_buyers) OVER (PARTITION BY cohort_month)",
    )
    return with_cohort_size.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_buyers",
        "active_buyers / cohort_size AS retention",
        "revenue",
    )


def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve buyers linked directly or transitively by shared customer ids into one identity.

    Returns one row per buyer. ``identity_id`` is the smallest buyer id in the connected component,
    so an unlinked buyer keeps their own id.
    """
    accounts = drop_incomplete(
        project(
            open_layers(spark, data_dir).bronze("customers"),
            "customer_id",
            BUYER_ID_COLUMN,
        )
    )
    # Linking each buyer to the account's smallest buyer id gives the same components as linking all pairs.
    id_ranges = summarize(
        accounts,
        ["customer_id"],
        anchor=f"min({BUYER_ID_COLUMN})",
        last=f"max({BUYER_ID_COLUMN})",
    )
    edges = lookup_join(
        accounts, id_ranges.filter("anchor < last"), "customer_id", "inner"
    )
    components = connected_components(
        edges, BUYER_ID_COLUMN, "anchor"
    ).withColumnRenamed("node", BUYER_ID_COLUMN)
    linked_buyers = lookup_join(
        components, summarize(components, ["component"], size="count(*)"), "component"
    )
    return project(
        accounts.select(BUYER_ID_COLUMN)
        .distinct()
        .join(linked_buyers, BUYER_ID_COLUMN, "left"),
        BUYER_ID_COLUMN,
        identity_id=f"coalesce(component, {BUYER_ID_COLUMN})",
        identity_size="coalesce(size, 1)",
    )
