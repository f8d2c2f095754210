"""Payment reports: payment type mix and instalment schedule."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import month_start
from shopstrata.functions.money import exact_sum, to_cents
from shopstrata.functions.sql import ratio
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.layers import Layers, open_layers
from shopstrata.plans.marts import order_headers

# Instalment counts outside 1-24 are data errors and are treated as null.
INSTALLMENTS = "IF(payment_installments BETWEEN 1 AND 24, payment_installments, NULL)"


def _payments_with_purchase_month(layers: Layers) -> DataFrame:
    """Return one row per payment with its order's ``purchase_month`` (null if unknown)."""
    order_months = project(
        order_headers(layers), "order_id", purchase_month=month_start("purchased_at")
    )
    return lookup_join(layers.gold("fact_payments"), order_months, "order_id")


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by month and type, with the mean number of instalments.

    Payments are attributed to the order's purchase month, or to a null month if it is unknown.
    ``paid_share`` is the payment type's share of the month's total amount.
    """
    payments = _payments_with_purchase_month(open_layers(spark, data_dir))
    totals_by_type = summarize(
        derive(payments, year="year(purchase_month)", month="month(purchase_month)"),
        ["year", "month", "payment_type"],
        payment_count="count(*)",
        order_count="count(DISTINCT order_id)",
        amount=exact_sum("payment_value"),
        installments=f"avg({INSTALLMENTS})",
    )
    return derive(
        totals_by_type,
        paid="double(amount)",
        paid_share=ratio("amount", "sum(amount) OVER (PARTITION BY year, month)"),
        mean_installments="installments",
    ).drop("amount", "installments")


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into instalments and compute the amount due in each month.

    The first instalment is due in the purchase month and includes the remainder cents. Payments are
    pre-aggregated by month and instalment count, so only those totals are exploded.
    """
    payments = project(
        _payments_with_purchase_month(open_layers(spark, data_dir)).filter(
            "purchase_month IS NOT NULL"
        ),
        "purchase_month",
        parts=f"coalesce({INSTALLMENTS}, 1)",
        cents=f"bigint({to_cents('payment_value')} * 100)",
    )
    plan_totals = summarize(
        payments,
        ["purchase_month", "parts"],
        payments="count(*)",
        even_cents="sum(CAST(cents DIV parts AS DECIMAL(18, 0)))",
        odd_cents="sum(cents % parts)",
    )
    installments = plan_totals.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    return summarize(
        derive(installments, due_month="add_months(purchase_month, part)"),
        ["due_month"],
        installment_count="sum(payments)",
        amount_due="double(sum(even_cents + IF(part = 0, odd_cents, 0)) / 100)",
    )
