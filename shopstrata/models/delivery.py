"""Predict delivery time and late-delivery risk at checkout.

To avoid leakage, features use only data available at purchase time. Target encodings for sellers
and destination states are computed from training orders only.
"""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.dates import elapsed_days
from shopstrata.functions.sql import number
from shopstrata.models.features import Scaler
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.layers import Layers, open_layers
from shopstrata.plans.marts import order_headers, with_attributes
from shopstrata.plans.places import with_distance
from shopstrata.runtime import materialize

FEATURES = [
    "log1p(promised_days)",
    "log1p(km)",
    "sqrt(km)",
    "crosses_states",
    "log1p(lines)",
    "log1p(weight_g)",
    "seller_record",
    "state_record",
    "int(dayofweek(purchased_at) IN (6, 7))",
]
# Prior weight, in orders, that smooths each target encoding towards the global mean.
PRIOR_ORDERS = 5


def _build_shipments(layers: Layers, cutoff: str) -> DataFrame:
    """Return one row per delivered order and seller. An order without lines gets one row with a null seller."""
    delivered = order_headers(layers).filter("delivery_days IS NOT NULL")
    orders = project(
        with_attributes(delivered, layers, "customer_zip", "customer_state"),
        "order_id",
        "purchased_at",
        "customer_zip",
        "customer_state",
        "delivery_days",
        "delay_days",
        promised_days=elapsed_days("purchased_at", "estimated_at"),
        for_training=f"date(purchased_at) < DATE '{cutoff}'",
    )
    shipments = summarize(
        with_attributes(layers.silver("order_items"), layers, "product_weight_g"),
        ["order_id", "seller_id"],
        lines="count(*)",
        weight_g="sum(IF(product_weight_g > 0, product_weight_g, NULL))",
    )
    shipments = with_attributes(shipments, layers, "seller_zip", "seller_state")
    return with_distance(orders.join(shipments, "order_id", "left"), layers)


def _with_target_encoding(
    df: DataFrame, input_col: str, output_col: str, global_mean: float
) -> DataFrame:
    """Target-encode ``input_col`` as the smoothed mean residual of log delivery time in training rows.

    Training rows use leave-one-out encoding, since including their own label would cause overfitting.
    """
    residual = f"IF(for_training, log1p(delivery_days) - {number(global_mean)}, 0)"
    group_stats = summarize(
        df.filter("for_training"),
        [input_col],
        excess=f"sum({residual})",
        seen="count(*)",
    )
    encoding = f"coalesce((excess - {residual}) / (seen - int(for_training) + {PRIOR_ORDERS}), 0)"
    return derive(
        lookup_join(df, group_stats, input_col), **{output_col: encoding}
    ).drop("excess", "seen")


def build_checkout_features(layers: Layers, cutoff: str) -> DataFrame:
    """Materialise one row per delivered order, with its outcome and the input columns for ``FEATURES``."""
    shipments = materialize(_build_shipments(layers, cutoff))
    (global_mean,) = summarize(
        shipments.filter("for_training"),
        [],
        typical="coalesce(avg(log1p(delivery_days)), 0)",
    ).first()
    shipments = _with_target_encoding(
        shipments, "seller_id", "seller_record", global_mean
    )
    shipments = _with_target_encoding(
        shipments, "customer_state", "state_record", global_mean
    )
    order_cols = [
        "purchased_at",
        "for_training",
        "delivery_days",
        "delay_days",
        "promised_days",
    ]
    return materialize(
        summarize(
            shipments,
            ["order_id", *order_cols],
            km="max(km)",
            crosses_states="max(int(seller_state <> customer_state))",
            lines="sum(lines)",
            weight_g="sum(weight_g)",
            seller_record="max(seller_record)",
            state_record="max(state_record)",
        )
    )


def _fit_and_score(orders: DataFrame, label: str, family: str) -> DataFrame:
    """Fit a GLM on training orders and return the rest with a ``score``; empty without training data."""
    train_df = derive(orders.filter("for_training"), label=label)
    scaler = Scaler(train_df, FEATURES)
    if not scaler.row_count:
        return derive(orders.filter("false"), score="0D")
    # With so few features, Newton's method needs far fewer passes over the data than gradient descent.
    estimator = GeneralizedLinearRegression(
        family=family, regParam=1e-4, maxIter=8, tol=1e-2
    )
    model = estimator.fit(scaler.with_features(train_df))
    return derive(orders.filter("NOT for_training"), score=scaler.linear_score(model))


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed on or after ``cutoff``.

    The target is log-transformed, so the regression approximates the median and is robust to the
    few shipments that take months.
    """
    orders = build_checkout_features(open_layers(spark, data_dir), cutoff)
    return project(
        _fit_and_score(orders, "log1p(delivery_days)", "gaussian"),
        "order_id",
        actual_days="delivery_days",
        predicted_days="expm1(least(greatest(score, 0), 20))",
    )


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Estimate the risk of missing the promised date for each order placed on or after ``cutoff``.

    ``late_risk`` is the probability from a logistic regression, and ``was_late`` is the actual outcome.
    """
    orders = build_checkout_features(open_layers(spark, data_dir), cutoff).filter(
        "delay_days IS NOT NULL"
    )
    return project(
        _fit_and_score(orders, "double(delay_days > 0)", "binomial"),
        "order_id",
        was_late="delay_days > 0",
        late_risk="1 / (1 + exp(-score))",
    )
