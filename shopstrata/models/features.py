"""Assemble numeric columns into feature vectors for Spark ML estimators."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shopstrata.functions.sql import number
from shopstrata.operators.frames import summarize


class Scaler:
    """Standardise features using the training mean and standard deviation, computed in one pass.

    Missing values are imputed with the mean, and constant or all-null features become 0, so no
    rows are dropped and estimators never receive NaN.
    """

    def __init__(self, train_df: DataFrame, features: list[str]):
        moments = ", ".join(
            f"struct(avg({f}) AS mean, stddev_pop({f}) AS spread)" for f in features
        )
        stats = summarize(
            train_df, [], row_count="count(*)", moments=f"array({moments})"
        ).first()
        self.row_count: int = stats.row_count
        self.expressions = [
            (
                f"coalesce(({feature} - {number(mean)}) / {number(stddev)}, 0)"
                if stddev and stddev > 1e-12
                else "0D"
            )
            for feature, (mean, stddev) in zip(features, stats.moments, strict=True)
        ]

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the standardised values as the vector column ``features``."""
        values = expr(f"array({', '.join(self.expressions)})")
        return df.withColumn("features", array_to_vector(values))

    def linear_score(self, model: GeneralizedLinearRegressionModel) -> str:
        """Return a fitted model's linear predictor as a SQL expression that Spark can compile."""
        terms = zip(
            map(number, model.coefficients.toArray()), self.expressions, strict=True
        )
        return " + ".join([number(model.intercept), *map(" * ".join, terms)])
