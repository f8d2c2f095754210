"""Predict a product's category from its measurements."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import literal
from shopstrata.models.features import Scaler
from shopstrata.operators.frames import derive, observe_metrics, project
from shopstrata.plans.layers import open_layers
from shopstrata.runtime import materialize
from shopstrata.sources.manifest import PRODUCT_MEASURES

# IDs are random hex, so filtering on the last digit holds out about a fifth of the products.
HOLDOUT_CONDITION = "right(product_id, 1) IN ('0', '1', '2')"


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout set used in evaluation.

    Uses Gaussian naive Bayes, because the log-transformed measurements are approximately normal
    and independent within a category. Training takes one pass.
    """
    products, observation = observe_metrics(
        derive(
            open_layers(spark, data_dir).gold("dim_products"),
            for_training=f"category IS NOT NULL AND NOT {HOLDOUT_CONDITION}",
        ),
        categories="collect_set(IF(for_training, category, NULL))",
    )
    products = materialize(products)
    # Categories come from the translation lookup, so the list does not grow with the product count.
    category_names = sorted(observation.get["categories"])
    if not category_names:
        return project(
            products.filter("false"),
            "product_id",
            "category",
            suggested_category="category",
        )
    categories_expr = f"array({', '.join(map(literal, category_names))})"

    features = [
        f"IF({measure} > 0, ln({measure}), NULL)" for measure in PRODUCT_MEASURES
    ]
    products = Scaler(products.filter("for_training"), features).with_features(products)
    label = f"array_position({categories_expr}, category) - 1"
    train_df = derive(products.filter("for_training"), label=label)
    model = NaiveBayes(modelType="gaussian", probabilityCol="").fit(train_df)
    return project(
        model.transform(products.filter("NOT for_training")),
        "product_id",
        "category",
        suggested_category=f"{categories_expr}[int(prediction)]",
    )
