"""Classify the sentiment of review text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.text import word_bigrams, words
from shopstrata.operators.frames import derive, observe_metrics, project
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import LOW_SCORE, scored_reviews
from shopstrata.runtime import materialize

# A review's distinct unigrams and bigrams. Bigrams capture negation: 'agradou' vs. 'nao agradou'.
TERMS = f"array_distinct(words || {word_bigrams('words')})"


def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01"
) -> DataFrame:
    """Predict from title and message alone whether each review on or after ``cutoff`` is negative.

    Naive Bayes over hashed unigrams and bigrams needs one pass and no vocabulary. Neutral
    reviews (score 3) are excluded.
    """
    # Uppercase first so that letters such as sharp s (U+00DF) normalise the same as their capitals.
    text = "upper(concat_ws(' ', review_comment_title, review_comment_message))"
    reviews, observation = observe_metrics(
        project(
            scored_reviews(open_layers(spark, data_dir)).filter(
                "review_score <> 3 AND review_comment_message IS NOT NULL"
            ),
            "review_id",
            is_negative=LOW_SCORE,
            for_training=f"date(review_creation_date) < DATE '{cutoff}'",
            words=words(text),
        ),
        kinds="collect_set(IF(for_training, is_negative, NULL))",
    )
    reviews = materialize(reviews)
    classes = observation.get["kinds"]
    if len(classes) < 2:
        test_df = reviews.filter("NOT for_training" if classes else "false")
        return project(
            test_df,
            "review_id",
            "is_negative",
            negative_probability=f"double({any(classes)})",
        )

    reviews = derive(reviews, label="double(is_negative)", terms=TERMS)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 16, binary=True
    )
    reviews = hashing_tf.transform(reviews)
    model = NaiveBayes().fit(reviews.filter("for_training"))
    return model.transform(reviews.filter("NOT for_training")).select(
        "review_id",
        "is_negative",
        vector_to_array("probability")[1].alias("negative_probability"),
    )
