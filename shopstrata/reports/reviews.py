"""Review score reports. Only scores from 1 to 5 are included, and 1 and 2 are considered low."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.text import words
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.layers import open_layers
from shopstrata.plans.marts import (
    LOW_SCORE,
    order_headers,
    sales_with_attributes,
    scored_reviews,
)


def review_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of review scores by delivery delay.

    Returns one row per delay band and score, with the score's share of the band. Orders missing
    an actual or estimated delivery date are assigned to the 'unknown' band.
    """
    layers = open_layers(spark, data_dir)
    delay_bands = project(
        order_headers(layers),
        "order_id",
        delay_band="""CASE WHEN delay_days IS NULL THEN 'unknown' WHEN delay_days <= 0 THEN 'on_time'
                           WHEN delay_days <= 3 THEN 'late_1_3' WHEN delay_days <= 7 THEN 'late_4_7'
                           ELSE 'late_8_plus' END""",
    )
    reviews = lookup_join(scored_reviews(layers), delay_bands, "order_id", "inner")
    band_total = "sum({}) OVER (PARTITION BY delay_band)".format
    return derive(
        summarize(reviews, ["delay_band", "review_score"], review_count="count(*)"),
        band_share=f"review_count / {band_total('review_count')}",
        band_mean_score=f"{band_total('review_score * review_count')} / {band_total('review_count')}",
    )


def category_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by category, counting each review once per category in its order."""
    layers = open_layers(spark, data_dir)
    reviewed_orders = summarize(
        scored_reviews(layers),
        ["order_id"],
        reviews="count(*)",
        points="sum(review_score)",
        low=f"count_if({LOW_SCORE})",
        commented="count(review_comment_message)",
    )
    order_categories = project(
        sales_with_attributes(layers, "category"), "order_id", "category"
    ).distinct()
    return summarize(
        order_categories.join(reviewed_orders, "order_id"),
        ["category"],
        review_count="sum(reviews)",
        mean_score="sum(points) / sum(reviews)",
        low_share="sum(low) / sum(reviews)",
        commented_share="sum(commented) / sum(reviews)",
    )


def review_terms(spark: SparkSession, data_dir: str, min_reviews: int = 5) -> DataFrame:
    """Find terms associated with low and high review scores. Each term is counted once per message."""
    terms = project(
        scored_reviews(open_layers(spark, data_dir)),
        "review_score",
        term=f"explode(array_distinct({words('review_comment_message', min_length=3)}))",
    )
    return summarize(
        terms,
        ["term"],
        review_count="count(*)",
        low_count=f"count_if({LOW_SCORE})",
        mean_score="avg(review_score)",
    ).filter(f"review_count >= {min_reviews}")
