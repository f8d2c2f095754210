"""Check model accuracy on a time-based holdout, and that holdout data does not leak into training."""

import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from shopstrata.models.categories import category_model
from shopstrata.models.clusters import customer_segments, depot_placement
from shopstrata.models.comments import review_sentiment_model
from shopstrata.models.delivery import delivery_time_model, late_delivery_model
from shopstrata.models.demand import demand_forecast, forecast_weeks
from shopstrata.models.freight import fit_tariff
from shopstrata.models.recommendations import product_recommendations, recommend
from shopstrata.models.topics import review_topics
from tests.support import as_rows, read_extract, sorted_rows, write_extract

CUTOFF = datetime(2023, 7, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def review(review_id: int, score: int, message: str, day: str = "2023-01-01") -> tuple:
    return f"{review_id:032x}", "o1", str(score), None, message, day


def test_late_risk_ranks_late_orders_higher(spark, large_dir):
    result = to_pandas(late_delivery_model(spark, large_dir))
    assert result.late_risk.between(0, 1).all()
    assert roc_auc(result.was_late, result.late_risk) >= 0.65


@pytest.mark.parametrize("model", [delivery_time_model, late_delivery_model])
def test_delivery_models_do_not_leak_future_outcomes(spark, data_root, tmp_path, model):
    tables = read_extract(data_root / "sf0.001")
    orders = list({order[0]: order for order in tables["raw_orders"]}.values())
    modified_orders = [
        (
            (*order[:2], "canceled", order[3], None, None, "2025-01-01", order[7])
            if (order[3] or "").startswith("2023-1")
            else order
        )
        for order in orders
    ]

    def predict(name, rows):
        extract_dir = write_extract(tmp_path / name, **tables | {"raw_orders": rows})
        return {
            order_id: prediction
            for order_id, _, prediction in as_rows(model(spark, extract_dir))
        }

    before = predict("before", orders)
    after = predict("after", modified_orders)
    assert before and before == pytest.approx(
        {order_id: after[order_id] for order_id in before}
    )


def test_delivery_models_train_on_single_order(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        raw_orders=[
            (
                "o1",
                "c1",
                "delivered",
                "2023-01-01",
                None,
                None,
                "2023-01-04",
                "2023-01-10",
            ),
            (
                "o2",
                "c2",
                "delivered",
                "2023-08-01",
                None,
                None,
                "2023-08-21",
                "2023-08-10",
            ),
        ],
    )
    assert as_rows(delivery_time_model(spark, extract_dir)) == [
        ("o2", 20.0, pytest.approx(3.0))
    ]
    assert as_rows(late_delivery_model(spark, extract_dir)) == [
        ("o2", True, pytest.approx(0, abs=0.01))
    ]


def test_sentiment_recognises_negative_reviews(spark, large_dir):
    result = to_pandas(review_sentiment_model(spark, large_dir))
    assert roc_auc(result.is_negative, result.negative_probability) >= 0.8


def test_sentiment_depends_only_on_review_text(spark, tmp_path):
    # The review comments are synthetic.
    training = [
        review(n, 1, "não agradou") if n % 2 else review(n, 5, "agradou")
        for n in range(20)
    ]
    holdout = [
        (1, "Não agradou"),
        (5, "NÃO AGRADOU"),
        (1, "agradou"),
        (4, ""),
        (2, "xyzzy"),
    ]
    reviews = training + [
        review(100 + n, *row, day="2023-08-01") for n, row in enumerate(holdout)
    ]
    result = review_sentiment_model(
        spark, write_extract(tmp_path, raw_order_reviews=reviews)
    )

    negative, uppercase, positive, blank, unseen = (
        row[2] for row in sorted_rows(result)
    )
    assert negative == uppercase > 0.5 > positive
    assert 0 < blank < 1 and 0 < unseen < 1


def test_sentiment_handles_single_class_training_data(spark, tmp_path):
    reviews = [review(1, 1, "ruim"), review(2, 5, "bom", "2023-08-01")]
    result = review_sentiment_model(
        spark, write_extract(tmp_path, raw_order_reviews=reviews)
    )
    assert as_rows(result) == [(f"{2:032x}", False, 1.0)]


def test_topics_recover_known_themes(spark, tmp_path):
    # The review comments are synthetic. Their shared filler phrase must not become a theme.
    themes = ["entrega atrasou", "veio quebrado", "cobrança errada"]
    reviews = [review(n, 1, f"na minha opinião {themes[n % 3]}") for n in range(60)]
    reviews += [review(100 + n, 5, "na minha opinião ótimo") for n in range(60)]
    reviews += [review(200, 2, "?!")]
    result = to_pandas(
        review_topics(spark, write_extract(tmp_path, raw_order_reviews=reviews))
    )

    sizes = Counter(result.theme)
    expected = {
        "entrega atrasou": 20,
        "veio quebrado": 20,
        "cobranca errada": 20,
        "other": 1,
    }
    assert len(sizes) == len(expected)
    assert {
        phrase: size
        for phrase in expected
        for theme, size in sizes.items()
        if phrase in theme
    } == expected


def test_topics_group_related_terms_in_large_vocabulary(spark, tmp_path):
    # Synthetic vocabulary: each of three themes has four common terms and 500 that occur only once.
    rng = random.Random(1)
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")

    def make_complaint(n):
        terms = [f"common{n % 3}x{variant}" for variant in rng.sample(range(4), 2)] + [
            f"rare{n}"
        ]
        return ". ".join(f"para mim {term}" for term in terms).translate(
            digits_to_letters
        )

    reviews = [review(n, 1, make_complaint(n)) for n in range(1500)]
    reviews += [
        review(2000 + n, 1, f"rare{n}".translate(digits_to_letters))
        for n in range(1470, 1500)
    ]
    reviews += [review(5000 + n, 5, "para mim ótimo") for n in range(500)]
    result = to_pandas(
        review_topics(spark, write_extract(tmp_path, raw_order_reviews=reviews))
    )
    topic_by_review = dict(zip(result.review_id, result.topic))
    true_themes = [n % 3 for n in [*range(1500), *range(1470, 1500)]]
    theme_topic_pairs = {
        (theme, topic_by_review[row[0]]) for theme, row in zip(true_themes, reviews)
    }
    assert sorted(topic for _, topic in theme_topic_pairs) == [1, 2, 3]


def test_topics_tag_every_complaint_once(spark, hostile_dir, expected):
    reviews = (
        expected("fact_reviews", hostile_dir)
        .to_pandas()
        .dropna(subset="review_comment_message")
    )
    result = to_pandas(review_topics(spark, hostile_dir))
    assert sorted(result.review_id) == sorted(
        reviews.review_id[reviews.review_score.isin([1, 2])]
    )


def test_category_model_beats_majority_class_baseline(spark, large_dir):
    holdout = to_pandas(category_model(spark, large_dir)).dropna(subset="category")
    baseline_accuracy = holdout.category.value_counts(normalize=True).max()
    assert (
        holdout.category == holdout.suggested_category
    ).mean() >= baseline_accuracy + 0.1


def test_suggestions_come_from_training_categories(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        raw_products=[("p9", "a", "5"), ("p0", "b", "5"), ("p8", None)],
        raw_category_name_translate=[("a", "trained"), ("b", "held out")],
    )
    assert sorted_rows(category_model(spark, extract_dir)) == [
        ("p0", "held out", "trained"),
        ("p8", None, "trained"),
    ]


def test_fit_tariff_recovers_exact_coefficients(spark):
    rows = [
        (3 + 2.0 * kg + 0.01 * km, float(kg), float(km))
        for kg in (1, 2, 7)
        for km in (0, 50, 900)
    ]
    fitted = fit_tariff(
        spark.createDataFrame(rows, "freight double, kg double, km double")
    )
    assert as_rows(fitted) == [pytest.approx((9, 3, 2, 0.01, 1))]


@pytest.mark.parametrize(
    "places",
    [[(0.1, 5.0), (0.1, 9.0), (0.1, 7.0)], [(0.1, 0.3), (0.7, 2.1), (1.3, 3.9)]],
)
def test_fit_tariff_returns_nulls_for_collinear_features(spark, places):
    rows = [(float(n), *features) for n, features in enumerate(places)]
    fitted = fit_tariff(
        spark.createDataFrame(rows, "freight double, kg double, km double")
    )
    assert as_rows(fitted) == [(3, None, None, None, None)]


def test_forecast_tracks_seasonality_with_low_noise(spark):
    rng = np.random.default_rng(1)
    weeks = np.arange(-100, 4)
    demand_factor = (
        (1 + 0.005 * weeks)
        * (1 + 0.1 * np.sin(weeks * np.pi / 13))
        * np.where(weeks == -12, 1.7, 1)
    )
    units = {
        f"category {rank}": rng.poisson(8000 / rank * demand_factor)
        for rank in range(1, 11)
    }
    rows = [
        (category, int(week), int(n))
        for category, series in units.items()
        for week, n in zip(weeks, series)
    ]
    sales = spark.createDataFrame(
        rows, "category string, offset int, sold int"
    ).selectExpr(
        "category",
        "date_add(DATE '2023-12-04', 7 * offset) AS order_date",
        "explode(sequence(1, sold))",
    )
    result = to_pandas(forecast_weeks(sales, "2023-12-04", 4))
    naive_error = sum(
        np.abs(series[-4:] - series[-5]).sum() for series in units.values()
    )
    assert (
        result.actual_units - result.forecast_units
    ).abs().sum() <= 1.1 * naive_error


def test_forecast_does_not_leak_future_sales(spark):
    training = [
        ("lamps", date(2023, 11, day)) for day in (6, 13, 20, 27) for _ in range(3)
    ]
    holdout = [("lamps", date(2023, 12, 10))] * 50 + [("new", date(2023, 12, 4))]
    sales = spark.createDataFrame(
        training + holdout, "category string, order_date date"
    )
    assert sorted_rows(forecast_weeks(sales, "2023-12-04", 2)) == [
        ("lamps", date(2023, 12, 4), 50, pytest.approx(3)),
        ("lamps", date(2023, 12, 11), 0, pytest.approx(3)),
    ]


def purchases_by_buyer(sales: pd.DataFrame) -> tuple[dict, dict]:
    sales = sales.dropna(subset=["customer_unique_id", "product_id", "order_date"])
    before_cutoff = sales.order_date < CUTOFF.date()
    return tuple(
        split.groupby("customer_unique_id").product_id.apply(set).to_dict()
        for split in (sales[before_cutoff], sales[~before_cutoff])
    )


def test_recommends_remaining_products_when_buyer_purchased_almost_all(spark):
    rows = [("hoarder", f"p{n:04}", n) for n in range(2500)] + [
        ("other", "x1", 0),
        ("other", "x2", 0),
    ]
    purchases = spark.createDataFrame(
        rows, "buyer string, product string, bought_at int"
    )
    recommendations = recommend(purchases, 10).where("buyer = 'hoarder'")
    assert sorted_rows(recommendations) == [("hoarder", 1, "x1"), ("hoarder", 2, "x2")]


@pytest.mark.parametrize("other_purchases", [1, 2500])
def test_recommend_counts_cooccurrence_regardless_of_history_length(
    spark, other_purchases
):
    # Only two buyers purchased both "a" and "z", and one of them bought many other products in between.
    rows = [("large", f"m{n}") for n in range(other_purchases)] + [("asker", "a")]
    rows += [(buyer, product) for buyer in ("large", "small") for product in "az"]
    rows += [(f"b{n}", f"popular{n % 50}") for n in range(200)]
    recommendations = recommend(
        spark.createDataFrame(rows, "buyer string, product string"), 1
    )
    assert as_rows(recommendations.where("buyer = 'asker'")) == [("asker", 1, "z")]


def test_segments_have_low_within_cluster_variance(spark, data_root):
    result = to_pandas(customer_segments(spark, str(data_root / "sf0.01")))
    features = np.log1p(result[["recency_days", "frequency", "monetary"]])
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(result.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert inertia <= 0.45 * (features**2).sum().sum()


@pytest.mark.parametrize("distinct_points", [1, 5])
def test_segments_handle_mostly_identical_features(spark, tmp_path, distinct_points):
    days = [1] * 200 + list(range(1, distinct_points + 1))
    extract_dir = write_extract(
        tmp_path,
        raw_orders=[
            (f"o{n}", f"c{n}", None, f"2023-01-{day}") for n, day in enumerate(days)
        ],
        raw_customers=[(f"c{n}", f"u{n}") for n in range(len(days))],
    )
    result = to_pandas(customer_segments(spark, extract_dir))
    assert len(result) == len(days)
    assert (
        result.segment.nunique()
        == len(result.groupby(["segment", "recency_days"]))
        == distinct_points
    )
