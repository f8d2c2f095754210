"""Test reports against hand-calculated results for a small marketplace dataset."""

from datetime import date

import pytest

from shopstrata.queries import all_queries
from tests.support import sorted_rows, write_extract

DEC = date(2022, 12, 1)
JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
MAR = date(2023, 3, 1)


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a named report on the sample data and returns its sorted rows.

    Customer u1 has two orders (70 and 10), u2 has a canceled order (15), and u3 has one order (5).
    """
    source_dir = write_extract(
        tmp_path_factory.mktemp("marketplace"),
        raw_orders=[
            (
                "o1",
                "c1",
                "delivered",
                "2022-12-30 23:00",
                None,
                None,
                "2023-01-02",
                "2022-12-31",
            ),
            ("o2", "c2", "canceled", "2022-12-31"),
            ("o3", "c3", "shipped", "2023-01-02", None, None, None, "2023-01-31"),
            (
                "o4",
                "c4",
                "delivered",
                "2023-02-01 01:00",
                None,
                None,
                "2023-02-01 09:00",
            ),
        ],
        raw_order_items=[
            ("o1", "1", "lamp", "s1", None, "35"),
            ("o1", "2", "lamp", "s2", None, "35"),
            ("o2", "1", "rug", "s1", None, "15"),
            ("o3", "1", "pin", "s3", None, "5"),
            ("o4", "1", "lamp", None, None, "10"),
        ],
        raw_order_payments=[
            ("o1", "1", "card", "3", "70.00"),
            ("o3", "1", "card", "999", "5"),
            ("o4", "1", "card", "2", "0.01"),
            ("no such order", "1", "card", "1", "8"),
        ],
        raw_customers=[
            ("c1", "u1", "01"),
            ("c2", "u2", "01"),
            ("c3", "u3", "99"),
            ("c4", "u1", "01"),
        ],
        raw_geolocation=[("01", "0", "0", "alto", "AA")],
        raw_products=[
            ("lamp", "casa"),
            ("lamp", "Casa "),
            ("rug", "casa"),
            ("pin", "Casa "),
            ("cup", "copo"),
        ],
        raw_category_name_translate=[("casa", "home")],
    )
    return lambda name: sorted_rows(all_queries()[name](spark, source_dir))


def test_sales_cube_subtotals_count_distinct_orders_and_customers(report):
    cube = report("sales_cube")
    assert [row for row in cube if row[0] in (0, 3, 6, 7)] == [
        (0, 2022, "home", "AA", 3, 2, 2, 85),
        (0, 2023, None, None, 1, 1, 1, 5),
        (0, 2023, "home", "AA", 1, 1, 1, 10),
        (3, 2022, None, None, 3, 2, 2, 85),
        (3, 2023, None, None, 2, 2, 2, 15),
        (6, None, None, None, 1, 1, 1, 5),
        (6, None, None, "AA", 4, 3, 2, 95),
        (7, None, None, None, 5, 4, 3, 100),
    ]
    assert len(cube) == 18


def test_rfm_scores_customers_by_percentile_rank(report):
    assert report("customer_rfm") == [
        ("u1", 0, 2, 80, 4, 4, 4),
        ("u2", 32, 1, 15, 1, 1, 2),
        ("u3", 30, 1, 5, 2, 1, 1),
    ]


def test_cohort_retention_spans_year_boundary(report):
    assert report("cohort_retention") == [
        (DEC, 0, 2, 2, 1, 85),
        (DEC, 2, 2, 1, 0.5, 10),
        (JAN, 0, 1, 1, 1, 5),
    ]


def test_first_installment_includes_rounding_remainder(report):
    assert report("installment_schedule") == [
        (DEC, 1, 23.34),
        (JAN, 2, 28.33),
        (FEB, 2, 23.34),
        (MAR, 1, 0),
    ]


def test_backlog_counts_placed_delivered_open_and_overdue_orders(report):
    assert report("open_order_backlog") == [
        (date(2022, 12, 30), 1, 0, 1, 0),
        (date(2022, 12, 31), 0, 0, 1, 0),
        (date(2023, 1, 1), 0, 0, 1, 1),
        (date(2023, 1, 2), 1, 1, 1, 0),
        *((date(2023, 1, day), 0, 0, 1, 0) for day in range(3, 32)),
        (date(2023, 2, 1), 1, 1, 1, 1),
    ]


def test_daily_sales_trend_respects_rolling_window_boundaries(report):
    metrics_by_day = {
        f"{day:%m-%d}": metrics for day, *metrics in report("daily_sales_trend")
    }
    expected = {
        "12-30": [1, 70, 70, 70, 2],
        "12-31": [1, 15, 85, 85, 2],
        "01-01": [0, 0, 85, 0, 2],
        "01-05": [0, 0, 90, 5, 3],
        "01-06": [0, 0, 20, 5, 3],
        "01-26": [0, 0, 0, 5, 3],
        "01-27": [0, 0, 0, 5, 2],
        "01-28": [0, 0, 0, 5, 1],
        "02-01": [1, 10, 10, 15, 0],
    }
    assert (
        len(metrics_by_day) == 34
        and {day: metrics_by_day[day] for day in expected} == expected
    )


def test_abc_class_uses_cumulative_revenue_of_higher_ranked_products(report):
    assert report("product_abc") == [
        ("lamp", 80, 1, 0.8, "A"),
        ("pin", 5, 3, 1, "C"),
        ("rug", 15, 2, 0.95, "B"),
    ]


def test_untranslated_categories_counts_only_products_with_no_translated_category(
    report,
):
    assert report("untranslated_categories") == [
        ("Casa ", 1, "home"),
        ("copo", 1, None),
    ]
