"""Compare approximate queries and samples with exact results."""

import math
from collections import Counter

import pytest

from shopstrata.plans.sampling import star_sample
from shopstrata.reports.estimates import (
    approx_buyers,
    approx_price_quantiles,
    approx_top_sellers_products,
)
from tests.support import (
    as_rows,
    assert_same_rows,
    read_extract,
    sorted_rows,
    write_extract,
)


@pytest.fixture(params=["large", "hostile"])
def folder(request, data_root, hostile_dir):
    return hostile_dir if request.param == "hostile" else str(data_root / "sf0.1")


def test_finds_all_heavy_hitters(spark, folder):
    order_items = read_extract(folder)["raw_order_items"]
    expected = []
    for index, column in [(2, "product_id"), (3, "seller_id")]:
        counts = Counter(item[index] for item in order_items if item[index] is not None)
        total = counts.total()
        expected += [
            (column, value, n, total) for value, n in counts.items() if 100 * n >= total
        ]
    assert sorted_rows(approx_top_sellers_products(spark, folder)) == sorted_rows(
        expected
    )


def test_heavy_hitter_threshold_is_inclusive(spark, tmp_path):
    sellers = ["hot"] * 7 + [f"s{n}" for n in range(693)] + [None] * 5000
    extract_dir = write_extract(
        tmp_path, raw_order_items=[(None, None, None, seller) for seller in sellers]
    )
    assert as_rows(approx_top_sellers_products(spark, extract_dir)) == [
        ("seller_id", "hot", 7, 700)
    ]


def test_sample_ignores_row_order_and_duplicates(spark, hostile_dir, tmp_path):
    tables = {name: rows[::-1] * 2 for name, rows in read_extract(hostile_dir).items()}
    assert_same_rows(
        star_sample(spark, write_extract(tmp_path, **tables)),
        star_sample(spark, hostile_dir),
    )
