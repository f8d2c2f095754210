import logging
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from shopstrata.plans import silver
from shopstrata.plans.gold import dim_customers, fact_sales
from shopstrata.queries import all_queries
from shopstrata.sources.manifest import SOURCES
from tests.hostile import generate_adversarial_tables
from tests.support import (
    make_arrow_table,
    sorted_rows,
    nullify_empty_strings,
    write_extract,
)

TABLES = nullify_empty_strings(generate_adversarial_tables(2))


@pytest.fixture(scope="module")
def extract_dir(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("extract"), **TABLES)


def test_invalid_order_items_are_filtered_before_deduplication(spark, tmp_path, caplog):
    prices = [
        ("1", "-5"),
        ("1", "9"),
        ("1", "NaN"),
        ("01", "0"),
        (None, "3"),
        ("2", "12,50"),
    ]
    order_items = [
        ("o1", item_id, "p1", "s1", None, price) for item_id, price in prices
    ]
    with caplog.at_level(logging.INFO, "shopstrata"):
        silver_df = silver.silver_order_items(
            spark, write_extract(tmp_path, raw_order_items=order_items)
        )
    assert sorted_rows(silver_df.select("order_item_id", "price")) == [
        ("01", 0.0),
        ("1", 9.0),
    ]
    assert "6 read, 4 valid, 2 written, 2 dropped" in caplog.text


@pytest.mark.parametrize(
    "name, passes", [("sellers", True), ("geolocation", True), ("products", False)]
)
def test_extra_columns_pass_through_except_in_products(spark, lake, name, passes):
    def read_bronze(table):
        return spark.range(1).selectExpr(
            *(f"'1' AS `{c}`" for c in [*SOURCES[table].columns, "sent.by"])
        )

    assert silver.write_silver_table(lake, read_bronze, name) == (1, 1, 1)
    assert ("sent.by" in lake.read("silver", name).columns) == passes


def test_customer_location_uses_single_geolocation_row_with_exact_zip_prefix(
    spark, tmp_path
):
    source_dir = write_extract(
        tmp_path,
        raw_customers=[
            ("c1", "u1", "01001", "own city", "XX"),
            ("c2", "u2", "1001", "own city", "XX"),
        ],
        raw_geolocation=[
            ("01001", "-2.00", "-3.00", "Alto", "AA"),
            ("01001", "-1.00", "-9.00", "Zé", "ZZ"),
        ],
    )
    assert sorted_rows(dim_customers(spark, source_dir)) == [
        ("c1", "u1", "01001", "ze", "ZZ", "-1.00", "-9.00"),
        ("c2", "u2", "1001", None, None, None, None),
    ]


def test_fact_sales_fans_out_multi_customer_orders_and_drops_orphan_items(
    spark, tmp_path
):
    sunday = datetime(2018, 1, 7)
    saturday = datetime(2018, 1, 13)
    source_dir = write_extract(
        tmp_path,
        raw_orders=[
            ("o1", "c1", "shipped", str(sunday)),
            ("o1", "c2", "shipped", str(saturday)),
        ],
        raw_order_items=[
            (order_id, "1", "p1", "s1", None, "5") for order_id in ("o1", "unknown")
        ],
    )
    sales_df = fact_sales(spark, source_dir).select(
        "order_id", "customer_id", "weekday"
    )
    assert sorted_rows(sales_df) == [("o1", "c1", 1), ("o1", "c2", 7)]


def test_report_raises_on_missing_extract_column(spark, tmp_path):
    source_dir = write_extract(tmp_path)
    pq.write_table(
        make_arrow_table("raw_order_items", []).drop_columns("price"),
        tmp_path / "raw_order_items.parquet",
    )
    with pytest.raises(
        ValueError, match="order_items lacks the declared columns price"
    ):
        all_queries()["monthly_revenue"](spark, source_dir)
