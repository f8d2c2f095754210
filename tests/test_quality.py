"""Tests for data quality check outputs. The malformed values are synthetic."""

from datetime import datetime

import pytest

from shopstrata.plans.silver import clean_table
from shopstrata.quality import rules
from shopstrata.quality.losses import revenue_bridge
from shopstrata.quality.quarantine import silver_quarantine
from shopstrata.quality.schemas import (
    split_by_schema_validity,
    enforce_schema,
    file_schema_check,
)
from shopstrata.sources.extract import Extract
from shopstrata.sources.manifest import ORDER_ITEMS, SOURCES
from tests.support import as_rows, assert_same_rows, sorted_rows, write_extract


def test_enforce_schema_casts_accepted_rows_and_keeps_rejected_rows_raw(
    spark, lake, tmp_path
):
    payments = [("o1", "01", "card", None, "-5"), ("o2", " ", "card", "3", "12,50")]
    enforce_schema(
        spark,
        write_extract(tmp_path / "extract", raw_order_payments=payments),
        lake.root,
    )
    assert as_rows(lake.read("accepted", "order_payments")) == [
        ("o1", 1, "card", None, -5.0)
    ]
    assert as_rows(lake.read("rejected", "order_payments")) == [
        (*payments[1], "payment_sequential,payment_value")
    ]


def test_missing_declared_column_raises(spark):
    with pytest.raises(ValueError, match="freight_value"):
        split_by_schema_validity(
            spark.createDataFrame([], ORDER_ITEMS.raw_schema).drop("freight_value"),
            ORDER_ITEMS,
        )


def test_files_with_invalid_headers_are_quarantined_with_reason(spark, lake, tmp_path):
    header = ",".join(ORDER_ITEMS.columns)
    csv_texts = [
        f"\ufeffextra,{header}\r\n1",
        header.replace("price", "Price"),
        f'{header},"price"\n',
    ]
    csv_drops = [
        (file_id, "order_items", datetime(2024, 1, 1), text)
        for file_id, text in enumerate(csv_texts)
    ]
    result_df = file_schema_check(
        spark, write_extract(tmp_path / "extract", csv_drops=csv_drops), lake.root
    )

    assert [row[2:] for row in sorted_rows(result_df)] == [
        ("", "extra", True),
        ("price", "Price", False),
        ("", "", False),
    ]
    quarantined_df = lake.read("quarantine", "files").select(
        "file_id", "csv_text", "reason"
    )
    assert sorted_rows(quarantined_df) == [
        (1, csv_texts[1], "missing: price"),
        (2, csv_texts[2], "repeated: price"),
    ]


def test_quarantine_contains_exactly_the_rows_dropped_from_silver(
    spark, lake, hostile_dir
):
    silver_quarantine(spark, hostile_dir, lake.root)
    read_raw = Extract(spark, hostile_dir).declared
    for name in SOURCES:
        valid_df = read_raw(name).exceptAll(
            lake.read("quarantine", name).drop("reason")
        )
        expected = clean_table(read_raw, name).toArrow()
        assert valid_df.count() == len(expected)
        assert_same_rows(
            clean_table(
                ({t: read_raw(t) for t in SOURCES} | {name: valid_df}).get, name
            ),
            expected,
        )


def test_rules_count_violations_and_nulls_violate_only_not_null(spark):
    nan = float("nan")
    rows = [
        ("12", 1.0),
        ("12", nan),
        ("12\n", -1.0),
        ("7", 9.0),
        (None, None),
        (None, None),
    ]
    tables = {
        "facts": spark.createDataFrame(rows, "code string, amount double"),
        "codes": spark.createDataFrame([("7",), ("7",), (None,)], "code string"),
    }
    quality_rules = [
        rules.not_null("facts", "code"),
        rules.unique("facts", "code"),
        rules.matches("facts", "code", r"\d\d|x"),
        rules.foreign_key("facts", "code", "codes"),
        rules.in_range("facts", "amount", 0),
        rules.in_range("facts", "amount", 0, 5),
    ]
    assert [row[1:] for row in sorted_rows(rules.check(tables, quality_rules))] == [
        ("amount", "range", 6, 2),
        ("amount", "range", 6, 3),
        ("code", "foreign_key", 6, 3),
        ("code", "not_null", 6, 2),
        ("code", "pattern", 6, 2),
        ("code", "unique", 6, 1),
    ]


def test_revenue_bridge_reconciles_consecutive_control_totals(spark, data_root):
    steps = sorted_rows(revenue_bridge(spark, str(data_root / "sf0.01")))
    for start, end in [(0, 4), (4, 7)]:
        assert sum(step[2] for step in steps[start:end]) == steps[end][2]
        assert sum(step[3] for step in steps[start:end]) == pytest.approx(
            steps[end][3], abs=1e-4
        )
