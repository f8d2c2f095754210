"""Check that jobs avoid unnecessary data movement. All orders and customers are synthetic."""

import re
import shutil
from datetime import datetime

import pytest

from shopstrata.models.recommendations import recommend
from shopstrata.operators import joins
from shopstrata.operators.changes import compute_upsert_changes
from shopstrata.plans.marts import sales_wide
from shopstrata.plans.silver import clean_table, write_silver_table
from shopstrata.quality.profiling import key_conflicts
from shopstrata.reports.sales import sales_cube, sales_report
from shopstrata.sources.exports import export
from shopstrata.sources.extract import Extract
from shopstrata.streaming.dashboards import daily_sales, maintain_daily_sales
from tests.support import (
    assert_same_rows,
    executed_plans,
    settings,
    shuffle_sizes,
    sorted_rows,
    write_extract,
)

SIZE = 600
DAY = datetime(2024, 1, 5)
TABLES = {
    "raw_orders": [(f"o{n}", f"c{n}", "created", "2023-01-05") for n in range(SIZE)],
    "raw_order_items": [
        (f"o{n // 3}", str(n % 3), f"p{n % 20}", f"s{n % 7}", None, "5")
        for n in range(3 * SIZE)
    ],
    "raw_order_reviews": [
        (f"{n:032x}", f"o{n}", "4", None, "fine") for n in range(SIZE)
    ],
    "raw_customers": [(f"c{n}", f"u{n}", "2") for n in range(SIZE)]
    + [("c1", "u1", "1"), (None, "u1")],
    "order_updates": [(1, DAY, DAY, "o7", "c7", "shipped", "2023-01-05")],
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.shopstrata.buckets": "1"},
    ):
        yield


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    return Extract(spark, write_extract(tmp_path_factory.mktemp("shop"), **TABLES))


def test_cleaning_shuffles_only_duplicate_keys(spark, lake, extract):
    with executed_plans(spark) as plans:
        assert write_silver_table(lake, extract.delivered, "customers") == (
            SIZE + 2,
            SIZE + 2,
            SIZE,
        )
    assert max(shuffle_sizes(plan for plan in plans if "/silver/" in plan)) < 10
    assert_same_rows(
        lake.read("silver", "customers"), clean_table(extract.delivered, "customers")
    )


@pytest.mark.parametrize("limit, candidates", [(100, 10), (5, 1000)])
def test_split_by_keys_keeps_all_matches_regardless_of_broadcast_limit(
    spark, monkeypatch, limit, candidates
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", limit)
    splits = joins.split_by_keys(
        spark.range(1000), spark.range(10).selectExpr("int(id) AS id")
    )
    assert sorted_rows(splits[0]) == [(n,) for n in range(candidates)]
    assert sorted_rows(splits[1]) == [(n,) for n in range(candidates, 1000)]


def test_ids_are_compressed_in_tables_and_exports(spark, lake, tmp_path):
    ids = lake.publish(
        "gold",
        "ids",
        spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS id"),
    )
    assert_same_rows(export(ids, str(tmp_path / "out"), "ids"), ids)
    for subdir in ("lake", "out"):
        assert (
            0
            < sum(
                file.stat().st_size for file in (tmp_path / subdir).rglob("*.parquet")
            )
            < 20_000 * 22
        )


def test_recommend_avoids_shuffling_long_ids_per_candidate(spark):
    id_exprs = (
        "lpad(id DIV 20, 2000, 'b') AS buyer",
        "lpad((id DIV 20 + id % 20) % 100, 2000, '0') AS product",
    )
    with executed_plans(spark) as plans:
        recommendations = sorted_rows(
            recommend(spark.range(2000).selectExpr(*id_exprs), 2)
        )
    assert [
        int(product) for buyer, _, product in recommendations if buyer.endswith("b50")
    ] == [49, 70]
    shuffle_mib = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) MiB", "\n".join(plans)
    )
    assert max(map(float, shuffle_mib)) < 10


def test_upsert_of_table_sized_batch_uses_one_shuffle(spark):
    target_df = spark.range(500).selectExpr("id", "5 AS value")
    updates_df = spark.range(499, 999).selectExpr("id", "1 AS value")
    with executed_plans(spark) as plans:
        changes = sorted_rows(compute_upsert_changes(target_df, updates_df, ["id"]))
    assert changes == sorted([(499, 5, -1), *((n, 1, 1) for n in range(499, 999))])
    assert shuffle_sizes(plans) == [1000]


def test_bucketed_write_does_not_shuffle(spark, lake):
    with settings(spark, {"spark.shopstrata.buckets": "8"}), executed_plans(
        spark
    ) as plans:
        table = lake.bucketed("silver", "numbers", "id")
        assert table.overwrite(spark.range(SIZE, numPartitions=2)) == SIZE
    assert plans and not shuffle_sizes(plans)
    assert_same_rows(
        table.read_partitions([3]).drop("_folder"),
        spark.range(SIZE).filter(f"{table.partition_key} = 3"),
    )


def test_key_conflicts_avoids_shuffling_rows_with_unique_keys(spark, extract):
    with executed_plans(spark) as plans:
        conflicts = sorted_rows(key_conflicts(spark, extract.data_dir))
    assert conflicts == [("customers", "c1", "u1", 2, 2, "customer_zip_code_prefix")]
    assert (
        max(shuffle_sizes(plan for plan in plans if "differing_columns" in plan)) < 10
    )
