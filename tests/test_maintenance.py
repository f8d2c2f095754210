"""Test post-refresh jobs: updates, exports, surrogate keys and erasure. All test data is synthetic."""

import shutil
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shopstrata.plans.marts import sales_wide
from shopstrata.sources.exports import export
from tests.support import (
    make_arrow_table,
    sorted_rows,
    write_extract,
)

DAY = datetime(2024, 1, 5)
REVIEW_IDS = [f"{n:032x}" for n in range(60)]
TABLES = {
    "raw_orders": [
        (f"o{n}", f"c{n}", "created", f"2023-{1 + n % 6}-05" if n else None)
        for n in range(60)
    ],
    "raw_order_items": [
        (f"o{n}", "1", f"p{n % 3}" if n else None, "s1", None, "5") for n in range(60)
    ],
    "raw_order_reviews": [
        (REVIEW_IDS[n], f"o{n}", "4", None, "", None, str(DAY)) for n in range(60)
    ],
    "raw_products": [("p0",), ("p1",), ("unsold",)],
}
SHIPPED_UPDATE = (1, DAY, DAY, "o7", "c7", "shipped", "2023-2-05")
CHEAPER_LINE = ("o7", "1", "p1", "s1", None, "3")
LOWER_SCORE = (REVIEW_IDS[7], "o7", "1")


def make_raw_df(spark, name, *rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def list_parquet_files(root) -> set[Path]:
    return set(Path(root).rglob("*.parquet"))


@contextmanager
def others_unreadable(table, condition):
    """Temporarily corrupt partitions not matching ``condition``, then assert the table still uses their files."""
    partitions = table.partitions_of(table.read().filter(condition))
    other_files = set(table.read().inputFiles()) - set(
        table.read_partitions(partitions).inputFiles()
    )
    backups = {
        path: path.read_bytes()
        for path in (Path(uri.removeprefix("file://")) for uri in other_files)
    }
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in backups.items():
        path.write_bytes(content)
    assert len(other_files) >= 5 and other_files <= set(table.read().inputFiles())


def test_partitioned_export_overwrites_previous_export(spark, lake, tmp_path):
    path = f"{lake.root}/exports/sales_wide"
    for order_count in (60, 2, 0):
        tables = TABLES | {"raw_orders": TABLES["raw_orders"][:order_count]}
        sales_wide(
            spark, write_extract(tmp_path / str(order_count), **tables), lake.root
        )
        result = sorted_rows(spark.read.parquet(path).select("order_id", "month"))
        assert result == sorted(
            (f"o{n}", 1 + n % 6 if n else None) for n in range(order_count)
        )


def test_export_rejects_unrelated_directory_and_keeps_data_on_failed_write(
    spark, tmp_path
):
    (tmp_path / "photos").mkdir()
    with pytest.raises(FileExistsError, match="not an earlier export"):
        export(spark.range(1), str(tmp_path), "photos")
    export(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="disk full"):
        export(
            spark.range(9).selectExpr("bigint(raise_error('disk full')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 2
