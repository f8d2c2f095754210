from datetime import date, datetime
from pathlib import Path

import pytest

from shopstrata.files import Folder, ManagedFolder
from shopstrata.sources import tables
from shopstrata.sources.merging import (
    add_to_totals,
    append_batch_idempotent,
    merge,
    replace_matching_rows,
)
from shopstrata.sources.tables import UNDATED_PARTITION, Table
from tests.support import as_rows, executed_plans, settings, sorted_rows

JAN, FEB, MAR = (date(2023, month, 15) for month in (1, 2, 3))


@pytest.fixture
def table(lake):
    return lake.table("silver", "numbers")


@pytest.fixture
def monthly(lake):
    return lake.monthly("silver", "numbers", "day")


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(rows, "key string, value int, day date")


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwrite_can_read_from_target_table(spark, table):
    assert table.overwrite(spark.range(5)) == 5
    assert table.overwrite(table.read().filter("id > 2")) == 2
    assert sorted_rows(table.read()) == [(3,), (4,)]


def test_overwrite_is_atomic_on_failure(spark, table):
    table.overwrite(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(
            spark.range(800).selectExpr(
                "IF(id = 799, raise_error('disk full'), id) AS id"
            )
        )
    assert sorted_rows(table.read()) == [(0,), (1,)]
    assert table.overwrite(spark.range(1)) == table.read().count() == 1


def test_concurrent_write_conflict_raises(spark, table, monkeypatch):
    original_write = table._write

    def write_with_concurrent_commit(df, folder):
        Table(spark, table.path).overwrite(spark.range(1))
        return original_write(df, folder)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.overwrite(spark.range(9))
    assert as_rows(table.read()) == [(0,)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.overwrite(spark.range(1))
    with pytest.raises(ValueError, match="id:bigint"):
        table.append(spark.range(1).selectExpr("'text' AS id"))
    table.append(spark.range(1, 2).selectExpr("id", "'new' AS note"))
    assert sorted_rows(table.read()) == [(0, None), (1, "new")]


def test_time_travel_reads_version_as_of_timestamp(spark, table):
    for year in range(2018, 2023):
        table.overwrite(spark.range(year, year + 1), valid_from=datetime(year, 1, 1))
    timestamps = [
        datetime(2017, 12, 31),
        datetime(2018, 1, 1),
        datetime(2020, 12, 31),
        datetime(2030, 1, 1),
    ]
    assert [as_rows(table.read(as_of)) for as_of in timestamps] == [
        [],
        [(2018,)],
        [(2020,)],
        [(2022,)],
    ]
    with pytest.raises(ValueError, match="later"):
        table.overwrite(spark.range(1), valid_from=datetime(2019, 6, 1))


def test_monthly_table_uses_hive_style_partitions(spark, monthly, dated):
    monthly.overwrite(dated(("a", 1, JAN), ("b", 2, None)))
    assert sorted(
        "/".join(Path(location).parts[-2:]) for location in monthly.locations()
    ) == [
        "year=2023/month=1",
        "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__",
    ]
    assert spark.read.parquet(*monthly.locations()).count() == 2
    assert as_rows(monthly.read_partitions([UNDATED_PARTITION]).drop("_folder")) == [
        ("b", 2, None)
    ]


def test_replace_matching_rows_rewrites_only_partitions_with_removed_rows(
    monthly, dated
):
    monthly.overwrite(
        dated(("stays", 5, JAN), ("moves", 5, FEB), ("gets a date", 5, None))
    )
    initial_locations = set(monthly.locations())
    updates_df = dated(
        ("stays", 5, JAN), ("moves", 1, MAR), ("gets a date", 1, MAR), ("new", 1, JAN)
    )
    replace_matching_rows(monthly, updates_df.select("key"), updates_df, ["key"])

    assert sorted_rows(monthly.read()) == sorted_rows(updates_df)
    assert [
        Path(location).name for location in initial_locations & set(monthly.locations())
    ] == ["month=1"]

    version = monthly.version()
    replace_matching_rows(monthly, updates_df.select("key"), updates_df, ["key"])
    assert monthly.version() == version


def test_merge_rewrites_only_directories_with_replaced_rows(lake, dated):
    bucketed = lake.bucketed("silver", "numbers", "key")
    bucketed.overwrite(dated(*((f"old {n}", 5, JAN) for n in range(200))))
    initial_locations = set(bucketed.locations())
    merge(bucketed, dated(("new", 5, FEB)), ["key"])
    updates_df = dated(("new", 1, MAR), ("old 7", 9, MAR))
    merge(bucketed, updates_df, ["key"])
    assert as_rows(bucketed.read().filter("day > '2023-01-15'")) == [("new", 1, MAR)]
    assert (
        initial_locations < set(bucketed.locations())
        and len(bucketed.locations()) == len(initial_locations) + 1
    )

    version = bucketed.version()
    merge(bucketed, updates_df, ["key"])
    assert bucketed.version() == version


def test_merge_preserves_all_keys_after_bucket_count_change(spark, lake, dated):
    lake.bucketed("silver", "numbers", "key").overwrite(
        dated(*((str(n), 5, JAN) for n in range(50)))
    )
    with settings(spark, {"spark.shopstrata.buckets": "3"}):
        merge(lake.bucketed("silver", "numbers", "key"), dated(("7", 1, JAN)), ["key"])
    assert (
        sorted(row.value for row in lake.read("silver", "numbers").collect())
        == [1] + [5] * 49
    )


def test_overwrite_and_merge_do_not_sort_on_write(spark, lake):
    df = spark.range(5000, numPartitions=1).selectExpr("id", "5 AS value")
    bucketed = lake.bucketed("silver", "numbers", "id")
    with executed_plans(spark) as plans:
        bucketed.overwrite(df)
        merge(bucketed, spark.sql("SELECT 7L AS id, 1 AS value"), ["id"])
    write_plans = [plan for plan in plans if "__partition_columns" in plan]
    assert len(write_plans) == 2 and not [
        plan for plan in write_plans if " Sort " in plan
    ]
    assert sorted_rows(bucketed.read()) == [
        (n, 1 if n == 7 else 5) for n in range(5000)
    ]


def test_rejects_columns_that_collide_with_partition_columns(table, monthly, dated):
    df = dated(("a", 1, JAN))
    table.overwrite(df.withColumnRenamed("key", "write"))
    assert as_rows(table.read()) == [("a", 1, JAN)]
    for target, reserved_name in [
        (table, "_write"),
        (monthly, "Year"),
        (monthly, "month"),
    ]:
        with pytest.raises(ValueError, match=reserved_name):
            target.overwrite(df.withColumnRenamed("value", reserved_name))


def test_merge_supports_previously_unpartitioned_table(table, monthly, dated):
    table.overwrite(dated(("a", 5, JAN), ("b", 5, FEB), ("c", 5, FEB)))
    merge(monthly, dated(("b", 1, FEB)), ["key"])
    assert sorted_rows(table.read()) == [("a", 5, JAN), ("b", 1, FEB), ("c", 5, FEB)]


def test_failed_merge_leaves_target_intact(monthly, dated):
    monthly.overwrite(dated(("a", 5, JAN)))
    with pytest.raises(Exception, match="feed broke"):
        failing_df = dated(("a", 1, JAN)).selectExpr(
            "key", "int(raise_error('feed broke')) AS value", "day"
        )
        merge(monthly, failing_df, ["key"])
    assert as_rows(monthly.read()) == [("a", 5, JAN)]


def test_small_appends_are_compacted_automatically(monthly, dated):
    monthly.max_folders = 3
    for n in range(5):
        merge(monthly, dated((str(n), n, JAN)), ["key"])
    assert monthly.read().count() == 5
    assert len(monthly.locations()) == 2


def test_batch_append_stays_idempotent_after_compaction(spark, table):
    for batch_id in ("job/0", "job/1", "job/1"):
        append_batch_idempotent(table, spark.range(2), batch_id)
    table.compact()
    append_batch_idempotent(table, spark.range(2), "job/1")
    assert table.read().count() == 4
    assert len(table.locations()) == 1


def test_locations_expire_only_when_unreferenced_by_retained_versions(monthly, dated):
    monthly.overwrite(dated(("a", 5, JAN), ("b", 5, FEB)))
    merge(monthly, dated(("b", 1, FEB)), ["key"])
    assert monthly.expired_locations(keep_versions=2) == []
    (expired,) = monthly.expired_locations(keep_versions=1)
    assert expired.endswith("month=2") and expired not in monthly.locations()


def test_add_to_totals_is_idempotent_and_drops_zero_count_groups(spark, table):
    first_df = spark.createDataFrame(
        [("a", 1), ("a", 1), (None, 1)], "name string, items int"
    )
    second_df = spark.createDataFrame([("a", -2), (None, 1)], "name string, items int")
    for batch_id, batch_df in [
        ("job/0", first_df),
        ("job/1", second_df),
        ("job/1", second_df),
    ]:
        add_to_totals(table, batch_df, ["name"], batch_id)
    assert as_rows(table.read()) == [(None, 2)]


def test_compaction_merges_small_files_and_keeps_large_ones(spark, table):
    df = (
        spark.range(20_000, numPartitions=1)
        .union(spark.range(6, numPartitions=3))
        .selectExpr("sha1(string(id))")
    )
    table.overwrite(df.toDF("digest"))
    table.append(table.read().limit(1))
    expected_rows = sorted_rows(table.read())
    large_file = max(table.data_files(), key=table.data_files().get)

    table.compact(target_bytes=500_000)
    assert not [
        location
        for location in table.expired_locations(1)
        if large_file.startswith(Path(location).name)
    ]
    assert table.purge() == []
    assert (
        large_file in table.data_files()
        and len(list(Path(table.path).rglob("*.parquet"))) == 2
    )
    assert sorted_rows(table.read()) == expected_rows
    version = table.version()
    table.compact(target_bytes=500_000)
    assert table.version() == version


def test_compaction_preserves_partitions_and_recovers_from_failed_commit(
    monthly, dated, monkeypatch
):
    for key in "abc":
        monthly.append(dated((key, 1, JAN), (key.upper(), 1, FEB)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(monthly, "_publish", lambda version: 1 / 0)
        monthly.compact()
    assert len(monthly.data_files()) == 6
    monthly.compact()
    assert (
        len(monthly.data_files()) == 2
        and monthly.read_partitions([202302]).count() == 3
    )


def test_purge_reports_but_does_not_delete_files_from_previous_runs(
    spark, table, monkeypatch
):
    table.overwrite(spark.range(3, numPartitions=1))
    monkeypatch.setattr(tables, "_own_writes", {})
    table.overwrite(spark.range(1))
    (stale_path,) = table.purge()
    assert Path(stale_path).exists()


def test_small_files_are_listed_read_and_purged_at_directory_level(
    spark, table, monkeypatch
):
    table.overwrite(spark.range(40, numPartitions=40))
    removed, real_remove = [], ManagedFolder.remove
    monkeypatch.setattr(
        ManagedFolder,
        "remove",
        lambda self, name="": removed.append(name) or real_remove(self, name),
    )
    monkeypatch.setattr(
        Folder, "file_sizes", lambda self: pytest.fail("walked file by file")
    )
    with executed_plans(spark) as plans:
        table.compact()
    assert not [plan for plan in plans if "entries]" in plan]
    assert table.purge() == [] and removed == [""]
    assert len(list(Path(table.path).rglob("*.parquet"))) == 1
    assert sorted_rows(table.read()) == [(n,) for n in range(40)]


def test_purge_reports_orphan_files_from_interrupted_writes(spark, table):
    table.overwrite(spark.range(1))
    orphan_file = (
        Path(table.path)
        / "data/_write=v2_crashed/_temporary/0/_temporary/attempt/part-0.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(b"PAR1")  # Simulate a partially written Parquet file.
    assert table.purge() == [str(orphan_file)] and orphan_file.exists()
