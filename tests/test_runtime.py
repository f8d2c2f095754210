import time
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from shopstrata.runtime import (
    ScratchSpace,
    TableJobError,
    for_each_table,
    get_shared_dir,
)
from tests.support import executed_plans


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(mock_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )


def test_shared_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_scratch_space_removes_only_its_own_directory(spark):
    with ScratchSpace(spark) as outer:
        materialized_df = outer.keep(spark.range(3))
        with ScratchSpace(spark) as inner:
            assert inner.keep(materialized_df).count() == 3
        assert not inner.exists()
        assert (
            outer.path.startswith(get_shared_dir(spark))
            and materialized_df.count() == 3
        )


def test_task_retry_does_not_duplicate_rows_or_inflate_row_count(spark, lake):
    def fail_late_on_first_attempt(value):
        if value % 5000 == 4990 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return value

    df = spark.range(10_000, numPartitions=2).select(
        udf(fail_late_on_first_attempt, "long")("id").alias("id")
    )
    table = lake.table("silver", "numbers")
    assert (
        table.overwrite(df)
        == table.read().count()
        == table.read().distinct().count()
        == 10_000
    )


def test_concurrent_table_jobs_inherit_caller_job_description(spark, lake):
    def build_table(name):
        return lake.table("silver", name).overwrite(
            spark.range(3).toDF(f"id_of_{name}")
        )

    with executed_plans(spark, "two tables") as plans:
        for_each_table(spark, "silver", ["one", "other"], build_table)
    write_plans = "\n".join(
        plan for plan in plans if "InsertIntoHadoopFsRelation" in plan
    )
    assert "id_of_one" in write_plans and "id_of_other" in write_plans


def test_failure_skips_pending_table_jobs(spark):
    started = []

    def build_table(name):
        started.append(name)
        if name == "second":
            raise OSError("no space left")

    with pytest.raises(
        TableJobError, match="silver stopped at table second: no space left"
    ):
        for_each_table(
            spark, "silver", ["first", "second", "third"], build_table, at_once=1
        )
    assert started == ["first", "second"]


def test_failure_cancels_running_table_jobs(spark):
    slow_df = spark.range(600, numPartitions=1).selectExpr(
        "reflect('java.lang.Thread', 'sleep', 100L)"
    )
    finished = []

    def build_table(name):
        if name == "slow":
            slow_df.collect()
            finished.append(name)
            return
        while (
            not spark.sparkContext.statusTracker().getActiveJobsIds() and not finished
        ):
            time.sleep(0.05)
        raise OSError("no space left")

    with pytest.raises(TableJobError, match="table broken: no space left"):
        for_each_table(spark, "gold", ["slow", "broken"], build_table)
    assert not finished
