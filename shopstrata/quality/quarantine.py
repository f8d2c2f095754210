"""Quarantine the source rows dropped during cleaning, along with the rejection reason."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import all_not_null, column_list
from shopstrata.operators.dedup import deduplicate_by_key
from shopstrata.operators.frames import derive, observe_metrics, project, summary_frame
from shopstrata.operators.joins import lookup_join
from shopstrata.plans.layers import open_layers
from shopstrata.plans.silver import BronzeReader, translate_categories, parse_columns
from shopstrata.runtime import for_each_table
from shopstrata.sources.lakehouse import Lakehouse
from shopstrata.sources.manifest import CATEGORY_NAMES, PRODUCTS, SOURCES

OUTCOMES = ("invalid", "null_key", "duplicate", "kept")


def classify_rows(bronze: BronzeReader, name: str) -> DataFrame:
    """Return the original rows of a bronze table with their cleaning outcome in ``reason``.

    Rows are identified by Parquet file and row index, which distinguishes exact duplicates and is
    stable across task retries. The row to keep for each duplicate key is selected by aggregation
    and joined back, so the rows of a hot key are never shuffled to a single task.
    """
    source, raw_df = SOURCES[name], bronze(name)
    key = source.key or raw_df.columns
    df = derive(
        raw_df,
        _place="struct(xxhash64(_metadata.file_path), _metadata.row_index)",
        _original=f"struct({column_list(raw_df.columns)})",
    )
    rejection = f"""CASE WHEN NOT coalesce({source.check}, false) THEN 'invalid'
                         WHEN NOT ({all_not_null(*key)}) THEN 'null_key' END"""
    df = derive(parse_columns(df, source), _rejection=rejection)

    valid_df = project(df.filter("_rejection IS NULL"), *raw_df.columns, "_place")
    if source is PRODUCTS:
        valid_df = translate_categories(valid_df, bronze(CATEGORY_NAMES.name), "_place")
    duplicate_keys = deduplicate_by_key(
        derive(valid_df, _copies="1"), key, summed=["_copies"]
    ).filter("_copies > 1")

    joined_df = lookup_join(df, project(duplicate_keys, *key, _survivor="_place"), key)
    reason = "coalesce(_rejection, IF(_place <> _survivor, 'duplicate', 'kept'))"
    return joined_df.selectExpr("_original.*", f"{reason} AS reason")


def silver_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the rejected rows of all nine sources and return row counts by source and outcome.

    Each row gets the first matching outcome: it fails the source's check, has a null key column,
    is dropped as a duplicate, or is kept. The four counts sum to the source's row count.
    """
    layers = open_layers(spark, data_dir)
    lake = Lakehouse(spark, out_dir)

    def quarantine_source(name: str) -> tuple:
        classified_df, counts = observe_metrics(
            classify_rows(layers.bronze, name),
            **{outcome: f"count_if(reason = '{outcome}')" for outcome in OUTCOMES},
        )
        lake.table("quarantine", name).overwrite(
            classified_df.filter("reason <> 'kept'")
        )
        return name, *counts.get.values()

    return summary_frame(
        spark,
        for_each_table(spark, "quarantine", SOURCES, quarantine_source).values(),
        "table_name string, "
        + ", ".join(f"{outcome}_rows bigint" for outcome in OUTCOMES),
    )
