"""Profile the raw sources before writing or changing a cleaning rule."""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import literal, concat_matching_names
from shopstrata.operators.dedup import drop_incomplete, split_duplicate_candidates
from shopstrata.operators.frames import project, summarize, union_all
from shopstrata.operators.profile import profile_text_columns
from shopstrata.plans.layers import open_layers
from shopstrata.runtime import materialize
from shopstrata.sources.manifest import SOURCES, Source


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, lengths and the most frequent value."""
    layers = open_layers(spark, data_dir)
    return profile_text_columns({name: layers.bronze(name) for name in SOURCES})


def _find_key_conflicts(raw_df: DataFrame, source: Source) -> DataFrame:
    # Duplicate keys are rare, so count key hashes to find candidates before comparing any strings.
    candidates_df, _ = split_duplicate_candidates(
        drop_incomplete(raw_df, source.key), source.key, materialize
    )
    versions = summarize(candidates_df, raw_df.columns, copies="count(*)")
    conflict_conditions = {
        column: f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        for column in raw_df.columns
        if column not in source.key
    }
    key_stats = summarize(
        versions,
        source.key,
        row_count="sum(copies)",
        version_count="count(*)",
        differing_columns=concat_matching_names(conflict_conditions),
    )
    key_1, key_2, *_ = *source.key, "string(NULL)"
    return project(
        key_stats.filter("version_count > 1"),
        table_name=literal(source.name),
        key_1=key_1,
        key_2=key_2,
        row_count="row_count",
        version_count="version_count",
        differing_columns="differing_columns",
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting raw rows, where deduplication loses information.

    Rows are compared as raw strings. ``version_count`` is the number of distinct rows per key, and
    ``differing_columns`` lists the columns with conflicting values.
    """
    layers = open_layers(spark, data_dir)
    keyed_sources = (source for source in SOURCES.values() if source.key)
    return union_all(
        _find_key_conflicts(layers.bronze(source.name), source)
        for source in keyed_sources
    )
