"""Skew-tolerant equi-joins.

No table has a broadcast hint: Spark broadcasts a side if it is small enough, and otherwise shuffles
both sides and lets adaptive query execution (AQE) split skewed partitions. However, AQE skips the
split when the join shares its partitioning with an upstream or downstream aggregate, such as the
deduplication of a dimension. These joins add one bit of the key's hash to the join key, forcing a
dedicated shuffle whose partitions can always be split.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shopstrata.functions.sql import column_list, quoted
from shopstrata.operators.frames import project, summarize, union_all

MAX_BROADCAST_HASHES = 8_000_000
# Several times the size of a join hash table entry, to leave headroom for concurrent jobs.
_HEAP_BYTES_PER_HASH = 500


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed or mostly null, to ``lookup``. Null keys never match."""
    join_key = [on] if isinstance(on, str) else list(on)
    hash_bit_expr = f"xxhash64({column_list(join_key)}) < 0 AS _route"
    left = rows.selectExpr("*", hash_bit_expr)
    right = lookup.selectExpr("*", hash_bit_expr)
    return left.join(right, ["_route", *join_key], how).drop("_route")


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches and definite non-matches on the columns of ``keys``.

    Only key hashes are broadcast and ``rows`` is not shuffled, so a subsequent exact join shuffles
    just the candidates. Key cardinality is estimated first: if there are too many keys to broadcast
    or for the filter to be selective, all rows are returned as candidates. Both inputs are scanned
    more than once.
    """
    cast_keys = project(
        keys,
        **{c: f"try_cast({quoted(c)} AS {dict(rows.dtypes)[c]})" for c in keys.columns},
    )
    hash_expr = f"hash({column_list(keys.columns)})"
    key_hashes = project(cast_keys, _wanted=hash_expr)
    all_hashes = union_all([key_hashes, project(rows, _held=hash_expr)])
    counts = summarize(
        all_hashes,
        [],
        wanted="approx_count_distinct(_wanted)",
        held="approx_count_distinct(_held)",
    )
    ((filter_key_count, input_key_count),) = counts.collect()
    max_heap_bytes = rows.sparkSession._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if filter_key_count >= min(
        input_key_count / 2, MAX_BROADCAST_HASHES, max_heap_bytes / _HEAP_BYTES_PER_HASH
    ):
        return rows, rows.limit(0)
    key_hashes = broadcast(key_hashes.distinct())
    join_condition = expr(f"{hash_expr} = _wanted")
    return rows.join(key_hashes, join_condition, "left_semi"), rows.join(
        key_hashes, join_condition, "left_anti"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``rows`` to ``keys`` on all columns of ``keys``. Null keys never match."""
    candidates, _ = split_by_keys(rows, keys)
    return project(
        lookup_join(candidates, keys, keys.columns, "left_semi"), *rows.columns
    )


def lookup_as_of(rows: DataFrame, periods: DataFrame, on: str, at: str) -> DataFrame:
    """Left-join each row to its key's validity period as of the timestamp in column ``at``.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, or null for an open period.
    """
    join_key, timestamp_col = quoted(on), quoted(at)
    join_condition = (
        f"xxhash64({join_key}) = xxhash64(_key) AND {join_key} = _key"
        f" AND {timestamp_col} >= valid_from AND (valid_to IS NULL OR {timestamp_col} < valid_to)"
    )
    return rows.join(
        periods.withColumnRenamed(on, "_key"), expr(join_condition), "left"
    ).drop("_key")
