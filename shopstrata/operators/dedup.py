"""Deterministic deduplication.

The surviving row for each key is selected with an aggregate, so partial aggregation removes
duplicates before the shuffle and the result does not depend on row order or partitioning.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shopstrata.functions.sql import all_not_null, column_list, quoted
from shopstrata.operators.frames import derive, summarize
from shopstrata.operators.joins import split_by_keys

# Takes the non-key columns and returns an aggregate expression that yields the surviving row as a struct.
SurvivorRule = Callable[[Sequence[str]], str]


def _nulls_last_sort_keys(columns: Sequence[str]) -> list[str]:
    return [
        f"{quoted(column)} IS NULL AS _null_{i}, {quoted(column)}"
        for i, column in enumerate(columns)
    ]


def smallest_row(columns: Sequence[str]) -> str:
    """Return an aggregate that selects the first row ordered by ``columns``, ascending with nulls last."""
    return f"min(struct({', '.join(_nulls_last_sort_keys(columns))}))"


def latest_row(timestamp_col: str, sequence_col: str | None = None) -> SurvivorRule:
    """Return a rule that selects the row with the latest ``timestamp_col`` (a TIMESTAMP_NTZ).

    Ties are broken by the highest ``sequence_col``, then by the smallest row. Null timestamps and
    sequence numbers sort last.
    """
    descending_exprs = {
        timestamp_col: f"TIMESTAMP_NTZ '1970-01-01' - {timestamp_col}",
        sequence_col: f"~{sequence_col}",
    }

    def build_aggregate(columns: Sequence[str]) -> str:
        recency_keys = [
            f"{c} IS NULL AS _no_{c}, {expr} AS _age_{c}"
            for c, expr in descending_exprs.items()
            if c in columns
        ]
        return f"min(struct({', '.join([*recency_keys, *_nulls_last_sort_keys(columns)])}))"

    return build_aggregate


def unpack_struct(
    columns: Sequence[str], key: Sequence[str], struct_col: str
) -> list[str]:
    """Return expressions that rebuild a row from its key columns and a struct of its non-key columns."""
    return [
        quoted(name) if name in key else f"{struct_col}.{quoted(name)}"
        for name in columns
    ]


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    survivor_rule: SurvivorRule = smallest_row,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep one input row per key. Columns in ``summed`` are instead summed over all rows of the key."""
    payload_cols = [column for column in df.columns if column not in (*key, *summed)]
    aggregates = {column: f"sum({quoted(column)})" for column in summed}
    if payload_cols:
        aggregates["_row"] = survivor_rule(payload_cols)
    if not aggregates:
        return df.distinct()
    return summarize(df, key, **aggregates).selectExpr(
        *unpack_struct(df.columns, (*key, *summed), "_row")
    )


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[str], persist: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose key is guaranteed to be unique.

    Only key hashes are shuffled. ``persist`` must store the duplicate hashes for as long as the
    returned DataFrames are in use.
    """
    hashed = derive(df, _key_hash=f"xxhash64({column_list(key)})")
    duplicate_hashes = (
        summarize(hashed, ["_key_hash"], copies="count(*)")
        .filter("copies > 1")
        .select("_key_hash")
    )
    candidates, unique_rows = split_by_keys(hashed, persist(duplicate_hashes))
    return candidates.drop("_key_hash"), unique_rows.drop("_key_hash")


def drop_incomplete(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null in any key column, or in any column if no key is given."""
    return df.filter(all_not_null(*(key or df.columns)))


def enforce_unique_key(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null in the key and deduplicate by key. The key defaults to all columns."""
    return deduplicate_by_key(drop_incomplete(df, key), key or df.columns)
