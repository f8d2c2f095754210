"""Exact text deduplication using collision-free block ids instead of hashes.

Texts are split into fixed-size blocks, which are sorted so that equal blocks get the same integer id
(the ``name`` column). Adjacent ids are then paired and assigned new ids in the same way, until each
document has a single id (Karp, Miller and Rosenberg, 1972). That id and its level uniquely identify
the text. The texts are shuffled once, and each subsequent level is half the size of the previous one.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from shopstrata.llm.corpus import documents, collapse_whitespace
from shopstrata.llm.tasks import Batches, map_batches
from shopstrata.operators.frames import (
    derive,
    observe_metrics,
    project,
    summarize,
    union_all,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import ScratchSpace, materialize

_IDS_PER_TASK = 1 << 36
_POSITION_COLUMNS = ("doc_id", "slot", "n_slots")
_KEY_ID_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_POSITION_COLUMNS, "name"), pa.int64()),
        "border_key": pa.binary(),
    }
)


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its bytes as ``key``. Empty text produces one empty block."""
    encoded = project(collapse_whitespace(docs), "doc_id", content="binary(text)")
    with_block_count = derive(
        encoded, n_slots=f"greatest(1, ceil(length(content) / {block_bytes}))"
    )
    exploded = with_block_count.selectExpr(
        "*", "explode(sequence(0, n_slots - 1)) AS slot"
    )
    return project(
        exploded,
        *_POSITION_COLUMNS,
        key=f"substring(content, slot * {block_bytes} + 1, {block_bytes})",
    )


def _pair_adjacent_ids(key_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into one ``key``. An unpaired trailing id forms its own key."""
    paired = derive(
        key_ids, side="slot % 2", slot="slot DIV 2", n_slots="(n_slots + 1) DIV 2"
    )
    pair_exprs = "max(IF(side = 0, name, NULL)), max(IF(side = 1, name, NULL))"
    return summarize(
        paired, _POSITION_COLUMNS, key=f"binary(concat_ws(' ', {pair_exprs}))"
    )


def _number_sorted_keys(batches: Batches) -> Batches:
    """Assign ids to a sorted partition's distinct keys, emitting possible boundary keys as ``border_key``."""
    last_id = TaskContext.get().partitionId() * _IDS_PER_TASK
    last_key = None
    for batch in filter(len, batches):
        keys = batch["key"].cast(pa.binary())
        hashes = batch["route"].to_numpy()
        is_new = np.append(
            keys[0].as_py() != last_key, pc.not_equal(keys[1:], keys[:-1])
        )
        key_ids = last_id + np.cumsum(is_new)
        is_boundary = is_new & ((hashes == hashes[0]) | (hashes == hashes[-1]))
        boundary_keys = pc.if_else(is_boundary, keys, None)
        yield pa.record_batch(
            [*batch.select(_POSITION_COLUMNS).columns, key_ids, boundary_keys],
            schema=_KEY_ID_SCHEMA,
        )
        last_id, last_key = key_ids[-1], keys[-1].as_py()


def _assign_key_ids(keyed: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int]:
    """Replace each ``key`` with its id in ``name``. Also return the maximum number of ids per document.

    Sorting by hash first only keeps the range bounds small; equality is decided by the full key.
    A hot key can span several range partitions, each of which assigns it a different id. These
    aliases occur only at partition boundaries, so their number is bounded by the partition count.
    """
    partitioned = derive(keyed, route="xxhash64(key)").repartitionByRange(
        "route", "doc_id", "slot"
    )
    numbered = map_batches(
        partitioned.sortWithinPartitions("route", "key"),
        _number_sorted_keys,
        _KEY_ID_SCHEMA,
    )
    numbered, metrics = observe_metrics(numbered, widest="coalesce(max(n_slots), 0)")
    numbered = scratch.keep(numbered)
    boundary_rows = numbered.filter("border_key IS NOT NULL")
    aliases = project(
        boundary_rows, "name", agreed="min(name) OVER (PARTITION BY border_key)"
    )
    resolved = numbered.join(
        broadcast(aliases.filter("name <> agreed")), "name", "left"
    )
    return (
        project(resolved, *_POSITION_COLUMNS, name="coalesce(agreed, name)"),
        metrics.get["widest"],
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Assign a content id (``level``, ``name``) that documents share if and only if their texts are equal.

    Each run of whitespace counts as one space. Ids are comparable only within a single call.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    keyed = _split_into_blocks(documents(docs), block_bytes)
    level_results = []
    with ScratchSpace(docs.sparkSession) as scratch:
        while True:
            key_ids, max_slots = _assign_key_ids(keyed, scratch)
            level_results.append(
                project(
                    key_ids.filter("n_slots = 1"),
                    "doc_id",
                    "name",
                    level=str(len(level_results)),
                )
            )
            if max_slots <= 1:
                return materialize(union_all(level_results))
            keyed = _pair_adjacent_ids(key_ids.filter("n_slots > 1"))


def exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return ``keep_id`` (the smallest id with equal text), ``group_size`` and ``kept`` per document.

    Texts are compared after collapsing each run of whitespace to one space. Null and empty texts
    form one group, and whitespace-only texts form another. Very long texts only require more
    levels. Rows with a null id are dropped, duplicate ids count once, other columns are ignored,
    and empty input produces no rows.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = summarize(
        content_ids, ["level", "name"], keep_id="min(doc_id)", group_size="count(*)"
    )
    members = lookup_join(content_ids, groups, ["level", "name"], "inner")
    return project(members, "doc_id", "keep_id", "group_size", kept="doc_id = keep_id")
