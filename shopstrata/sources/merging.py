"""Upserts into versioned tables.

A merge reads only the partitions affected by its batch. It rewrites only the directories with
updated or deleted rows, and appends rows with new keys. Changes are committed atomically as one new
version, so a failure leaves the table unchanged.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from shopstrata.operators.changes import (
    difference,
    drop_change_metadata,
    compute_upsert_changes,
    with_changes,
)
from shopstrata.operators.dedup import SurvivorRule, deduplicate_by_key, smallest_row
from shopstrata.operators.frames import observe_metrics, project, summarize, union_all
from shopstrata.operators.joins import semi_join, split_by_keys
from shopstrata.runtime import TABLE_CODEC, ScratchSpace
from shopstrata.sources.tables import PartitionedTable, Table

log = logging.getLogger(__name__)


def apply_changes(
    table: PartitionedTable,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    before_commit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Apply a change set to a table. An empty change set writes nothing unless it adds columns.

    ``before_commit`` is called with the change set first. If the job fails between the callback and
    the commit, the table is unchanged, so a retry computes the same changes.
    """
    changes_df, observation = observe_metrics(
        changes_df,
        added="count_if(_sign > 0)",
        removed="count_if(_sign < 0)",
        folders="collect_set(IF(_sign < 0, _folder, NULL))",
    )
    with ScratchSpace(table.spark) as scratch:
        changes_df = scratch.keep(changes_df, TABLE_CODEC)
        metrics = observation.get
        if before_commit:
            before_commit(changes_df.drop("_folder"))
        if (
            metrics["added"]
            or metrics["removed"]
            or drop_change_metadata(changes_df).columns != table.columns()
        ):
            folders = set(metrics["folders"]) | table.fragments()
            existing_df = table.read_folders(folders)
            removed_keys_df = project(changes_df.filter("_sign < 0"), key_columns[0])
            candidates_df, unchanged_df = (
                split_by_keys(existing_df, removed_keys_df)
                if metrics["removed"]
                else (existing_df, None)
            )
            table.replace_folders(
                folders,
                with_changes(candidates_df, changes_df, key_columns),
                unchanged_df,
            )
    log.info(
        "%s: %d rows added, %d removed",
        table.path,
        metrics["added"],
        metrics["removed"],
    )


def stage_batch(
    table: PartitionedTable, df: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, set[int]]:
    """Materialize a batch and collect the table partitions it affects in a single pass."""
    df, observation = observe_metrics(
        df, partitions=f"collect_set({table.partition_key})"
    )
    return scratch.keep(df, TABLE_CODEC), set(observation.get["partitions"])


def merge(
    table: PartitionedTable,
    incoming_df: DataFrame,
    key_columns: Sequence[str],
    survivor_rule: SurvivorRule = smallest_row,
    before_commit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Upsert ``incoming_df``, using ``survivor_rule`` to select one existing or incoming row per key.

    All rows with the same key must be in the same partition, as in a table bucketed by that key.
    """
    if not table.exists() and not before_commit:
        table.overwrite(deduplicate_by_key(incoming_df, key_columns, survivor_rule))
        return
    table.create(incoming_df.schema)
    with ScratchSpace(table.spark) as scratch:
        incoming_df, partitions = stage_batch(table, incoming_df, scratch)
        candidates_df, _ = split_by_keys(
            table.read_partitions(partitions), project(incoming_df, key_columns[0])
        )
        changes_df = compute_upsert_changes(
            candidates_df, incoming_df, key_columns, survivor_rule
        )
        apply_changes(table, changes_df, key_columns, before_commit)


def replace_matching_rows(
    table: PartitionedTable,
    match_keys_df: DataFrame,
    replacement_df: DataFrame,
    key_columns: Sequence[str],
) -> None:
    """Replace the rows matching ``match_keys_df`` with ``replacement_df``, across all partitions.

    Rows can move between partitions, so matches are located by scanning only the join keys and the
    partition column. Full rows are read only from matching partitions, and only changes are written.
    """
    partitions = table.partitions_of(semi_join(table.read(), match_keys_df))
    existing_df = semi_join(table.read_partitions(partitions), match_keys_df)
    apply_changes(table, difference(existing_df, replacement_df), key_columns)


def append_new(table: PartitionedTable, df: DataFrame, id_column: str) -> None:
    """Append rows whose ID is not yet in the table. Rows with the same ID must share a partition."""
    table.create(df.schema)
    with ScratchSpace(table.spark) as scratch:
        df, partitions = stage_batch(table, df, scratch)
        existing_ids_df = table.read_partitions(partitions).select(id_column).distinct()
        new_df = df.join(existing_ids_df, id_column, "left_anti").select(*df.columns)
        if not new_df.isEmpty():
            table.append(new_df)


def append_batch_idempotent(table: Table, df: DataFrame, batch_id: str) -> None:
    """Append a micro-batch unless a previous attempt already committed it."""
    if not table.holds_batch(batch_id):
        table.append(df, batch_id)


def add_to_totals(
    table: Table, deltas_df: DataFrame, group_by: Sequence[str], batch_id: str
) -> None:
    """Apply a micro-batch's signed deltas to the stored totals exactly once.

    Every column not in ``group_by`` is summed, and groups whose totals are all 0 are removed.
    """
    if table.holds_batch(batch_id):
        return
    measures = [column for column in deltas_df.columns if column not in group_by]
    combined_df = union_all([deltas_df, table.read()]) if table.exists() else deltas_df
    totals_df = summarize(
        combined_df, group_by, **{name: f"sum({name})" for name in measures}
    )
    table.overwrite(
        totals_df.filter(" OR ".join(f"{name} <> 0" for name in measures)),
        batch=batch_id,
    )
