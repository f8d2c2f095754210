"""Deduplicate repeated runs of lines using only DataFrame operations.

Each document is encoded as a sequence of line ids. In the suffix array of these sequences, all
occurrences of a run are adjacent: they form an interval whose longest common prefixes (LCP) are
at least as long as the run. The earliest occurrence in each interval is kept and the rest are removed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopstrata.llm.corpus import (
    documents,
    join_annotations,
    block_filter_pushdown,
    trim_whitespace,
)
from shopstrata.llm.suffix_array import build_suffix_array
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals
from shopstrata.runtime import ScratchSpace, materialize

_LINES = "split(text, '\\n', -1)"


def _find_duplicate_lines(docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each occurrence of a duplicated line, with its line id and position among non-blank lines.

    A repeated run cannot contain a unique line, so unique lines are excluded from the suffix array.
    """
    non_blank_expr = (
        f"array_remove(transform({_LINES}, line -> {trim_whitespace('line')}), '')"
    )
    lines = docs.selectExpr(
        "doc_id", f"posexplode({non_blank_expr}) AS (position, line)"
    )
    hash_exprs = {"high": "xxhash64(line)", "low": "xxhash64('low', line)"}
    lines = scratch.keep(project(lines, "doc_id", "position", **hash_exprs))
    duplicates = summarize(lines, list(hash_exprs), copies="count(*)").filter(
        "copies > 1"
    )
    ids = project(
        duplicates.sortWithinPartitions(*hash_exprs),
        *hash_exprs,
        symbol="monotonically_increasing_id()",
    )
    return lookup_join(lines, ids, list(hash_exprs), "inner").select(
        "doc_id", "position", "symbol"
    )


def _find_later_occurrences(suffixes: DataFrame, min_lines: int) -> DataFrame:
    """Return all but the earliest occurrence in each maximal interval with an LCP of at least ``min_lines``."""
    members = add_running_totals(
        suffixes, [], ["place"], interval_id=f"IF(lcp < {min_lines}, 1, 0)"
    )
    intervals = summarize(
        members,
        ["interval_id"],
        shared=f"min(IF(lcp >= {min_lines}, lcp, NULL))",
        earliest="min(struct(doc_id, position))",
    )
    duplicates = lookup_join(
        members, intervals.filter("shared IS NOT NULL"), "interval_id", "inner"
    )
    duplicates = duplicates.filter("struct(doc_id, position) <> earliest")
    return project(
        duplicates,
        "doc_id",
        "position",
        stop="position + shared",
        source_id="earliest.doc_id",
    )


def _merge_duplicate_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate ranges into one ``runs`` array per document."""
    window_prefix = (
        "PARTITION BY doc_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    flagged = derive(
        duplicates,
        opens=f"position > coalesce(max(stop) OVER ({window_prefix} 1 PRECEDING), -1)",
    )
    with_run_ids = derive(
        flagged, run=f"count_if(opens) OVER ({window_prefix} CURRENT ROW)"
    )
    runs = summarize(
        with_run_ids,
        ["doc_id", "run"],
        start="min(position)",
        stop="max(stop)",
        source_id="min_by(source_id, position)",
    )
    return summarize(
        runs,
        ["doc_id"],
        runs="sort_array(collect_list(struct(start, stop, source_id)))",
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove each run of at least ``min_lines`` lines that also starts at an earlier position.

    Occurrences are ordered by document id, then by position. Lines are split on LF, trimmed and
    compared by a 128-bit hash. Blank lines do not count toward or interrupt a run, and are removed
    only when they fall inside one. By default, every repeat of a line is removed. A larger
    ``min_lines`` preserves shorter runs, even if they make up an entire document.

    Returns one row per document with the remaining ``text``, ``n_lines`` (before removal),
    ``n_removed`` and ``removed``. Each entry in ``removed`` has a run's zero-based ``first_line``
    and ``last_line``, and the ``source_id`` of the document where the start of the run first occurs.

    Null or empty text counts as one blank line, and a fully duplicated document is kept with blank
    text. Very long repeats need one extra pass each time their length doubles. Rows with a null id
    are dropped, duplicate ids count once, extra columns not in ``carry`` are ignored, and empty
    input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    docs = documents(docs, carry)
    with ScratchSpace(docs.sparkSession) as scratch:
        suffixes = scratch.keep(
            build_suffix_array(_find_duplicate_lines(docs, scratch), scratch)
        )
        runs = materialize(
            _merge_duplicate_runs(_find_later_occurrences(suffixes, min_lines))
        )

    df = derive(join_annotations(docs, runs, "left"), lines=_LINES)
    df = derive(df, numbers="sequence(0, size(lines) - 1)")
    df = derive(
        df,
        filled=f"IF(runs IS NULL, NULL, filter(numbers, n -> {trim_whitespace('lines[n]')} <> ''))",
    )
    line_range_expr = "struct(filled[run.start] AS first_line, filled[run.stop - 1] AS last_line, run.source_id)"
    df = derive(
        df, removed=f"coalesce(transform(runs, run -> {line_range_expr}), array())"
    )
    removed_lines_expr = (
        "flatten(transform(removed, run -> sequence(run.first_line, run.last_line)))"
    )
    df = derive(df, staying=f"array_except(numbers, {removed_lines_expr})")
    df = derive(
        df,
        text="IF(runs IS NULL, text, array_join(transform(staying, n -> lines[n]), '\\n'))",
        n_lines="bigint(size(lines))",
        n_removed="bigint(size(lines) - size(staying))",
    )
    return block_filter_pushdown(
        df.select(*docs.columns, "n_lines", "n_removed", "removed")
    )
