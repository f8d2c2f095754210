"""Build a suffix array with longest common prefix (LCP) lengths using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). Symbols are compared only for irreducible
LCP values, which cannot be derived from the previous suffix. This bounds the comparisons by n log n
(Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
"""

from pyspark.sql import DataFrame

from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.running import add_running_totals
from shopstrata.runtime import ScratchSpace

_POSITION_WINDOW = "PARTITION BY doc_id ORDER BY position"


def _init_suffixes(symbols: DataFrame) -> DataFrame:
    """Return each suffix with its length, sequence length, preceding symbol and initial rank."""
    with_sequence_ids = derive(
        symbols, sequence=f"position - row_number() OVER ({_POSITION_WINDOW})"
    )
    sequence_window = "PARTITION BY doc_id, sequence"
    return project(
        with_sequence_ids,
        "doc_id",
        "position",
        remaining=f"max(position) OVER ({sequence_window}) - position + 1",
        sequence_length=f"count(*) OVER ({sequence_window})",
        preceding=f"lag(symbol) OVER ({sequence_window} ORDER BY position)",
        rank="symbol",
        ranks="array(symbol)",
    )


def _prefix_doubling_step(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Rank suffixes by their first ``2 * prefix_len`` symbols, given ranks by the first ``prefix_len``.

    Only distinct rank pairs are sorted, so a frequent prefix contributes a single row. The sort is a
    total order, so a retried task assigns the same ranks.
    """
    has_next = f"remaining > {prefix_len}"
    paired = derive(
        suffixes,
        next_rank=f"IF({has_next}, lead(rank, {prefix_len}) OVER ({_POSITION_WINDOW}), -1)",
    )
    rank_cols = ["rank", "next_rank"]
    sorted_pairs = (
        paired.select(*rank_cols)
        .distinct()
        .repartitionByRange(*rank_cols)
        .sortWithinPartitions(*rank_cols)
    )
    ranked = lookup_join(
        paired,
        derive(sorted_pairs, new_rank="monotonically_increasing_id()"),
        rank_cols,
    )
    ranked = derive(
        ranked,
        rank="new_rank",
        ranks=f"IF({has_next}, array_append(ranks, new_rank), ranks)",
    )
    return ranked.select(*suffixes.columns)


def _rank_suffixes(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute each suffix's ``ranks`` for prefix lengths 1, 2, 4, ...; this array is its sort key.

    A sequence is finished once the prefix length covers it, so later passes process only the few long ones.
    """
    max_length = (
        summarize(suffixes, [], longest="max(sequence_length)").first().longest or 0
    )
    finished, prefix_len = [], 1
    while prefix_len < max_length:
        finished.append(suffixes.filter(f"sequence_length <= {prefix_len}"))
        suffixes = scratch.keep(
            _prefix_doubling_step(
                suffixes.filter(f"sequence_length > {prefix_len}"), prefix_len
            )
        )
        prefix_len *= 2
    return union_all([*finished, suffixes]).drop("rank", "sequence_length")


def _compute_lcp_bounds(sorted_suffixes: DataFrame) -> DataFrame:
    """Compute lower and upper bounds on each suffix's LCP with its predecessor from their matching ranks."""
    predecessors = project(sorted_suffixes, place="place + 1", other="struct(*)")
    pairs = derive(
        sorted_suffixes.join(predecessors, "place", "left"),
        equal_ranks="size(filter(ranks, (own, level) -> own = get(other.ranks, level)))",
        shorter="least(remaining, other.remaining)",
    )
    return project(
        pairs,
        "place",
        "doc_id",
        "position",
        other_id="other.doc_id",
        other_position="other.position",
        at_least="least(shorter, shiftleft(1L, equal_ranks) DIV 2)",
        at_most="least(shorter, shiftleft(1L, equal_ranks) - 1)",
        inherited="coalesce(preceding = other.preceding, false)",
    )


def _resolve_lcp_bounds(bounds: DataFrame, symbols: DataFrame) -> DataFrame:
    """Resolve irreducible LCP values by comparing the symbols between their lower and upper bounds."""
    steps = bounds.filter("at_least < at_most AND NOT inherited").selectExpr(
        "*", "explode(sequence(at_least, at_most - 1)) AS step"
    )
    unpivot_expr = "stack(2, doc_id, position + step, other_id, other_position + step) AS (doc_id, position)"
    step_symbols = steps.selectExpr("place", "at_most", "step", unpivot_expr).join(
        symbols, ["doc_id", "position"]
    )
    comparisons = summarize(
        step_symbols, ["place", "at_most", "step"], equal="min(symbol) = max(symbol)"
    )
    return summarize(comparisons, ["place"], compared="min(IF(equal, at_most, step))")


def build_suffix_array(symbols: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Sort all suffixes of the sequences in ``symbols`` (``doc_id``, ``position``, ``symbol`` >= 0).

    A sequence is a run of consecutive positions in one document. Each suffix, keyed by ``doc_id``
    and ``position``, gets ``place``, its 1-based index in the suffix array, and ``lcp``, the length
    of its common prefix with the previous entry. Ties are broken by ``doc_id`` and ``position``.
    """
    suffixes = scratch.keep(_init_suffixes(symbols))
    ranked = _rank_suffixes(suffixes, scratch)
    sorted_suffixes = add_running_totals(
        ranked, [], ["ranks", "doc_id", "position"], place="1"
    ).drop("place_total")
    bounds = scratch.keep(_compute_lcp_bounds(sorted_suffixes))
    resolved_lcps = _resolve_lcp_bounds(
        bounds, project(suffixes, "doc_id", "position", symbol="rank")
    )
    # Within a sequence, position + LCP never decreases, and is unchanged for a reducible (inherited) LCP.
    prefix_end = f"max(position + coalesce(compared, at_least)) OVER ({_POSITION_WINDOW} ROWS UNBOUNDED PRECEDING)"
    joined = bounds.join(resolved_lcps, "place", "left")
    return project(
        joined, "place", "doc_id", "position", lcp=f"int({prefix_end} - position)"
    )
