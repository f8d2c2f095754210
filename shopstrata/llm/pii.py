"""Find and redact personal data by weak supervision, with DataFrame operations alone.

Patterns propose candidate spans, and regex, checksum, gazetteer and context labelers vote on each.
The counts of their vote patterns over the whole corpus yield the labelers' reliabilities and a span
classifier, which is applied as an expression. E-mail addresses, IPv4 addresses, card numbers and
international phone numbers are the base: they follow fixed rules, and the classifier only adds to them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shopstrata.functions.sql import literal, number
from shopstrata.llm.corpus import documents, join_annotations, block_filter_pushdown
from shopstrata.llm.label_model import estimate_reliabilities, fit_classifier
from shopstrata.llm.pii_labelers import PII_KINDS, LABELERS
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.runtime import ScratchSpace, materialize

_CONTEXT_CHARS = 40
FEATURES = {
    "introduced": f"before RLIKE {literal(r'[:=][^a-z0-9]{0,2}$')}",
    "ends_line": "after RLIKE '^[.]?([\\r\\n]|$)'",
    "letters_and_digits": "value RLIKE '[A-Za-z]' AND value RLIKE '[0-9]'",
    "is_long": "length(value) >= 16",
}


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the logistic classifier trained on their combined votes."""

    reliabilities: dict[str, float]
    intercept: float
    weights: dict[str, float]

    @property
    def probability(self) -> str:
        """The chance that a candidate is personal data, as an expression."""
        weighted_sum = " + ".join(
            f"{number(weight)} * {name}" for name, weight in self.weights.items()
        )
        return f"1 / (1 + exp(-({number(self.intercept)} + {weighted_sum})))"


def _case_by_kind(expressions: list[str]) -> str:
    return f"CASE kind_order {' '.join(f'WHEN {i} THEN {expr}' for i, expr in enumerate(expressions))} END"


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Find all matches of each PII pattern, with their offsets, in a single pass over the texts.

    Splitting a text on a pattern gives the gaps between matches, so offsets are a running sum of
    gap and match lengths. Only the matches and their context are shuffled.
    """
    hint_cols = {
        hint: f"hint_{i}"
        for i, hint in enumerate(dict.fromkeys(kind.hint for kind in PII_KINDS))
    }
    df = derive(
        docs,
        **{name: f"text RLIKE {literal(hint)}" for hint, name in hint_cols.items()},
    )
    extract_exprs, stack_args = {}, []
    for i, kind in enumerate(PII_KINDS):
        pattern = literal(kind.pattern)
        extract_exprs[f"found_{i}"] = (
            f"IF({hint_cols[kind.hint]}, regexp_extract_all(text, {pattern}, 0), array())"
        )
        stack_args.append(
            f"{i}, found_{i}, IF(size(found_{i}) > 0, split(text, {pattern}, -1), NULL)"
        )
    by_kind = derive(df, **extract_exprs).selectExpr(
        "doc_id",
        f"stack({len(PII_KINDS)}, {', '.join(stack_args)}) AS (kind_order, found, gaps)",
    )
    match_struct = (
        "struct(match AS value, i AS ordinal, length(gaps[i]) + length(match) AS advance,"
        f" lower(right(gaps[i], {_CONTEXT_CHARS})) AS before, left(gaps[i + 1], 2) AS after)"
    )
    matches = by_kind.selectExpr(
        "doc_id",
        "kind_order",
        f"inline(transform(found, (match, i) -> {match_struct}))",
    )
    window_spec = (
        "PARTITION BY doc_id, kind_order ORDER BY ordinal ROWS UNBOUNDED PRECEDING"
    )
    return derive(
        derive(matches, end=f"sum(advance) OVER ({window_spec})"),
        start="end - length(value)",
    )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return candidate spans with their labeler votes and features."""
    return project(
        _find_pattern_matches(documents(docs)),
        "doc_id",
        "kind_order",
        "start",
        "end",
        kind=_case_by_kind([literal(kind.name) for kind in PII_KINDS]),
        base=_case_by_kind([str(kind.base) for kind in PII_KINDS]),
        **{
            labeler: _case_by_kind([getattr(kind, labeler) for kind in PII_KINDS])
            for labeler in LABELERS
        },
        **{name: f"int({condition})" for name, condition in FEATURES.items()},
    )


def train_span_model(candidates: DataFrame) -> SpanModel:
    """Train on all candidates, aggregated into counts of the few thousand possible vote/feature patterns."""
    columns = ["base", *LABELERS, *FEATURES]
    patterns = np.array(
        sorted(candidates.groupBy(*columns).count().collect()), float
    ).reshape(-1, len(columns) + 1)
    is_base = patterns[:, 0] == 1
    counts = patterns[:, -1]
    votes, features = np.hsplit(patterns[:, 1:-1], [len(LABELERS)])
    # For base kinds the checksum is the ground truth, so exclude it when estimating checksum reliability.
    checksum_idx = LABELERS.index("checksum")
    known_labels = np.where(is_base, votes[:, checksum_idx] > 0, np.nan)
    votes[is_base, checksum_idx] = 0
    reliabilities = estimate_reliabilities(votes, counts, known_labels)
    intercept, *weights = fit_classifier(
        votes[~is_base], features[~is_base], counts[~is_base], reliabilities
    )
    return SpanModel(
        dict(zip(LABELERS, reliabilities)), intercept, dict(zip(columns[1:], weights))
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row per PII span: ``doc_id``, ``kind``, ``start``, ``end``, ``base`` and ``probability``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Base spans may overlap,
    with ``kind_order`` as the tiebreaker. The classifier adds a span only if it has at least one
    positive vote and is not contained in another span.

    Null and empty texts have no spans, and long texts are not truncated. Rows with a null id are
    dropped, ids are deduplicated, extra columns are ignored, and empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = scratch.keep(find_candidate_spans(docs))
        scored = derive(
            candidates,
            probability=f"IF(base, 1, {train_span_model(candidates).probability})",
        )
        is_likely_pii = f"greatest({', '.join(LABELERS)}) = 1 AND probability >= {number(threshold)}"
        accepted = scored.filter(f"IF(base, checksum = 1, {is_likely_pii})")
        preceding_window = "ORDER BY start, end DESC, kind_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        spans = derive(
            accepted,
            covered_to=f"max(end) OVER (PARTITION BY doc_id {preceding_window})",
        )
        spans = spans.filter("base OR end > coalesce(covered_to, 0)")
        return materialize(
            spans.select(
                "doc_id", "kind", "start", "end", "base", "probability", "kind_order"
            )
        )


def redact(
    docs: DataFrame, spans: DataFrame, carry_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``, and add ``n_redacted``.

    All documents are returned, and overlapping spans are merged into one placeholder. Input edge
    cases are handled as in ``find_personal_data``.
    """
    preceding_window = (
        "ORDER BY start, kind_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    spans = derive(
        spans,
        resume=f"coalesce(max(end) OVER (PARTITION BY doc_id {preceding_window}), 0)",
    )
    step_struct = "struct(resume, start, concat('[', upper(kind), ']') AS mark)"
    edits = summarize(
        spans,
        ["doc_id"],
        steps=f"sort_array(collect_list(IF(start >= resume, {step_struct}, NULL)))",
        tail="max(end)",
    )
    # Index into a character array to keep this linear; each substring call would rescan the text.
    df = derive(
        join_annotations(documents(docs, carry_cols), edits, "left"),
        chars="split(IF(tail > 0, text, NULL), '')",
    )
    gap_expr = "array_join(transform(sequence(step.resume, step.start - 1), i -> chars[int(i)]), '')"
    segments_expr = f"transform(steps, step -> IF(step.resume < step.start, {gap_expr}, '') || step.mark)"
    redacted_expr = (
        f"array_join({segments_expr} || slice(chars, int(tail) + 1, size(chars)), '')"
    )
    df = derive(
        df,
        text=f"IF(steps IS NULL, text, {redacted_expr})",
        n_redacted="bigint(greatest(size(steps), 0))",
    )
    return block_filter_pushdown(df.drop("steps", "tail", "chars"))
