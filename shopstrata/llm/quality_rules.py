"""Quality filters with a statistically bounded false rejection rate, using only DataFrame operations.

A cutoff is certified only if an exact binomial test on labelled documents shows that its false
rejection rate in a stratum is within the rule's risk. The significance level is split across all
strata and rules (Bonferroni correction). A rule's cutoffs are nested, so fixed-sequence testing
applies and needs no further correction (Angelopoulos et al., "Learn then Test", 2021). Candidate
cutoffs are fixed in advance, so all labelled documents can be used as the holdout set.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopstrata.functions.sql import literal, concat_matching_names, number, quoted
from shopstrata.llm.corpus import (
    WHITESPACE,
    binary_labels,
    documents,
    block_filter_pushdown,
    trim_whitespace,
)
from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ``measure`` exceeds a cutoff. ``risk`` is the maximum false rejection rate."""

    name: str
    measure: str
    cutoffs: tuple[float, ...]
    risk: float


_RATIO_CUTOFFS = tuple(i / 50 for i in range(1, 51))
RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", _RATIO_CUTOFFS, 0.02),
    QualityRule(
        "duplicate_lines", "try_divide(n_dup_lines, n_lines)", _RATIO_CUTOFFS, 0.01
    ),
    QualityRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", _RATIO_CUTOFFS, 0.01
    ),
    QualityRule(
        "long_words",
        "try_divide(word_chars, n_words)",
        tuple(i / 2 for i in range(10, 41)),
        0.005,
    ),
    QualityRule(
        "short_words", "try_divide(n_words, word_chars)", _RATIO_CUTOFFS, 0.005
    ),
)


def _filter_adjacent_duplicates(sorted_array: str, key_template: str) -> str:
    """Build SQL that keeps sorted array elements with duplicate keys. ``#`` in the template is the element."""
    key, prev_key, next_key = (
        key_template.replace("#", f"get({sorted_array}, {idx})")
        for idx in ("i", "i - 1", "i + 1")
    )
    return f"filter({sorted_array}, (element, i) -> {key} IN ({prev_key}, {next_key}))"


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of trigrams that occur more than once in ``words``.

    Each trigram's hash (high bits) and position (low bits) are packed into an integer, so a fast sort
    finds the few candidate duplicates. Only those are then sorted and compared by their text.
    """
    starts_expr = "IF(size(words) < 3, array(), sequence(0, size(words) - 3))"
    key_expr = (
        "coalesce(shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 31) | i, 0)"
    )
    df = derive(df, keys=f"sort_array(transform({starts_expr}, i -> {key_expr}))")
    candidates = f"transform({_filter_adjacent_duplicates('keys', 'shiftright(#, 31)')}, k -> int(k & 2147483647))"
    trigram_struct = "struct(concat_ws(' ', words[p], words[p + 1], words[p + 2]) AS phrase, p AS start)"
    df = derive(
        df, windows=f"sort_array(transform({candidates}, p -> {trigram_struct}))"
    )
    return derive(
        df, repeats=f"{_filter_adjacent_duplicates('windows', '#.phrase')}.start"
    )


def compute_text_metrics(docs: DataFrame, carry_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics used by the quality rules in a single pass, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier line) and ``n_repeat_words``
    (words in repeated trigrams). ``base_failed`` flags texts that are too short or mostly repeated trigrams.
    """
    normalized_text = "text"
    text_without_symbols = "text"
    for character in WHITESPACE[1:]:
        normalized_text = f"replace({normalized_text}, {literal(character)}, ' ')"
    for character in SYMBOLS:
        text_without_symbols = f"replace({text_without_symbols}, {literal(character)})"
    df = derive(
        documents(docs, carry_cols),
        parts=f"split({normalized_text}, ' ', -1)",
        lines=f"filter(split(text, '\\n'), line -> {trim_whitespace('line')} <> '')",
    )
    df = _with_repeated_trigrams(derive(df, words="array_remove(parts, '')"))
    metrics = project(
        df,
        "doc_id",
        *(["carried"] if carry_cols else []),
        n_words="bigint(size(words))",
        word_chars="bigint(length(text) - size(parts) + 1)",
        n_symbols=f"bigint(octet_length(text) - octet_length({text_without_symbols}))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="bigint(size(array_distinct(flatten(transform(repeats, p -> sequence(p, p + 2))))))",
        n_lines="bigint(size(lines))",
    )
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return derive(
        block_filter_pushdown(metrics),
        base_failed=f"n_words < {MIN_WORDS} OR {too_repetitive}",
    )


def _stirling_error(n: str) -> str:
    """Build SQL for ln(n!) minus its Stirling approximation, accurate to double precision."""
    direct_expr = (
        f"ln(factorial(int({n}))) - ({n} + 0.5D) * ln({n}) + {n} - ln(2 * pi()) / 2"
    )
    series_expr = f"1 / (12D * {n}) - pow({n}, -3) / 360 + pow({n}, -5) / 1260 - pow({n}, -7) / 1680"
    return f"IF({n} <= 20, {direct_expr}, {series_expr})"


def _binomial_pmf(k: str, n: str, p: str) -> str:
    """Build SQL for the probability of exactly k failures, numerically stable for any n (Loader, 2000)."""
    successes = f"({n} - {k})"
    excess = f"({k} - {n} * {p})"
    deviance = f"{k} * log1p({excess} / ({n} * {p})) + {successes} * log1p(-{excess} / ({n} * (1 - {p})))"
    correction = " - ".join(map(_stirling_error, (n, k, successes)))
    general_case = (
        f"exp({correction} - ({deviance})) * sqrt({n} / (2 * pi() * {k} * {successes}))"
    )
    return f"CASE {k} WHEN 0 THEN exp({n} * log1p(-{p})) WHEN {n} THEN pow({p}, {n}) ELSE {general_case} END"


def binomial_cdf(failures: str, trials: str, rate: str) -> str:
    """Build SQL for the exact probability of at most ``failures`` failures.

    If the largest term is at index m, terms more than 10 sqrt(m) before it are skipped, as their sum
    is negligible at double precision. A lower tail therefore needs about sqrt(``trials``) terms.
    """
    peak = f"least({failures}, {trials} * {rate})"
    k_values = (
        f"sequence(greatest(0, floor({peak} - 10 * sqrt({peak})) - 1), {failures})"
    )
    return f"aggregate({k_values}, 0D, (total, k) -> total + {_binomial_pmf('k', trials, rate)})"


def _corrected_alpha(
    n_strata: int, rules: Sequence[QualityRule], confidence: float
) -> float:
    """Return the Bonferroni-corrected significance level for one rule in one stratum."""
    return (1 - confidence) / max(1, n_strata * len(rules))


def calibrate_cutoffs(
    holdout: DataFrame, rules: Sequence[QualityRule], confidence: float
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` and ``rule`` from metrics with a ``label`` column (1 is good).

    The guarantee holds for all certified cutoffs simultaneously, so any of them may be selected.
    This takes the median of those that maximize true rejections minus false rejections. A rule is
    omitted if no cutoff is certified, or if it would reject no more bad documents than good ones.
    """
    alpha = _corrected_alpha(
        holdout.select("stratum").distinct().count(), rules, confidence
    )
    stack_args = ", ".join(
        f"{literal(rule.name)}, {number(rule.risk)}, double({rule.measure}), "
        f"array({', '.join(map(number, rule.cutoffs))})"
        for rule in rules
    )
    unpivoted = holdout.selectExpr(
        "stratum",
        "label",
        f"stack({len(rules)}, {stack_args}) AS (rule, risk, value, grid)",
    )
    cutoff_stats = summarize(
        unpivoted.selectExpr("*", "explode(grid) AS cutoff"),
        ["stratum", "rule", "risk", "cutoff"],
        n_good="count_if(label = 1)",
        lost="count_if(label = 1 AND value > cutoff)",
        caught="count_if(label = 0 AND value > cutoff)",
    )
    p_value = f"IF(lost < risk * n_good, {binomial_cdf('lost', 'n_good', 'risk')}, 1)"
    certified = cutoff_stats.filter(f"caught > lost AND {p_value} <= {number(alpha)}")
    ranked = derive(
        certified,
        best="caught - lost = max(caught - lost) OVER (PARTITION BY stratum, rule)",
    )
    median_expr = "percentile_disc(0.5) WITHIN GROUP (ORDER BY cutoff)"
    return summarize(
        ranked.filter("best"), ["stratum", "rule", "risk", "n_good"], cutoff=median_expr
    )


def _validate_cutoffs(
    cutoffs: DataFrame, holdout: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """For each ``carried`` value, keep the cutoffs whose observed false rejection rate is within ``risk``."""
    stack_args = ", ".join(
        f"{literal(rule.name)}, double({rule.measure})" for rule in rules
    )
    good_docs = holdout.filter("label = 1")
    good_docs = good_docs.selectExpr(
        "carried", "stratum", f"stack({len(rules)}, {stack_args}) AS (rule, value)"
    )
    joined = lookup_join(good_docs, cutoffs, ["stratum", "rule"], "inner")
    error_rates = summarize(
        joined,
        ["carried", "rule", "risk", "cutoff"],
        lost="count_if(value > cutoff) / count(*)",
    )
    return error_rates.filter("lost <= risk")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    label_col: str = "quality",
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Return ``compute_text_metrics`` output plus ``kept``, ``failed_rules`` and the applied ``cutoffs``.

    A document is kept unless it is ``base_failed`` or exceeds a certified cutoff. With probability
    ``confidence``, the combined false rejection rate among documents that pass the base checks is
    at most the sum of the rule risks (5% by default), in all strata simultaneously. This assumes
    that the labelled documents are a random sample of their stratum.

    Each stratum is calibrated on its own labels, unless it has too few to certify a cutoff even with
    zero false rejections. Such strata are pooled, along with null or empty ones; the guarantee then
    holds only for the pool, whose ``stratum`` is null. A pooled stratum uses only the pool's cutoffs
    that stay within their risk on its own good documents, and none if it has no documents labelled good.

    Null and conflicting labels are ignored. Null and empty texts fail the base checks, and long
    texts are not truncated. Rows with a null id are dropped, ids are deduplicated, extra columns
    are ignored, and empty input returns no rows.
    """
    metrics = compute_text_metrics(docs, [stratum_col])
    metrics = materialize(
        derive(metrics, carried=f"coalesce(string(carried.{quoted(stratum_col)}), '')")
    )
    holdout = materialize(
        metrics.filter("NOT base_failed").join(
            binary_labels(labels, label_col), "doc_id"
        )
    )
    counts = summarize(holdout, ["carried"], n_good="count_if(label = 1)")
    min_p_value = f"pow(1 - {number(max(rule.risk for rule in rules))}, n_good)"
    testable = counts.filter(
        f"{min_p_value} <= {number(_corrected_alpha(counts.count(), rules, confidence))}"
    )
    strata = project(testable, "carried", stratum="carried")

    def assign_stratum(input_df: DataFrame) -> DataFrame:
        return derive(
            lookup_join(input_df, strata, "carried"), stratum="coalesce(stratum, '')"
        )

    holdout = assign_stratum(holdout)
    cutoffs = _validate_cutoffs(
        calibrate_cutoffs(holdout, rules, confidence), holdout, rules
    )
    cutoff_map_expr = "map_from_entries(sort_array(collect_list(struct(rule, cutoff))))"
    cutoff_lookup = materialize(
        summarize(cutoffs, ["carried"], cutoffs=cutoff_map_expr)
    )
    df = lookup_join(assign_stratum(metrics), cutoff_lookup, "carried").drop("carried")
    failure_conditions = {
        rule.name: f"{rule.measure} > cutoffs[{literal(rule.name)}]" for rule in rules
    }
    return derive(
        derive(df, failed_rules=concat_matching_names(failure_conditions)),
        kept="NOT base_failed AND failed_rules = ''",
        stratum="nullif(stratum, '')",
        cutoffs="coalesce(to_json(cutoffs), '{}')",
    )
