import random
from collections import Counter
from math import comb
from statistics import NormalDist

import pytest

from shopstrata.llm.quality_rules import (
    QualityRule,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    compute_text_metrics,
)
from shopstrata.llm.queries import quality_verdicts
from shopstrata.operators.frames import summary_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    prose,
    read_stored_column,
    words_of,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_metrics(rows_by_id):
    return [tuple(row[name] for name in METRIC_COLUMNS) for row in rows_by_id.values()]


def test_text_metrics_match_reference_implementation(spark):
    rng = random.Random(8)
    tokens = ["a", "b", "A", "#|", "é", " ", " ", " ", "\n", "\t", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a\n\n \na\na \n \na",
        prose(rng, 100_000, vocabulary=90),
    ]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(400))) for _ in range(200)]
    assert extract_metrics(
        collect_by_id(compute_text_metrics(make_corpus(spark, texts)))
    ) == list(map(counted, texts))


def test_query_keeps_good_documents_and_rejects_bad_ones(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(quality_verdicts(spark, str(sample_dir)))
    assert extract_metrics(actual) == list(map(counted, sample_texts.values()))
    assert not any(row["kept"] and row["base_failed"] for row in actual.values())
    labels = read_stored_column(sample_dir, "labels", "quality")
    confusion_matrix = Counter(
        (label, actual[n]["kept"])
        for n, label in labels.items()
        if not actual[n]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 300), (3, 300), (12, 500), (40, 1000)]
    cases_df = summary_frame(spark, cases, "failures bigint, trials bigint")
    actual = [
        row[0]
        for row in cases_df.selectExpr(
            binomial_cdf("failures", "trials", "0.02D")
        ).collect()
    ]
    expected = [
        sum(comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        for k, n in cases
    ]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_binomial_cdf_is_accurate_for_extreme_sample_sizes(spark):
    def evaluate_cdf(cases):
        cases_df = summary_frame(spark, cases, "failures bigint, trials bigint")
        return [
            row[0]
            for row in cases_df.selectExpr(
                binomial_cdf("failures", "trials", "0.02D")
            ).collect()
        ]

    cases = [(0, 0), (5, 5), (21, 22), (200, 20_000), (350, 20_000), (430, 20_000)]
    exact_values = [
        sum(comb(n, i) * 49 ** (k - i) for i in range(k + 1)) * 49 ** (n - k) / 50**n
        for k, n in cases
    ]
    assert evaluate_cdf(cases) == pytest.approx(exact_values, rel=1e-11, abs=0)

    trials, failures = 10**12, 2 * 10**10 - 280_000
    normal = NormalDist(trials * 0.02, (trials * 0.02 * 0.98) ** 0.5)
    assert evaluate_cdf([(failures, trials)]) == pytest.approx(
        [normal.cdf(failures + 0.5)], rel=1e-4
    )


def test_false_rejection_rate_is_within_risk_bound_in_every_stratum(spark):
    # Values for good documents are uniform on [0, width], so each cutoff's true false rejection rate is known.
    rng = random.Random(9)
    widths = {f"s{n}": 0.5 + n / 100 for n in range(40)}
    rows = [
        (stratum, 1, rng.uniform(0, width))
        for stratum, width in widths.items()
        for _ in range(500)
    ]
    rows += [
        (stratum, 0, rng.uniform(0.7 * width, width))
        for stratum, width in widths.items()
        for _ in range(500)
    ]
    rows += [("few", label, 0.99 - 0.9 * label) for label in (0, 1) * 20]
    rule = QualityRule(
        "noise", "noise", tuple(step / 200 for step in range(200)), risk=0.1
    )
    holdout_df = summary_frame(spark, rows, "stratum string, label int, noise double")
    cutoffs = {
        row.stratum: row.cutoff
        for row in calibrate_cutoffs(holdout_df, [rule], 0.95).collect()
    }
    assert cutoffs.keys() == widths.keys()
    assert all(
        0.01 < 1 - cutoffs[stratum] / width <= 0.1 for stratum, width in widths.items()
    )


def test_cutoffs_are_per_stratum_and_small_strata_are_pooled(spark):
    rng = random.Random(10)
    baseline_symbols = {"code": 30, "prose": 0, "rare": 0, None: 0}
    doc_specs = [
        (lang, n % 10 > 0)
        for lang in baseline_symbols
        for n in range(500 if lang in ("code", "prose") else 200)
    ]
    rows = [
        (
            doc_id,
            prose(rng, 60) + "#" * (baseline_symbols[lang] + (0 if is_good else 20)),
            lang,
        )
        for doc_id, (lang, is_good) in enumerate(doc_specs)
    ]
    labels = [
        (doc_id, int(is_good)) for doc_id, (_, is_good) in enumerate(doc_specs)
    ] + [(None, 1), (1, 0), (2, None)]
    docs_df = summary_frame(spark, rows, "doc_id bigint, text string, lang string")
    actual = collect_by_id(
        evaluate_quality(
            docs_df, summary_frame(spark, labels, "doc_id bigint, quality int")
        )
    )
    assert [row["kept"] for row in actual.values()] == [
        is_good for _, is_good in doc_specs
    ]
    assert {row["stratum"] for row in actual.values()} == {"code", "prose", None}


def classify_labelled_docs(spark, doc_specs):
    """Build one document per (language, symbol count, label) tuple and return the quality verdicts."""
    rng = random.Random(19)
    rows = [
        (n, prose(rng, 60) + "#" * n_symbols, lang, label)
        for n, (lang, n_symbols, label) in enumerate(doc_specs)
    ]
    docs_df = summary_frame(
        spark, rows, "doc_id bigint, text string, lang string, quality int"
    )
    return list(collect_by_id(evaluate_quality(docs_df, docs_df)).values())


def test_stratum_with_enough_labels_is_calibrated_separately(spark):
    doc_specs = [("code", 30, 1), ("prose", 0, 1)] * 270 + [
        ("code", 50, 0),
        ("prose", 20, 0),
    ] * 20
    actual = classify_labelled_docs(spark, doc_specs)
    assert [(row["stratum"], row["kept"]) for row in actual] == [
        (lang, label) for lang, _, label in doc_specs
    ]


def test_pooling_keeps_good_documents_from_outlier_strata(spark):
    doc_specs = [(lang, 0, 1) for lang in "abcd" * 200] + [
        (lang, 20, 0) for lang in "abcd" * 20
    ]
    doc_specs += [("code", 30, 1), ("unlabelled", 30, None)] * 4
    assert [row["kept"] for row in classify_labelled_docs(spark, doc_specs)] == [
        label != 0 for *_, label in doc_specs
    ]
