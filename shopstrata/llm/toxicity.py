"""Train a toxicity classifier on labelled documents and score a corpus with it.

Spark takes a bounded sample of the labelled documents, counts terms in the deduplicated texts and selects
all terms associated with the label. The classifier is fitted on these, and scoring is one pass without a shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from shopstrata.functions.sql import number
from shopstrata.llm.corpus import binary_labels, documents
from shopstrata.llm.tasks import Batches, map_batches, map_rows, slice_batches
from shopstrata.llm.toxicity_model import (
    IDENTITY_TERMS,
    ToxicityModel,
    generate_counterfactuals,
    fit_model,
    term_occurrences,
)
from shopstrata.operators.frames import derive, summarize
from shopstrata.runtime import ScratchSpace

# Critical value of the likelihood-ratio test at p = 0.001.
_MIN_CHI_SQUARED = 10.83
# Minimum effect size: in a large sample, a common word's slight association is significant but uninformative.
_MIN_DENSITY_RATIO = 2
_TERMS_TYPE = pa.list_(pa.int32())
_TERM_COUNT_SCHEMA = pa.schema(
    {"term": pa.string(), "uses": pa.int64(), "toxic": pa.int64()}
)
_EXAMPLE_SCHEMA = pa.schema({"terms": _TERMS_TYPE, "label": pa.int32()})
_COUNTERFACTUAL_SCHEMA = pa.schema({"before": _TERMS_TYPE, "after": _TERMS_TYPE})


def _count_terms(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        all_terms, vocabulary = term_occurrences(batch["text"])
        toxic_terms = all_terms.filter(pc.equal(batch["label"], 1))
        counts = [
            np.bincount(term_ids.flatten(), minlength=len(vocabulary))
            for term_ids in (all_terms, toxic_terms)
        ]
        yield pa.record_batch([vocabulary, *counts], _TERM_COUNT_SCHEMA)


def _encode_examples(vocabulary: pa.Array, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            [term_occurrences(batch["text"], vocabulary)[0], batch["label"]],
            _EXAMPLE_SCHEMA,
        )


def _encode_counterfactuals(
    vocabulary: pa.Array, identity_terms: Sequence[str], batches: Batches
) -> Iterator[tuple]:
    pairs = (
        pair
        for batch in slice_batches(batches)
        for pair in generate_counterfactuals(batch["text"], identity_terms)
    )
    while chunk := list(islice(pairs, 1000)):
        encoded = (
            term_occurrences(pa.array(sentences), vocabulary)[0].to_pylist()
            for sentences in zip(*chunk)
        )
        for before, after in zip(*encoded):
            if changed := {
                term for term, _ in Counter(before).items() ^ Counter(after).items()
            }:
                yield [term for term in before if term in changed], [
                    term for term in after if term in changed
                ]


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate documents by text and label, shuffling only the text digests."""
    first_ids = summarize(
        derive(sample, digest="sha2(text, 256)"),
        ["digest", "label"],
        doc_id="min(doc_id)",
    )
    return sample.join(broadcast(first_ids.select("doc_id")), "doc_id", "left_semi")


def _select_toxic_terms(sample: DataFrame) -> list[str]:
    """Return all terms that are significantly overrepresented in toxic text, most significant first."""
    share_expr = "coalesce((sum(label * octet_length(text)) + 1) / (sum(octet_length(text)) + 2), 0.5)"
    base_rate = number(summarize(sample, [], share=share_expr).first().share)
    counts = summarize(
        map_batches(sample, _count_terms, _TERM_COUNT_SCHEMA),
        ["term"],
        n="sum(uses)",
        k="sum(toxic)",
    )
    g_statistic = f"2 * (k * ln(k / n / {base_rate}) + IF(k = n, 0, (n - k) * ln((1 - k / n) / (1 - {base_rate}))))"
    overrepresented = counts.where(
        f"k / {base_rate} >= {_MIN_DENSITY_RATIO} * (n - k) / (1 - {base_rate})"
    )
    significant = derive(overrepresented, evidence=g_statistic).where(
        f"evidence > {_MIN_CHI_SQUARED}"
    )
    return [row.term for row in significant.orderBy(desc("evidence"), "term").collect()]


def _collect_row_counts(df: DataFrame) -> pa.Table:
    """Collect the distinct rows and their counts (``times``), in an order independent of partitioning."""
    counts = summarize(df, df.columns, times="count(*)")
    return (
        derive(counts, order=f"xxhash64({', '.join(df.columns)})")
        .toArrow()
        .sort_by("order")
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    sparsity: float = 0.3,
    fairness: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on the text of at most ``max_examples`` labelled documents, sampled by id hash.

    ``fairness`` weights the penalty on score changes when one of ``identity_terms`` is swapped, and
    ``sparsity`` weights the L1 penalty. Every term associated with the label is used as a feature.
    Texts are deduplicated for feature selection, since duplicates add no independent evidence.
    Null labels, conflicting labels and labels of unknown documents are ignored. With no valid labels,
    every text scores 0.1.
    """
    sampled_labels = (
        binary_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.keep(
            documents(docs).join(broadcast(sampled_labels), "doc_id"), "zstd"
        )
        terms = _select_toxic_terms(_deduplicate_examples(sample))
        vocabulary = pa.array(terms, pa.string())
        examples = _collect_row_counts(
            map_batches(sample, partial(_encode_examples, vocabulary), _EXAMPLE_SCHEMA)
        )
        pairs = _collect_row_counts(
            map_rows(
                sample,
                partial(_encode_counterfactuals, vocabulary, identity_terms),
                _COUNTERFACTUAL_SCHEMA,
            )
        )
    return fit_model(terms, examples, pairs, sparsity, fairness)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document with a ``score`` from 0 to 1 and ``predicted``, which is 1 at or above ``threshold``.

    Scores depend only on the full text; null or empty text gets the model's minimum score. Rows without
    an id are dropped, duplicate ids count once, extra columns not in ``carry`` are ignored, and empty
    input returns no rows.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.append_column("score", pa.array(model.scores(batch["text"])))

    docs = documents(docs, carry)
    scored = map_batches(
        docs,
        score_batches,
        to_arrow_schema(docs.schema).append(pa.field("score", pa.float64())),
    )
    return derive(scored, predicted=f"int(score >= {number(threshold)})")
