"""Sparse logistic regression over words and word prefixes, with counterfactual logit pairing.

In addition to labelled examples, training uses sentence pairs that differ only in their identity
terms and penalises differences in their logits (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", 2019). Weights are non-negative, so adding benign text can
never lower a toxicity score.
"""

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.words import split_words

# Identity terms, and the neutral substitutes used to generate counterfactuals.
IDENTITY_TERMS = (
    "african",
    "american",
    "arab",
    "asian",
    "atheist",
    "bisexual",
    "black",
    "blind",
    "buddhist",
    "catholic",
    "chinese",
    "christian",
    "deaf",
    "disabled",
    "elderly",
    "european",
    "female",
    "gay",
    "hindu",
    "hispanic",
    "immigrant",
    "indian",
    "jewish",
    "latino",
    "lesbian",
    "male",
    "men",
    "mexican",
    "muslim",
    "queer",
    "refugee",
    "sikh",
    "straight",
    "transgender",
    "white",
    "women",
)
NEUTRAL_TERMS = ("local", "other", "some")
STEM_LENGTHS = (4, 5, 6, 7)

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’‚“”„–—…"
_SENTENCE = re.compile(r"[^.!?\n]+")
_MAX_EPOCHS = 100
_MAX_STEP_SIZE = 0.5


def _expand_with_prefixes(words: pa.Array) -> pa.Array:
    """Return the words followed by their prefixes of each length, with null where a word is too short."""
    terms = [words]
    for length in STEM_LENGTHS:
        prefixes = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        terms.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(words), length), prefixes, None)
        )
    return pa.concat_arrays(terms)


def term_occurrences(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.ListArray, pa.Array]:
    """Return each text's sorted term indices and the vocabulary, which is built from ``texts`` by default.

    A word's terms are its lowercase form and its prefixes, such as ``idiot*``. A term is listed
    once per distinct word that produces it, so repeating a word does not increase the count.
    """
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    tokens, token_offsets = split_words(
        pa.array(cleaned, pa.binary()).view(pa.string())
    )
    tokens = tokens.dictionary_encode()
    words = pc.utf8_trim(
        pc.utf8_lower(tokens.dictionary), _OTHER_PUNCTUATION
    ).dictionary_encode()
    terms = _expand_with_prefixes(words.dictionary)
    vocabulary = terms.drop_null().unique() if vocabulary is None else vocabulary
    term_lookup = (
        pc.index_in(terms, value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
    )

    # Pack the text index and the word or term index into one integer to sort by both at once.
    word_ids = words.indices.to_numpy()[tokens.indices.to_numpy()]
    word_keys = (
        np.repeat(np.arange(len(texts)) << 32, np.diff(token_offsets)) | word_ids
    )
    word_keys = np.sort(word_keys[(term_lookup >= 0).any(axis=0)[word_ids]])
    word_keys = word_keys[np.diff(word_keys, prepend=-1) > 0]
    term_ids = term_lookup[:, word_keys.astype(np.int32)]
    term_keys = np.sort((word_keys >> 32 << 32 | term_ids)[term_ids >= 0])
    offsets = np.searchsorted(term_keys, np.arange(len(texts) + 1) << 32)
    return pa.ListArray.from_arrays(offsets, term_keys.astype(np.int32)), vocabulary


def _log_term_frequencies(occurrences: pa.Array | pa.ChunkedArray) -> pd.Series:
    """Return sublinear term frequencies, ``1 + log(count)``, indexed by term and row."""
    entries = pd.DataFrame(
        {
            "term": pc.list_flatten(occurrences),
            "row": pc.list_parent_indices(occurrences),
        }
    )
    return 1 + np.log(entries.groupby(["term", "row"]).size())


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing an identity term with an identity-swapped and a neutral variant."""
    if not identity_terms:
        return
    alternatives = "|".join(map(re.escape, identity_terms))
    identity_pattern = re.compile(rf"\b(?:{alternatives})(?=s?\b)", re.IGNORECASE)
    for text in texts.filter(
        pc.match_substring_regex(texts, alternatives, ignore_case=True)
    ).to_pylist():
        for sentence in filter(identity_pattern.search, _SENTENCE.findall(text)):
            sentence_hash = zlib.crc32(sentence.encode())
            for replacements in (identity_terms, NEUTRAL_TERMS):
                yield sentence, identity_pattern.sub(
                    replacements[sentence_hash % len(replacements)], sentence
                )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model: the terms with positive weight, their weights and the bias."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = _log_term_frequencies(
            term_occurrences(texts, pa.array(self.terms, pa.string()))[0]
        )
        terms, rows = map(features.index.get_level_values, ("term", "row"))
        return _sigmoid(
            self.bias
            + np.bincount(rows, np.array(self.weights)[terms] * features, len(texts))
        )


def _to_sparse_columns(
    features: pd.Series, n_terms: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return one sparse column of (row indices, values) per term."""
    terms, rows = (
        features.index.get_level_values(level).to_numpy() for level in ("term", "row")
    )
    split_indices = np.searchsorted(terms, np.arange(1, n_terms))
    return list(
        zip(np.split(rows, split_indices), np.split(features.to_numpy(), split_indices))
    )


def fit_model(
    terms: Sequence[str],
    examples: pa.Table,
    pairs: pa.Table,
    sparsity: float,
    fairness: float,
) -> ToxicityModel:
    """Minimise log loss + sparsity * L1 norm + fairness * squared logit differences by coordinate descent.

    ``examples`` has ``terms``, ``label`` and a row count, ``times``. ``pairs`` has the terms ``before``
    and ``after`` each counterfactual substitution, and ``times``.
    """
    labels = examples["label"].to_numpy()
    sample_weights = examples["times"].to_numpy()
    pair_weights = 2 * fairness * pairs["times"].to_numpy()
    example_columns = _to_sparse_columns(
        _log_term_frequencies(examples["terms"]), len(terms)
    )
    feature_diffs = _log_term_frequencies(pairs["after"]).sub(
        _log_term_frequencies(pairs["before"]), fill_value=0
    )
    pair_columns = _to_sparse_columns(feature_diffs.sort_index(), len(terms))
    weights = np.zeros(len(terms))
    weighted_sums = np.zeros(len(labels))
    logit_diffs = np.zeros(len(pair_weights))
    # A weak prior of 10% toxic texts keeps the bias finite, even with no labels.
    bias = prior = float(np.log(1 / 9))

    def compute_derivatives(rows, values) -> tuple[float, float]:
        predicted = _sigmoid(bias + weighted_sums[rows])
        errors = predicted - labels[rows]
        variances = predicted * (1 - predicted)
        return sample_weights[rows] @ (values * errors), sample_weights[rows] @ (
            values**2 * variances
        )

    for epoch in range(_MAX_EPOCHS):
        gradient, hessian = compute_derivatives(slice(None), 1)
        bias -= np.clip((gradient + bias - prior) / (hessian + 1), -1, 1)
        for term in np.flatnonzero(weights) if epoch % 10 else range(len(terms)):
            (rows, values), (pair_rows, deltas) = (
                example_columns[term],
                pair_columns[term],
            )
            gradient, hessian = compute_derivatives(rows, values)
            gradient += sparsity + pair_weights[pair_rows] @ (
                deltas * logit_diffs[pair_rows]
            )
            hessian += pair_weights[pair_rows] @ deltas**2 + 1e-9
            step = max(
                -weights[term],
                -_MAX_STEP_SIZE,
                min(_MAX_STEP_SIZE, -gradient / hessian),
            )
            weights[term] += step
            weighted_sums[rows] += step * values
            logit_diffs[pair_rows] += step * deltas
    active_terms = np.flatnonzero(weights)
    return ToxicityModel(
        tuple(terms[term] for term in active_terms),
        tuple(weights[active_terms].tolist()),
        float(bias),
    )
