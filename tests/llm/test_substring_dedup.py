import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shopstrata.llm import substring_dedup
from shopstrata.llm.automaton import SuffixAutomaton
from shopstrata.llm.queries import repeated_passages
from shopstrata.llm.substring_dedup import (
    remove_repeated_passages,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    replace_random_words,
    prose,
    run_reference_sql,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows


def reference_substring_dedup(texts, window_size):
    seen, results = set(), []
    for words in map(words_of, texts):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        results.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return results


@hypothesis_settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), max_size=4), st.text("abc", max_size=20))
def test_matching_statistics_returns_longest_match_lengths(passages, query):
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if query[start:end] in "|".join(passages)
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(automaton.matching_statistics(query)) == expected


def test_query_matches_reference_implementation(spark, sample_texts, tmp_path):
    rng = random.Random(11)
    passage = prose(rng, 50).split()
    texts = [
        *sample_texts.values(),
        *EDGE_CASE_TEXTS * 2,
        *map(" ".join, (passage * 2, passage[1:], passage)),
    ]
    actual = collect_by_id(repeated_passages(spark, str(write_corpus(tmp_path, texts))))
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(deduped_words),
            hashlib.sha256(" ".join(deduped_words).encode()).hexdigest(),
        )
        for doc_id, (words, deduped_words) in enumerate(
            zip(map(words_of, texts), reference_substring_dedup(texts, 50))
        )
    ]
    assert [tuple(row.values()) for row in actual.values()] == expected
    assert [n_removed for _, _, n_removed, _ in expected[-3:]] == [0, 0, 50]


def test_query_matches_reference_sql(spark, sample_texts, tmp_path):
    corpus_dir = write_corpus(tmp_path, [*sample_texts.values(), *EDGE_CASE_TEXTS])
    assert_same_rows(
        repeated_passages(spark, str(corpus_dir)),
        run_reference_sql("repeated_passages", corpus_dir),
    )


@pytest.mark.parametrize("shard_words, broadcast_bytes", [(7, 0), (1000, 600)])
def test_result_is_independent_of_shard_size_and_broadcast_limit(
    spark, monkeypatch, shard_words, broadcast_bytes
):
    rng = random.Random(shard_words)
    # With a two-word vocabulary, most anchors route to a section without the window, so the second pass must find it.
    texts = [prose(rng, rng.randrange(60), vocabulary=2) for _ in range(60)]
    shared_passage = prose(rng, 40)
    texts += [
        f"{prose(rng, 5)} {replace_random_words(rng, shared_passage, rng.randrange(3))}"
        for _ in range(60)
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(substring_dedup, "_LANE_BYTES", 500)
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_corpus(spark, texts), 12, shard_words, broadcast_bytes
        )
    )
    deduped_words = [
        words_of(actual[n]["text"] if n in actual else text)
        for n, text in enumerate(texts)
    ]
    assert deduped_words == reference_substring_dedup(texts, 12)


def test_dedup_preserves_line_breaks_in_remaining_text(spark):
    actual = collect_by_id(
        remove_repeated_passages(
            make_corpus(spark, ["a b c", "x\ny  a\tb c\nz\nw", " a b d"]), 3
        )
    )
    assert [(row["text"], row["n_removed"]) for row in actual.values()] == [
        ("a b c", 0),
        ("x\ny  z\nw", 3),
        (" a b d", 0),
    ]


def test_dedup_resolves_anchor_collisions(spark, monkeypatch):
    # Using single-word anchors in every pass makes all permutations of the same words collide.
    original_routed = substring_dedup._routed
    monkeypatch.setattr(
        substring_dedup,
        "_routed",
        lambda rows, window, _, size: original_routed(rows, window, 1, size),
    )
    actual = collect_by_id(
        remove_duplicate_substrings(
            make_corpus(spark, ["a b c", "b a c", "c a b", "c a b"]), 3
        )
    )
    assert actual == {3: {"doc_id": 3, "text": "", "n_removed": 3}}
