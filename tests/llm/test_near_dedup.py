import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm import near_dedup
from shopstrata.llm.minmax_hashing import Similarity
from shopstrata.llm.near_dedup import near_duplicates
from shopstrata.llm.queries import near_copies
from shopstrata.operators.frames import summary_frame
from shopstrata.runtime import ScratchSpace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    replace_random_words,
    prose,
    run_reference_sql,
    words_of,
    write_corpus,
)
from tests.support import assert_same_rows, sorted_rows

STRICT_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def brute_force_components(texts, shingle_size=3, threshold_pct=85):
    shingle_sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    roots = list(range(len(shingle_sets)))
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
            and roots[id_a] != roots[id_b]
        ):
            n_common = len(a & b)
            if 100 * n_common >= threshold_pct * (len(a) + len(b) - n_common):
                min_root, max_root = sorted((roots[id_a], roots[id_b]))
                roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert sorted_rows(near_copies(spark, str(sample_dir))) == brute_force_components(
        sample_texts.values()
    )


def test_query_matches_reference_sql(spark, sample_texts, tmp_path):
    data_dir = write_corpus(tmp_path, [*sample_texts.values(), *EDGE_CASE_TEXTS * 2])
    assert_same_rows(
        near_copies(spark, str(data_dir)), run_reference_sql("near_copies", data_dir)
    )


def test_handles_short_texts_case_transitive_matches_and_threshold_boundary(spark):
    rng = random.Random(3)
    words, other_words, chain_words = (prose(rng, n).split() for n in (22, 22, 200))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ÄB cd", "äb cd", "Äb CD"),
        *(" ".join(words[:n]) for n in (22, 19)),
        *(" ".join(other_words[:n]) for n in (22, 18)),
        *(" ".join(chain_words[i : i + 100]) for i in range(100, 0, -5)),
    ]
    expected = brute_force_components(texts)
    assert [is_canonical for *_, is_canonical in expected[20:29]] == [
        True,
        True,
        False,
        True,
        False,
        True,
        True,
        True,
        False,
    ]
    assert (
        sorted_rows(near_duplicates(make_corpus(spark, texts), STRICT_SIMILARITY))
        == expected
    )


def test_splitting_bucket_into_blocks_preserves_components(spark):
    rng = random.Random(4)
    original = prose(rng, 300)
    distant_variants = [replace_random_words(rng, original, 9) for _ in range(30)]
    texts = [replace_random_words(rng, original, rng.randrange(14)) for _ in range(60)]
    texts += [
        *distant_variants,
        *(replace_random_words(rng, text, 1) for text in distant_variants),
    ]
    rng.shuffle(texts)
    # Use a single band so that no other bucket can recover an edge lost by the split.
    single_band = Similarity(3, 0.85, bands=1, miss_rate=0.3)
    unsplit_rows = sorted_rows(near_duplicates(make_corpus(spark, texts), single_band))
    assert (
        sorted_rows(
            near_duplicates(make_corpus(spark, texts), single_band, block_size=4)
        )
        == unsplit_rows
    )
    assert sorted_rows(
        near_duplicates(make_corpus(spark, texts), STRICT_SIMILARITY, block_size=8)
    ) == brute_force_components(texts)


def make_overlapping_clusters(rng, n_copies):
    """Generate near-duplicates of two templates that share 82% of their shingles, and thus some LSH buckets."""
    words = prose(rng, 300).split()
    other_words = [
        f"other{i}" if i % 30 == 15 else word for i, word in enumerate(words)
    ]
    return [
        " ".join([*template, f"end{rng.random()}"])
        for template in (words, other_words)
        for _ in range(n_copies)
    ]


@pytest.fixture
def seatings(monkeypatch):
    """Record the document-to-bucket assignments of each comparison pass."""
    recorded = []
    original_confirmed_links = near_dedup._confirmed_links

    def record_assignments(assignments, *args):
        recorded.append(assignments.select("bucket", "doc_id").toPandas())
        return original_confirmed_links(assignments, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", record_assignments)
    return recorded


def test_avoids_all_pairs_comparison_for_two_similar_templates(spark, seatings):
    texts = make_overlapping_clusters(random.Random(6), 200)
    assert sorted_rows(
        near_duplicates(make_corpus(spark, texts), STRICT_SIMILARITY, block_size=8)
    ) == brute_force_components(texts)
    first_pass, *later_passes = seatings
    assert (first_pass.doc_id // 200).groupby(first_pass.bucket).nunique().max() == 2
    assert not later_passes


def test_avoids_all_pairs_comparison_for_small_clusters_sharing_a_template(
    spark, seatings
):
    rng = random.Random(8)
    template = prose(rng, 200)
    pages = [f"{template} {prose(rng, 30)}" for _ in range(100)]
    texts = [f"{page} {suffix}" for page in pages for suffix in ("one", "two")]
    assert sorted_rows(
        near_duplicates(make_corpus(spark, texts), STRICT_SIMILARITY, block_size=8)
    ) == brute_force_components(texts)
    assert seatings[0].bucket.value_counts().max() > len(texts) / 3
    assert sum(map(len, seatings[1:])) == 0


def test_avoids_all_pairs_comparison_when_variants_match_only_last_document(
    spark, seatings
):
    rng = random.Random(9)
    original = prose(rng, 300)
    texts = [*(replace_random_words(rng, original, 7) for _ in range(200)), original]
    actual = sorted_rows(
        near_duplicates(make_corpus(spark, texts), STRICT_SIMILARITY, block_size=8)
    )
    assert actual == [(doc_id, 298, 0, doc_id == 0) for doc_id in range(len(texts))]
    assert sum(map(len, seatings[1:])) == 0


def test_isolating_large_components_keeps_matching_pairs_in_shared_bucket(spark):
    rng = random.Random(7)
    texts = make_overlapping_clusters(rng, 6)
    hybrid_text = " ".join(texts[0].split()[:150] + texts[-1].split()[150:])
    unrelated_text = prose(rng, 301)
    texts += [
        hybrid_text,
        f"{hybrid_text} again",
        unrelated_text,
        replace_random_words(rng, unrelated_text, 1),
    ]
    components = [0] * 6 + [6] * 7 + [13, 14, 15]
    shingle_sets = STRICT_SIMILARITY.shingle_sets(pa.array(texts))
    rows = [
        (1, doc_id, len(shingle_sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]
    members = summary_frame(
        spark, rows, "bucket bigint, doc_id bigint, n_shingles bigint, component bigint"
    )
    with ScratchSpace(spark) as scratch:
        assignments = near_dedup._isolate_large_components(
            members, make_corpus(spark, texts), STRICT_SIMILARITY, 4, scratch
        ).collect()
    buckets = [
        {row.bucket for row in assignments if row.doc_id == doc_id}
        for doc_id in range(len(texts))
    ]
    assert len(set().union(*buckets)) == 3 and buckets[14] == buckets[15] == {1}
    assert all(
        buckets[id_a] & buckets[id_b]
        for id_a, id_b in np.argwhere(STRICT_SIMILARITY.linked(shingle_sets))
    )


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    rng, hash_matches = random.Random(5), []
    for _ in range(100):
        words = prose(rng, 102).split()
        shingle_sets = STRICT_SIMILARITY.shingle_sets(
            pa.array([" ".join(words[:82]), " ".join(words[20:])])
        )
        signature_a, signature_b = STRICT_SIMILARITY.signatures(shingle_sets)
        hash_matches.append(signature_a == signature_b)
    hash_matches = np.array(hash_matches)
    assert hash_matches.mean(axis=(0, 1)) == pytest.approx([0.6, 0.6], abs=0.015)
    assert (
        hash_matches.mean(axis=(1, 2)).var()
        < 0.7 * hash_matches[:, :, 0].mean(axis=1).var()
    )


def test_rejects_threshold_too_low_for_band_count():
    with pytest.raises(ValueError, match="more bands"):
        Similarity(threshold=0.2)
