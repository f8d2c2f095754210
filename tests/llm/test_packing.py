import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from shopstrata.llm.corpus import resolve_tokenizer_path
from shopstrata.llm.packing import (
    ID_TYPE,
    PackingConfig,
    fill_windows,
    pack_documents,
    build_padded_sequences,
)
from shopstrata.llm.queries import packed_pieces
from shopstrata.llm.words import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose


def tokenize(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def get_contiguous_lengths(pieces, id_col, offset_col):
    """Return the length of each document or sequence, asserting that its pieces are contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[id_col]] and piece["length"] > 0
        lengths[piece[id_col]] += piece["length"]
    return lengths


def test_query_packs_every_token_once_with_bounded_padding(
    spark, sample_dir, sample_texts
):
    pieces = packed_pieces(spark, str(sample_dir)).toArrow().to_pylist()
    ids = tokenize("word_bpe_49k.json", sample_texts.values())
    assert get_contiguous_lengths(pieces, "doc_id", "start") == dict(
        enumerate(map(len, ids))
    )
    for piece in pieces:
        doc_tokens = ids[piece["doc_id"]]
        checksum = zlib.crc32(
            np.array(doc_tokens[piece["start"] :][: piece["length"]], ID_TYPE)
        )
        assert (piece["doc_tokens"], piece["ids_crc32"]) == (len(doc_tokens), checksum)
    lengths = sorted(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
    assert 4096 - 16 <= lengths[1] <= lengths[-1] <= 4096


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_partial_sequences_are_merged_across_partitions(spark, name, by_word):
    rng = random.Random(6)
    config = PackingConfig(sequence_length=96, open_windows=3, max_padding=4)
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>'s",
        *(prose(rng, rng.randrange(30)) for _ in range(150)),
    ]
    packed_df = pack_documents(
        make_corpus(spark, texts).repartition(50),
        resolve_tokenizer_path(name),
        2,
        config,
        by_word,
    )
    pieces = packed_df.toArrow().to_pylist()
    reconstructed_ids = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        reconstructed_ids[piece["doc_id"]] += np.frombuffer(
            piece["ids"], ID_TYPE
        ).tolist()
    assert reconstructed_ids == tokenize(name, texts)
    lengths = sorted(get_contiguous_lengths(pieces, "sequence_id", "offset").values())
    assert 92 <= lengths[1] <= lengths[-1] <= 96

    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(packed_df, 7, config).collect()
    }
    assert all(
        sequences[p["sequence_id"]].ids.startswith(p["ids"], 4 * p["offset"])
        for p in pieces
    )
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (96 - row.n_tokens)
        assert np.frombuffer(row.ids, ID_TYPE)[row.n_tokens :].tolist() == padding


def test_best_fit_emits_fullest_window_and_splits_only_to_limit_padding():
    def pack_lengths(lengths, max_padding):
        pieces = [
            (doc_id, 0, n, np.zeros(n, ID_TYPE)) for doc_id, n in enumerate(lengths)
        ]
        windows = fill_windows(
            pieces, PackingConfig(10, open_windows=2, max_padding=max_padding)
        )
        return [[len(ids) for *_, ids in window.pieces] for window in windows]

    assert pack_lengths([5, 7, 2, 8], max_padding=1) == [[7, 2], [8], [5]]
    assert pack_lengths([5, 7, 2, 8], max_padding=0) == [[7, 2, 1], [7], [5]]
    assert pack_lengths([6, 24], max_padding=0) == [[10], [10], [6, 4]]


def test_word_cache_returns_correct_results_when_full():
    rng = random.Random(7)
    cache = WordCache(pc.utf8_reverse, max_bytes=500)
    for _ in range(20):
        words = prose(rng, rng.randrange(80), vocabulary=200).split()
        assert cache(pa.array(words, pa.string())).to_pylist() == [
            word[::-1] for word in words
        ]
