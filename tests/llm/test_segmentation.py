import random
import struct
from collections import defaultdict
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from shopstrata.llm.corpus import resolve_tokenizer_path
from shopstrata.llm.lattice import Lattice, Vocabulary
from shopstrata.llm.queries import best_segmentations
from shopstrata.llm.segmentation import expand_segmentations, decode, encode_n_best
from shopstrata.operators.frames import summary_frame
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def best_scores(model_path, library):
    """Return a reference n-best Viterbi search over a full text, keeping the top n scores at each position."""
    scores = Vocabulary(model_path).scores
    normal_piece_ids = (
        n for n in range(len(library)) if scores[n] > scores[library.unk_id()]
    )
    piece_scores = {
        library.id_to_piece(n).replace("▁", " "): scores[n] for n in normal_piece_ids
    }

    def search(text, n_best):
        top_scores = [[0.0]]
        for end in range(1, len(text) + 1):
            edge_scores = {
                start: piece_scores.get(text[start:end])
                for start in range(max(0, end - 16), end)
            }
            edge_scores[end - 1] = edge_scores[end - 1] or scores[library.unk_id()]
            path_scores = [
                score + edge_score
                for start, edge_score in edge_scores.items()
                if edge_score
                for score in top_scores[start]
            ]
            top_scores.append(sorted(path_scores, reverse=True)[:n_best])
        return top_scores[-1]

    return search


def test_ranked_paths_lists_every_path_once_by_descending_score(
    model_path, best_scores
):
    paths = list(
        Lattice(Vocabulary(model_path), ["skipped", " there", " on"]).ranked_paths(
            1, 2, 10_000
        )
    )
    assert [score for score, _ in paths] == best_scores(" there on", 10_000)
    assert len({str(path) for _, path in paths}) == len(paths) > 100


@pytest.mark.parametrize("n_best", [1, 7])
def test_document_n_best_matches_reference(
    spark, sample_texts, model_path, library, best_scores, n_best
):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "the the the the the the the the",
        *list(sample_texts.values())[:15],
    ]
    texts += [
        "".join(rng.choices("ae t\n ß\U000e0041", k=rng.randrange(40)))
        for _ in range(100)
    ]
    actual = defaultdict(list)
    for row in (
        expand_segmentations(
            encode_n_best(make_corpus(spark, texts), model_path, n_best)
        )
        .orderBy("rank")
        .collect()
    ):
        actual[row.doc_id].append(row)
    for doc_id, text in enumerate(texts):
        assert [row.score for row in actual[doc_id]] == best_scores(
            f" {text}" if text else "", n_best
        )
        assert len({tuple(row.ids) for row in actual[doc_id]}) == len(actual[doc_id])
        assert {library.decode(row.ids) for row in actual[doc_id]} == {text or ""}


def test_query_round_trips_and_never_scores_below_greedy_bpe(
    spark, sample_dir, sample_texts, model_path, library
):
    encoded_df = best_segmentations(spark, str(sample_dir))
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(decode(encoded_df, model_path)).items()
    } == sample_texts
    rows = collect_by_id(encoded_df).values()
    assert all(
        row["round_trip"] and len(row["alternatives"]) == 3
        for row in rows
        if len(row["ids"]) > 9
    )
    scores = Vocabulary(model_path).scores
    scores[library.piece_to_id("<0x0A>")] = scores[library.unk_id()]
    bpe_scores = [
        scores[ids].sum() for ids in library.encode(list(sample_texts.values()))
    ]
    assert all(
        row["score"] >= bpe_score > float("-inf")
        for row, bpe_score in zip(rows, bpe_scores, strict=True)
    )


def test_decode_handles_null_and_invalid_ids(spark, model_path, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, None, -5, 10**6, word_id, 2]),
        (3, [lead_byte_id]),
    ]
    actual = collect_by_id(
        decode(summary_frame(spark, rows, "doc_id bigint, ids array<int>"), model_path)
    )
    assert [row["text"] for row in actual.values()] == ["", "", "the the", "�"]


def test_batched_lattice_matches_single_text_lattices(model_path):
    rng = random.Random(13)
    vocabulary = Vocabulary(model_path)
    texts = [
        "".join(rng.choices("aenrst=\U000e0041", k=rng.randrange(80)))
        for _ in range(60)
    ]
    batched = Lattice(vocabulary, texts)
    unbatched = [Lattice(vocabulary, [text]) for text in texts]
    assert batched.best_paths().to_pylist() == [
        lattice.best_paths()[0].as_py() for lattice in unbatched
    ]
    assert batched.scores.tolist() == [lattice.scores[0] for lattice in unbatched]
    assert batched.margins.tolist() == [lattice.margins[0] for lattice in unbatched]


def test_n_best_is_exact_for_long_texts_without_split_points(
    spark, model_path, best_scores
):
    texts = ["=" * 40_001, "ab" * 20_000, "x" * 1_000_000]
    *shorter_rows, longest_row = collect_by_id(
        encode_n_best(make_corpus(spark, texts), model_path)
    ).values()
    for text, row in zip(texts, shorter_rows):
        assert [
            candidate["score"] for candidate in (row, *row["alternatives"])
        ] == best_scores(f" {text}", 4)
    assert longest_row["round_trip"] and len(longest_row["alternatives"]) == 3


def build_unigram_model(piece_scores: dict[str, float]) -> bytes:
    """Serialize a unigram model protobuf with the given pieces, byte fallback and no normalization."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    normal, unknown, byte = 1, 2, 6
    pieces = [("<unk>", 0, unknown), *((f"<0x{n:02X}>", 0, byte) for n in range(256))]
    pieces += [(piece, score, normal) for piece, score in piece_scores.items()]
    encoded_pieces = (
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    )
    unigram = b"\x18\x01"
    byte_fallback = b"\x98\x02\x01"
    keep_spaces = b"\x20\x00"
    return (
        b"".join(encode_field(1, piece) for piece in encoded_pieces)
        + encode_field(2, unigram + byte_fallback)
        + encode_field(3, keep_spaces)
    )


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    # The pieces and their scores are synthetic.
    rng = random.Random(14)
    path = tmp_path / "unigram.model"
    pieces = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("ab▁", repeat=size)
    ]
    path.write_bytes(
        build_unigram_model(
            {piece: -rng.randrange(2 << 10, 9 << 10) / 1024 for piece in pieces}
        )
    )
    processor = SentencePieceProcessor(model_file=str(path))
    texts = ["".join(rng.choices("aabb é", k=rng.randrange(1, 30))) for _ in range(50)]
    actual = defaultdict(list)
    for row in (
        expand_segmentations(encode_n_best(make_corpus(spark, texts), str(path), 5))
        .orderBy("rank")
        .collect()
    ):
        actual[row.doc_id].append(row.ids)

    def score_paths(paths):
        return [sum(map(processor.get_score, ids)) for ids in paths]

    for doc_id, text in enumerate(texts):
        assert score_paths(actual[doc_id]) == score_paths(
            processor.nbest_encode_as_ids(text, 5)
        )
        assert {processor.decode(ids) for ids in actual[doc_id]} == {text}
