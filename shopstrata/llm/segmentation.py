"""Encode full documents into their n-best SentencePiece segmentations, and decode them back to text.

Text is split into roughly word-sized units at boundaries that no token can span. A document's
lattice is the concatenation of its unit lattices, so the forward pass runs once per distinct unit.
The n-best paths can differ from the best path only in the n - 1 units with the smallest margin (the
score gap between the best and second-best path), so A* searches only those units.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopstrata.llm.corpus import documents
from shopstrata.llm.lattice import Lattice, Vocabulary
from shopstrata.llm.tasks import (
    Batches,
    map_batches,
    split_ranges_by_size,
    slice_batches,
)
from shopstrata.llm.words import WordCache, concat_lists_by_text
from shopstrata.operators.frames import project

_LATTICE_BYTES = 200_000
_IDS_TYPE = pa.list_(pa.int32())
_UNIT_TYPE = pa.struct(
    {"ids": _IDS_TYPE, "score": pa.float64(), "margin": pa.float64()}
)
_EDIT_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
_DECODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def _segment_units(vocabulary: Vocabulary, units: pa.Array) -> pa.StructArray:
    chunks = [pa.array([], _UNIT_TYPE)]
    for start, end in split_ranges_by_size(units, _LATTICE_BYTES):
        lattice = Lattice(vocabulary, units[start:end].to_numpy(zero_copy_only=False))
        chunks.append(
            pa.StructArray.from_arrays(
                [lattice.best_paths(), lattice.scores, lattice.margins], type=_UNIT_TYPE
            )
        )
    return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _load_model(model_path: str) -> tuple[Vocabulary, WordCache]:
    """Load the vocabulary and create its unit segmentation cache. Each worker reuses both across tasks."""
    vocabulary = Vocabulary(model_path)
    return vocabulary, WordCache(partial(_segment_units, vocabulary))


def _split_units(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between bytes that are never adjacent in a token. Return the units and each text's bounds."""
    prefix = vocabulary.prefix.encode()
    prefixed = [text and prefix + text for text in texts.cast(pa.binary()).to_pylist()]
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    text_offsets = np.cumsum([0, *map(len, prefixed)])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    units = pa.StringArray.from_buffers(
        len(unit_offsets) - 1, pa.py_buffer(unit_offsets), pa.py_buffer(data)
    )
    return units, np.searchsorted(unit_offsets, text_offsets)


def _smallest_margin_indices(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest margins, breaking ties by lowest index."""
    if not 0 < k < len(margins):
        return np.arange(min(k, len(margins)))
    candidates = np.flatnonzero(margins <= np.partition(margins, k - 1)[k - 1])
    return np.sort(candidates[np.argsort(margins[candidates], kind="stable")[:k]])


def _iter_alternatives(
    vocabulary: Vocabulary,
    units: pa.Array,
    segmented: pa.StructArray,
    bounds: np.ndarray,
    k: int,
) -> Iterator[tuple[float, list[dict]]]:
    """Yield each document's best score and up to ``k`` next-best segmentations, as edits to the best path."""
    paths, scores, margins = segmented.field("ids"), *(
        segmented.field(name).to_numpy() for name in ("score", "margin")
    )
    offsets = paths.offsets.to_numpy()
    indices_by_doc = [
        start + _smallest_margin_indices(margins[start:end], k)
        for start, end in pairwise(bounds)
    ]
    all_indices = np.concatenate(indices_by_doc)
    lattice = Lattice(vocabulary, units.take(all_indices).to_pylist())
    best_paths = paths.take(all_indices).to_pylist()
    first_unit = 0
    for (start, end), indices in zip(pairwise(bounds), indices_by_doc):
        best_score, best_path = (
            scores[start:end].sum(),
            best_paths[first_unit : first_unit + len(indices)],
        )
        fixed_score, positions = (
            best_score - scores[indices].sum(),
            (offsets[indices] - offsets[start]).tolist(),
        )
        ranked = (
            lattice.ranked_paths(first_unit, first_unit + len(best_path) - 1, k + 1)
            if best_path
            else ()
        )
        alternatives = []
        for score, path in islice(
            (entry for entry in ranked if entry[1] != best_path), k
        ):
            edits = [
                (position, len(old), new)
                for position, old, new in zip(positions, best_path, path)
                if old != new
            ]
            alternatives.append((fixed_score + score, edits))
        yield best_score, alternatives
        first_unit += len(best_path)


def _detokenize(vocabulary: Vocabulary, ids: pa.ListArray) -> list[bytes]:
    flat_ids = ids.flatten().fill_null(vocabulary.unknown_id).to_numpy()
    offsets = ids.offsets.to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.spellings)),
        flat_ids,
        vocabulary.unknown_id,
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets - offsets[0], vocabulary.spellings.take(flat_ids)
        ),
        b"",
    )
    return [text.removeprefix(vocabulary.prefix.encode()) for text in texts.to_pylist()]


def _encode_batches(model_path: str, n_best: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        vocabulary, segmenter = _load_model(model_path)
        units, bounds = _split_units(vocabulary, batch["text"])
        segmented = segmenter(units)
        ids = concat_lists_by_text(segmented.field("ids"), bounds)
        scores, alternatives = map(
            list,
            zip(*_iter_alternatives(vocabulary, units, segmented, bounds, n_best - 1)),
        )
        round_trip_ok = pc.equal(
            pa.array(_detokenize(vocabulary, ids)), batch["text"].cast(pa.binary())
        )
        yield pa.record_batch(
            [batch["doc_id"], ids, scores, alternatives, round_trip_ok], _ENCODED_SCHEMA
        )


def _decode_batches(model_path: str, batches: Batches) -> Batches:
    for batch in batches:
        texts = [
            text.decode(errors="replace")
            for text in _detokenize(_load_model(model_path)[0], batch["ids"])
        ]
        yield pa.record_batch([batch["doc_id"], texts], _DECODED_SCHEMA)


def encode_n_best(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Return each document's best segmentation (``ids`` and log probability ``score``) and its alternatives.

    ``alternatives`` holds up to ``n_best - 1`` more segmentations, best first, each with a ``score``
    and ``edits`` to the best path. An edit replaces ``length`` tokens at ``start`` with its ``ids``.
    ``round_trip`` is true if decoding reproduces the text. With a BPE model, the best path is the
    most probable one, which may differ from the result of greedy merging. Ties are ordered
    deterministically. ``model_path`` must be readable from every executor.

    Null and empty texts have no tokens or alternatives, and long texts are not truncated. Rows with
    a null ``doc_id`` are dropped, document ids are deduplicated, extra columns are ignored, and
    empty input returns no rows.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    return map_batches(
        documents(docs), partial(_encode_batches, model_path, n_best), _ENCODED_SCHEMA
    )


def expand_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_n_best`` output into rows of ``doc_id``, zero-based ``rank``, ``score`` and full ``ids``."""
    explode_expr = "posexplode(array(struct(score, array() AS edits)) || alternatives) AS (rank, choice)"
    splice_expr = "slice(path, 1, edit.start) || edit.ids || slice(path, edit.start + edit.length + 1, size(path))"
    ids_expr = f"aggregate(reverse(choice.edits), ids, (path, edit) -> {splice_expr})"
    return project(
        encoded.selectExpr("doc_id", "ids", explode_expr),
        "doc_id",
        "rank",
        score="choice.score",
        ids=ids_expr,
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` into ``text``.

    Null arrays are treated as empty. Null, control and unknown ids decode to an empty string, and
    invalid UTF-8 is replaced with U+FFFD. Each row is decoded independently, regardless of ``doc_id``.
    """
    df = project(
        encoded,
        doc_id="bigint(doc_id)",
        ids="coalesce(cast(ids AS array<int>), array())",
    )
    return map_batches(df, partial(_decode_batches, model_path), _DECODED_SCHEMA)
