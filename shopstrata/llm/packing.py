"""Tokenize documents and pack them into training sequences with online, bounded-space bin packing.

Each task keeps a fixed number of open windows (bins) and places each document in the best-fitting one.
If none fits, the fullest window is emitted to make room (bounded-space best fit, Csirik and Johnson,
2001). Only windows that are still open at the end of a task are shuffled and merged.
"""

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache, partial
from itertools import count, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shopstrata.llm.corpus import documents
from shopstrata.llm.tasks import (
    Batches,
    rows_to_batches,
    iter_tuples,
    map_batches,
    map_groups,
    split_ranges_by_size,
    slice_batches,
)
from shopstrata.llm.words import WordCache, concat_lists_by_text, split_words
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.runtime import materialize

ID_TYPE = np.dtype("<u4")
_WINDOWS_PER_MERGE = 128
_WORD_BATCH_BYTES = 4096
_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_INTEGER_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "left_by": pa.int64(),
    }
)

# (document id, token offset within the document, document token count, token ids of the piece)
Piece = tuple[int, int, int, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, open windows per task, and the maximum padding allowed to avoid a split."""

    sequence_length: int = 4096
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self):
        if self.open_windows < 1 or not 0 <= self.max_padding < self.sequence_length:
            raise ValueError(
                "open_windows must be positive, and max_padding less than sequence_length"
            )


@dataclass
class PackingWindow:
    """A sequence being packed. ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


def fill_windows(
    pieces: Iterable[Piece], layout: PackingConfig
) -> Iterator[PackingWindow]:
    """Pack pieces in input order, yielding each window as it closes and flushing open ones at the end.

    A piece is split only if it is longer than a sequence, or to fill a window that would otherwise
    close with more than ``max_padding`` tokens of unused capacity.
    """
    windows, capacity_key = [], attrgetter("room")
    for doc_id, start, doc_tokens, ids in pieces:
        while len(ids):
            best_fit = bisect_left(windows, len(ids), key=capacity_key)
            if best_fit < len(windows):
                window = windows.pop(best_fit)
            elif (
                len(windows) < layout.open_windows or len(ids) >= layout.sequence_length
            ):
                window = PackingWindow(layout.sequence_length)
            elif windows[0].room <= layout.max_padding:
                yield windows.pop(0)
                continue
            else:
                window = windows.pop(0)
            head, ids = ids[: window.room], ids[window.room :]
            window.pieces.append((doc_id, start, doc_tokens, head.copy()))
            window.room -= len(head)
            start += len(head)
            if window.room:
                insort(windows, window, key=capacity_key)
            else:
                yield window
    yield from windows


def _iter_piece_rows(
    windows: Iterable[PackingWindow], layout: PackingConfig, level: int, task_id: int
) -> Iterator[tuple]:
    """Assign sequence ids and yield one row per piece. Underfilled windows get the task id in ``left_by``."""
    for sequence_id, window in enumerate(windows, level << 56 | task_id << 28):
        left_by = task_id if window.room > layout.max_padding else None
        offset = 0
        for doc_id, start, doc_tokens, ids in window.pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes(), left_by
            offset += len(ids)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    ids, token_counts = [], [[0]]
    for start, end in split_ranges_by_size(words, _WORD_BATCH_BYTES):
        word_batch = words[start:end].to_numpy(zero_copy_only=False).tolist()
        encoded = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        token_counts.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(word_batch))
        )
    return pa.ListArray.from_arrays(
        np.cumsum(np.concatenate(token_counts)), pa.array(ids, pa.uint32())
    )


@lru_cache(maxsize=1)
def _get_text_encoder(
    tokenizer_path: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids, cached per worker for reuse across tasks."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_cache = WordCache(partial(_encode_words, tokenizer))

    def encode(texts: pa.Array) -> pa.ListArray:
        if by_word:
            words, offsets = split_words(texts)
            return concat_lists_by_text(word_cache(words), offsets)
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    return encode


def _pack_partition(
    path: str, by_word: bool, end_id: int, layout: PackingConfig, batches: Batches
) -> Batches:
    def tokenize_documents() -> Iterator[Piece]:
        for batch in slice_batches(batches):
            encoded = _get_text_encoder(path, by_word)(batch["text"])
            ids = encoded.values.to_numpy()
            bounds = pairwise(encoded.offsets.to_pylist())
            for doc_id, (start, end) in zip(batch["doc_id"].to_pylist(), bounds):
                yield doc_id, 0, end - start + 1, np.append(
                    ids[start:end], end_id
                ).astype(ID_TYPE)

    windows = fill_windows(tokenize_documents(), layout)
    return rows_to_batches(
        _iter_piece_rows(windows, layout, 0, TaskContext.get().partitionId()),
        _PIECE_SCHEMA,
    )


def _merge_leftovers(
    layout: PackingConfig, level: int, leftovers: pa.Table
) -> pa.Table:
    """Repack several tasks' underfilled windows using one open window, leaving at most one underfilled."""
    sorted_pieces = leftovers.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    rows = iter_tuples(sorted_pieces, "doc_id", "start", "doc_tokens", "ids")
    pieces = ((*metadata, np.frombuffer(ids, ID_TYPE)) for *metadata, ids in rows)
    windows = fill_windows(pieces, replace(layout, open_windows=1))
    merged = _iter_piece_rows(windows, layout, level, leftovers["left_by"][0].as_py())
    return pa.Table.from_batches(rows_to_batches(merged, _PIECE_SCHEMA), _PIECE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` within the sequence, and ``ids`` as little-endian 32-bit integers.
    Every token belongs to exactly one piece. At most one sequence is more than ``layout.max_padding``
    tokens short of full length. Which documents share a sequence depends on the input partitioning.

    ``tokenizer_path`` must point to a ``tokenizers`` file that every executor can read. If the
    tokenizer discards whitespace, set ``by_word`` to encode each distinct word only once, which
    produces the same token ids several times faster.

    Null or empty text produces only ``end_id``, and very long text fills whole sequences. Rows with
    a null id are dropped, duplicate ids count once, extra columns are ignored, and empty input
    returns no rows.
    """
    pack = partial(_pack_partition, tokenizer_path, by_word, end_id, layout)
    pieces = materialize(map_batches(documents(docs), pack, _PIECE_SCHEMA))
    finished = []
    for level in count(1):
        leftovers = pieces.filter("left_by IS NOT NULL")
        if (
            not summarize(leftovers, [], several="min(sequence_id) < max(sequence_id)")
            .first()
            .several
        ):
            return union_all([*finished, pieces]).drop("left_by")
        finished.append(pieces.filter("left_by IS NULL"))
        # A packing task can leave all its open windows underfilled, while a merge leaves at most one.
        fan_in = max(
            2, _WINDOWS_PER_MERGE // (layout.open_windows if level == 1 else 1)
        )
        regrouped = derive(leftovers, left_by=f"left_by DIV {fan_in}")
        merge = partial(_merge_leftovers, layout, level)
        pieces = materialize(map_groups(regrouped, ["left_by"], merge, _PIECE_SCHEMA))


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``n_tokens``, piece ``offsets`` and ``ids``.

    Each sequence is padded to the full length unless its token count is a power of two.
    """
    sequences = summarize(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        parts="sort_array(collect_list(struct(offset, ids)))",
    )
    pad_length_expr = (
        f"IF(bit_count(n_tokens) = 1, 0, {layout.sequence_length} - n_tokens)"
    )
    padding_expr = f"unhex(repeat('{np.array(pad_id, ID_TYPE).tobytes().hex()}', int({pad_length_expr})))"
    concat_expr = "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))"
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        offsets="parts.offset",
        ids=f"{concat_expr} || {padding_expr}",
    )
