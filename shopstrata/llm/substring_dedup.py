"""Remove long substrings that already occur in an earlier document, using suffix automata.

A reference shard holds the candidate duplicate text from one section of one document. Later
documents are streamed through its automaton, and wherever the matching statistics reach the
threshold, the whole matching span is removed. Matching every document against every shard would be
quadratic, so anchors are used as blocking keys; an anchor match alone never causes a removal.

A window's anchor is its minimizer (the smallest hash of its word n-grams), so equal windows have
equal anchors. Each window is routed to the earliest section with the same anchor. If that section
does not contain the window, all its occurrences remain unresolved and go through a second pass, in
which the anchor is the hash of the whole window. If two different windows collide on that hash too,
another pass follows, so hash collisions cost time but never change the result.

Automata for the hottest shards are broadcast, up to a size limit, so their matching needs no
shuffle. Every other shard is shuffled only to the tasks that need it, which build its automaton.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shopstrata.llm.automaton import SuffixAutomaton
from shopstrata.llm.corpus import documents, join_annotations
from shopstrata.llm.tasks import (
    Batches,
    iter_tuples,
    map_batches,
    map_rows,
    slice_batches,
)
from shopstrata.llm.words import ngram_hashes, sliding_reduce, split_words, word_hashes
from shopstrata.operators.frames import (
    derive,
    project,
    summarize,
    summary_frame,
    union_all,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import ScratchSpace, materialize

_MAX_BROADCAST_SHARDS = 2000
_LANE_BYTES = 16 << 20
_WORD_WITH_WHITESPACE = re.compile(r"\S+\s*", re.ASCII)
_SHARD_KEY = ["owner_id", "section"]

_ANCHOR_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "origin", "anchor", "first", "n_windows"), pa.int64())
)
_EXCERPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_SHARD_KEY, "doc_id", "origin"), pa.int64()),
        "streamed": pa.bool_(),
        "text": pa.binary(),
    }
)
# Each row is either a word span to remove (null text) or an unresolved passage with its text.
_MATCH_RESULT_SCHEMA = pa.schema(
    {**dict.fromkeys(("doc_id", "origin", "stop"), pa.int64()), "text": pa.string()}
)
_REWRITTEN_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_removed": pa.int64()}
)


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(np.append(True, changes))
    return starts, np.diff(starts, append=len(keys[0]))


def _anchor_windows(window: int, gram: int, batches: Batches) -> Batches:
    """Yield one row per run of consecutive windows with the same anchor."""
    for batch in slice_batches(batches):
        words, offsets = split_words(batch["text"])
        anchors = sliding_reduce(
            ngram_hashes(word_hashes(words), gram), window - gram + 1, np.minimum
        )
        row_ids = np.repeat(np.arange(len(batch)), np.diff(offsets))
        window_starts = np.flatnonzero(row_ids[: len(anchors)] == row_ids[window - 1 :])
        if len(window_starts):
            run_starts, n_windows = _find_runs(
                anchors[window_starts], row_ids[window_starts]
            )
            idx = window_starts[run_starts]
            doc_ids, origins = (
                batch[name].to_numpy()[row_ids[idx]] for name in ("doc_id", "origin")
            )
            positions = origins + idx - offsets[row_ids[idx]]
            yield pa.record_batch(
                [doc_ids, origins, anchors[idx].view(np.int64), positions, n_windows],
                _ANCHOR_SCHEMA,
            )


def _routed(passages: DataFrame, window: int, gram: int, shard_words: int) -> DataFrame:
    """Return passages that share an anchor with another document, with ``routes`` mapping windows to shards."""
    anchors = map_batches(
        passages, partial(_anchor_windows, window, gram), _ANCHOR_SCHEMA
    )
    anchors = derive(
        anchors, home=f"struct(doc_id, first DIV {shard_words} AS section)"
    )
    owners = summarize(anchors, ["anchor"], shard="min(home)", last_id="max(doc_id)")
    shared = lookup_join(
        anchors, owners.filter("shard.doc_id < last_id"), "anchor", "inner"
    )
    route_expr = "array(shard.doc_id, shard.section, bigint(shard <> home), first, first + n_windows)"
    routes = summarize(
        shared,
        ["doc_id", "origin"],
        routes=f"flatten(sort_array(collect_list({route_expr})))",
    )
    return join_annotations(passages, routes, "inner", ["doc_id", "origin"])


def _extract_excerpts(window: int, batches: Batches) -> Iterator[tuple]:
    """Yield one excerpt per run of consecutive windows with the same route."""
    for batch in slice_batches(batches):
        for (doc_id, origin, text), routes in zip(
            iter_tuples(batch, "doc_id", "origin", "text"), batch["routes"]
        ):
            words = text.encode().split()
            routes = routes.values.to_numpy().reshape(-1, 5)
            owner_ids, sections, streamed, starts, stops = routes.T
            segment_ids = np.cumsum(starts != np.roll(stops, 1))
            for idx, run_length in zip(
                *_find_runs(owner_ids, sections, streamed, segment_ids)
            ):
                excerpt = words[
                    starts[idx]
                    - origin : stops[idx + run_length - 1]
                    - origin
                    + window
                    - 1
                ]
                yield owner_ids[idx], sections[idx], doc_id, starts[idx], bool(
                    streamed[idx]
                ), b" ".join(excerpt)


def _match_excerpt(
    automaton: SuffixAutomaton, window: int, excerpt: dict
) -> Iterator[tuple]:
    doc_id = excerpt["doc_id"]
    origin = excerpt["origin"]
    words = excerpt["text"].split()
    matched = (
        np.fromiter(automaton.matching_statistics(words), np.int64)[window - 1 :]
        >= window
    )
    for start, n_windows in zip(*_find_runs(matched)):
        stop = start + n_windows + window - 1
        if not matched[start]:
            yield doc_id, origin + start, origin + stop, b" ".join(words[start:stop])
        elif doc_id != excerpt["owner_id"]:
            yield doc_id, origin + start, origin + stop, None


def _iter_excerpts(batches: Batches) -> Iterator[dict]:
    return (
        excerpt for batch in slice_batches(batches) for excerpt in batch.to_pylist()
    )


def _match_broadcast(
    automata: Broadcast, window: int, batches: Batches
) -> Iterator[tuple]:
    for excerpt in _iter_excerpts(batches):
        yield from _match_excerpt(
            automata.value[excerpt["owner_id"], excerpt["section"]], window, excerpt
        )


def _match_partitioned(window: int, batches: Batches) -> Iterator[tuple]:
    """Match excerpts by shard and lane, holding one automaton at a time. Reference excerpts must sort first."""
    for _, lane_excerpts in groupby(
        _iter_excerpts(batches), itemgetter(*_SHARD_KEY, "lane")
    ):
        automaton = SuffixAutomaton()
        for excerpt in lane_excerpts:
            if excerpt["streamed"]:
                yield from _match_excerpt(automaton, window, excerpt)
            else:
                automaton.add(excerpt["text"].split())


def _select_hot_shards(shards: DataFrame, max_bytes: int) -> DataFrame:
    """Select the shards with the highest demand-to-size ratio, up to ``max_bytes`` of text in total."""
    ranked = shards.filter("demand >= 2 * size").orderBy(
        expr("size / demand"), *_SHARD_KEY
    )
    selected_keys = []
    for shard in ranked.limit(_MAX_BROADCAST_SHARDS).collect():
        if shard.size <= max_bytes:
            max_bytes -= shard.size
            selected_keys.append((shard.owner_id, shard.section))
    return broadcast(
        summary_frame(
            shards.sparkSession, selected_keys, "owner_id bigint, section bigint"
        )
    )


def _match_windows(
    routed: DataFrame, window: int, broadcast_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Match each routed window against its shard's automaton."""
    excerpts = scratch.keep(
        map_rows(routed, partial(_extract_excerpts, window), _EXCERPT_SCHEMA), "zstd"
    )
    shards = summarize(
        excerpts,
        _SHARD_KEY,
        size="sum(IF(streamed, 0, length(text)))",
        demand="sum(IF(streamed, length(text), 0))",
    )
    hot_shards = _select_hot_shards(shards, broadcast_bytes)
    hot_automata = {}
    for excerpt in (
        excerpts.filter("NOT streamed").join(hot_shards, _SHARD_KEY).collect()
    ):
        hot_automata.setdefault(
            (excerpt.owner_id, excerpt.section), SuffixAutomaton()
        ).add(bytes(excerpt.text).split())
    automata = routed.sparkSession.sparkContext.broadcast(hot_automata)
    map_side = excerpts.filter("streamed").join(hot_shards, _SHARD_KEY)
    map_side = map_rows(
        map_side, partial(_match_broadcast, automata, window), _MATCH_RESULT_SCHEMA
    )

    # Salt skewed shards that are too large to broadcast, replicating each to several lanes (salt buckets).
    skewed = project(
        shards.filter(f"demand > {_LANE_BYTES}"),
        *_SHARD_KEY,
        lanes=f"ceil(demand / {_LANE_BYTES})",
    )
    shuffled = lookup_join(
        excerpts.join(hot_shards, _SHARD_KEY, "left_anti"),
        scratch.keep(skewed),
        _SHARD_KEY,
    )
    shuffled = derive(shuffled, lanes="coalesce(lanes, 1)")
    salts_expr = "IF(streamed, array(pmod(xxhash64(doc_id, origin), lanes)), sequence(0, lanes - 1))"
    shuffled = derive(shuffled, lane=f"explode({salts_expr})").repartition(
        *_SHARD_KEY, "lane"
    )
    shuffled = shuffled.sortWithinPartitions(*_SHARD_KEY, "lane", "streamed")
    results = scratch.keep(
        map_side.union(
            map_rows(
                shuffled, partial(_match_partitioned, window), _MATCH_RESULT_SCHEMA
            )
        ),
        "zstd",
    )
    automata.destroy()
    return results


def _remove_spans(batches: Batches) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        for doc_id, text, spans in iter_tuples(batch, "doc_id", "text", "spans"):
            words = np.array(_WORD_WITH_WHITESPACE.findall(text), object)
            keep_mask = np.ones(len(words), bool)
            for start, stop in spans:
                keep_mask[start:stop] = False
            yield doc_id, "".join(words[keep_mask]), len(words) - keep_mask.sum()


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    shard_words: int = 50_000,
    broadcast_bytes: int = 512 << 10,
) -> DataFrame:
    """Return only the modified documents, with their deduplicated ``text`` and ``n_removed`` word count.

    A word and its trailing whitespace are removed if the word is in a run of at least ``min_words``
    words that also occurs in a document with a smaller id. Words are compared verbatim, and always
    against the original input. Repeats within one document are kept. Unchanged documents are omitted
    to avoid shuffling their text again; ``remove_repeated_passages`` returns all documents.

    ``shard_words`` limits the size of each automaton, even for very long texts, and ``broadcast_bytes``
    limits the total text whose automata are broadcast. Neither affects the result. Null, empty and
    short texts are never modified. Rows without an id are dropped, duplicate ids count once, other
    columns are ignored, and empty input returns no rows.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    passages = derive(documents(docs), origin="0L")
    with ScratchSpace(docs.sparkSession) as scratch:
        candidates = scratch.keep(
            _routed(passages, min_words, (min_words + 2) // 3, shard_words), "zstd"
        )
        pass_results = [_match_windows(candidates, min_words, broadcast_bytes, scratch)]
        while not (unresolved := pass_results[-1].filter("text IS NOT NULL")).isEmpty():
            routed = _routed(unresolved, min_words, min_words, shard_words)
            pass_results.append(
                _match_windows(routed, min_words, broadcast_bytes, scratch)
            )
        duplicates = union_all(pass_results).filter("text IS NULL")
        spans = summarize(
            duplicates, ["doc_id"], spans="collect_list(array(origin, stop))"
        )
        affected_docs = join_annotations(
            candidates.select("doc_id", "text"), spans, "inner"
        )
        return materialize(map_rows(affected_docs, _remove_spans, _REWRITTEN_SCHEMA))


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply ``remove_duplicate_substrings`` and return all documents with their ``text`` and ``n_removed``."""
    modified_docs = remove_duplicate_substrings(docs, min_words).withColumnRenamed(
        "text", "remaining"
    )
    joined = documents(docs, carry).join(modified_docs, "doc_id", "left")
    return derive(
        joined, text="coalesce(remaining, text)", n_removed="coalesce(n_removed, 0)"
    ).drop("remaining")
