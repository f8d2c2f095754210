"""Cluster near-duplicates: find candidates with min-max LSH and verify them on full shingle sets.

Candidate pairs are never materialized. Documents with identical shingle sets are deduplicated first.
The members of each bucket are then compared in blocks of bounded size, and each block emits only a
spanning forest of its edges. Most buckets fit in one block. In larger buckets, the most representative
member is replicated to every block, and members left outside the largest component are then compared
against all blocks, so splitting a bucket loses no matches. Exact bounds on the shingle overlap between
components prune these comparisons where possible and separate large components that share a bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from shopstrata.llm.corpus import documents, join_annotations
from shopstrata.llm.minmax_hashing import Similarity
from shopstrata.llm.tasks import Batches, map_batches, map_groups, slice_batches
from shopstrata.operators.components import connected_components
from shopstrata.operators.frames import derive, project, summarize, union_all
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import ScratchSpace, materialize

_BLOCK_SHINGLES = 400_000
_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "component": pa.int64(), "shingles": pa.list_(pa.int64())}
)
_EDGE_SCHEMA = pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})


def _sign(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        sets = similarity.shingle_sets(batch["text"])
        sizes = list(map(len, sets))
        digests = list(map(xxh3_128_digest, sets))
        yield pa.record_batch(
            [batch["doc_id"], sizes, digests, list(similarity.buckets(sets))],
            _SIGNATURE_SCHEMA,
        )


def _extract_shingles(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        sets = [
            shingles.view(np.int64)
            for shingles in similarity.shingle_sets(batch["text"])
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["component"], sets], _SHINGLE_SET_SCHEMA
        )


def _find_spanning_edges(similarity: Similarity, block: pa.Table) -> pa.Table:
    """Link each document to the smallest id in its connected component within the block."""
    block = block.sort_by("doc_id")
    adjacency = similarity.linked(
        similarity.shingle_sets(block["text"].combine_chunks())
    )
    ids = block["doc_id"].to_numpy()
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    for root_index in range(len(ids)):
        frontier = adjacency[root_index] & unvisited
        while frontier.any():
            roots[frontier], unvisited[frontier] = ids[root_index], False
            frontier = adjacency[frontier].any(axis=0) & unvisited
    return pa.table([ids[ids != roots], roots[ids != roots]], schema=_EDGE_SCHEMA)


def _block_count_expr(block_size: int) -> str:
    required_blocks_expr = (
        f"greatest(count(*) / {block_size}, sum(n_shingles) / {_BLOCK_SHINGLES})"
    )
    return f"least(count(*), ceil({required_blocks_expr}))"


def _block_id_expr(blocks: str) -> str:
    return f"pmod(xxhash64(bucket, doc_id), {blocks})"


def _bucket_members(
    signatures: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the members of multi-document buckets, deduplicating buckets with identical membership."""
    distinct_signatures = summarize(
        signatures.filter("n_shingles > 0"),
        ["digest"],
        doc_id="min(doc_id)",
        n_shingles="first(n_shingles)",
        buckets="first(buckets)",
    )
    entries = distinct_signatures.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    candidate_buckets = summarize(entries, ["bucket"], size="count(*)").filter(
        "size > 1"
    )
    members = scratch.keep(
        lookup_join(entries, candidate_buckets, "bucket", "left_semi")
    )
    buckets = summarize(
        members,
        ["bucket"],
        first_id="min(doc_id)",
        roster="bit_xor(xxhash64(doc_id))",
        n_blocks=_block_count_expr(block_size),
    )
    distinct_buckets = summarize(
        buckets, ["first_id", "roster", "n_blocks"], bucket="min(bucket)"
    )
    return scratch.keep(
        lookup_join(
            members, distinct_buckets.select("bucket", "n_blocks"), "bucket", "inner"
        )
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to one block, and replicate a split bucket's representative to all its blocks.

    The representative is the member whose split buckets have the most blocks in total. Each edit moves
    a copy out of some of the original's buckets, so this selects the original regardless of its id.
    """
    block_expr = _block_id_expr("n_blocks")
    split_members = derive(
        members.filter("n_blocks > 1"), reach="sum(n_blocks) OVER (PARTITION BY doc_id)"
    )
    representatives = summarize(
        split_members,
        ["bucket", "n_blocks"],
        doc_id="min(struct(-reach, doc_id)).doc_id",
    )
    replicas = derive(
        representatives, block="explode(sequence(0, n_blocks - 1))"
    ).filter(f"block <> {block_expr}")
    return union_all([derive(members, block=block_expr), replicas])


def _confirmed_links(
    seats: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare documents that ``seats`` assigns to the same ``bucket`` and ``block``, returning spanning edges."""
    block_docs = lookup_join(
        seats.select("bucket", "block", "doc_id"), texts, "doc_id", "inner"
    )
    return map_groups(
        block_docs,
        ["bucket", "block"],
        partial(_find_spanning_edges, similarity),
        _EDGE_SCHEMA,
    )


def _with_component(rows: DataFrame, components: DataFrame, id_col: str) -> DataFrame:
    """Add the ``component`` of each id in ``id_col``, defaulting to the id itself if it has no edges."""
    joined = lookup_join(rows, components.withColumnRenamed("node", id_col), id_col)
    return derive(joined, component=f"coalesce(component, {id_col})")


def _build_shingle_sets(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    member_texts = join_annotations(
        texts, members.select("doc_id", "component").distinct(), "inner"
    )
    return map_batches(
        member_texts, partial(_extract_shingles, similarity), _SHINGLE_SET_SCHEMA
    )


def _can_reach_threshold(common: str, similarity: Similarity) -> str:
    """Build a SQL predicate that checks an upper bound on Jaccard similarity against the threshold.

    The bound assumes that ``common`` shingles are shared with a set of size ``smallest``.
    """
    union_size_expr = f"greatest(n_shingles, n_shingles + smallest - {common})"
    return f"{common} * {similarity.ratio.denominator} >= {union_size_expr} * {similarity.ratio.numerator}"


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with each bucket's ``smallest`` set size."""
    buckets = summarize(
        members,
        ["bucket"],
        smallest="min(n_shingles)",
        mixed="min(component) < max(component)",
    )
    return lookup_join(
        members, buckets.filter("mixed").drop("mixed"), "bucket", "inner"
    )


def _filter_linkable_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match a document in one.

    Shingles confined to one component cannot link it to another. This prunes large numbers of small
    page clusters that have only a template in common.
    """
    shingles = _build_shingle_sets(members, texts, similarity)
    shingles = shingles.selectExpr(
        "doc_id", "component", "explode(shingles) AS shingle"
    )
    shared_shingles = summarize(
        shingles, ["shingle"], mixed="min(component) < max(component)"
    ).filter("mixed")
    overlaps = summarize(
        lookup_join(shingles, shared_shingles, "shingle", "left_semi"),
        ["doc_id"],
        common="count(*)",
    )
    return (
        members.join(overlaps, "doc_id")
        .filter(_can_reach_threshold("common", similarity))
        .drop("common", "smallest")
    )


def _count_component_overlap(
    candidates: DataFrame, component_members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Count the shingles each candidate shares with its target component (``crowd``), as ``common``."""

    def explode_shingles(rows: DataFrame) -> DataFrame:
        doc_sets = rows.select("doc_id", "crowd").distinct().join(sets, "doc_id")
        return doc_sets.selectExpr("doc_id", "crowd", "explode(shingles) AS shingle")

    component_shingles = explode_shingles(component_members).drop("doc_id").distinct()
    shared_shingles = lookup_join(
        explode_shingles(candidates),
        component_shingles,
        ["crowd", "shingle"],
        "left_semi",
    )
    return summarize(shared_shingles, ["doc_id", "crowd"], common="count(*)")


def _isolate_large_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """When a bucket has several components larger than a block, move each to its own bucket.

    A member of a smaller component is replicated to that bucket only if it shares enough shingles
    with the large component as a whole. This avoids cross-comparing copies of two similar templates.
    """
    large = summarize(
        members,
        ["bucket", "component"],
        size=_block_count_expr(block_size),
        smallest="min(n_shingles)",
    )
    large = derive(
        large.filter("size > 1"), n_crowds="count(*) OVER (PARTITION BY bucket)"
    )
    large = scratch.keep(
        project(
            large.filter("n_crowds > 1"),
            "bucket",
            "size",
            "smallest",
            crowd="component",
        )
    )
    if large.isEmpty():
        return members
    rows = lookup_join(
        members,
        project(large, "bucket", component="crowd", own_size="size"),
        ["bucket", "component"],
    )
    rows = scratch.keep(
        project(
            rows,
            "bucket",
            "doc_id",
            "n_shingles",
            "component",
            own_size="coalesce(own_size, 0)",
        )
    )
    component_members = derive(rows.filter("own_size > 0"), crowd="component")
    candidates = lookup_join(rows, large, "bucket", "inner").filter(
        "array(own_size, component) < array(size, crowd)"
    )
    sets = scratch.keep(
        _build_shingle_sets(
            lookup_join(rows, large, "bucket", "left_semi"), texts, similarity
        )
    )
    candidates = candidates.join(
        _count_component_overlap(candidates, component_members, sets),
        ["doc_id", "crowd"],
    )
    rebucketed = union_all(
        [
            component_members,
            candidates.filter(_can_reach_threshold("common", similarity)),
        ]
    )
    rebucketed = derive(rebucketed, bucket="xxhash64(bucket, crowd)").select(
        *rows.columns
    )
    return scratch.keep(rows.filter("own_size = 0").union(rebucketed))


def _assign_minority_blocks(
    members: DataFrame, block_size: int, scratch: ScratchSpace
) -> DataFrame | None:
    """Pair members outside a bucket's largest component with every block of that bucket.

    Returns None if there are no such members.
    """
    sizes = summarize(members, ["bucket", "component"], size="count(*)")
    largest_components = summarize(
        sizes, ["bucket"], component="max(struct(size, component)).component"
    )
    minority = scratch.keep(
        lookup_join(members, largest_components, ["bucket", "component"], "left_anti")
    )
    if minority.isEmpty():
        return None
    block_counts = summarize(
        members, ["bucket"], n_blocks=_block_count_expr(block_size)
    )
    grid_sizes = summarize(
        minority, ["bucket"], n_parties=_block_count_expr(block_size)
    ).join(block_counts, "bucket")
    minority_assignments = derive(
        lookup_join(minority, grid_sizes, "bucket", "inner"),
        party=_block_id_expr("n_parties"),
        host="explode(sequence(0, n_blocks - 1))",
    )
    member_assignments = derive(
        lookup_join(members, grid_sizes, "bucket", "inner"),
        party="explode(sequence(0, n_parties - 1))",
        host=_block_id_expr("n_blocks"),
    )
    return derive(
        minority_assignments.unionByName(member_assignments),
        block="party * n_blocks + host",
    )


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute connected components over the verified edges from all buckets."""
    edges = _confirmed_links(_assign_initial_blocks(members), texts, similarity)
    components = connected_components(edges, "doc_id", "other_id")

    unresolved = members.filter("n_blocks > 1").drop("n_blocks")
    unresolved = scratch.keep(
        _find_unresolved_members(_with_component(unresolved, components, "doc_id"))
    )
    if unresolved.isEmpty():
        return components
    unresolved = scratch.keep(_filter_linkable_members(unresolved, texts, similarity))
    assignments = _assign_minority_blocks(
        _isolate_large_components(unresolved, texts, similarity, block_size, scratch),
        block_size,
        scratch,
    )
    if assignments is None:
        return components
    new_edges = _confirmed_links(assignments, texts, similarity)
    for id_col in new_edges.columns:
        new_edges = derive(
            _with_component(new_edges, components, id_col), **{id_col: "component"}
        ).drop("component")
    merged = connected_components(new_edges, "doc_id", "other_id")
    relabeled = _with_component(
        project(components, "node", former="component"), merged, "former"
    )
    return relabeled.select("node", "component").unionByName(merged).distinct()


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_size: int = 512
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster.

    Returns one row per document with ``n_shingles``, ``component_id`` (the smallest id in its
    cluster) and ``kept``.

    Text is split on whitespace, with ASCII letters lowercased. Two documents match if the Jaccard
    similarity of their shingle sets meets the threshold, and matches are clustered transitively.
    ``block_size`` controls how many documents a task compares at once and never affects the result.

    Null, empty or blank text has no shingles, matches nothing and is kept. Long texts are not
    truncated. Rows with a null id are dropped, duplicate ids count once, extra columns are
    ignored, and empty input returns no rows.
    """
    docs = documents(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.keep(
            map_batches(docs, partial(_sign, similarity), _SIGNATURE_SCHEMA)
        )
        members = _bucket_members(signatures, block_size, scratch)
        texts = scratch.keep(
            join_annotations(docs, members.select("doc_id").distinct(), "left_semi"),
            "zstd",
        )
        components = _find_components(members, texts, similarity, block_size, scratch)

        canonical_ids = summarize(
            signatures.filter("n_shingles > 0"), ["digest"], first_id="min(doc_id)"
        )
        rows = derive(
            lookup_join(signatures, canonical_ids, "digest"),
            first_id="coalesce(first_id, doc_id)",
        )
        rows = _with_component(rows, components, "first_id")
        return materialize(
            project(
                rows,
                "doc_id",
                "n_shingles",
                component_id="component",
                kept="doc_id = component",
            )
        )
