"""Frequent item pair mining using prefix filtering.

With baskets ordered by size, two items that share at least two baskets must share one that is not
the largest basket of either item. Each item's largest basket can therefore be excluded from
candidate generation, and one lookup per candidate restores the exact count. The largest basket
generates no pairs regardless of its size, and the second largest generates only pairs that belong
in the result. Based on Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins"
(ICDE 2006).
"""

from pyspark.sql import DataFrame

from shopstrata.operators.frames import derive, project, summarize
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import materialize


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    return lookup_join(
        basket_items,
        summarize(basket_items, ["basket"], size="count(*)"),
        "basket",
        "inner",
    )


def _prefix_members(basket_items: DataFrame) -> DataFrame:
    """Exclude each item's largest basket and pack the item's metadata into a sortable ``card`` struct."""
    item_stats = summarize(
        _with_basket_size(basket_items),
        ["item"],
        largest="max(struct(size, basket))",
        baskets="count(*)",
    )
    prefix = lookup_join(basket_items, item_stats, "item", "inner").filter(
        "basket <> largest.basket"
    )
    return project(prefix, "basket", card="struct(largest, item, baskets)")


def _generate_candidate_pairs(prefix: DataFrame, block_size: int) -> DataFrame:
    """Count shared prefix baskets per pair, splitting large baskets into blocks for the self-join."""
    with_block_count = derive(
        _with_basket_size(prefix), blocks=f"ceil(size / {block_size})"
    )
    left = project(
        with_block_count,
        "basket",
        block="pmod(xxhash64(card.item), blocks)",
        one="card",
    )
    right = project(
        with_block_count,
        "basket",
        block="explode(sequence(0, blocks - 1))",
        other="card",
    )
    pairs = left.join(right, ["basket", "block"]).filter("one < other")
    return summarize(pairs, ["one", "other"], shared="count(*)")


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int = 2, block_size: int = 256
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` must contain distinct, non-null (``basket``, ``item``) rows and is scanned several
    times. The result has ``item_a`` < ``item_b``, ``pair_baskets``, ``a_baskets`` and ``b_baskets``.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    candidates = _generate_candidate_pairs(
        materialize(_prefix_members(basket_items)), block_size
    )
    # ``one`` has the smaller largest basket, the only shared basket that prefix filtering can miss.
    probes = derive(
        candidates.filter(f"shared >= {min_baskets - 1}"),
        basket="one.largest.basket",
        item="other.item",
    )
    pair_counts = project(
        lookup_join(probes, derive(basket_items, found="1"), ["basket", "item"]),
        pair_baskets="shared + coalesce(found, 0)",
        a="IF(one.item < other.item, one, other)",
        b="IF(one.item < other.item, other, one)",
    )
    return project(
        pair_counts.filter(f"pair_baskets >= {min_baskets}"),
        item_a="a.item",
        item_b="b.item",
        pair_baskets="pair_baskets",
        a_baskets="a.baskets",
        b_baskets="b.baskets",
    )
