"""Test each operator against a brute-force reference, on data with hot keys, ties and nulls."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from shopstrata.operators.changes import (
    difference,
    compute_upsert_changes,
    with_changes,
)
from shopstrata.operators.clustering import Cluster, update_centroids
from shopstrata.operators.components import connected_components
from shopstrata.operators.cooccurrence import frequent_pairs
from shopstrata.operators.dedup import (
    deduplicate_by_key,
    latest_row,
    enforce_unique_key,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.proximity import find_nearest_and_radius_weight
from shopstrata.operators.quantiles import exact_quantiles
from shopstrata.operators.running import add_running_totals, top_n_per_group
from tests.support import as_rows, physical_plan, settings, sorted_rows

KEYED_SCHEMA = "key string, a string, b int"
keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "", "k", "K"]),
        st.sampled_from([None, "a", "B", "\uffff", "😀"]),
        st.none() | st.integers(-2, 2),
    ),
    max_size=25,
)


@pytest.fixture(autouse=True, scope="module")
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions even on small data."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def smallest_per_key(rows) -> list[tuple]:
    ordered = sorted(
        rows, key=lambda row: [(1,) if value is None else (0, value) for value in row]
    )
    return sorted_rows(
        {row[0]: row for row in reversed(ordered) if row[0] is not None}.values()
    )


@examples(max_examples=12, deadline=None, database=None)
@given(keyed_rows)
def test_dedup_keeps_smallest_row_per_key(spark, rows):
    deduplicated_df = enforce_unique_key(
        spark.createDataFrame(rows, KEYED_SCHEMA), ["key"]
    )
    assert sorted_rows(deduplicated_df) == smallest_per_key(rows)


@examples(max_examples=8, deadline=None, database=None)
@given(keyed_rows, keyed_rows)
def test_upsert_matches_full_deduplication(spark, existing_rows, new_rows):
    target_df = spark.createDataFrame(smallest_per_key(existing_rows), KEYED_SCHEMA)
    updates_df = spark.createDataFrame(new_rows, KEYED_SCHEMA).filter("key IS NOT NULL")
    merged_df = with_changes(
        target_df, compute_upsert_changes(target_df, updates_df, ["key"]), ["key"]
    )
    assert sorted_rows(merged_df) == smallest_per_key(existing_rows + new_rows)


def test_dedup_without_key_drops_duplicates_and_rows_with_nulls(spark):
    df = spark.createDataFrame(
        [("k", "a", 1), ("k", "a", 1), ("k", "b", 1), ("k", None, 1)], KEYED_SCHEMA
    )
    assert sorted_rows(enforce_unique_key(df)) == [("k", "a", 1), ("k", "b", 1)]


def test_dedup_keeps_latest_row_and_breaks_ties_by_smallest(spark):
    rows = [
        ("k", "a", None),
        ("k", "y", 1),
        ("k", None, 2),
        ("tie", "z", 2),
        ("tie", "b", 2),
        ("tie", None, 2),
    ]
    df = spark.createDataFrame(rows, KEYED_SCHEMA).selectExpr(
        "*", "make_timestamp_ntz(2024, 1, b, 0, 0, 0) AS at"
    )
    assert sorted_rows(
        deduplicate_by_key(df, ["key"], latest_row("at")).drop("at")
    ) == [("k", None, 2), ("tie", "b", 2)]


def test_difference_excludes_unchanged_rows(spark):
    before = spark.createDataFrame([("same", None, 1), ("moved", "a", 1)], KEYED_SCHEMA)
    after = spark.createDataFrame([("same", None, 1), ("moved", "a", 2)], KEYED_SCHEMA)
    assert sorted_rows(difference(before, after)) == [
        ("moved", "a", 1, -1),
        ("moved", "a", 2, 1),
    ]


def test_upsert_changes_exclude_keys_absent_from_batch(spark):
    target_df = spark.range(5000).selectExpr("id", "5 AS value")
    changes = compute_upsert_changes(
        target_df, spark.range(200).selectExpr("id", "1 AS value"), ["id"]
    )
    assert sorted_rows(changes) == sorted(
        (n, *change) for n in range(200) for change in [(1, 1), (5, -1)]
    )


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    facts = spark.range(120_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id"
    )
    dimension = deduplicate_by_key(
        spark.range(2000).selectExpr("id % 1000 AS key", "id AS value"), ["key"]
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        plain_join_df = (
            facts.join(dimension, "key", "left").groupBy("key").sum("id", "value")
        )
        lookup_join_df = (
            lookup_join(facts, dimension, "key").groupBy("key").sum("id", "value")
        )
        assert sorted_rows(lookup_join_df) == sorted_rows(plain_join_df)
    assert "skew=true" in physical_plan(lookup_join_df)
    assert "skew=true" not in physical_plan(plain_join_df)


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_running_totals_accumulate_across_range_partitions(spark, group_by):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + [None, "a", "z"]), n, rng.randint(-5, 9))
        for n in range(2000)
    ]
    groups, expected = defaultdict(list), []
    for row in rows:
        groups[row[0] if group_by else None].append(row)
    for group in groups.values():
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, n + 1, sums[n], len(group), sums[-1]) for n, row in enumerate(group)
        ]

    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "team string, step int, amount int")
    result = add_running_totals(df, group_by, ["step"], place="1", so_far="amount")
    assert sorted_rows(result) == sorted_rows(expected)


def test_top_n_applies_limit_before_shuffle(spark):
    result = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS team", "id"), ["team"], "id DESC", 2
    )
    assert sorted_rows(result) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in physical_plan(result)


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "hot": [rng.random() for _ in range(3000)],
        "ties": [float(rng.randint(0, 3)) for _ in range(1000)],
        "pair": [1e308, 1.5e308],
        None: [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    result = {
        name: stats
        for name, *stats in as_rows(
            exact_quantiles(df, ["name"], "value", a=0.5, b=0.9)
        )
    }
    assert result == {
        name: pytest.approx([len(values), *np.quantile(values, [0.5, 0.9])], rel=1e-12)
        for name, values in groups.items()
    }


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 900)
    chain = nodes[:300]
    star = nodes[300:800]
    random_graph = nodes[800:]
    edges = [*pairwise(chain), *((max(star), node) for node in star), (-1, -1)]
    edges += [
        *pairwise(random_graph),
        *(rng.sample(random_graph, 2) for _ in range(200)),
    ]

    result = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, random_graph)
        for node in component
    ]
    assert sorted_rows(result) == sorted_rows(expected)


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_frequent_pairs_matches_brute_force(spark, min_baskets):
    rng = random.Random(4)
    baskets = [rng.sample(range(80), rng.choice([1, 2, 2, 3, 5])) for _ in range(200)]
    baskets += [rng.sample(range(150), size) for size in (60, 60, 100)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = frequent_pairs(
        spark.createDataFrame(rows, "basket int, item int"), min_baskets, block_size=7
    )
    assert sorted_rows(result) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


def test_frequent_pairs_avoids_pair_explosion_for_large_basket(spark):
    large_basket = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets = spark.range(200_000).selectExpr("id DIV 2 AS basket", "id AS item")
    result = frequent_pairs(large_basket.union(small_baskets))
    assert as_rows(result.groupBy("pair_baskets").count()) == [(2, 100_000)]


def haversine_km(a, b) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = map(np.radians, (a, b))
    half_chord_sq = math.sin((lat_b - lat_a) / 2) ** 2
    half_chord_sq += (
        math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(half_chord_sq)))


@pytest.mark.parametrize("site_count", [0, 1, 400])
def test_nearest_site_matches_brute_force(spark, site_count):
    rng = random.Random(5)

    def sample_coords():
        return rng.choice(
            [
                (rng.gauss(-20, 0.3), rng.gauss(-45, 0.3)),
                (rng.gauss(-20, 0.003), rng.gauss(-45, 0.003)),
                (rng.uniform(89.5, 90), rng.uniform(-180, 180)),
                (rng.gauss(0, 0.2), rng.choice([-1, 1]) * rng.uniform(179.8, 180)),
                (rng.uniform(-90, 90), rng.uniform(-180, 180)),
                (10.0, 180.0),
            ]
        )

    points = [(n, *sample_coords()) for n in range(150)]
    sites = [(n, *sample_coords(), rng.randint(1, 3)) for n in range(site_count)]
    expected = []
    for point, *point_coords in points:
        distances = [
            (haversine_km(point_coords, site_coords), site, weight)
            for site, *site_coords, weight in sites
        ]
        km, nearest, _ = min(distances, default=(None, None, None))
        expected.append(
            pytest.approx(
                (point, nearest, km, sum(w for d, _, w in distances if d <= 50))
            )
        )

    result = find_nearest_and_radius_weight(
        spark.createDataFrame(points, "point int, lat double, lng double"),
        spark.createDataFrame(sites, "site int, lat double, lng double, weight int"),
        radius_km=50,
        leaf_size=8,
    )
    assert sorted_rows(result) == expected


def test_update_centroids_assigns_ties_to_first_and_keeps_empty_clusters(spark):
    points = spark.createDataFrame([(0.0, 3), (1.0, 1)], "x double, weight int")
    clusters = update_centroids(points, ["x"], "weight", [(0.0,), (2.0,)])
    assert clusters == [Cluster((0.25,), 2, 4), Cluster((2.0,), 0, 0)]
