import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from strainline.llm import simhash, vantage_tree
from strainline.llm.components import find_connected_components
from strainline.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.llm.building import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_full_row_shuffle_keys,
    to_full_row_multiset,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def groups(points: np.ndarray, max_distance: int = 4) -> np.ndarray:
    """Label each point with the lowest index in its connected component, comparing all pairs."""
    adjacency = np.bitwise_count(points[:, None] ^ points) <= max_distance
    labels = np.arange(len(points))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(points)).min(axis=1)
    ):
        labels = new_labels
    return labels


def generate_points() -> np.ndarray:
    """Generate isolated points, short chains, one long chain and one dense cluster."""
    rng, points = random.Random(0), set()
    for chain_length, max_flips in [*[(1, 0)] * 300, *[(4, 6)] * 100, (120, 4)]:
        point = rng.getrandbits(64)
        for _ in range(chain_length):
            flipped_bits = rng.sample(range(64), rng.randint(max_flips // 2, max_flips))
            point ^= sum(1 << bit for bit in flipped_bits)
            points.add(point)
    return np.array([*points, *range(0, 1200, 3)], np.uint64)


def make_near_duplicate_rows() -> list[tuple]:
    edited_rows = [
        (n, generate_text(n % 5, 600) + " " + generate_text(n, n // 5 * 4))
        for n in range(40)
    ]
    short_rows = [
        (50, "One TWO"),
        (51, "one\ttwo "),
        (52, "É"),
        (53, "é"),
        (None, "one two"),
    ]
    return [
        *edited_rows,
        *short_rows,
        *((n, "many copies of this") for n in range(100, 140)),
        *make_edge_case_rows(),
    ]


def components_of(rows: list[tuple]) -> list[list[tuple]]:
    labels = groups(np.array([fingerprint(row[1]) for row in rows], np.uint64))
    return [[rows[n] for n in np.flatnonzero(labels == label)] for label in set(labels)]


def get_min_id_row(component: list[tuple]) -> tuple:
    return min(component, key=lambda row: (row[0] is None, row[0] or 0))


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_vantage_tree_pairs_match_brute_force(distance):
    points = generate_points()
    tree = vantage_tree.build_tree(points, 8)
    slack = np.full(len(points), distance, np.int8)
    batches = vantage_tree.find_pairs_within_distance(tree, points, slack, distance)
    left, right = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= distance)
    expected = zip(
        points[left[left != right]].tolist(), points[right[left != right]].tolist()
    )
    assert to_multiset(
        pair for a, b in batches for pair in zip(a.tolist(), b.tolist())
    ) == to_multiset(expected)


def test_vantage_tree_prunes_most_pairs_of_random_points():
    points = np.random.default_rng(0).integers(0, 2**64, 30_000, np.uint64)
    tree = vantage_tree.build_tree(points, 16)
    visited_leaves = vantage_tree.route_queries(
        tree, points[:200], np.full(200, 4, np.int8)
    )
    assert (
        sum(
            len(leaf.points) * len(leaf_queries)
            for leaf, leaf_queries, _ in visited_leaves
        )
        < 0.15 * 200 * 30_000
    )


def test_spanning_edges_across_shards_give_exact_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_SHARD_POINTS", 200)
    points = np.sort(generate_points().view(np.int64))
    roots = points[groups(points.view(np.uint64))]
    edges_df = find_spanning_edges(
        spark.createDataFrame(pa.table({"fingerprint": points})), 4
    )
    expected = zip(points[points != roots].tolist(), roots[points != roots].tolist())
    assert to_multiset(find_connected_components(edges_df)) == to_multiset(expected)


def test_document_components_match_reference_with_edge_case_rows(spark):
    results = find_near_duplicates(
        make_documents_df(spark, make_near_duplicate_rows())
    ).collect()
    assert to_multiset(
        (doc_id, signed_fingerprint % 2**64, *rest)
        for doc_id, signed_fingerprint, *rest in results
    ) == to_multiset(
        (row[0], fingerprint(row[1]), get_min_id_row(component)[0], len(component))
        for component in components_of(make_near_duplicate_rows())
        for row in component
    )


def test_dedup_keeps_one_full_row_per_component(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, make_near_duplicate_rows())
    )
    assert to_multiset(deduped_df) == to_full_row_multiset(
        [
            get_min_id_row(component)
            for component in components_of(make_near_duplicate_rows())
        ]
    )
    assert len(get_full_row_shuffle_keys(deduped_df)) == 1


def test_empty_input_and_invalid_config(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimHash(shingle_words=0)
