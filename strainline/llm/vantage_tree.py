"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node partitions its points into those within a radius of its vantage point and the rest. By
the triangle inequality, a query that is ``n`` bits from the other side of the split differs from
every point on that side by at least ``n`` bits.

Over all 64 bits, nearly every distance is close to 32, so this lower bound prunes little. Each node
therefore measures distance only on bits that none of its ancestors used, which makes the bounds
along a path additive. A query starts with the search radius as its slack (remaining distance
budget) and uses at least one bit at each boundary it crosses, so the radius limits the number of
crossings regardless of tree depth.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

ALL_BITS = (1 << 64) - 1

_BIT_SELECTION_SAMPLE_SIZE = 256
_COMPARISONS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Leaf:
    """A leaf node, holding its points and a mask of the bits that its ancestors did not use."""

    number: int
    points: np.ndarray
    free_bits: int


@dataclass(frozen=True)
class Branch:
    """An internal node that splits points by Hamming distance over the ``bits`` mask.

    ``inner`` holds the points within ``radius`` of ``vantage``, and ``outer`` holds the rest.
    """

    vantage: np.uint64
    bits: np.uint64
    radius: int
    inner: "Branch | Leaf"
    outer: "Branch | Leaf"


Tree = Branch | Leaf


def count_set_bits_by_position(values: np.ndarray) -> np.ndarray:
    """Count the values that have each of the 64 bits set, least significant bit first."""
    byte_view = np.ascontiguousarray(values, "<u8").view(np.uint8)
    return (
        np.unpackbits(byte_view, bitorder="little")
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.int32)
    )


def build_tree(
    points: np.ndarray, leaf_size: int, free_bits: int = ALL_BITS, spare: float = 0
) -> Tree:
    """Recursively split points down to ``leaf_size``, reserving bits for ``spare`` more levels."""
    leaf_ids = count()

    def build_subtree(points: np.ndarray, free_bits: int) -> Tree:
        levels = math.log2(max(len(points), 1) / leaf_size)
        split_bits = (
            _choose_split_bits(points, free_bits, levels + spare) if levels > 0 else 0
        )
        if not split_bits:
            return Leaf(next(leaf_ids), points, free_bits)
        vantage = points[len(points) // 2]
        distances = np.bitwise_count((points ^ vantage) & np.uint64(split_bits))
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        is_inner = distances <= radius
        inner, outer = (
            build_subtree(points[mask], free_bits & ~split_bits)
            for mask in (is_inner, ~is_inner)
        )
        return Branch(vantage, np.uint64(split_bits), radius, inner, outer)

    return build_subtree(points, free_bits)


def _choose_split_bits(points: np.ndarray, free_bits: int, levels: float) -> int:
    """Return a mask of one level's share of the non-constant free bits, highest variance first."""
    sample = points[:: len(points) // _BIT_SELECTION_SAMPLE_SIZE + 1] & np.uint64(
        free_bits
    )
    bit_frequencies = count_set_bits_by_position(sample) / len(sample)
    scaled_variance = 4 * bit_frequencies * (1 - bit_frequencies)
    num_bits = math.ceil(scaled_variance.sum() / max(levels + 1, 2))
    return sum(1 << int(bit) for bit in np.argsort(-scaled_variance)[:num_bits])


def get_leaves(tree: Tree) -> list[Leaf]:
    """Return all leaves, ordered by leaf number."""
    return (
        [tree]
        if isinstance(tree, Leaf)
        else get_leaves(tree.inner) + get_leaves(tree.outer)
    )


def route_queries(
    tree: Tree, queries: np.ndarray, slack: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield leaves in order, with the queries that may match there and their remaining slack."""
    if not len(queries):
        return
    if isinstance(tree, Leaf):
        yield tree, queries, slack
        return
    signed_distance = (
        np.bitwise_count((queries ^ tree.vantage) & tree.bits).astype(np.int8)
        - tree.radius
    )
    for child, lower_bound in (
        (tree.inner, signed_distance),
        (tree.outer, 1 - signed_distance),
    ):
        remaining_slack = slack - np.maximum(lower_bound, 0)
        active_indices = np.flatnonzero(remaining_slack >= 0)
        yield from route_queries(
            child, queries[active_indices], remaining_slack[active_indices]
        )


def find_pairs_within_distance(
    tree: Tree, queries: np.ndarray, slack: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, point) pairs within ``distance``, excluding self-matches."""
    for leaf, leaf_queries, _ in route_queries(tree, queries, slack):
        batch_size = _COMPARISONS_PER_BATCH // max(len(leaf.points), 1) + 1
        for start in range(0, len(leaf_queries), batch_size):
            batch = leaf_queries[start : start + batch_size]
            hamming_distances = np.bitwise_count(leaf.points[:, None] ^ batch)
            point_indices, query_indices = np.divmod(
                np.flatnonzero(hamming_distances <= distance), len(batch)
            )
            is_distinct = leaf.points[point_indices] != batch[query_indices]
            if is_distinct.any():
                yield batch[query_indices[is_distinct]], leaf.points[
                    point_indices[is_distinct]
                ]
