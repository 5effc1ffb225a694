"""Cluster near-duplicates by SimHash fingerprint, using exact vantage-point tree search.

The top levels of a tree partition the distinct fingerprints into shards, and each shard's task
builds its own subtree. A fingerprint is also sent as a probe to shards whose boundary is within
the search distance. Tasks emit a spanning forest of the edges they find rather than every pair in
a cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm import vantage_tree
from strainline.llm.batches import chunk_by_size, per_text, iter_rows
from strainline.llm.components import UnionFind, find_connected_components
from strainline.llm.corpus import row_tiebreaker, row_struct, text_or_empty
from strainline.llm.joins import skew_join
from strainline.session import get_shuffle_partitions
from strainline.sources.scratch import materialize

# Fingerprints are split evenly across shards, with the target shard size clamped to these bounds.
MIN_SHARD_POINTS = 1 << 12
MAX_SHARD_POINTS = 1 << 20

# The sample determines the shard boundaries, so it affects load balance but never the result.
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 96
_SHINGLES_PER_BATCH = 1 << 16
_POINTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprint settings and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 64:
            raise ValueError(
                "Shingles need a word at least, and a distance is 0 to 64 bits"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority vote over the XXH64 hashes of the text's word shingles.

        Ties leave the bit unset. Words are split on ASCII whitespace, and only A-Z are lowercased.
        Text shorter than a shingle counts as one shingle, and text with no words returns zero. The
        result is signed to match Spark's bigint.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(b" ".join, zip(*(islice(words, n, None) for n in range(width))))
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(self.seed))
        bit_votes = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_votes += 2 * vantage_tree.count_set_bits_by_position(batch) - len(batch)
        return int.from_bytes(
            np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
        )

    def column(self) -> Column:
        """Return a column that computes each document's ``fingerprint``."""

        def compute_fingerprints(texts: pa.Array) -> dict:
            return {
                "fingerprint": [self.fingerprint(text) for text in texts.to_pylist()]
            }

        result = per_text(
            compute_fingerprints,
            {"fingerprint": "bigint"},
            text_or_empty().cast("binary"),
        )
        return result["fingerprint"].alias("fingerprint")


def find_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Rows are grouped into connected components of near-duplicates. ``component_id`` is the smallest
    ID in the component, or null if all its IDs are null. Texts with no words have fingerprint zero
    and are matched like any other.
    """
    rows = materialize(docs.select("doc_id", simhash.column()), "fingerprints")
    members = materialize(
        _cluster_fingerprints(rows, F.col("doc_id"), simhash), "members"
    )
    components = members.groupBy("root").agg(
        F.min("first").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("fingerprints"),
    )
    assignments = skew_join(
        members, materialize(components, "components"), ["root"], "fingerprints"
    )
    return skew_join(
        rows, materialize(assignments, "named"), ["fingerprint"], "copies"
    ).select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest ID with nulls last."""
    key_exprs = {
        "unnamed": F.col("doc_id").isNull(),
        "name": F.zeroifnull("doc_id"),
        "text_hash": F.xxhash64("text"),
    }
    keys = [key.alias(name) for name, key in key_exprs.items()]
    rows = docs.select(F.struct(*keys).alias("identity"), simhash.column())
    members = _cluster_fingerprints(
        materialize(rows, "fingerprints"), F.col("identity"), simhash
    )
    canonical_keys = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    # Deduplicate on the join keys so that the text is shuffled only once.
    return (
        docs.select(*keys, row_struct(docs))
        .groupBy(*key_exprs)
        .agg(F.min_by("row", row_tiebreaker(docs)).alias("row"))
        .join(canonical_keys.hint("shuffle_hash"), list(key_exprs))
        .select("row.*")
    )


def _cluster_fingerprints(rows: DataFrame, name: Column, simhash: SimHash) -> DataFrame:
    """Assign each distinct fingerprint to a connected component, identified by ``root``.

    ``first`` is the minimum of ``name`` over the fingerprint's rows, and ``copies`` is their count.
    """
    distinct = rows.groupBy("fingerprint")
    distinct = distinct.agg(F.min(name).alias("first"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct")
    roots = find_connected_components(
        find_spanning_edges(distinct.select("fingerprint"), simhash.max_distance)
    )
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def find_spanning_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return edges that transitively connect all fingerprints within ``distance`` of each other.

    Each edge points from a ``node`` to a smaller ``root``. ``fingerprints`` must be a materialized
    single-column DataFrame with no duplicates.
    """
    shard_tree = _build_shard_tree(fingerprints)
    free_bits = [leaf.free_bits for leaf in vantage_tree.get_leaves(shard_tree)]

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(batches, len, _POINTS_PER_BATCH):
            points = np.concatenate([batch[0].to_numpy() for batch in chunk]).view(
                np.uint64
            )
            yield from _route_points_to_shards(shard_tree, np.sort(points), distance)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, blocks in groupby(iter_rows(batches), itemgetter("shard")):
            yield from _search_shard(blocks, free_bits[shard], distance)

    return (
        fingerprints.mapInArrow(
            route_partition, "shard long, visiting boolean, points binary, slack binary"
        )
        .repartition(len(free_bits), "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(search_partition, "node long, root long")
    )


def _build_shard_tree(fingerprints: DataFrame) -> vantage_tree.Tree:
    points_per_partition = fingerprints.count() / get_shuffle_partitions(fingerprints)
    shard_size = min(max(points_per_partition, MIN_SHARD_POINTS), MAX_SHARD_POINTS)
    sample = fingerprints.sample(
        min(_SAMPLES_PER_SHARD / shard_size, 1.0), seed=0
    ).toArrow()
    points = sample[0].to_numpy().view(np.uint64)
    subtree_depth = math.log2(shard_size / _LEAF_SIZE)
    return vantage_tree.build_tree(points, _SAMPLES_PER_SHARD, spare=subtree_depth)


def _route_points_to_shards(
    shard_tree: vantage_tree.Tree, points: np.ndarray, distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed blocks of each shard's local points and probe points (``visiting`` is true).

    ``points`` must be sorted. Edges are undirected, so a point only probes shards with a higher
    number than its own.
    """
    is_assigned = np.zeros(len(points), bool)
    for shard, routed_points, slack in vantage_tree.route_queries(
        shard_tree, points, np.full(len(points), distance, "i1")
    ):
        indices = np.searchsorted(points, routed_points)
        local_mask = slack == distance
        probe_mask = is_assigned[indices]
        is_assigned[indices[local_mask]] = True
        for is_probe, mask in ((False, local_mask), (True, probe_mask)):
            if mask.any():
                payload = {
                    "points": routed_points[mask].tobytes(),
                    "slack": slack[mask].tobytes(),
                }
                routing_key = {"shard": shard.number, "visiting": is_probe}
                yield pa.RecordBatch.from_pylist([routing_key | payload])


def _search_shard(
    blocks: Iterator[dict], free_bits: int, distance: int
) -> Iterator[pa.RecordBatch]:
    """Index a shard's local points, then stream its probe points through the tree in batches.

    Blocks of local points must come first. Yields spanning forest edges for the matches.
    """
    tree = None
    for is_probe, group in groupby(blocks, itemgetter("visiting")):
        if not is_probe:
            local_points, slack = _unpack_points(list(group))
            tree = vantage_tree.build_tree(np.sort(local_points), _LEAF_SIZE, free_bits)
            yield _build_spanning_forest(
                local_points,
                vantage_tree.find_pairs_within_distance(
                    tree, local_points, slack, distance
                ),
            )
        elif tree:
            for chunk in chunk_by_size(
                group, lambda block: len(block["slack"]), _POINTS_PER_BATCH
            ):
                probe_points, slack = _unpack_points(chunk)
                pairs = vantage_tree.find_pairs_within_distance(
                    tree, probe_points, slack, distance
                )
                yield _build_spanning_forest(
                    np.concatenate([local_points, probe_points]), pairs
                )


def _unpack_points(blocks: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    points, slack = (
        b"".join(block[field] for block in blocks) for field in ("points", "slack")
    )
    return np.frombuffer(points, np.uint64), np.frombuffer(slack, np.int8)


def _build_spanning_forest(
    points: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Reduce the pairs to at most one edge per point, preserving their connected components."""
    nodes = np.sort(points.view(np.int64))
    forest = UnionFind(len(points))
    for pair in pairs:
        forest.link(*(np.searchsorted(nodes, side.view(np.int64)) for side in pair))
    roots = nodes[forest.roots(np.arange(len(nodes)))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
