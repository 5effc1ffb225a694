import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from strainline.llm import multi_index, neighbours, queries
from strainline.llm.batches import ranges
from strainline.llm.corpus import load
from strainline.llm.multi_index import MultiIndex, Rotation
from strainline.llm.neighbours import VectorIndex

VECTORS_SCHEMA = "vec_id long, embedding array<float>, shard string"


def recall(results: list, vectors: np.ndarray, asked: range, count: int) -> float:
    """Validate ranks and scores, then return recall@`count` over the query ids in `asked`."""
    results_by_query = defaultdict(list)
    for row in sorted(results):
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-9
        )
        results_by_query[row.query_id].append((-row.score, row.vec_id))
    hits = 0
    for query_id in asked:
        assert len(results_by_query[query_id]) == count and results_by_query[
            query_id
        ] == sorted(results_by_query[query_id])
        true_neighbours = [
            n
            for n in np.argsort(-vectors @ vectors[query_id])[: count + 1]
            if n != query_id
        ][:count]
        hits += len(
            {vec_id for _, vec_id in results_by_query[query_id]} & set(true_neighbours)
        )
    return hits / count / len(asked)


@pytest.mark.parametrize("wanted", [1, 30, 5000])
def test_probing_retrieves_all_codes_within_hamming_radius(wanted):
    codes = np.random.default_rng(0).integers(0, 4096, (1500, 5), np.uint16)
    codes[:40] = codes[0] ^ np.arange(40, dtype=np.uint16)[:, None]
    for query, rows in zip(
        codes[::100], MultiIndex(codes).within_radius(codes[::100], wanted)
    ):
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        radius = np.sort(distances)[:wanted][-1]
        assert rows.tolist() == np.flatnonzero(distances <= radius).tolist()


@pytest.mark.parametrize(
    ("rows", "wanted"), [(1, 5), (1500, 1), (1500, 700), (1500, 701)]
)
def test_single_and_batched_queries_return_same_rows(rows, wanted):
    codes = np.random.default_rng(0).integers(0, 4096, (rows, 5), np.uint16)
    codes[:700] = codes[0]
    index = MultiIndex(codes)
    query_codes = np.concatenate([codes[::300], codes[::300] ^ 4095])
    for query, actual in zip(
        query_codes, index.within_radius(query_codes, wanted), strict=True
    ):
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        expected = np.flatnonzero(distances <= np.sort(distances)[:wanted][-1]).tolist()
        assert (
            actual.tolist()
            == index.within_radius(query[None], wanted)[0].tolist()
            == expected
        )


@pytest.fixture
def fetched(monkeypatch) -> list[int]:
    """Record the number of rows that each probe step fetches from its table."""
    counts = []

    def ranges_spy(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts.append(lengths.sum())
        return ranges(starts, lengths)

    monkeypatch.setattr(multi_index, "ranges", ranges_spy)
    return counts


def test_batched_queries_share_probes(fetched):
    codes = np.random.default_rng(0).integers(0, 4096, (4000, 20), np.uint16)
    MultiIndex(codes).within_radius(codes[:64], 300)
    assert 0 < sum(fetched) < 20 * len(codes)


def test_probing_skips_distant_rows_when_enough_are_near(fetched):
    codes = np.random.default_rng(0).integers(0, 4096, (4000, 20), np.uint16)
    codes[:64, 1:] = codes[0, 1:]
    MultiIndex(codes).within_radius(codes[:64], 10)
    assert 0 < sum(fetched) < len(codes) / 4


def test_learned_rotation_is_orthogonal():
    rotation = Rotation.learn(
        np.random.default_rng(0).normal(size=(5, 16)), substrings=4, seed=0
    )
    assert rotation.matrix @ rotation.matrix.T == pytest.approx(np.eye(16), abs=1e-9)


def search_one_shard(vectors: np.ndarray, asked: int, count: int) -> list:
    """Exhaustively search a shard with its first `asked` rows as queries. Ids are in reverse row order."""
    rotation = Rotation.learn(vectors, substrings=8, seed=0)
    columns = [
        np.arange(len(vectors))[::-1],
        list(vectors),
        neighbours._encode_vectors(vectors, rotation),
    ]
    shard = pa.table(columns, ["vec_id", "embedding", "code"])
    return list(
        neighbours._search_shard(shard, shard[:asked], rotation, count, len(vectors))
    )


def test_only_top_candidates_are_rescored_and_sorted(monkeypatch):
    original_lexsort, sort_sizes = np.lexsort, []
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    search_one_shard(np.random.default_rng(0).normal(size=(500, 33)), asked=5, count=10)
    assert set(sort_sizes) == {10}


@pytest.mark.parametrize("scale", [1e-200, 1e-161, 1, 3e153, 1e200])
def test_candidate_pruning_preserves_ties_and_extreme_scores(scale):
    # Synthetic data: duplicates, and rows whose dot products with the first row differ only by rounding.
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(500, 33))
    vectors[100:300] = rng.permuted(np.tile(vectors[1] + 1, (200, 1)), axis=1)
    vectors[0], vectors[300:400] = 1, vectors[2]
    vectors *= scale
    ids = np.arange(500)[::-1]
    with np.errstate(all="ignore"):
        for query_row, (_, neighbour_ids, scores) in enumerate(
            search_one_shard(vectors, asked=5, count=10)
        ):
            dot_products = (vectors * vectors[query_row]).sum(axis=1)
            expected_rows = [
                row for row in np.lexsort([ids, -dot_products]) if row != query_row
            ][:10]
            assert neighbour_ids.tolist() == ids[expected_rows].tolist()
            np.testing.assert_array_equal(scores, dot_products[expected_rows])


def test_recall_across_shards_and_blocks_with_varying_norms(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 25)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12_000, 48)) * rng.choice([1, 1.3], (12_000, 1))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(12_000), "embedding": list(vectors)})
    )
    results_df = VectorIndex.of(vectors_df, shard_rows=4000).search(
        vectors_df.filter("vec_id % 200 = 0"), 10
    )
    assert recall(results_df.collect(), vectors, range(0, 12_000, 200), 10) >= 0.9


@pytest.mark.parametrize("clustered", [8_000, 24_000])
def test_recall_in_dense_cluster_with_varying_norms(spark, clustered):
    # Synthetic data: the first `clustered` rows have a pairwise cosine similarity of about 0.8.
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(24_000, 64))
    vectors[:clustered] += 2
    vectors *= (
        rng.uniform(0.9, 1.4, (24_000, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(24_000), "embedding": list(vectors)})
    )
    results = (
        VectorIndex.of(vectors_df)
        .search(vectors_df.filter("vec_id % 50 = 0"), 20)
        .collect()
    )
    assert recall(results, vectors, range(0, clustered, 50), 20) >= 0.9
    assert recall(results, vectors, range(0, 24_000, 50), 20) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.5]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = spark.createDataFrame(
        [(*row, "clash") for row in rows], VECTORS_SCHEMA
    )
    results_df = VectorIndex.of(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(map(tuple, results_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert VectorIndex.of(empty_df).search(empty_df, 20).collect() == []


def test_recall_on_sample(spark, sample):
    embeddings = load(spark, sample, "embeddings").toArrow().sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = queries.nearest_neighbours(spark, sample).collect()
    assert recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9
