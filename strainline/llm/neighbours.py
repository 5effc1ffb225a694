"""Approximate nearest neighbours by inner product: multi-index hashing, then exact reranking.

Binary codes only capture angles, so vectors are first sharded by norm: within a shard, the smallest
angles then also give the largest inner products. Every query block is run against every shard, and
the per-shard results are merged into a global top k.

Each shard's vectors are centred before encoding, so that no bits are wasted on their shared mean.
This shifts all of a query's inner products equally. Centring the query would change the ranking.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.llm.arrays import indices
from strainline.llm.multi_index import MultiIndex, Rotation
from strainline.schemas import to_ddl
from strainline.session import get_shuffle_partitions
from strainline.sources.scratch import materialize
from strainline.sources.tables import arrow_schema, create_small_table

# Maximum ratio between vector norms within one shard. The full range of a double spans fewer than
# 7,000 such bands.
_NORM_BAND_RATIO = 1.25

# Each shard widens its search until every trial query sampled from a block reaches this recall.
_NUM_TRIAL_QUERIES = 64
_MIN_RECALL = 0.9

_QUERIES_PER_BLOCK = 8192
_PAIRS_PER_BATCH = 1 << 19
_NEIGHBOUR_SCHEMA = {"query_id": "bigint", "vec_id": "bigint", "score": "double"}


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return one ``embedding`` of doubles per ``vec_id``, deduplicating to the greatest array.

    Drops rows with a null id, and vectors that are null, empty or all zeros, or that have a null
    or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        rows.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("embedding"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``shard``, ``vec_id``, ``embedding`` and ``code`` rows, with their rotation."""

    entries: DataFrame
    shard_count: int
    rotation: Rotation

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        substrings: int = 20,
        shard_rows: int = 8192,
        sample_rows: int = 10_000,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index the rows from ``select_valid_vectors`` that have the most common dimensionality.

        The rotation is learned from about ``sample_rows`` vectors, sampled by id hash. Within a
        norm band, shards are also assigned by id hash, so duplicate vectors do not cause skew.
        """
        vectors = materialize(
            select_valid_vectors(rows).withColumn("band", _norm_band()), "vectors"
        )
        width_counts = vectors.groupBy(F.size("embedding").alias("width")).count()
        width, num_vectors = width_counts.orderBy(F.desc("count"), "width").first() or (
            1,
            0,
        )
        vectors = vectors.filter(F.size("embedding") == width)

        sample_hash = F.xxhash64(F.lit(seed), "vec_id")
        sample = vectors.filter(
            F.pmod(sample_hash, F.lit(max(num_vectors, 1))) < sample_rows
        ).toArrow()
        sample = _to_matrix(sample.sort_by("vec_id")["embedding"], width)
        rotation = Rotation.learn(sample, substrings, seed)

        bands, shard_count = [], 0
        for band, size in sorted(vectors.groupBy("band").count().collect()):
            bands.append(
                {"band": band, "first": shard_count, "shards": -(-size // shard_rows)}
            )
            shard_count += bands[-1]["shards"]
        band_schema = {"band": "bigint", "first": "int", "shards": "int"}
        joined = vectors.join(
            F.broadcast(create_small_table(rows.sparkSession, bands, band_schema)),
            "band",
        )
        shard = (F.col("first") + F.pmod(F.hash("vec_id"), "shards")).alias("shard")
        entries = _with_centred_codes(
            joined.select(shard, "vec_id", "embedding"), rotation
        )
        return cls(materialize(entries, "codes"), shard_count, rotation)

    def search(self, queries: DataFrame, count: int, rerank: int = 30) -> DataFrame:
        """Return each query's top ``count`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed rows; invalid ones and those of another width
        are skipped. A query never matches its own id, and gets all other rows if there are fewer
        than ``count``. Scores are exact inner products, and ties go to the smaller id. Each shard
        scores at least ``rerank`` times ``count`` candidates per query, and doubles that until
        every sampled trial query reaches 90% recall against an exhaustive search of the shard.
        """
        rotation = self.rotation
        output_schema = arrow_schema(_NEIGHBOUR_SCHEMA)

        def search_cogroup(entries: pa.Table, asked: pa.Table) -> pa.Table:
            results = list(_search_shard(entries, asked, rotation, count, rerank))
            columns = [np.concatenate(column) for column in zip(*results)]
            return (
                pa.table(columns, output_schema.names)
                if results
                else output_schema.empty_table()
            )

        query_rows = select_valid_vectors(queries).filter(
            F.size("embedding") == rotation.width
        )
        query_rows = materialize(
            query_rows.select("*", _code_column(rotation)), "queries"
        )
        num_blocks = query_rows.count() // _QUERIES_PER_BLOCK + 1
        query_rows = query_rows.withColumn(
            "block", F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        )
        entries, query_rows = (
            df.withColumn(replica_col, F.explode(indices(F.lit(num_replicas))))
            .repartition(get_shuffle_partitions(df), "shard", "block")
            .groupBy("shard", "block")
            for df, replica_col, num_replicas in (
                (self.entries, "block", num_blocks),
                (query_rows, "shard", self.shard_count),
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            entries.cogroup(query_rows)
            .applyInArrow(search_cogroup, to_ddl(_NEIGHBOUR_SCHEMA))
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= count)
        )


def _search_shard(
    entries: pa.Table, asked: pa.Table, rotation: Rotation, count: int, rerank: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query in ``asked``, yield its id with the ids and scores of the shard's top rows."""
    if not len(entries) or not len(asked):
        return
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], rotation.width)
    index = MultiIndex(_to_matrix(entries["code"], rotation.substrings).view(np.uint16))
    max_abs = np.abs(vectors).max()

    def search(
        table: pa.Table, num_candidates: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in table.to_batches(_PAIRS_PER_BATCH // len(ids) + 1):
            if num_candidates < len(ids):
                codes = _to_matrix(batch["code"], rotation.substrings).view(np.uint16)
                candidates = index.within_radius(codes, num_candidates)
            else:
                candidates = [np.arange(len(ids))] * len(batch)
            queries = zip(
                batch["vec_id"].to_pylist(),
                _to_matrix(batch["embedding"], rotation.width),
            )
            for (query_id, query), rows in zip(queries, candidates):
                rows = rows[ids[rows] != query_id]
                if len(rows) > count:
                    rows = rows[_prefilter_top_k(vectors[rows], query, count, max_abs)]
                scores = _compute_scores(vectors, rows, query)
                top_k = np.lexsort([ids[rows], -scores])[:count]
                yield np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]

    trial_indices = np.random.default_rng(0).permutation(len(asked))[
        :_NUM_TRIAL_QUERIES
    ]
    trial_queries, num_candidates = (
        asked.sort_by("vec_id").take(trial_indices),
        rerank * count + 1,
    )
    ground_truth = [exact_ids for _, exact_ids, _ in search(trial_queries, len(ids))]
    while num_candidates < len(ids) and any(
        np.isin(exact_ids, approx_ids).sum() < _MIN_RECALL * len(exact_ids)
        for exact_ids, (_, approx_ids, _) in zip(
            ground_truth, search(trial_queries, num_candidates)
        )
    ):
        num_candidates *= 2
    yield from search(asked, num_candidates)


def _prefilter_top_k(
    vectors: np.ndarray, query: np.ndarray, count: int, max_abs: float
) -> np.ndarray:
    """Flag the vectors that a fast matrix product ranks in the top ``count``, up to rounding error.

    ``max_abs`` bounds the magnitude of every vector component. If a product could overflow, the
    tolerance is infinite and all vectors are kept.
    """
    approx_scores = vectors @ query
    float_info = np.finfo(float)
    tolerance = (
        4 * len(query) * max_abs * np.abs(query).sum() * float_info.eps
        + float_info.tiny
    )
    return ~(approx_scores < np.partition(approx_scores, -count)[-count] - tolerance)


def _compute_scores(
    vectors: np.ndarray, rows: np.ndarray, query: np.ndarray
) -> np.ndarray:
    """Compute inner products that, unlike a matrix product, do not depend on row position."""
    products = vectors[rows]
    products *= query
    return products.sum(axis=1)


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(-1, width)


def _encode_vectors(vectors: np.ndarray, rotation: Rotation) -> pa.Array:
    codes = rotation.encode(vectors).astype(np.int16).ravel()
    return pa.FixedSizeListArray.from_arrays(codes, rotation.substrings).cast(
        pa.list_(pa.int16())
    )


def _with_centred_codes(entries: DataFrame, rotation: Rotation) -> DataFrame:
    def encode(shard: pa.Table) -> pa.Table:
        # Sorting makes the mean deterministic, and scaling prevents it from overflowing.
        shard = shard.sort_by("vec_id")
        vectors = _to_matrix(shard["embedding"], rotation.width)
        vectors = vectors / np.abs(vectors).max()
        return shard.append_column(
            "code", _encode_vectors(vectors - vectors.mean(axis=0), rotation)
        )

    shards = entries.repartition(get_shuffle_partitions(entries), "shard").groupBy(
        "shard"
    )
    return shards.applyInArrow(
        encode, f"{to_ddl(dict(entries.dtypes))}, code array<smallint>"
    )


def _code_column(rotation: Rotation) -> Column:
    def encode(embeddings: pa.Array) -> pa.Array:
        return _encode_vectors(_to_matrix(embeddings, rotation.width), rotation)

    return F.arrow_udf(encode, "array<smallint>")("embedding").alias("code")


def _norm_band() -> Column:
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return F.floor(F.log(norm) / math.log(_NORM_BAND_RATIO) + 0.5)
