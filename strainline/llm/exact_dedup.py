"""Exact text deduplication using a sharded cuckoo-filter index of text digests.

A digest with no index hit guarantees that its text is unique. A hit is only a candidate duplicate,
since 64-bit digests do collide in a large corpus, so candidates are grouped by digest and
verified by comparing the full text.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainline.llm.corpus import row_tiebreaker, row_struct, text_or_empty
from strainline.llm.cuckoo import CuckooFilter, DigestShard
from strainline.llm.joins import skew_join
from strainline.schemas import to_ddl
from strainline.sources import folders
from strainline.sources.scratch import materialize
from strainline.sources.tables import (
    arrow_schema,
    read_table,
    create_small_table,
    write_tables,
)

# The shard count grows to keep the mean shard size below this, which bounds per-task memory.
DIGESTS_PER_SHARD = 1 << 15
_MIN_SHARDS = 64

# Counts are pre-aggregated over this many salts, capping the rows per digest sent to a shard.
_INSERT_SPLITS = 64

_SHARD_SCHEMA = {
    "shard": "int",
    "slots": "binary",
    "digests": "array<bigint>",
    "copies": "array<bigint>",
}
_INDEX_METADATA_SCHEMA = {"shard_count": "int"}
_DIGEST_COUNTS_SCHEMA = {"digest": "bigint", "copies": "bigint"}


def text_digest() -> Column:
    """Return the 64-bit hash of a document's text, used as the index key."""
    return F.xxhash64(text_or_empty()).alias("digest")


@dataclass(frozen=True)
class DigestIndex:
    """An index of a corpus's text digests that supports inserts and deletes.

    Each row of ``shards`` holds one filter and its keys. The index is immutable: updates return
    a new index, so task failures and retries are safe.
    """

    shards: DataFrame
    shard_count: int

    @classmethod
    def of(cls, docs: DataFrame) -> "DigestIndex":
        """Build a new index from the given documents."""
        return cls(
            create_small_table(docs.sparkSession, [], _SHARD_SCHEMA), _MIN_SHARDS
        ).insert(docs)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigestIndex":
        """Load an index written by ``save``."""
        metadata = read_table(
            spark, folders.join_path(path, "layout"), _INDEX_METADATA_SCHEMA
        ).first()
        return cls(
            read_table(spark, folders.join_path(path, "shards"), _SHARD_SCHEMA),
            metadata.shard_count,
        )

    def save(self, path: str) -> None:
        """Write the index to ``path`` so it outlives the Spark application."""
        metadata_df = create_small_table(
            self.shards.sparkSession,
            [{"shard_count": self.shard_count}],
            _INDEX_METADATA_SCHEMA,
        )
        write_tables(path, shards=self.shards, layout=metadata_df)

    def insert(self, docs: DataFrame) -> "DigestIndex":
        """Increment each row's digest count. Full filters and shards are rebuilt from their keys."""
        digest_count = self.shards.agg(F.sum(F.size("digests"))).first()[0] or 0
        required_shards = (
            1 << ((digest_count + docs.count()) // DIGESTS_PER_SHARD).bit_length()
        )
        if required_shards <= self.shard_count:
            return self._changed(_count_digests(docs))
        resharded_index = DigestIndex(self.shards.limit(0), required_shards)
        return resharded_index._changed(
            _count_digests(docs).unionByName(self.live_digests())
        )

    def delete(self, docs: DataFrame) -> "DigestIndex":
        """Decrement each row's digest count. Digests that are not in the index are ignored."""
        return self._changed(
            _count_digests(docs).withColumn("copies", -F.col("copies"))
        )

    def live_digests(self) -> DataFrame:
        """Return each indexed ``digest`` and its count, ``copies``."""
        return self.shards.select(F.inline(F.arrays_zip("digests", "copies"))).toDF(
            *_DIGEST_COUNTS_SCHEMA
        )

    def probe(self, docs: DataFrame) -> DataFrame:
        """Return each ``digest`` in ``docs`` that hits a filter, with its ``copies`` in ``docs``.

        Only the filters are read, not the keys.
        """
        output_schema = arrow_schema(_DIGEST_COUNTS_SCHEMA)

        def probe_shard(probes: pa.Table, stored: pa.Table) -> pa.Table:
            cuckoo_filter = (
                CuckooFilter(stored["slots"][0].as_py()) if len(stored) else ()
            )
            hit_mask = [
                digest in cuckoo_filter for digest in probes["digest"].to_pylist()
            ]
            return (
                probes.filter(pa.array(hit_mask, pa.bool_()))
                .select(output_schema.names)
                .cast(output_schema)
            )

        probes_df = docs.groupBy(text_digest()).agg(F.count("*").alias("copies"))
        filters_by_shard = self.shards.select("shard", "slots").groupBy("shard")
        return (
            self._by_shard(probes_df)
            .cogroup(filters_by_shard)
            .applyInArrow(probe_shard, to_ddl(_DIGEST_COUNTS_SCHEMA))
        )

    def _by_shard(self, digests: DataFrame):
        shard = F.pmod("digest", F.lit(self.shard_count)).cast("int")
        return digests.withColumn("shard", shard).groupBy("shard")

    def _changed(self, deltas_df: DataFrame) -> "DigestIndex":
        output_schema = arrow_schema(_SHARD_SCHEMA)

        def update_shard(key: tuple, deltas: pa.Table, stored: pa.Table) -> pa.Table:
            shard = DigestShard()
            for row in stored.to_pylist():
                shard = DigestShard(
                    row["slots"], dict(zip(row["digests"], row["copies"]))
                )
            for digest, delta in zip(
                deltas["digest"].to_pylist(), deltas["copies"].to_pylist()
            ):
                shard.change(digest, delta)
            row = (
                key[0].as_py(),
                bytes(shard.filter),
                [*shard.copies],
                [*shard.copies.values()],
            )
            return pa.Table.from_pylist(
                [dict(zip(output_schema.names, row))], output_schema
            )

        cogrouped = self._by_shard(deltas_df).cogroup(self.shards.groupBy("shard"))
        shards_df = materialize(
            cogrouped.applyInArrow(update_shard, to_ddl(_SHARD_SCHEMA)), "digests"
        )
        return DigestIndex(shards_df, self.shard_count)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared without normalization, except that null equals empty. Exactly one row per
    duplicate group is kept, one with the largest id, even if that row is itself duplicated.
    Null ids rank lowest.
    """
    hashed_df = docs.select("doc_id", text_or_empty().alias("text"), text_digest())
    flagged_df = materialize(
        _flag_digest_hits(hashed_df, _find_duplicate_digests(docs)).select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("number")).alias(
                "member"
            ),
            F.sha2("text", 256).alias("text_sha256"),
            F.when(F.col("hit"), F.col("text")).alias("content"),
            "doc_id",
            "digest",
        ),
        "digested",
    )
    is_hit = F.col("content").isNotNull()
    group_keys = ["digest", "content"]
    groups = flagged_df.filter(is_hit).groupBy(*group_keys)
    groups = groups.agg(
        F.max("member").alias("keeper"), F.count("*").alias("group_size")
    )
    verified_df = skew_join(
        flagged_df.filter(is_hit),
        materialize(groups, "copies"),
        group_keys,
        "group_size",
    )
    unique_df = flagged_df.filter(~is_hit).withColumns(
        {"keeper": F.col("member"), "group_size": F.lit(1)}
    )
    return verified_df.unionByName(unique_df).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("member.number") == F.col("keeper.number")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    hashed_df = docs.select(row_struct(docs), "doc_id", text_digest())
    # The hit and non-hit branches need the same columns from the join, so they share one shuffle.
    flagged_df = _flag_digest_hits(hashed_df, _find_duplicate_digests(docs))
    deduplicated_df = (
        flagged_df.filter("hit")
        .groupBy("digest", _content_column())
        .agg(F.max_by("row", F.struct("row.doc_id", row_tiebreaker(docs))).alias("row"))
    )
    return (
        flagged_df.filter(~F.col("hit"))
        .select("row")
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )


def drop_already_indexed(
    incoming_df: DataFrame, index: DigestIndex, corpus: DataFrame
) -> DataFrame:
    """Return the incoming rows whose text is not in ``corpus``. ``index`` must index ``corpus``."""
    hits = materialize(index.probe(incoming_df), "hits")
    contents_df = corpus.select(
        text_digest(), text_or_empty().alias("content")
    ).distinct()
    existing_df = materialize(contents_df.join(hits, "digest"), "contents")
    hashed_df = incoming_df.select(
        row_struct(incoming_df), "doc_id", text_digest()
    ).select("*", _content_column())
    return skew_join(
        hashed_df, existing_df, ["digest", "content"], "copies", "left_anti"
    ).select("row.*")


def _content_column() -> Column:
    return F.coalesce(F.col("row.text"), F.lit("")).alias("content")


def _count_digests(docs: DataFrame) -> DataFrame:
    salt = F.pmod(F.hash("doc_id"), F.lit(_INSERT_SPLITS))
    return (
        docs.groupBy(text_digest(), salt)
        .agg(F.count("*").alias("copies"))
        .select(*_DIGEST_COUNTS_SCHEMA)
    )


def _find_duplicate_digests(docs: DataFrame) -> DataFrame:
    """Return the digests that occur more than once in ``docs``."""
    return materialize(DigestIndex.of(docs).live_digests().filter("copies > 1"), "hits")


def _flag_digest_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    joined_df = skew_join(rows, hits, ["digest"], "copies", "left")
    return joined_df.withColumn("hit", F.col("copies").isNotNull())
