"""Map words to ids using a vocabulary that is sharded across the cluster.

Words are assigned to shards by checksum and ranked by frequency within each shard. A word's id is
``rank * shard_count + shard``, so frequent words have small ids, which compress well.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm import kneser_ney as kn
from strainline.llm.batches import lengths_to_offsets, slice_text_batches
from strainline.llm.packing import pack, unpack
from strainline.llm.parcels import (
    MESSAGE_SCHEMA,
    route_messages,
    deserialise_batch,
    make_message,
    serialise_batch,
    materialize_and_free_shuffle,
    stored_briefly,
)
from strainline.session import get_shuffle_partitions

# Message kinds, in the order a task must process them.
WORDS, COSTS, _BLOCK, _ASKED, _ANSWER = range(5)

_SHARD_BYTES = 1 << 21
_ENCODED_BLOCK_SCHEMA = "block long, roster binary, texts binary, ids binary"


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary of the words that occur at least twice.

    ``known_words`` counts those words; ``rare_words`` counts the rest, which share the unknown id.
    ``shards`` holds one ``WORDS`` message per shard and optionally a ``COSTS`` message with one
    packed integer per rank. ``places`` is the maximum number of ranks that any shard needs.
    """

    shards: DataFrame
    shard_count: int
    places: int
    known_words: int
    rare_words: int
    text_words: int

    @classmethod
    def of(cls, texts_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from the ``text`` column, adding shards to keep their size bounded."""
        counts = texts_df.mapInArrow(_count_words, "word string, uses long").groupBy(
            "word"
        )
        is_repeated = F.col("uses") > 1
        with stored_briefly(counts.agg(F.sum("uses").alias("uses")), "words") as counts:
            vocab_bytes = F.sum(F.when(is_repeated, F.octet_length("word")))
            totals_df = counts.agg(
                F.count_if(is_repeated),
                F.count_if(~is_repeated),
                F.sum("uses"),
                vocab_bytes,
            )
            num_known, num_rare, total_words, vocab_bytes = (
                total or 0 for total in totals_df.first()
            )
            num_shards = max(
                get_shuffle_partitions(texts_df), vocab_bytes // _SHARD_BYTES + 1
            )
            sharded_df = counts.filter(is_repeated).withColumn(
                "shard", F.crc32("word") % num_shards
            )
            (max_shard_size,) = (
                sharded_df.groupBy("shard").count().agg(F.max("count")).first()
            )
            shards = materialize_and_free_shuffle(
                sharded_df.groupBy("shard").applyInArrow(
                    _pack_vocabulary_shard, MESSAGE_SCHEMA
                ),
                "vocabulary",
            )
        num_ranks = kn.FIRST_WORD + (max_shard_size or 0)
        if num_ranks * num_shards > 1 << kn.ID_BITS:
            raise OverflowError(
                f"The ids of {num_known} words do not fit in {kn.ID_BITS} bits"
            )
        return cls(shards, num_shards, num_ranks, num_known, num_rare, total_words)

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode texts as word ids, returning one row per ``block`` of input rows.

        Each block's distinct words are looked up in the shards. ``roster`` holds the input rows,
        with ``text`` replaced by ``text_number``. ``texts`` holds each distinct text's word count
        and the total cost of its known words, and ``ids`` holds their concatenated word ids.
        """
        num_shards = self.shard_count

        def request_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_index, batch in enumerate(slice_text_batches(batches)):
                block_id = TaskContext.get().partitionId() << 24 | batch_index
                texts = batch["text"].dictionary_encode()
                words, lengths = split_words(texts.dictionary)
                words = words.dictionary_encode()
                distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                )
                shard_ids = (
                    np.fromiter(map(zlib.crc32, distinct_words), np.int64) % num_shards
                )
                for shard, (shard_words,) in kn.partition_by_shard(
                    distinct_words[None], shard_ids
                ):
                    yield make_message(
                        shard, _pack_words(shard_words), _ASKED, block_id
                    )
                block_rows = batch.drop_columns("text").append_column(
                    "text_number", texts.indices
                )
                packed = (
                    pack(array[None])
                    for array in (lengths, words.indices.to_numpy(), shard_ids)
                )
                content = serialise_batch(
                    pa.record_batch({"part": [serialise_batch(block_rows), *packed]})
                )
                yield make_message(
                    zlib.crc32(block_id.to_bytes(8)) % num_shards,
                    content,
                    _BLOCK,
                    block_id,
                )

        def assemble_block(
            block_id: int, parcels: Iterator[dict]
        ) -> Iterator[pa.RecordBatch]:
            block_rows, *packed = deserialise_batch(next(parcels)["content"])[
                "part"
            ].to_pylist()
            (lengths,), (word_indices,), (shard_ids,) = map(unpack, packed)
            indices_by_shard = dict(
                kn.partition_by_shard(np.arange(len(shard_ids))[None], shard_ids)
            )
            lookup_results = np.zeros((2, len(shard_ids)), np.int64)
            for message in parcels:
                lookup_results[:, indices_by_shard[message["sender"]][0]] = unpack(
                    message["content"]
                )
            ranks, costs = lookup_results
            ids = np.where(ranks > 0, ranks * num_shards + shard_ids, kn.UNKNOWN)
            text_costs = np.diff(
                lengths_to_offsets(costs[word_indices])[lengths_to_offsets(lengths)]
            )
            packed = {
                "texts": pack(np.stack([lengths, text_costs])),
                "ids": pack(ids[word_indices][None]),
            }
            yield pa.RecordBatch.from_pylist(
                [{"block": block_id, "roster": block_rows, **packed}]
            )

        # Sorting groups duplicate texts so they are encoded once, and keeps block boundaries
        # deterministic across task retries.
        sorted_df = df.sortWithinPartitions(F.xxhash64("text"), *df.columns)
        responses_df = route_messages(
            self.shards.union(sorted_df.mapInArrow(request_lookups, MESSAGE_SCHEMA)),
            num_shards,
            _serve_word_lookups,
        )
        return route_messages(
            responses_df,
            get_shuffle_partitions(df),
            assemble_block,
            _ENCODED_BLOCK_SCHEMA,
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, keeping case and punctuation; return the words and per-text counts."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    text_indices = tokens.value_parent_indices().filter(is_non_empty).to_numpy()
    return tokens.flatten().filter(is_non_empty), np.bincount(
        text_indices, minlength=len(texts)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        word_counts = split_words(batch["text"])[0].value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "uses"])


def _pack_vocabulary_shard(counts: pa.Table) -> pa.Table:
    words = counts.sort_by([("uses", "descending"), ("word", "ascending")])["word"]
    content = _pack_words(words.cast(pa.large_binary()).to_numpy())
    return pa.Table.from_batches(
        [make_message(counts["shard"][0].as_py(), content, WORDS)]
    )


def _serve_word_lookups(
    shard: int, parcels: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Send each block the ranks and costs of its words. Both are 0 for an unknown word."""
    rank_by_word, costs = {}, None
    for message in parcels:
        kind, content = message["kind"], message["content"]
        if kind == WORDS:
            rank_by_word = {
                word: rank
                for rank, word in enumerate(_unpack_words(content), kn.FIRST_WORD)
            }
        elif kind == COSTS:
            (costs,) = unpack(content)
        elif kind == _BLOCK:
            yield make_message(message["sender"], content, _BLOCK)
        else:
            ranks = np.array(
                [rank_by_word.get(word, 0) for word in _unpack_words(content)]
            )
            word_costs = np.where(ranks > 0, 0 if costs is None else costs[ranks], 0)
            yield make_message(
                message["sender"], pack(np.stack([ranks, word_costs])), _ANSWER, shard
            )


def _pack_words(words: Iterable[bytes]) -> bytes:
    return zstandard.compress(b" ".join(words), 1)


def _unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(b" ")
