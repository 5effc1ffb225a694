"""Distributed training of a Kneser-Ney trigram model with a sharded vocabulary and counts."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm import kneser_ney as kn
from strainline.llm.batches import chunk_by_size, iter_rows
from strainline.llm.corpus import valid_utf8_text
from strainline.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from strainline.llm.parcels import (
    MESSAGE_SCHEMA,
    route_messages,
    deserialise_batch,
    make_message,
    materialize_and_free_shuffle,
    stored_briefly,
)
from strainline.llm.record_packing import pack_records, unpack_records
from strainline.llm.vocabulary import COSTS, Vocabulary

_TRIGRAMS_PER_BATCH = 1 << 20

# Message kinds, in delivery order. A task must receive all word stats before any request for totals.
_TALLIES, _ASKED, _ANSWER = range(3)


@dataclass(frozen=True)
class TrigramModel:
    """A sharded Kneser-Ney trigram model.

    ``shards`` holds each ``shard``'s packed ``records``, and ``loads`` its expected lookups per text.
    ``tallies`` holds messages for each shard with the global stats of the words in its bigrams.
    ``vocabulary`` holds the costs of known words, and ``special_costs`` those of the reserved ids.
    """

    vocabulary: Vocabulary
    smoothing: kn.Smoothing
    special_costs: np.ndarray
    shards: DataFrame
    tallies: DataFrame
    loads: np.ndarray


def train_trigram_model(
    trusted_docs: DataFrame, shard_words: int = 1 << 19
) -> TrigramModel:
    """Train on all rows, including duplicates, with about one shard per ``shard_words`` words.

    Words that occur at least twice get their own counts; the rest are used to estimate the
    probability of unknown words. Empty input gives a uniform model.
    """
    texts = trusted_docs.select(valid_utf8_text().alias("text"))
    vocabulary = Vocabulary.of(texts)
    num_shards = vocabulary.text_words // shard_words + 1
    with stored_briefly(vocabulary.encode(texts), "encoded") as blocks:
        shards = materialize_and_free_shuffle(
            _count_trigrams(blocks, num_shards), "trigrams"
        )
    shard_ids, loads, text_counts = map(
        np.asarray, shards.select("shard", "load", "texts").toArrow()
    )
    lookups_per_text = np.bincount(shard_ids, loads, num_shards) / max(
        text_counts.sum(), 1
    )

    word_stats = materialize_and_free_shuffle(
        _aggregate_word_stats(shards, vocabulary), "tallies"
    )
    vocab_stats, shard_stats = (
        word_stats.filter(F.col("kind") == kind) for kind in (_TALLIES, _ANSWER)
    )
    smoothing, special_costs = _estimate_smoothing(shards, vocab_stats, vocabulary)

    def compute_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield make_message(
                row["address"],
                pack(smoothing.costs(unpack(row["content"]))[None]),
                COSTS,
            )

    with_costs = materialize_and_free_shuffle(
        vocabulary.shards.union(vocab_stats.mapInArrow(compute_costs, MESSAGE_SCHEMA)),
        "costs",
    )
    vocabulary = replace(vocabulary, shards=with_costs)
    return TrigramModel(
        vocabulary, smoothing, special_costs, shards, shard_stats, lookups_per_text
    )


def _count_trigrams(blocks: DataFrame, num_shards: int) -> DataFrame:
    def count_block_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_rows(batches):
            trigrams, text_indices = kn.extract_trigrams(
                unpack(block["ids"])[0], unpack(block["texts"])[0]
            )
            text_counts = np.bincount(
                deserialise_batch(block["roster"])["text_number"].to_numpy()
            )
            counts = np.vstack([trigrams, text_counts[text_indices]])
            counts = kn.sum_trigram_counts(
                counts.compress(trigrams[2] != kn.START, axis=1)
            )
            for shard, part in kn.partition_by_shard(
                counts, kn.assign_shards(*counts[:2], num_shards)
            ):
                yield make_message(shard, pack_sorted(part))

    def count_contexts(_: int, messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        counts = np.empty((4, 0), np.int64)
        parts = (unpack_sorted(m["content"]) for m in messages)
        for chunk in chunk_by_size(
            parts, lambda part: part.shape[1], _TRIGRAMS_PER_BATCH
        ):
            counts = kn.sum_trigram_counts(np.hstack([counts, *chunk]))
        records = kn.build_records(counts)
        for shard, part in kn.partition_by_shard(
            records, kn.assign_shards(*records[:2], num_shards)
        ):
            yield make_message(shard, pack_sorted(part))

    def build_shard(shard: int, messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        records = kn.sort_records(
            np.hstack([unpack_sorted(m["content"]) for m in messages])
        )
        shard_data = {
            "records": pack_records(records),
            "spectra": kn.shard_count_of_counts(records),
        }
        _, last_word, first_word, counts = records[:4]
        sizes = {
            "load": counts[first_word != kn.ANY].sum(),
            "texts": counts[last_word == kn.END].sum(),
        }
        yield pa.RecordBatch.from_pylist([{"shard": shard, **sizes, **shard_data}])

    records = route_messages(
        blocks.mapInArrow(count_block_trigrams, MESSAGE_SCHEMA),
        num_shards,
        count_contexts,
    )
    schema = "shard long, load long, texts long, records binary, spectra array<long>"
    return route_messages(records, num_shards, build_shard, schema)


def _aggregate_word_stats(shards: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Sum each word's stats in its vocabulary shard, and send the totals back to the model shards."""
    num_shards = vocabulary.shard_count
    slots_per_shard = vocabulary.places

    def emit_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            word_stats = kn.compute_word_stats(unpack_records(row["records"]))
            for vocab_shard, part in kn.partition_by_shard(
                word_stats, word_stats[0] % num_shards
            ):
                yield make_message(vocab_shard, pack_sorted(part), _TALLIES)
                yield make_message(
                    vocab_shard,
                    pack(np.diff(part[:1], prepend=0)),
                    _ASKED,
                    row["shard"],
                )

    def merge_stats(
        vocab_shard: int, messages: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(kn.WORD_STAT_FIELDS), slots_per_shard), np.int64)
        for message in messages:
            if message["kind"] == _TALLIES:
                part = unpack_sorted(message["content"])
                totals[:, part[0] // num_shards] += part[1:]
            else:
                word_ids = np.cumsum(unpack(message["content"]))
                content = pack_sorted(
                    np.vstack([word_ids, totals[:, word_ids // num_shards]])
                )
                yield make_message(message["sender"], content, _ANSWER)
        yield make_message(vocab_shard, pack(totals), _TALLIES)

    return route_messages(
        shards.select("shard", "records").mapInArrow(
            emit_partial_stats, MESSAGE_SCHEMA
        ),
        num_shards,
        merge_stats,
    )


def _estimate_smoothing(
    shards: DataFrame, word_stats: DataFrame, vocabulary: Vocabulary
) -> tuple[kn.Smoothing, np.ndarray]:
    """Return the global smoothing parameters and the costs of the special tokens."""
    num_shards = vocabulary.shard_count
    special_ids = np.arange(kn.FIRST_WORD)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            totals = unpack(row["content"])
            local_special_stats = totals[:, special_ids // num_shards] * (
                special_ids % num_shards == row["address"]
            )
            yield pa.record_batch(
                {
                    "figures": [
                        np.append(kn.count_of_counts(totals[-1]), local_special_stats)
                    ]
                }
            )

    summary = word_stats.mapInArrow(summarise, "figures array<long>")
    summary = _sum_arrays(
        summary, kn.COUNT_OF_COUNTS_SIZE + len(kn.WORD_STAT_FIELDS) * len(special_ids)
    )
    unigrams, special_stats = np.split(summary, [kn.COUNT_OF_COUNTS_SIZE])
    bigrams, trigrams = np.split(
        _sum_arrays(shards.select("spectra"), 2 * kn.COUNT_OF_COUNTS_SIZE), 2
    )
    smoothing = kn.Smoothing.of(unigrams, bigrams, trigrams, vocabulary.known_words)
    special_stats = special_stats.reshape(-1, len(special_ids))
    return smoothing, smoothing.special_costs(special_stats, vocabulary.rare_words)


def _sum_arrays(arrays: DataFrame, size: int) -> np.ndarray:
    sums = dict(
        arrays.select(F.posexplode(*arrays.columns)).groupBy("pos").sum("col").collect()
    )
    return np.array([sums.get(pos, 0) for pos in range(size)])
