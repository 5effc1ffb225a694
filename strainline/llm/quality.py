"""Document quality filtering by perplexity under a language model trained on trusted text.

The model, its vocabulary and the corpus do not need to fit on one machine. Each block of documents
looks up its word ids and costs in the vocabulary shards. It then sends its trigrams to the shards
that hold their counts, and receives one partial sum per document and shard.
"""

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm import kneser_ney as kn
from strainline.llm.batches import chunk_by_size, iter_rows, find_run_starts
from strainline.llm.corpus import valid_utf8_text
from strainline.llm.joins import skew_join, semi_join_ids
from strainline.llm.language_id import UNDETERMINED
from strainline.llm.ngram_model import TrigramModel
from strainline.llm.packing import pack, unpack, unpack_sorted
from strainline.llm.parcels import (
    MESSAGE_SCHEMA,
    route_messages,
    deserialise_batch,
    make_message,
    serialise_batch,
    materialize_and_free_shuffle,
    stored_briefly,
)
from strainline.llm.record_packing import unpack_records
from strainline.operators.quantiles import exact_quantiles
from strainline.session import get_shuffle_partitions
from strainline.sources.scratch import materialize

# A shard expected to serve more lookups than this is replicated to spread the load.
LOOKUPS_PER_TASK = 1 << 24

_LOOKUPS_PER_BATCH = 1 << 17

# Message kinds, in delivery order. Shard data must arrive before lookups, and a block's document
# metadata (its roster) before its partial sums.
_RECORDS, _TALLIES, _ROSTER, _TRIGRAMS, _SUMS = range(5)


def select_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose id is labelled with ``quality`` 1 and never with 0."""
    min_quality = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return semi_join_ids(
        docs, materialize(min_quality.filter("quality = 1").select("doc_id"), "trusted")
    )


def measure_perplexity(
    docs: DataFrame, model: TrigramModel, passes: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each row.

    The end-of-text token is scored like a word. An unknown word gets an equal share of the total
    probability of rare words. Text with no words, such as null or empty text, has null perplexity.

    The corpus is scored in ``passes`` sequential parts. This does not affect the results: it lowers
    peak shuffle disk usage, at the cost of reading the corpus and the model once per pass.
    """
    copies = (model.loads * docs.count() / passes / LOOKUPS_PER_TASK).astype(int) + 1
    pass_id = F.pmod(F.xxhash64("doc_id"), F.lit(passes))
    rows = docs.select("doc_id", "lang", valid_utf8_text().alias("text"))
    scored_dfs = []
    schema = f"{rows.drop('text').schema.toDDL()}, n_words long, perplexity double"
    for n in range(passes):
        with stored_briefly(
            model.vocabulary.encode(rows.filter(pass_id == n)), "encoded"
        ) as blocks:
            scored_dfs.append(
                materialize_and_free_shuffle(
                    _score_blocks(blocks, model, copies, schema), "scores"
                )
            )
    return reduce(lambda acc, df: acc.union(df), scored_dfs)


def classify_quality(scored: DataFrame, keep_share: float = 0.9) -> DataFrame:
    """Add a per-language ``threshold`` and a ``kept`` flag to the output of ``measure_perplexity``.

    The threshold is the exact, interpolated ``keep_share`` quantile over all rows of the language,
    and rows equal to it are kept. Rows with a null language are grouped together as ``und``.
    Rows with a null perplexity are excluded from the quantile and are not kept.
    """
    rows = scored.withColumn("language", F.coalesce("lang", F.lit(UNDETERMINED)))
    thresholds = exact_quantiles(
        rows, ["language"], "perplexity", {"threshold": keep_share}
    )
    thresholds = materialize(thresholds, "thresholds")
    is_kept = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias(
        "kept"
    )
    joined = skew_join(rows, thresholds, ["language"], "value_count", "left")
    return joined.select(*scored.columns, "threshold", is_kept)


def _score_blocks(
    blocks: DataFrame, model: TrigramModel, copies: np.ndarray, layout: str
) -> DataFrame:
    """Compute the perplexity of each document in the blocks, with output schema ``layout``.

    ``copies`` is each shard's replica count. Replica ``n`` has address ``shard + n * num_shards``.
    """
    smoothing = model.smoothing
    special_costs = model.special_costs
    num_shards = len(copies)

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block_id, (lengths, costs) = row["block"], unpack(row["texts"])
            trigrams, text_indices = kn.extract_trigrams(unpack(row["ids"])[0], lengths)
            unknown_counts = np.bincount(
                text_indices[trigrams[2] == kn.UNKNOWN], minlength=len(lengths)
            )
            costs = (
                costs
                + unknown_counts * special_costs[kn.UNKNOWN]
                + special_costs[kn.START]
                + special_costs[kn.END]
            )
            doc_metadata = deserialise_batch(row["roster"])
            for name, values in (("n_words", lengths), ("cost", costs)):
                doc_metadata = doc_metadata.append_column(
                    name, pa.array(values).take(doc_metadata["text_number"])
                )
            # Hash the block id to distribute blocks evenly across a shard's replicas.
            block_hash = zlib.crc32(block_id.to_bytes(8))
            yield make_message(
                block_hash % num_shards,
                serialise_batch(doc_metadata),
                _ROSTER,
                block_id,
            )
            lookups = np.vstack([text_indices, trigrams])
            for shard, part in kn.partition_by_shard(
                lookups, kn.assign_shards(*trigrams[1:], num_shards)
            ):
                part[0] = np.diff(part[0], prepend=0)
                address = shard + block_hash % int(copies[shard]) * num_shards
                yield make_message(address, pack(part), _TRIGRAMS, block_id)

    def replicate(packed: DataFrame, kind: int) -> DataFrame:
        shard, content = map(F.col, packed.columns)
        last_address = (
            shard + (F.get(F.lit(copies), shard.cast("int")) - 1) * num_shards
        )
        address = F.explode(F.sequence(shard, last_address, F.lit(num_shards)))
        messages = packed.select(address, F.lit(kind), F.lit(0), content)
        return messages.toDF("address", "kind", "sender", "content")

    def serve_lookups(_: int, parcels: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        records = kn.EMPTY_RECORDS
        word_stats = [kn.compute_word_stats(kn.EMPTY_RECORDS)]
        for message in parcels:
            if message["kind"] == _RECORDS:
                records = unpack_records(message["content"])
            elif message["kind"] == _TALLIES:
                word_stats.append(unpack_sorted(message["content"]))
            elif message["kind"] == _ROSTER:
                yield make_message(message["sender"], message["content"], _ROSTER)
            else:
                scorer = kn.ShardScorer(records, np.hstack(word_stats), smoothing)
                yield from _compute_partial_sums(scorer, chain([message], parcels))

    replicas = replicate(model.shards.select("shard", "records"), _RECORDS)
    replicas = replicas.union(
        replicate(model.tallies.select("address", "content"), _TALLIES)
    )
    responses = route_messages(
        replicas.union(blocks.mapInArrow(emit_lookups, MESSAGE_SCHEMA)),
        int(copies.sum()),
        serve_lookups,
    )
    return route_messages(
        responses, get_shuffle_partitions(blocks), _merge_partial_sums, layout
    )


def _compute_partial_sums(
    scorer: kn.ShardScorer, parcels: Iterator[dict]
) -> Iterator[pa.RecordBatch]:
    """Score each block's trigrams and reply with one sum per text, batching lookups across blocks."""
    requests = ((message["sender"], unpack(message["content"])) for message in parcels)
    for chunk in chunk_by_size(
        requests, lambda request: request[1].shape[1], _LOOKUPS_PER_BATCH
    ):
        log_terms = kn.quantize_logs(
            scorer.log_terms(*np.hstack([part[1:] for _, part in chunk]))
        )
        ends = np.cumsum([part.shape[1] for _, part in chunk])
        for (sender, (text_deltas, *_)), block_terms in zip(
            chunk, np.split(log_terms, ends)
        ):
            starts = find_run_starts(np.cumsum(text_deltas))
            sums = np.add.reduceat(block_terms, starts)
            yield make_message(
                sender,
                pack(np.stack([text_deltas[starts], sums < 0, np.abs(sums)])),
                _SUMS,
            )


def _merge_partial_sums(_: int, parcels: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Merge the shards' partial sums for one block into a perplexity per document."""
    doc_metadata = deserialise_batch(next(parcels)["content"])
    totals = np.zeros(len(doc_metadata), np.int64)
    for text_deltas, is_negative, magnitudes in (
        unpack(message["content"]) for message in parcels
    ):
        totals[np.cumsum(text_deltas)] += np.where(is_negative, -magnitudes, magnitudes)
    word_counts = doc_metadata["n_words"].to_numpy()
    costs = (
        doc_metadata["cost"].to_numpy() - totals[doc_metadata["text_number"].to_numpy()]
    )
    perplexity = pa.array(
        np.exp(kn.LOG_UNIT * costs / (word_counts + 1)), mask=word_counts == 0
    )
    yield doc_metadata.drop_columns(["text_number", "cost"]).append_column(
        "perplexity", perplexity
    )
