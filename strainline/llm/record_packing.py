"""Compact encoding for storing trigram model shards and sending them to the scoring tasks.

Records are highly redundant: each record of a bigram repeats that bigram, and many trigrams share
the same three follower counts. Each bigram and each such triple is therefore stored only once.
Context counts are stored separately from trigram counts, as similar values compress better.
"""

import numpy as np
import pyarrow as pa

from strainline.llm import kneser_ney as kn
from strainline.llm.batches import lengths_to_offsets, find_run_starts
from strainline.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from strainline.llm.parcels import deserialise_batch, serialise_batch


def pack_records(records: np.ndarray) -> bytes:
    """Losslessly compress a shard's records, which must be sorted by ``kn.sort_records``."""
    middle_word, last_word, first_word = records[:3]
    starts = find_run_starts(middle_word << kn.ID_BITS | last_word)
    is_context = first_word == kn.ANY
    sizes, has_context = np.add.reduceat(
        [~is_context, is_context], starts, axis=1, dtype=np.int64
    )
    bigrams = np.stack([middle_word[starts], last_word[starts], sizes, has_context])

    contexts = records[3:].compress(is_context, axis=1)
    contexts[0] -= _min_context_count(*contexts[1:])

    trigrams = records[2:].compress(~is_context, axis=1)
    follower_counts, follower_indices = kn.rank_by_frequency(trigrams[2:])
    deltas = np.diff(trigrams[0], prepend=0)
    group_starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
    deltas[group_starts] = trigrams[0, group_starts]
    trigrams = np.stack([deltas, trigrams[1], follower_indices])

    parts = [pack_sorted(bigrams), *map(pack, (contexts, trigrams, follower_counts))]
    return serialise_batch(pa.record_batch({"part": parts}))


def unpack_records(packed: bytes) -> np.ndarray:
    """Decompress records produced by ``pack_records``."""
    bigrams, *other_parts = deserialise_batch(packed)["part"].to_pylist()
    middle_word, last_word, sizes, has_context = unpack_sorted(bigrams)
    contexts, (deltas, counts, follower_indices), follower_counts = map(
        unpack, other_parts
    )
    contexts[0] += _min_context_count(*contexts[1:])
    prefix_sums = lengths_to_offsets(deltas)
    first_word = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )

    # A bigram's context record sorts after its trigrams whose first word id is less than ANY.
    contexts_before = np.repeat(np.cumsum(has_context), sizes)
    contexts_before -= np.repeat(has_context, sizes) * (first_word < kn.ANY)
    trigram_positions = np.arange(len(first_word)) + contexts_before
    records = np.empty(
        (len(kn.EMPTY_RECORDS), len(first_word) + contexts.shape[1]), np.int64
    )
    context_positions = np.delete(np.arange(records.shape[1]), trigram_positions)

    records[:2] = np.repeat([middle_word, last_word], sizes + has_context, axis=1)
    trigrams = first_word, counts, *follower_counts.take(follower_indices, axis=1)
    for row, trigram_values, context_values in zip(
        records[2:], trigrams, (kn.ANY, *contexts)
    ):
        row[trigram_positions], row[context_positions] = trigram_values, context_values
    return records


def _min_context_count(
    n1: np.ndarray, n2: np.ndarray, n3_plus: np.ndarray
) -> np.ndarray:
    """Return the lower bound on a context's count given its follower counts. It is usually exact."""
    return n1 + 2 * n2 + 3 * n3_plus
