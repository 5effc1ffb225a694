"""NumPy kernels for an interpolated, modified Kneser-Ney trigram model (Chen and Goodman, 1998).

A trigram is three word ids: ``w1``, ``w2`` and ``w3``. Shards are keyed by bigram. A bigram's shard
has a record for each trigram that ends in the bigram, and one for the bigram as a context. That is
enough to score a text with one lookup per word, because

    P(w3 | w1 w2) = backoff(w1 w2) * (discounted count / discount mass + P(w3 | w2))

and the first factor can be applied at the previous word, whose trigram ends in ``w1 w2``.

For an unseen bigram, P(w3 | w2) is backoff(w2) * unigram(w3). Both factors are folded into per-word
costs. A shard only adds the gain of its own bigrams over that baseline, so it needs no statistics
for any other words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from strainline.llm.batches import lookup_sorted, lengths_to_offsets, find_run_starts

# Reserved ids, followed by the first vocabulary id. A bigram's context record has ``ANY`` as w1.
UNKNOWN, START, END, ANY, FIRST_WORD = range(5)

EMPTY_RECORDS = np.empty((7, 0), np.int64)

ID_BITS = 32

# Log values are quantized to integer multiples of this, so sums are order-independent.
LOG_UNIT = 2.0**-24

# Per word: the sum of the continuation counts of the bigrams it starts; how many of those counts
# are 1, 2 and 3+; and the number of distinct bigrams it ends.
WORD_STAT_FIELDS = ("total", "once", "twice", "more", "preceded")

COUNT_OF_COUNTS_SIZE = 6

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])


def extract_trigrams(
    ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams of concatenated texts as three rows, and each trigram's text index.

    Each text yields a leading all-``START`` trigram, one trigram per word, and one for ``END``.
    The leading trigram predicts nothing but sets up the first context.
    """
    text_indices = np.arange(len(lengths))
    padded = np.full(len(ids) + 4 * len(lengths), START)
    padded[np.arange(len(ids)) + np.repeat(4 * text_indices + 3, lengths)] = ids
    padded[lengths_to_offsets(lengths + 4)[1:] - 1] = END
    trigram_text_indices = np.repeat(text_indices, lengths + 2)
    starts = np.arange(len(trigram_text_indices)) + 2 * trigram_text_indices
    return np.stack([padded[starts + n] for n in range(3)]), trigram_text_indices


def assign_shards(first: np.ndarray, second: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash each bigram to a shard id."""
    hashes = _encode_pair_key(first, second).view(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return ((hashes >> 32) * num_shards >> 32).astype(np.min_scalar_type(num_shards))


def partition_by_shard(
    columns: np.ndarray, shard_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with its partition of the table, preserving input order."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for rows in np.split(order, find_run_starts(shard_ids[order]))[1:]:
        yield int(shard_ids[rows[0]]), columns.take(rows, axis=1)


def sum_trigram_counts(trigram_counts: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate trigrams, given rows w1, w2, w3 and count. Output is sorted."""
    order, keys = _argsort_triples(*trigram_counts[:3])
    starts = find_run_starts(keys)
    return np.vstack(
        [
            trigram_counts[:3, order[starts]],
            np.add.reduceat(trigram_counts[3, order], starts),
        ]
    )


def build_records(trigram_counts: np.ndarray) -> np.ndarray:
    """Build shard records from the output of ``sum_trigram_counts``.

    The input must contain every trigram of each of its contexts. The output rows are w2, w3, w1
    and count, followed by the number of words that follow the context 1, 2 and 3+ times.
    """
    w1, w2, w3, count = trigram_counts
    starts = find_run_starts(_encode_pair_key(w1, w2))
    total = np.add.reduceat(count, starts)
    followers = np.add.reduceat(
        [count == 1, count == 2, count > 2], starts, axis=1, dtype=np.int64
    )
    trigram_followers = np.repeat(followers, followers.sum(axis=0), axis=1)
    context_records = [
        w1[starts],
        w2[starts],
        np.full(len(starts), ANY),
        total,
        *followers,
    ]
    return sort_records(
        np.hstack([[w2, w3, w1, count, *trigram_followers], context_records])
    )


def sort_records(records: np.ndarray) -> np.ndarray:
    """Sort records by w2, w3 and w1."""
    return records.take(_argsort_triples(*records[:3])[0], axis=1)


def rank_by_frequency(triples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct triples (columns), most frequent first, and each input triple's rank."""
    order, keys = _argsort_triples(*triples)
    starts = find_run_starts(keys)
    frequencies = np.diff(starts, append=len(keys))
    frequency_order = np.argsort(-frequencies, kind="stable")
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(np.argsort(frequency_order), frequencies)
    return triples.take(order[starts[frequency_order]], axis=1), ranks


def compute_word_stats(records: np.ndarray) -> np.ndarray:
    """Return a row of word ids, followed by the shard's partial ``WORD_STAT_FIELDS``."""
    starts, continuations = _index_word_pairs(records)
    ids, inverse = np.unique(
        records[:2].take(starts, axis=1).ravel(), return_inverse=True
    )
    w2, w3 = np.split(inverse, 2)
    w2_by_count = w2[continuations == 1], w2[continuations == 2], w2[continuations > 2]
    stat_indices = np.repeat(w2, continuations), *w2_by_count, w3[continuations > 0]
    return np.stack(
        [ids, *(np.bincount(indices, minlength=len(ids)) for indices in stat_indices)]
    )


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many counts are 1, 2, 3, 4 and 5+, followed by the sum of all counts."""
    return np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:], counts.sum())


def shard_count_of_counts(records: np.ndarray) -> np.ndarray:
    """Concatenate the ``count_of_counts`` of a shard's continuation counts and trigram counts."""
    return np.append(
        count_of_counts(_index_word_pairs(records)[1]),
        count_of_counts(records[3][records[2] != ANY]),
    )


def quantize_logs(log_values: np.ndarray) -> np.ndarray:
    """Convert log values to fixed-point integers in units of ``LOG_UNIT``."""
    return np.rint(log_values / LOG_UNIT).astype(np.int64)


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams have counts 1 to 4."""
    if min(n1, n2, n3, n4) == 0:
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimate = np.array(
        [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    )
    return estimate if np.all(estimate[1:] > 0) else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters sent to every task. Their size does not depend on the vocabulary."""

    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    trigram_discounts: np.ndarray
    pairs: int
    least_chance: float

    @classmethod
    def of(
        cls,
        unigram_hist: np.ndarray,
        bigram_hist: np.ndarray,
        trigram_hist: np.ndarray,
        vocab_size: int,
    ) -> "Smoothing":
        """Build from the ``count_of_counts`` of each n-gram order, summed over all shards."""
        order_discounts = [
            discounts(*hist[:4]) for hist in (unigram_hist, bigram_hist, trigram_hist)
        ]
        total = int(unigram_hist[-1])
        discount_mass = (
            order_discounts[0][[1, 2, 3, 3, 3]] @ unigram_hist[:-1] / total
            if total
            else 1.0
        )
        return cls(
            *order_discounts, total, discount_mass / (vocab_size + len([UNKNOWN, END]))
        )

    def word_level(self, word_stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return unigram probabilities and backoff weights from global ``WORD_STAT_FIELDS``."""
        total = word_stats[0]
        continuations = word_stats[-1]
        discounted = continuations - self.word_discounts[np.minimum(continuations, 3)]
        discount_mass = self.pair_discounts[1:] @ word_stats[1:4]
        backoff = np.where(total > 0, discount_mass / np.maximum(total, 1), 1.0)
        return discounted / max(self.pairs, 1) + self.least_chance, backoff

    def costs(self, word_stats: np.ndarray) -> np.ndarray:
        """Return the quantized cost that each word occurrence subtracts from a log probability."""
        unigram, backoff = self.word_level(word_stats)
        return quantize_logs(-np.log(unigram * backoff))

    def special_costs(self, word_stats: np.ndarray, num_rare_words: int) -> np.ndarray:
        """Return the ``costs`` of the reserved ids below ``FIRST_WORD``.

        ``START`` is never predicted, and ``UNKNOWN`` shares its probability with all rare words.
        """
        unigram, backoff = self.word_level(word_stats)
        unigram[START] = 1
        unigram[UNKNOWN] /= num_rare_words + 1
        return quantize_logs(-np.log(unigram * backoff))


class ShardScorer:
    """Scores trigrams against one shard's sorted records using binary search.

    ``word_stats`` has a row of ids for the words in the shard's bigrams, followed by their global
    ``WORD_STAT_FIELDS``.
    """

    def __init__(
        self, records: np.ndarray, word_stats: np.ndarray, smoothing: Smoothing
    ):
        word_stats = word_stats.take(np.argsort(word_stats[0]), axis=1)
        unigram, backoff = smoothing.word_level(word_stats[1:])

        w2, w3, w1, count = records[:4]
        discount_mass = smoothing.trigram_discounts[1:] @ records[4:]
        is_context = w1 == ANY
        self._boosts = (
            count - smoothing.trigram_discounts[np.minimum(count, 3)]
        ) / discount_mass

        starts, continuations = _index_word_pairs(records)
        self._pairs = _encode_pair_key(w2[starts], w3[starts])
        self._numbers = np.arange(len(starts))
        self._trigrams = _encode_pair_key(
            np.repeat(self._numbers, np.diff(starts, append=len(w1))), w1
        )
        self._log_backoffs = np.add.reduceat(
            np.where(is_context, np.log(discount_mass / count), 0), starts
        )

        w2, w3 = np.searchsorted(word_stats[0], [w2[starts], w3[starts]])
        discounted = (
            continuations - smoothing.pair_discounts[np.minimum(continuations, 3)]
        )
        self._gains = discounted / np.maximum(word_stats[1, w2], 1)
        self._charged = backoff[w2] * unigram[w3]

    def log_terms(self, w1: np.ndarray, w2: np.ndarray, w3: np.ndarray) -> np.ndarray:
        """Return terms whose sum over a text, minus its word costs, is the text's log probability.

        Prefer large batches: keys are looked up in sorted order for CPU cache locality.
        """
        keys = _encode_pair_key(w2, w3)
        order = np.argsort(keys)
        pair_indices = lookup_sorted(self._pairs, self._numbers, keys[order], -1)
        terms = np.zeros(len(keys))
        matched = order[pair_indices >= 0]
        pair_indices = pair_indices[pair_indices >= 0]
        gain = self._gains[pair_indices]
        gain += lookup_sorted(
            self._trigrams,
            self._boosts,
            _encode_pair_key(pair_indices, w1[matched]),
            0.0,
        )
        terms[matched] = (
            np.log1p(gain / self._charged[pair_indices])
            + self._log_backoffs[pair_indices]
        )
        return terms


def _index_word_pairs(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's start offset in the sorted records, and its continuation count."""
    starts = find_run_starts(_encode_pair_key(*records[:2]))
    return starts, np.add.reduceat(records[2] != ANY, starts, dtype=np.int64)


def _argsort_triples(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of id triples, and sorted keys that identify each distinct triple.

    Three ids do not fit in a 64-bit key, so the first two are replaced by their pair's dense rank.
    """
    pair_keys = _encode_pair_key(first, second)
    pair_order = np.argsort(pair_keys)
    pair_keys = pair_keys[pair_order]
    keys = _encode_pair_key(
        np.cumsum(pair_keys != np.roll(pair_keys, 1)), third[pair_order]
    )
    key_order = np.argsort(keys, kind="stable")
    return pair_order[key_order], keys[key_order]


def _encode_pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64, copy=False) << ID_BITS | second).view(np.uint64)
