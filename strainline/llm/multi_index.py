"""Binary codes from a learned rotation, and a multi-index hashing search over one shard of codes.

The rotation is learned by iterative quantisation (Gong and Lazebnik, 2011), and the search follows
Norouzi, Punjani and Fleet (2012).
"""

from dataclasses import dataclass

import numpy as np

from strainline.llm.batches import lengths_to_offsets, ranges

SUBSTRING_BITS = 12

_ROTATION_ITERATIONS = 15
_ROWS_PER_BATCH = 512
_SUBSTRING_VALUES = np.arange(1 << SUBSTRING_BITS, dtype=np.uint16)
_FLIP_MASKS = [
    _SUBSTRING_VALUES[np.bitwise_count(_SUBSTRING_VALUES) == bits]
    for bits in range(SUBSTRING_BITS + 1)
]


@dataclass(frozen=True)
class Rotation:
    """Encodes vectors as the signs of their rotated coordinates, so Hamming distance tracks angle."""

    matrix: np.ndarray

    @property
    def width(self) -> int:
        return self.matrix.shape[0]

    @property
    def substrings(self) -> int:
        return self.matrix.shape[1] // SUBSTRING_BITS

    @classmethod
    def learn(cls, sample: np.ndarray, substrings: int, seed: int) -> "Rotation":
        """Fit a rotation that minimises the binary quantisation error of the centred sample.

        Codes may have more bits than the vectors have dimensions.
        """
        directions = _scale_by_max_abs(sample)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        directions -= directions.sum(axis=0) / max(len(sample), 1)
        shape = (sample.shape[1], substrings * SUBSTRING_BITS)
        matrix = _nearest_rotation(np.random.default_rng(seed).standard_normal(shape))
        for _ in range(_ROTATION_ITERATIONS):
            # Adding the previous rotation preserves it in directions that the sample does not span.
            matrix = _nearest_rotation(
                directions.T @ np.sign(directions @ matrix) + matrix
            )
        return cls(matrix)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as one 16-bit integer per substring."""
        bits = (_scale_by_max_abs(vectors) @ self.matrix > 0).reshape(
            len(vectors), -1, SUBSTRING_BITS
        )
        return np.packbits(bits, axis=2, bitorder="little").view("<u2")[:, :, 0]


def _scale_by_max_abs(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.where(max_abs > 0, max_abs, 1)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


class MultiIndex:
    """An inverted index per code substring, mapping each substring value to the matching rows."""

    def __init__(self, codes: np.ndarray):
        self._rows, self._substrings = codes.shape
        self._words = _to_uint64_words(codes)
        self._postings = [np.argsort(values, kind="stable") for values in codes.T]
        self._sizes = [
            np.bincount(values, minlength=len(_SUBSTRING_VALUES)) for values in codes.T
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def within_radius(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query code, return all rows in the smallest Hamming radius with ``wanted`` rows.

        With ``m`` substrings, step ``r`` probes table ``r % m`` with ``r // m`` bits flipped. By
        the pigeonhole principle, a code still unseen after that step differs in over ``r`` bits.

        Probes are shared across queries: each step reads a bucket once, and a row is compared with
        every query when it is first seen. Pass queries in batches of a few dozen.
        """
        num_steps = self._substrings * SUBSTRING_BITS + 1
        wanted = min(wanted, self._rows)
        query_words = _to_uint64_words(queries)
        query_indices = np.arange(len(queries))
        distances = np.full((self._rows, len(queries)), num_steps, np.uint16)
        histogram = np.zeros((len(queries), num_steps), np.int64)
        active_queries = query_indices
        unseen = np.ones(self._rows, bool)
        for radius in range(num_steps):
            flips, table = divmod(radius, self._substrings)
            rows = self._rows_with(
                table, queries[active_queries, table, None] ^ _FLIP_MASKS[flips]
            )
            rows = rows[unseen[rows]]
            unseen[rows] = False

            for start in range(0, len(rows), _ROWS_PER_BATCH):
                batch = rows[start : start + _ROWS_PER_BATCH]
                distances[batch] = batch_distances = self._distances(batch, query_words)
                np.add.at(
                    histogram.reshape(-1),
                    (query_indices * num_steps + batch_distances).ravel(),
                    1,
                )

            active_queries = np.flatnonzero(
                histogram[:, : radius + 1].sum(axis=1) < wanted
            )
            if not len(active_queries) or not unseen.any():
                break
        radii = (histogram.cumsum(axis=1) < wanted).sum(axis=1)
        return [np.flatnonzero(in_radius) for in_radius in (distances <= radii).T]

    def _rows_with(self, table: int, values: np.ndarray) -> np.ndarray:
        """Return the distinct rows that one table indexes under any of the given values."""
        keys = np.flatnonzero(np.bincount(values.ravel()))
        return self._postings[table][
            ranges(self._starts[table][keys], self._sizes[table][keys])
        ]

    def _distances(self, rows: np.ndarray, query_words: np.ndarray) -> np.ndarray:
        """Return the Hamming distance from each of the given rows to each query."""
        distances = np.zeros((len(rows), query_words.shape[1]), np.uint16)
        for index_word, query_word in zip(self._words, query_words):
            distances += np.bitwise_count(index_word[rows, None] ^ query_word)
        return distances


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Repack codes as columns of 64-bit words for XOR and popcount."""
    padded = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4)))
    return np.ascontiguousarray(padded).view(np.uint64).T.copy()
