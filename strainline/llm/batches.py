"""Arrow and NumPy helpers for processing text on executors in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from strainline.schemas import Schema, to_ddl
from strainline.sources.tables import arrow_schema

# A task's working memory is tens of times this size, or of its longest text if that is larger.
SLICE_BYTES = 3 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for start, end in _slice_bounds(batch["text"]):
            yield batch.slice(start, end - start)


def per_text(func: Callable[[pa.Array], dict], schema: Schema, text: Column) -> Column:
    """Build a struct column by applying ``func`` to slices of ``text`` in an Arrow UDF."""
    output_schema = arrow_schema(schema)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = (func(texts[start:end]) for start, end in _slice_bounds(texts))
        table = pa.Table.from_batches(
            [pa.record_batch(result, output_schema) for result in results],
            output_schema,
        )
        return table.to_struct_array().combine_chunks()

    return F.arrow_udf(apply_to_slices, to_ddl(schema))(text)


def _slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    return pairwise([*find_run_starts(end_offsets // SLICE_BYTES).tolist(), len(texts)])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict. Intended for tables in which each row is a packed array."""
    for batch in batches:
        yield from batch.to_pylist()


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once.

    Text ``i`` consists of the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_fn: Callable[[str], list[str]]) -> "Words":
        word_lists = pa.array(
            map(split_fn, texts.to_pylist()), pa.large_list(pa.large_string())
        )
        encoded = word_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each entry of ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Binary search sorted ``keys`` for each query key, returning its value or ``default``."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)
