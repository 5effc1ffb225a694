"""Byte-pair encoding (BPE) and decoding, with merges vectorized across words in NumPy.

Neither operation shuffles. Each task receives the vocabulary, whose size is fixed by the
tokenizer file.
"""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.batches import (
    Words,
    lookup_sorted,
    lengths_to_offsets,
    ranges,
    find_run_starts,
    slice_text_batches,
)
from strainline.llm.corpus import valid_utf8_text
from strainline.llm.word_splitter import CHAR_TO_BYTE, WordSplitter, spelled_bytes

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules, given as (left, right, merged) symbol rows in ascending rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._results = merges.astype(np.int32).T
        ranks = np.arange(len(merges), dtype=np.int32)
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, self._results, ranks)
        # Merging all occurrences of a word's best pair in one step is only valid if every merge
        # ranks after the merges that produce its inputs.
        if np.any(np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks):
            raise ValueError("A merge is ranked before one that makes its parts")
        keys = _encode_pair_keys(left, right)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._ranks = ranks[order]

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words and return the merged symbols and new word lengths.

        Each iteration merges the lowest-ranked pair of every word and removes finished words
        from the working set.
        """
        initial_word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        output = np.full(len(symbols), -1, np.int32)
        symbols, word_ids, positions = (
            symbols.copy(),
            initial_word_ids,
            np.arange(len(symbols)),
        )
        ranks = self._pair_ranks(symbols, word_ids, positions)
        while len(symbols):
            starts = find_run_starts(word_ids)
            sizes = np.diff(starts, append=len(word_ids))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            output[positions[~is_active]] = symbols[~is_active]

            left_idx = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[left_idx] = self._results[ranks[left_idx]]
            is_active[left_idx + 1] = False
            ranks[left_idx] = ranks[left_idx - 1] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._pair_ranks(symbols, word_ids, stale)
        return output[output >= 0], np.bincount(
            initial_word_ids[output >= 0], minlength=len(lengths)
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_idx: np.ndarray
    ) -> np.ndarray:
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pair_keys = _encode_pair_keys(symbols[left_idx], symbols[right_idx])
        ranks = lookup_sorted(self._keys, self._ranks, pair_keys, _NO_MERGE)
        return np.where(
            (left_idx < right_idx) & (word_ids[left_idx] == word_ids[right_idx]),
            ranks,
            _NO_MERGE,
        )


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), starting at the left."""
    positions = np.arange(len(left_idx))
    starts = find_run_starts(left_idx - positions)
    return left_idx[
        (positions - np.repeat(starts, np.diff(starts, append=len(left_idx)))) % 2 == 0
    ]


class BytePairCodec:
    """A byte-level BPE model loaded from ``tokenizer.json``, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"{path} must hold a BPE model without {', '.join(unsupported_options)}"
            )
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"Unsupported decoder {decoder}")

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._split = WordSplitter(spec)
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        self._added = pa.array(list(added_tokens), pa.large_string())
        self._added_ids = np.array(list(added_tokens.values()), np.int32)

        to_bytes = spelled_bytes if decoder else str.encode
        id_to_bytes = {
            i: t.encode() if t in added_tokens else to_bytes(t)
            for t, i in (vocab | added_tokens).items()
        }
        self._pieces = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
        )
        self._separator = pa.scalar(b"" if decoder else b" ", pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words = Words.of(texts, self._split)
        ids, starts, lengths = self._encode_words(words.distinct)
        lengths = lengths[words.codes]
        offsets = pa.array(lengths_to_offsets(lengths)[words.offsets], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, ids[ranges(starts[words.codes], lengths)]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if pieces.null_count:
            offsets = lengths_to_offsets(
                pieces.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        piece_lists = pa.LargeListArray.from_arrays(offsets, pieces.drop_null())
        joined = pc.binary_join(piece_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and length within it."""
        byte_lengths = pc.binary_length(words).to_numpy()
        last_byte_idx = np.cumsum(byte_lengths) - 1
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, byte_lengths.sum())
        symbols = self._byte_ids[data]
        symbols[last_byte_idx] = self._last_byte_ids[data[last_byte_idx]]
        ids, lengths = self._merges.apply(symbols, byte_lengths)

        added_idx = pc.index_in(words, self._added).fill_null(-1).to_numpy()
        starts = np.where(
            added_idx < 0, lengths_to_offsets(lengths)[:-1], len(ids) + added_idx
        )
        return (
            np.concatenate([ids, self._added_ids]),
            starts,
            np.where(added_idx < 0, lengths, 1),
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Tokenize rows to ``doc_id`` and ``token_ids``, with no inserted tokens, truncation or padding.

    Null or empty text produces no tokens. If ``decode`` is true, the same pass also adds a
    ``decoded`` column with the text decoded from those ids.
    """
    texts_df = docs.select("doc_id", valid_utf8_text().alias("text"))
    schema_ddl = f"{texts_df.select('doc_id').schema.toDDL()}, token_ids array<int>"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": codec.encode(batch["text"]),
            }
            if decode:
                columns["decoded"] = codec.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    return texts_df.mapInArrow(
        encode_batches, schema_ddl + ", decoded string" if decode else schema_ddl
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. If the tokenizer file specifies no decoder, tokens are joined with spaces.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode_batch, "string")("token_ids").alias("text")
    )
