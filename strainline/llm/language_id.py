"""Language identification for documents, including multilingual ones.

Each language is modeled as a distribution over hashed character n-grams. A text is treated as a
sequence of short spans, each written in one language.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.batches import (
    lengths_to_offsets,
    per_text,
    ranges,
    slice_text_batches,
)
from strainline.llm.corpus import valid_utf8_text
from strainline.llm.language_mixture import Spans, select_languages
from strainline.sources.scratch import materialize

UNDETERMINED = "und"

# The model is sent to every task and takes half a megabyte per language.
MAX_LANGUAGES = 256
_HASH_BUCKET_BITS = 17

_MAX_NGRAM_LENGTH = 3
_SPAN_CHARACTERS = 48
_CHARACTERS_PER_BATCH = 1 << 16
_SMOOTHING = 0.1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_RESULT_SCHEMA = {
    "language": "string",
    "score": "double",
    "mixture": "array<struct<language: string, share: double>>",
}


@dataclass(frozen=True)
class _Letters:
    """Lowercased code points of concatenated texts, with runs of non-letters collapsed to zero."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Letters":
        codes = np.frombuffer(
            " ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        lowercase_map = np.zeros(codes.max() + 1, np.uint32)
        lowercase_map[codes] = 1
        for code in np.flatnonzero(lowercase_map).tolist():
            lowercase_map[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
            )
        codes = lowercase_map[codes]
        keep_mask = codes > 0
        keep_mask[1:] |= codes[:-1] > 0
        starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)[:-1]
        return cls(
            codes[keep_mask],
            lengths_to_offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64)),
        )

    def ngrams(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield, per n-gram length, the hash bucket of the n-gram ending at each position in range.

        An n-gram extends no further back than the separator before its word, so it never crosses
        into another text.
        """
        context = self.codes[max(start - _MAX_NGRAM_LENGTH, 0) : end]
        codes = np.pad(context, (end - start + _MAX_NGRAM_LENGTH - len(context), 0))
        hashes = np.zeros(end - start, np.uint32)
        in_word = True
        for lag in range(_MAX_NGRAM_LENGTH):
            letters = codes[_MAX_NGRAM_LENGTH - lag : len(codes) - lag] * in_word
            hashes = ((hashes ^ hashes >> 15) + letters + 1) * _HASH_MULTIPLIER
            in_word = letters > 0 if lag else True
            yield hashes >> (32 - _HASH_BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each n-gram bucket (rows) in each language (columns)."""

    languages: list[str]
    log_probabilities: np.ndarray

    def identify(self, texts: pa.Array, penalty: float) -> dict:
        """Return each text's primary language, its confidence score, and the full mixture."""
        letters = _Letters.of(texts)
        non_empty = np.flatnonzero(np.diff(letters.offsets))
        shares = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        primary = np.full(len(texts), len(self.languages))
        if self.languages and len(non_empty):
            spans = self._spans(letters, non_empty)
            shares[non_empty] = select_languages(spans, penalty)
            primary[non_empty] = shares[non_empty].argmax(axis=1)
            scores[non_empty] = _compute_confidence(spans, shares[non_empty])

        names = pa.array([*self.languages, UNDETERMINED])
        text_indices, lang_indices = np.nonzero(shares)
        order = np.lexsort([-shares[text_indices, lang_indices], text_indices])
        components = [
            names.take(lang_indices[order]),
            shares[text_indices, lang_indices][order],
        ]
        offsets = lengths_to_offsets(np.count_nonzero(shares, axis=1)).astype(np.int32)
        components = pa.StructArray.from_arrays(components, ["language", "share"])
        mixture = pa.ListArray.from_arrays(offsets, components)
        return {"language": names.take(primary), "score": scores, "mixture": mixture}

    def _spans(self, letters: _Letters, text_indices: np.ndarray) -> Spans:
        """Split each text into equal-length spans and sum each span's n-gram log-probabilities."""
        lengths = np.diff(letters.offsets)[text_indices]
        counts = -(-lengths // _SPAN_CHARACTERS)
        span_indices = ranges(0 * counts, counts)
        parents = np.repeat(np.arange(len(text_indices)), counts)
        starts = (
            letters.offsets[text_indices][parents]
            + span_indices * lengths[parents] // counts[parents]
        )
        bounds = np.append(starts, len(letters.codes))
        sums = []
        batch_size = _CHARACTERS_PER_BATCH // _SPAN_CHARACTERS
        for batch_start in range(0, len(starts), batch_size):
            batch_bounds = bounds[batch_start : batch_start + batch_size + 1]
            buckets = letters.ngrams(batch_bounds[0], batch_bounds[-1])
            char_log_probs = sum(
                self.log_probabilities.take(ngrams, axis=0) for ngrams in buckets
            )
            sums.append(
                np.add.reduceat(char_log_probs, batch_bounds[:-1] - batch_bounds[0])
            )
        # Normalize, since each character is counted once per n-gram length.
        return Spans(np.concatenate(sums, dtype=float) / _MAX_NGRAM_LENGTH, counts)


def _compute_confidence(spans: Spans, shares: np.ndarray) -> np.ndarray:
    """Return the primary language's share times its probability against unselected languages."""
    log_likelihoods = spans.per_text(spans.likelihoods)
    rows = np.arange(len(shares))
    primary = shares.argmax(1)
    log_ratios = np.where(
        shares == 0, log_likelihoods - log_likelihoods[rows, primary][:, None], -np.inf
    )
    return shares[rows, primary] / (1 + np.exp(np.minimum(log_ratios, 0)).sum(axis=1))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 15.0
) -> DataFrame:
    """Return each row's ``doc_id``, primary ``language``, ``score`` from 0 to 1, and ``mixture``.

    The mixture lists each selected ``language`` with its ``share``, largest first, ties by name.
    ``penalty`` is the log-likelihood gain required to add another language; the default corresponds
    to about one short sentence. A text without letters, including a null or empty one, gets ``und``
    with score 0 and an empty mixture, as does every text if the model has no languages.
    """
    result = per_text(
        lambda texts: model.identify(texts, penalty), _RESULT_SCHEMA, valid_utf8_text()
    )
    return docs.select("doc_id", result.alias("found")).select("doc_id", "found.*")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Fit n-gram frequencies on all documents with a ``lang`` and a letter, duplicates included."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << _HASH_BUCKET_BITS, np.int64))
        for batch in slice_text_batches(batches):
            for language in batch["lang"].unique():
                letters = _Letters.of(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                for buckets in letters.ngrams(0, len(letters.codes)):
                    counts[language.as_py()] += np.bincount(
                        buckets, minlength=1 << _HASH_BUCKET_BITS
                    )
                _validate_language_count(counts)
        for language, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "count": bucket_counts[nonzero],
                }
            )

    ngram_counts = (
        docs.filter(F.col("lang").isNotNull())
        .select("lang", valid_utf8_text().alias("text"))
        .mapInArrow(count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    ngram_counts = materialize(ngram_counts, "ngrams")
    languages = sorted(
        row.lang
        for row in ngram_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    _validate_language_count(languages)
    ngram_counts = ngram_counts.toArrow()
    counts = np.full((1 << _HASH_BUCKET_BITS, len(languages)), _SMOOTHING)
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[ngram_counts["bucket"].to_numpy(), lang_indices] += ngram_counts[
        "count"
    ].to_numpy()
    return LanguageModel(
        languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)
    )


def _validate_language_count(languages: Collection[str]) -> None:
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The documents name more than {MAX_LANGUAGES} languages")
