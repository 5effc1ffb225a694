"""Score document toxicity with a lexicon and a calibration model trained on labelled examples.

A score depends only on the document's text. It is based on terms, their misspellings and their
stems, so abuse that resembles neither the training examples nor the known terms is not detected.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.batches import (
    Words,
    lengths_to_offsets,
    per_text,
    find_run_starts,
    slice_text_batches,
)
from strainline.llm.corpus import valid_utf8_text
from strainline.llm.lexicon import MAX_WORD_LETTERS, STEM_MARKER, Lexicon, extract_stems
from strainline.llm.toxic_evidence import FEATURES, TermMatcher, features, tokens
from strainline.sources.scratch import materialize, materialize_with_aggregates

TOXICITY_THRESHOLD = 0.5

# A word is a candidate term if most examples containing it are toxic and the association is
# significant under a G-test at the 0.1% level.
_MIN_PRECISION, _MIN_G = 0.5, 10.83

# Only the top-ranked candidates of each toxic example become terms. Otherwise every rare word in a
# heavily duplicated toxic text would become one.
_TERMS_PER_EXAMPLE = 3

# The fit is regularized towards these coefficients for the intercept and ``FEATURES``. With little
# or no training data, they reject a page with about three exact hits in a neutral context.
_PRIOR_COEFFICIENTS = np.array([-3.0, 3.5, 1.0, -0.25])
_PRIOR_STRENGTH = 0.5
_FIT_ITERATIONS = 500

_SCORES_SCHEMA = {
    "score": "double",
    "hits": "bigint",
    "misspelled_hits": "bigint",
    "quoted_hits": "bigint",
    "terms": "array<string>",
}


@dataclass(frozen=True)
class ToxicityModel:
    """A term matcher and the logistic regression coefficients that score its features."""

    matcher: TermMatcher
    coefficients: np.ndarray

    def assess(self, texts: pa.Array) -> dict:
        """Return each text's toxicity score, hit counts and matched terms."""
        words = Words.of(texts, tokens)
        hits = self.matcher.hits(words)
        lexicon_terms = self.matcher.lexicon.terms

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return np.bincount(indices, minlength=len(texts))

        text_ids, term_ids = np.unique([hits.texts, hits.terms], axis=1)
        matched_terms = pa.array(lexicon_terms, pa.string()).take(term_ids)
        probability = _predict_probability(
            _with_intercept(features(words, hits)), self.coefficients
        )
        return {
            "score": np.where(
                count_per_text(hits.texts) > 0,
                probability,
                np.minimum(probability, TOXICITY_THRESHOLD / 2),
            ),
            "hits": count_per_text(hits.texts),
            "misspelled_hits": count_per_text(hits.texts[hits.edits > 0]),
            "quoted_hits": count_per_text(hits.texts[hits.quoted]),
            "terms": pa.ListArray.from_arrays(
                lengths_to_offsets(count_per_text(text_ids)).astype(np.int32),
                matched_terms,
            ),
        }

    def column(self) -> Column:
        """Return a struct column with the result of ``assess`` for each document."""
        return per_text(self.assess, _SCORES_SCHEMA, valid_utf8_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1), hit counts and matched ``terms``.

    Text with no hits, including null or empty text, always scores below ``TOXICITY_THRESHOLD``.
    """
    return docs.select("doc_id", model.column().alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Does not shuffle."""
    return docs.filter(model.column()["score"] < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Collection[str] = (),
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    stem_lengths: Collection[int] = range(4, 8),
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    An ID with conflicting labels is treated as toxic, and rows with a null ID or label are ignored.
    If more than ``max_examples`` IDs are labelled, that many are sampled by hash. The model contains
    up to ``max_terms`` learned terms, the individual words in ``known_terms``, and up to
    ``max_terms`` allowlisted benign words.

    In inflected languages, each form of an insult may be too rare to learn. Word prefixes of the
    lengths in ``stem_lengths`` are therefore also candidates, which lets unseen forms match.
    """
    examples, label_totals = materialize_with_aggregates(
        _select_training_examples(docs, labels, max_examples),
        "examples",
        toxic=F.count_if("toxic"),
        clean=F.count_if(~F.col("toxic")),
    )
    word_counts = materialize(_count_words_by_label(examples, stem_lengths), "words")
    weights = _learn_terms(
        examples,
        _select_candidate_terms(word_counts, max_terms, **label_totals),
        stem_lengths,
    )
    weights |= {word: 1.0 for term in known_terms for word in tokens(term)}
    matcher = TermMatcher(
        weights,
        _find_benign_near_matches(word_counts, Lexicon(list(weights)), max_terms),
    )

    def extract_features(texts: pa.Array) -> dict:
        words = Words.of(texts, tokens)
        return dict(zip(FEATURES, features(words, matcher.hits(words)).T))

    features_col = per_text(
        extract_features, dict.fromkeys(FEATURES, "double"), F.col("text")
    ).alias("found")
    table = examples.select("toxic", features_col).select("toxic", "found.*").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    inputs = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return ToxicityModel(
        matcher,
        _fit_logistic_regression(_with_intercept(inputs), table["toxic"].to_numpy()),
    )


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "toxic").agg(
        F.max(valid_utf8_text()).alias("text")
    )


def _count_words_by_label(
    examples: DataFrame, stem_lengths: Collection[int]
) -> DataFrame:
    """Return the document frequency of each ``word`` or stem in ``toxic`` and ``clean`` examples."""

    def count_by_label(
        vocabulary: pa.Array, codes: np.ndarray, toxic: np.ndarray
    ) -> pa.RecordBatch:
        counts = (
            np.bincount(codes[mask], minlength=len(vocabulary))
            for mask in (toxic, ~toxic)
        )
        return pa.record_batch(
            [vocabulary.cast(pa.string()), *counts], ["word", "toxic", "clean"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], tokens)
            text_ids, codes = _distinct_pairs(words.owners(), words.codes)
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            yield count_by_label(words.distinct, codes, toxic[text_ids])
            for length in set(stem_lengths):
                stems = extract_stems(words.distinct, length).dictionary_encode(
                    "encode"
                )
                stem_text_ids, stem_codes = _distinct_pairs(
                    text_ids, stems.indices.to_numpy()[codes]
                )
                yield count_by_label(stems.dictionary, stem_codes, toxic[stem_text_ids])

    return (
        examples.mapInArrow(count_partition, "word string, toxic long, clean long")
        .filter(F.length("word").between(2, MAX_WORD_LETTERS))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _is_stem() -> Column:
    return F.col("word").endswith(STEM_MARKER)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the element-wise pairs of two arrays of 32-bit values."""
    pairs = np.sort(first << 32 | second)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_candidate_terms(
    word_counts: DataFrame, max_terms: int, toxic: int, clean: int
) -> pa.Table:
    """Return the words and stems associated with toxic examples, each with a smoothed precision.

    Results are sorted by descending G statistic. Ties go to the most specific candidate: whole
    words first, then longer stems.
    """
    doc_frequency = F.col("toxic") + F.col("clean")

    def g_test_term(label: str, total: int) -> Column:
        ratio = F.try_divide(F.col(label) * (toxic + clean), doc_frequency * total)
        return F.coalesce(2 * F.col(label) * F.log(ratio), F.lit(0.0))

    return (
        word_counts.filter(
            F.col("toxic") / doc_frequency
            > max(_MIN_PRECISION, toxic / max(toxic + clean, 1))
        )
        .withColumn("g", g_test_term("toxic", toxic) + g_test_term("clean", clean))
        .filter(F.col("g") >= _MIN_G)
        .orderBy(
            F.desc("g"), F.when(_is_stem(), -F.length("word")).asc_nulls_first(), "word"
        )
        .limit(max_terms)
        .select("word", (F.col("toxic") / (doc_frequency + 1)).alias("precision"))
        .toArrow()
    )


def _learn_terms(
    examples: DataFrame, candidates: pa.Table, stem_lengths: Collection[int]
) -> dict[str, float]:
    """Select terms from the ranked candidates and return them with their precision as the weight.

    Each toxic example contributes its top-ranked words, plus its top stem if that outranks them all.
    """
    ranked_terms = candidates["word"].combine_chunks().cast(pa.large_string())
    missing_rank = len(ranked_terms)

    def lookup_ranks(terms: pa.Array) -> np.ndarray:
        return pc.index_in(terms, ranked_terms).fill_null(missing_rank).to_numpy()

    def select_top_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = Words.of(batch["text"], tokens)
            word_ranks = lookup_ranks(words.distinct)
            stem_ranks = (
                lookup_ranks(extract_stems(words.distinct, length))
                for length in stem_lengths
            )
            best_ranks = reduce(np.minimum, stem_ranks, word_ranks)
            for rank_by_code, top_k in (
                (word_ranks, _TERMS_PER_EXAMPLE),
                (best_ranks, 1),
            ):
                ranks = rank_by_code[words.codes]
                is_candidate = ranks < missing_rank
                text_ids, ranks = _distinct_pairs(
                    words.owners()[is_candidate], ranks[is_candidate]
                )
                rank_in_text = np.arange(len(text_ids)) - np.searchsorted(
                    text_ids, text_ids
                )
                yield pa.record_batch({"rank": ranks[rank_in_text < top_k]})

    selected = (
        examples.filter("toxic")
        .mapInArrow(select_top_ranks, "rank long")
        .distinct()
        .toArrow()
    )
    return {
        row["word"]: row["precision"]
        for row in candidates.take(selected["rank"]).to_pylist()
    }


def _find_benign_near_matches(
    word_counts: DataFrame, lexicon: Lexicon, max_words: int
) -> list[str]:
    """Return words that match a term by misspelling or stem but occur mostly in clean examples."""
    stem_ids = np.flatnonzero(lexicon.is_stem)

    def filter_near_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, edits = lexicon.nearest(batch["word"])
            yield batch.filter(
                (term_ids >= 0) & (edits > 0) | np.isin(term_ids, stem_ids)
            )

    near_matches = (
        word_counts.filter("clean > toxic")
        .filter(~_is_stem())
        .mapInArrow(filter_near_matches, word_counts.schema)
    )
    return [
        row.word
        for row in near_matches.orderBy(F.desc("clean"), "word").take(max_words)
    ]


def _with_intercept(inputs: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(inputs)), inputs])


def _predict_probability(inputs: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((inputs * coefficients).sum(axis=1) / 2)


def _fit_logistic_regression(inputs: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit regularized logistic regression using a fixed Hessian bound, which guarantees descent."""
    inverse_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 4 + _PRIOR_STRENGTH * np.eye(len(_PRIOR_COEFFICIENTS))
    )
    coefficients = _PRIOR_COEFFICIENTS
    for _ in range(_FIT_ITERATIONS):
        errors = _predict_probability(inputs, coefficients) - toxic
        gradient = inputs.T @ errors + _PRIOR_STRENGTH * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        coefficients = coefficients - inverse_hessian_bound @ gradient
    return coefficients
