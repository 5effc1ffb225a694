"""Match lexicon terms in text and weight each hit by its spelling and surrounding context."""

import re
import unicodedata
from collections.abc import Collection, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainline.llm.batches import Words, lengths_to_offsets
from strainline.llm.lexicon import Lexicon

QUOTATION_MARKS = tuple('"“”„«»')

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "called",
        "calls",
        "said",
        "says",
        "wrote",
        "quoted",
        "word",
        "term",
        "insult",
        "slur",
    ),
    *(
        "nannte",
        "sagte",
        "wort",
        "traité",
        "écrit",
        "insulte",
        "llamó",
        "dijo",
        "palabra",
    ),
)
SECOND_PERSON_WORDS = (
    *("you", "your", "yourself"),
    *("dich", "dir", "bist", "euch", "toi", "vous", "usted", "tú", "sois"),
)

# Window sizes, in tokens per side, for finding quotation marks, cue words and other terms.
QUOTATION_WINDOW = 30
CUE_WINDOW = 4
BURST_WINDOW = 50

# Weight multipliers for each context, relative to 1 for a neutral context.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.5, 2.0

# Multiplier applied to a misspelled term's weight once per edit.
WEIGHT_DECAY_PER_EDIT = 0.8

FEATURES = ("evidence", "burst", "words")

_TOKEN_PATTERN = re.compile(rf"\w++(?:[*@$!]\w++)*+|[{''.join(QUOTATION_MARKS)}]")


def tokens(text: str) -> list[str]:
    """Tokenize text into lowercase words and quotation marks.

    Words may contain symbols that mask single letters.
    """
    return _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text).lower())


class TermHits(NamedTuple):
    """Term matches in a batch of texts, stored as parallel arrays.

    Each hit has a text index, token position, term index, edit distance, quoted flag and weight.
    """

    texts: np.ndarray
    places: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    quoted: np.ndarray
    weights: np.ndarray


class TermMatcher:
    """Fuzzy matcher for weighted terms, with an allowlist of benign words that resemble them.

    A term with many known benign near matches probably has unknown ones too, so its misspellings
    are down-weighted.
    """

    def __init__(
        self, weights: Mapping[str, float], benign_words: Collection[str] = ()
    ):
        self.lexicon = Lexicon(sorted(weights, key=lambda term: (-weights[term], term)))
        self._weights = np.array([weights[term] for term in self.lexicon.terms])
        self._harmless = sorted(benign_words)
        nearest_terms, _ = self.lexicon.nearest(
            pa.array(self._harmless, pa.large_string())
        )
        self._isolation = 1 / (
            1 + np.bincount(nearest_terms[nearest_terms >= 0], minlength=len(weights))
        )

    def hits(self, words: Words) -> TermHits:
        """Return every exact or misspelled occurrence of a term."""
        nearest_terms, edits = self.lexicon.nearest(words.distinct)
        positions = np.flatnonzero(
            ((nearest_terms >= 0) & ~_is_in(words, self._harmless))[words.codes]
        )
        term_ids = nearest_terms[words.codes[positions]]
        edits = edits[words.codes[positions]]
        text_ids = np.searchsorted(words.offsets, positions, side="right") - 1
        starts = words.offsets[text_ids]
        ends = words.offsets[text_ids + 1]

        def make_window_counter(cues: Collection[str]):
            cue_positions = np.flatnonzero(_is_in(words, cues)[words.codes])
            return lambda preceding, following: np.searchsorted(
                cue_positions, np.minimum(positions + following + 1, ends)
            ) - np.searchsorted(
                cue_positions, np.maximum(positions - preceding, starts)
            )

        count_quotes = make_window_counter(QUOTATION_MARKS)
        is_enclosed = (count_quotes(QUOTATION_WINDOW, 0) > 0) & (
            count_quotes(0, QUOTATION_WINDOW) > 0
        )
        is_quoted = is_enclosed & (count_quotes(positions, 0) % 2 == 1)
        is_reported = make_window_counter(REPORTING_WORDS)(CUE_WINDOW, CUE_WINDOW) > 0
        is_addressed = (
            make_window_counter(SECOND_PERSON_WORDS)(CUE_WINDOW, CUE_WINDOW) > 0
        )
        context_factor = np.select([is_quoted, is_addressed], [QUOTED, ADDRESSED], 1.0)
        spelling_factor = np.where(
            edits > 0, self._isolation[term_ids] * WEIGHT_DECAY_PER_EDIT**edits, 1.0
        )
        weights = (
            self._weights[term_ids]
            * spelling_factor
            * context_factor
            * np.where(is_reported, REPORTED, 1.0)
        )
        return TermHits(text_ids, positions, term_ids, edits, is_quoted, weights)


def _is_in(words: Words, values: Collection[str]) -> np.ndarray:
    mask = pc.is_in(words.distinct, pa.array(values, words.distinct.type))
    return mask.to_numpy(zero_copy_only=False)


def features(words: Words, hits: TermHits) -> np.ndarray:
    """Return log1p of each text's total hit weight, peak sliding-window weight and token count."""
    lengths = np.diff(words.offsets)
    window_ends = np.minimum(
        hits.places + 2 * BURST_WINDOW, words.offsets[hits.texts + 1]
    )
    # Fixed-point weights sum exactly, so a text's sums do not depend on earlier texts in the batch.
    prefix_sums = lengths_to_offsets(np.rint(hits.weights * 1e6).astype(np.int64))
    burst = np.zeros(len(lengths))
    window_sums = (
        prefix_sums[np.searchsorted(hits.places, window_ends)] - prefix_sums[:-1]
    )
    np.maximum.at(burst, hits.texts, window_sums)
    evidence = np.bincount(hits.texts, hits.weights, len(lengths))
    return np.log1p(np.column_stack([evidence, burst / 1e6, lengths]))
