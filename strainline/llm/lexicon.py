"""Fuzzy lexicon lookup by intersecting Levenshtein automata with a trie of terms."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An automaton's states for each edit distance are packed into the bits of a 32-bit integer.
MAX_WORD_LETTERS = 31
MAX_EDITS = 2

# A term with this suffix is a stem: it matches every word that starts with the rest of the term.
STEM_MARKER = "-"

_MASKS_PER_BATCH = 1 << 22
_TERMINAL_KEY = -1


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance.

    Short terms are too similar to ordinary words for fuzzy matching.
    """
    return 0 if len(term) < 5 else 1 if len(term) < 9 else MAX_EDITS


def extract_stems(words: pa.Array, stem_length: int) -> pa.Array:
    """Return each word's first ``stem_length`` letters as a stem, or null if it is shorter."""
    stems = pc.utf8_replace_slice(
        words, stem_length, np.iinfo(np.int32).max, STEM_MARKER
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), stem_length), stems, None)


class Lexicon:
    """A trie of terms. Only words of up to ``MAX_WORD_LETTERS`` letters are fuzzy-matched."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self.is_stem = np.array([term.endswith(STEM_MARKER) for term in terms], bool)
        self._stem_letters = sorted(
            {len(terms[n]) - 1 for n in np.flatnonzero(self.is_stem)}
        )
        self._letters = np.array(sorted({0, *map(ord, "".join(terms))}), np.uint32)
        self._trie = {}
        for term_id, term in enumerate(terms):
            reachable = len(term) <= MAX_WORD_LETTERS + MAX_EDITS
            if allowed_edits(term) and reachable and not self.is_stem[term_id]:
                node = self._trie
                for letter in np.searchsorted(
                    self._letters, list(map(ord, term))
                ).tolist():
                    node = node.setdefault((letter, allowed_edits(term)), {})
                node[_TERMINAL_KEY] = term_id

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each word's nearest term within ``allowed_edits``.

        Ties go to the first term. An unmatched word falls back to its longest matching stem, with
        distance 0, or else gets index -1.
        """
        term_ids = self._numbers(words).copy()
        edits = np.where(term_ids < 0, MAX_EDITS + 1, 0)
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            (term_ids < 0) & (lengths >= 4) & (lengths <= MAX_WORD_LETTERS)
        )
        batch_size = _MASKS_PER_BATCH // len(self._letters)
        for start in range(0, len(candidates) if self._trie else 0, batch_size):
            batch = candidates[start : start + batch_size]
            for term_id, distance, accepted in self._intersect(
                words.take(batch), lengths[batch]
            ):
                matched = batch[accepted]
                wins_tie = (distance == edits[matched]) & (term_id < term_ids[matched])
                improved = matched[(distance < edits[matched]) | wins_tie]
                term_ids[improved], edits[improved] = term_id, distance
        for stem_length in reversed(self._stem_letters):
            stem_ids = self._numbers(extract_stems(words, stem_length))
            matches_stem = (term_ids < 0) & (stem_ids >= 0)
            term_ids[matches_stem], edits[matches_stem] = stem_ids[matches_stem], 0
        return term_ids, edits

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, pa.array(self.terms, words.type))
            .fill_null(-1)
            .to_numpy()
        )

    def _intersect(self, words: pa.Array, lengths: np.ndarray):
        """Traverse the trie with the automata of all words, pruning those with no active state.

        Bit ``i`` of ``states[e]`` is set if the current path is within ``e`` edits of the word's
        first ``i`` letters. Yields a term index, a distance and the indices of the matching words.
        """
        masks = self._letter_masks(words, lengths)
        initial_states = [
            np.full(len(words), (2 << e) - 1, np.uint32) for e in range(MAX_EDITS + 1)
        ]
        stack = [(self._trie, np.arange(len(words)), initial_states)]
        while stack:
            node, active, states = stack.pop()
            for edge, child in node.items():
                if edge == _TERMINAL_KEY:
                    for distance, state in enumerate(states):
                        yield child, distance, active[
                            (state >> lengths[active]) & 1 == 1
                        ]
                    continue
                letter, max_edits = edge
                next_states = _step(states[: max_edits + 1], masks[letter][active])
                if len(still_active := np.flatnonzero(next_states[-1])):
                    stack.append(
                        (
                            child,
                            active[still_active],
                            [state[still_active] for state in next_states],
                        )
                    )

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask of the positions at which each lexicon letter occurs in each word."""
        joined = "".join(words.to_numpy(zero_copy_only=False))
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        code_to_letter_id = np.zeros(max(codes.max(), self._letters[-1]) + 1, np.int32)
        code_to_letter_id[self._letters] = np.arange(len(self._letters))
        letter_ids = code_to_letter_id[codes]
        starts = np.cumsum(lengths) - lengths
        masks = np.zeros((len(self._letters), len(words)), np.uint32)
        for position in range(lengths.max()):
            long_enough = np.flatnonzero(lengths > position)
            masks[letter_ids[starts[long_enough] + position], long_enough] |= (
                1 << position
            )
        return masks


def _step(states: list[np.ndarray], match_mask: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one letter, via a match, insertion, substitution or deletion."""
    next_states = [(states[0] & match_mask) << 1]
    for lower_state, state in zip(states, states[1:]):
        next_states.append(
            ((state & match_mask) | lower_state | next_states[-1]) << 1 | lower_state
        )
    return next_states
