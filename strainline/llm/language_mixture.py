"""Infer each text's languages and their mixture proportions from per-span likelihoods."""

from dataclasses import dataclass

import numpy as np

from strainline.llm.batches import lengths_to_offsets, ranges

_EM_ITERATIONS = 25


@dataclass(frozen=True)
class Spans:
    """The log-likelihood of each span in each language, and the number of spans in each text."""

    likelihoods: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum values over the spans of each text. Every text must have at least one span."""
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1])

    def of_texts(self, text_indices: np.ndarray) -> "Spans":
        rows = ranges(
            lengths_to_offsets(self.counts)[text_indices], self.counts[text_indices]
        )
        return Spans(self.likelihoods[rows], self.counts[text_indices])


def fit_proportions(spans: Spans, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's proportions of its allowed languages by expectation-maximization.

    The E-step computes each span's responsibilities over the languages, and the M-step averages
    them per text. Returns the proportions and each text's log-likelihood.
    """
    log_likelihoods = np.where(
        np.repeat(allowed, spans.counts, axis=0), spans.likelihoods, -np.inf
    )
    span_max = log_likelihoods.max(axis=1)
    scaled_likelihoods = np.exp(log_likelihoods - span_max[:, None])
    proportions = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(_EM_ITERATIONS):
        joint = scaled_likelihoods * np.repeat(proportions, spans.counts, axis=0)
        marginals = joint.sum(axis=1)
        proportions = spans.per_text(joint / marginals[:, None]) / spans.counts[:, None]
    return proportions, spans.per_text(np.log(marginals) + span_max)


def select_languages(spans: Spans, penalty: float) -> np.ndarray:
    """Return each text's language proportions, which are zero for unselected languages.

    Greedy forward selection starts from the best single language. Others are tried in order of
    their share in the mixture of all languages, as long as each raises the log-likelihood by more
    than ``penalty`` plus half the log of the span count (the BIC cost of one more parameter).
    """
    monolingual_ll = spans.per_text(spans.likelihoods)
    min_gain = penalty + np.log(spans.counts) / 2
    best_ll = monolingual_ll.max(axis=1)
    selected = (
        np.arange(monolingual_ll.shape[1]) == monolingual_ll.argmax(axis=1)[:, None]
    )
    proportions = selected.astype(float)

    # No mixture has a higher likelihood than assigning every span its own best language.
    upper_bound = spans.per_text(spans.likelihoods.max(axis=1))
    active = np.flatnonzero(upper_bound - best_ll > min_gain)
    full_mixture = np.zeros(monolingual_ll.shape)
    if len(active):
        full_mixture[active], _ = fit_proportions(
            spans.of_texts(active), np.ones_like(selected[active])
        )
    while len(active):
        candidate = selected[active]
        candidate[
            np.arange(len(active)),
            np.where(candidate, -1, full_mixture[active]).argmax(axis=1),
        ] = True
        fitted, candidate_ll = fit_proportions(spans.of_texts(active), candidate)
        improved = candidate_ll - best_ll[active] > min_gain[active]
        active = active[improved]
        selected[active], proportions[active] = candidate[improved], fitted[improved]
        best_ll[active] = candidate_ll[improved]
    return proportions
