"""Estimate which languages a text contains, and in what proportions.

A text is modeled as a sequence of short monolingual spans. Expectation-maximization (EM) finds the
maximum-likelihood proportions. Languages are then added greedily in descending order of proportion
while the log-likelihood gain exceeds a penalty.

See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (TACL 2014).
"""

import numpy as np

from tenuremart.llm.arrays import sizes_to_offsets

EM_STEPS = 12

# Floor on the relative likelihood, which limits how much one span can penalize a language.
MIN_LIKELIHOOD = 1e-12


def infer_mixtures(
    span_scores: np.ndarray, span_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return proportions by language and text, and the confidence in each text's top language.

    `span_scores` holds log-likelihoods by language and span. Text `i` has `span_counts[i]` spans,
    at least one. Each additional language costs `penalty` plus half the log of that count.
    Confidence is the posterior of the top language against the languages that were not selected.
    """
    likelihoods = np.maximum(
        np.exp(span_scores - span_scores.max(axis=0)), MIN_LIKELIHOOD
    )
    num_languages = len(likelihoods)
    text_indices = np.arange(len(span_counts))
    ranking = np.argsort(-_fit_em(likelihoods, span_counts)[0], axis=0, kind="stable")
    monolingual_scores = _sum_per_text(np.log(likelihoods), span_counts)
    shares = np.zeros((num_languages, len(span_counts)))
    shares[ranking[0], text_indices] = 1
    best_scores = monolingual_scores[ranking[0], text_indices]
    is_active = np.ones(len(span_counts), bool)
    for k in range(2, num_languages + 1):
        if not len(active := np.flatnonzero(is_active)):
            break
        top_k = ranking[:k, active]
        spans = np.flatnonzero(np.repeat(is_active, span_counts))
        top_k_likelihoods = likelihoods[
            np.repeat(top_k, span_counts[active], axis=1), spans
        ]
        proportions, scores = _fit_em(top_k_likelihoods, span_counts[active])
        is_active[active] = improved = (
            scores - best_scores[active] > penalty + np.log(span_counts[active]) / 2
        )
        shares[top_k[:, improved], active[improved]] = proportions[:, improved]
        best_scores[active] = scores

    log_ratios = np.where(
        shares > 0,
        -np.inf,
        monolingual_scores - monolingual_scores[shares.argmax(axis=0), text_indices],
    )
    return shares, np.exp(-np.logaddexp.reduce(log_ratios, axis=0, initial=0))


def _fit_em(
    likelihoods: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit proportions by language and text, and return them with each text's log-likelihood."""
    proportions = np.full((len(likelihoods), len(span_counts)), 1 / len(likelihoods))
    for _ in range(EM_STEPS):
        weighted = likelihoods * np.repeat(proportions, span_counts, axis=1)
        proportions = (
            _sum_per_text(weighted / weighted.sum(axis=0), span_counts) / span_counts
        )
    mixture_likelihoods = (
        likelihoods * np.repeat(proportions, span_counts, axis=1)
    ).sum(axis=0)
    return proportions, _sum_per_text(np.log(mixture_likelihoods), span_counts)


def _sum_per_text(values: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, sizes_to_offsets(span_counts)[:-1], axis=-1)
