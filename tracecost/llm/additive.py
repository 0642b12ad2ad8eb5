"""A generalised additive model with pairwise interactions for binary classification.

Based on Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013). Cyclic
boosting fits one shallow tree per feature in each round, and sums each feature's trees into a
lookup table over its bins. The feature pairs that best explain the residuals are then fitted as
interaction terms with their own tables.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_L2_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over the bins of one feature or the cells of a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's flat table index. A value on a bin edge falls in the lower bin."""
        bins = [
            np.searchsorted(edges, values[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Main effects, then interactions, each get ``rounds`` rounds."""

    rounds: int = 60
    learning_rate: float = 0.1
    bins: int = 64
    pairs: int = 8
    pair_bins: int = 16

    def fit(self, values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to labels in [0, 1]. With no training rows, the model always predicts 0.5."""
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        if not len(labels):
            return AdditiveModel(intercept)
        log_odds = np.full(len(labels), intercept)
        features = range(values.shape[1])

        main_edges = [_quantile_edges(column, self.bins) for column in values.T]
        main_terms = [_init_term((feature,), main_edges) for feature in features]
        self._cycle(main_terms, values, labels, log_odds)

        pair_edges = [_quantile_edges(column, self.pair_bins) for column in values.T]
        derivatives = _derivatives(labels, log_odds)

        def score_interaction(term: Term) -> float:
            return _fit_best_tree(_histogram(term, term.cells(values), derivatives))[0]

        candidates = [
            _init_term(pair, pair_edges) for pair in itertools.combinations(features, 2)
        ]
        pair_terms = sorted(candidates, key=score_interaction, reverse=True)[
            : self.pairs
        ]
        self._cycle(pair_terms, values, labels, log_odds)
        return AdditiveModel(intercept, (*main_terms, *pair_terms))

    def _cycle(
        self,
        terms: Sequence[Term],
        values: np.ndarray,
        labels: np.ndarray,
        log_odds: np.ndarray,
    ) -> None:
        """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
        term_cells = [(term, term.cells(values)) for term in terms]
        for _ in range(self.rounds):
            for term, cells in term_cells:
                _, tree = _fit_best_tree(
                    _histogram(term, cells, _derivatives(labels, log_odds))
                )
                term.table[...] += self.learning_rate * tree
                log_odds += self.learning_rate * tree.take(cells)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the log-likelihood gradient and negative Hessian per cell, stacked along axis 0."""
    sums = [np.bincount(cells, weights, term.table.size) for weights in derivatives]
    return np.reshape(sums, (2, *term.table.shape))


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_sums(sums: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child sums for a split after each bin along ``axis``."""
    left_sums = sums.cumsum(axis)
    return left_sums, left_sums.take([-1], axis) - left_sums


def _best_split_gain(sums: np.ndarray) -> np.ndarray:
    return sum(map(_gain, _split_sums(sums, -1))).max(axis=-1)


def _fit_stump(sums: np.ndarray) -> np.ndarray:
    """Find the best single split and return the Newton step for each bin."""
    children = _split_sums(sums, -1)
    split = sum(map(_gain, children)).argmax()
    left, right = (
        child[0, split] / (child[1, split] + _L2_PENALTY) for child in children
    )
    return np.where(np.arange(sums.shape[1]) <= split, left, right)


def _fit_depth_two_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits the root on the first feature and each child on the second."""
    children = _split_sums(sums, 1)
    gains = sum(map(_best_split_gain, children))
    split = gains.argmax()
    left, right = (_fit_stump(child[:, split]) for child in children)
    return gains[split], np.where(
        np.arange(sums.shape[1])[:, None] <= split, left, right
    )


def _fit_best_tree(sums: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best depth-two tree to a histogram and return its gain and per-cell Newton steps."""
    if sums.ndim == 2:
        # Reuse the pairwise fit for a single feature by pairing the feature with itself.
        gain, tree = _fit_depth_two_tree(sums[:, :, None] * np.eye(sums.shape[1]))
        return gain, tree.diagonal()
    (gain, tree), (swapped_gain, swapped_tree) = _fit_depth_two_tree(
        sums
    ), _fit_depth_two_tree(sums.swapaxes(1, 2))
    return (gain, tree) if gain >= swapped_gain else (swapped_gain, swapped_tree.T)
