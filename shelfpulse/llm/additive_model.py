"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

Features are binned. Cyclic boosting adds a shallow tree to each term's lookup table in turn, so
the fitted model is a set of lookup tables that can each be inspected and plotted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

# The L2 penalty on leaf values, and the inverse of the fraction of rows held out for early stopping.
_L2_PENALTY = 2.0
_VALIDATION_STRIDE = 6


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each phase stops after ``patience`` cycles without a lower loss."""

    bins: int = 256
    pair_bins: int = 12
    pairs: int = 6
    depth: int = 2
    learning_rate: float = 0.04
    cycles: int = 300
    patience: int = 12


class Term(NamedTuple):
    """A log-odds lookup table over one or two binned features. Bins include their upper edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A binary classifier whose log odds of label 1 are the intercept plus one entry per term."""

    intercept: float
    terms: list[Term]

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return logits

    def probability(self, values: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(values))


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    Rows must be in random order. With too few for a validation set, predict the smoothed base rate.
    """
    model = AdditiveModel(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), []
    )
    if len(labels) < _VALIDATION_STRIDE:
        return model
    features = range(values.shape[1])
    main_edges = [_quantile_bin_edges(column, config.bins) for column in values.T]
    model = _boost_terms(
        model, [_init_term((i,), main_edges) for i in features], values, labels, config
    )

    pair_edges = [_quantile_bin_edges(column, config.pair_bins) for column in values.T]
    probs = model.probability(values)

    def score_interaction(term: Term) -> float:
        return _fit_tree(
            *_build_histograms(term, term.cells(values), labels, probs), config.depth
        )[0]

    pairs = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    top_pairs = sorted(pairs, key=score_interaction, reverse=True)[: config.pairs]
    return _boost_terms(model, top_pairs, values, labels, config)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _quantile_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges of roughly equal-frequency bins, each midway between two observed values."""
    distinct = np.unique(column)
    quantiles = np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    lower_idx = np.unique(np.searchsorted(distinct, quantiles))
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[i] for i in features)
    return Term(
        features, term_edges, np.zeros([len(bin_edges) + 1 for bin_edges in term_edges])
    )


def _boost_terms(
    model: AdditiveModel,
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig,
) -> AdditiveModel:
    """Boost the terms and add those from the cycle with the lowest validation loss to the model."""
    val_size = len(labels) // _VALIDATION_STRIDE
    cells, logits = [term.cells(values) for term in terms], model.log_odds(values)

    def compute_val_loss() -> float:
        return np.logaddexp(0, logits[:val_size] * (1 - 2 * labels[:val_size])).mean()

    best_loss = compute_val_loss()
    best_cycle = 0
    best_terms = list(terms)
    for cycle in range(1, config.cycles + 1):
        for i, (term, term_cells) in enumerate(zip(terms, cells)):
            histograms = _build_histograms(
                term,
                term_cells[val_size:],
                labels[val_size:],
                _sigmoid(logits[val_size:]),
            )
            step = config.learning_rate * _fit_tree(*histograms, config.depth)[1]
            terms[i] = term._replace(table=term.table + step)
            logits += step.take(term_cells)
        if compute_val_loss() < best_loss:
            best_loss = compute_val_loss()
            best_cycle = cycle
            best_terms = list(terms)
        elif cycle - best_cycle >= config.patience:
            break
    return model._replace(terms=model.terms + best_terms)


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> list[np.ndarray]:
    """Return per-cell sums of the log likelihood's gradient and negated Hessian."""
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]


def _fit_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[float, np.ndarray]:
    """Fit a tree to the histograms and return its gain and the Newton step for each cell."""
    splits = [
        (axis, idx)
        for axis, size in enumerate(gradient.shape)
        for idx in range(1, size)
    ]
    if not (depth and splits):
        step = gradient.sum() / (hessian.sum() + _L2_PENALTY)
        return step * gradient.sum(), np.full(gradient.shape, step)
    gains = [
        _split_gains(gradient, hessian, axis, depth > 1)
        for axis in range(gradient.ndim)
    ]
    axis, idx = splits[np.concatenate(gains).argmax()]
    children = zip(np.split(gradient, [idx], axis), np.split(hessian, [idx], axis))
    gains, steps = zip(*(_fit_tree(*child, depth - 1) for child in children))
    return sum(gains), np.concatenate(steps, axis)


def _split_gains(
    gradient: np.ndarray, hessian: np.ndarray, axis: int, look_ahead: bool
) -> np.ndarray:
    """Return the gain of each candidate split along ``axis``.

    With ``look_ahead``, include each child's best split on the other axis, since a pure
    interaction gains nothing from its first split alone.
    """
    sums = np.stack(
        [np.moveaxis(histogram, axis, 0) for histogram in (gradient, hessian)]
    )
    sums = sums.reshape(2, gradient.shape[axis], -1).cumsum(axis=1).cumsum(axis=2)
    sums = sums if look_ahead else sums[:, :, -1:]

    def find_best_gain(child_sums: np.ndarray) -> np.ndarray:
        leaves = (child_sums, child_sums[:, :, -1:] - child_sums)
        return sum(leaf[0] ** 2 / (leaf[1] + _L2_PENALTY) for leaf in leaves).max(
            axis=1
        )

    return find_best_gain(sums[:, :-1]) + find_best_gain(sums[:, -1:] - sums[:, :-1])
