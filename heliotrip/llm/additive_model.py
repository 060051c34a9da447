"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are an intercept plus one lookup table per feature and one per selected feature pair. The tables are
trained by cyclic boosting: each in turn takes a small step towards a shallow tree fitted on only its features.
Scoring needs only binning and addition, and each table is interpretable as the effect of its features.

Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions", KDD 2013.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np

_FEATURE_BINS = 64
_PAIR_BINS = 16
# Added to a leaf's Hessian sum to shrink leaves with few rows towards zero.
_L2_PENALTY = 2.0
# Boosting stops early when a full cycle lowers the mean log loss by less than this.
_CONVERGENCE_TOLERANCE = 2e-5


@dataclass(frozen=True)
class BoostingParams:
    """The maximum cycles per stage (main effects, then interactions), learning rate and number of feature pairs."""

    cycles: int = 100
    learning_rate: float = 0.03
    n_pairs: int = 6


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: list[int]
    edges: list[np.ndarray]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted generalised additive model."""

    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit on a matrix of finite features and 0/1 labels. A model fitted on no rows always predicts 0.5."""
        intercept = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        )
        if not len(rows):
            return cls(intercept, [])
        log_odds = np.full(len(rows), intercept)
        main_effects = [
            _init_term([feature], [_edges(values, _FEATURE_BINS)])
            for feature, values in enumerate(rows.T)
        ]
        _boost(main_effects, rows, labels, log_odds, params)
        interactions = _select_top_interactions(rows, labels, log_odds, params.n_pairs)
        _boost(interactions, rows, labels, log_odds, params)
        return cls(intercept, main_effects + interactions)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)

    def to_json(self) -> str:
        """Serialise the model to JSON."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> AdditiveModel:
        """Deserialise a model from the output of `to_json`."""
        payload = json.loads(text)
        terms = [
            Term(t["features"], list(map(np.array, t["edges"])), np.array(t["table"]))
            for t in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-500, 500)))


def _edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges, combining quantiles for dense ranges with equal-width steps for the gaps between them."""
    fractions = np.linspace(0, 1, n_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )


def _init_term(features: list[int], edges: list[np.ndarray]) -> Term:
    return Term(
        features, edges, np.zeros([len(feature_edges) + 1 for feature_edges in edges])
    )


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the loss for each table cell."""
    derivatives = (labels - predicted, predicted * (1 - predicted))
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        ]
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    params: BoostingParams,
) -> None:
    """Run cyclic boosting over `terms`, updating their tables and `log_odds` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    loss = np.inf
    for _ in range(params.cycles):
        for term, cells in zip(terms, cells_by_term):
            histogram = _build_gradient_histogram(
                term, cells, labels, _sigmoid(log_odds)
            )
            tree = (
                _fit_interval_tree(histogram, depth=2)
                if term.table.ndim == 1
                else _fit_quadrant_tree(histogram)[1]
            )
            term.table[...] += params.learning_rate * tree
            log_odds += (params.learning_rate * tree).ravel()[cells]
        previous_loss = loss
        loss = np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
        if previous_loss - loss < _CONVERGENCE_TOLERANCE:
            break


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return each bin's leaf value. Tied splits resolve to the middle one."""
    total = histogram.sum(axis=1, keepdims=True)
    left = histogram.cumsum(axis=1)[:, :-1]
    gains = _gain(left) + _gain(total - left) - _gain(total)
    if depth == 0 or gains.max(initial=0) <= 1e-12:
        return np.repeat(_leaf_value(total), histogram.shape[1])
    best_splits = np.flatnonzero(gains == gains.max())
    children = np.split(histogram, [best_splits[len(best_splits) // 2] + 1], axis=1)
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _fit_quadrant_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree with one split on each of two features."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = [
        top_left,
        top - top_left,
        left - top_left,
        total - top - left + top_left,
    ]
    gains = sum(map(_gain, quadrants))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    row, column = np.indices(gains.shape)
    leaves = np.array([_leaf_value(quadrant[:, i, j]) for quadrant in quadrants])
    return gains[i, j], leaves[2 * (row > i) + (column > j)]


def _select_top_interactions(
    rows: np.ndarray, labels: np.ndarray, log_odds: np.ndarray, n_pairs: int
) -> list[Term]:
    """Return zero-initialised terms for the feature pairs whose quadrant trees best fit the main-effect residuals."""
    edges = [_edges(values, _PAIR_BINS) for values in rows.T]
    bins = [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, rows.T)
    ]
    predicted = _sigmoid(log_odds)

    def score_interaction(pair: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in pair.features], pair.table.shape
        )
        return _fit_quadrant_tree(
            _build_gradient_histogram(pair, cells, labels, predicted)
        )[0]

    pairs = [
        _init_term([a, b], [edges[a], edges[b]])
        for a, b in combinations(range(len(edges)), 2)
    ]
    return sorted(pairs, key=score_interaction, reverse=True)[:n_pairs]
