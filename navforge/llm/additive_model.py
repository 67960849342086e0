"""A generalised additive model with pairwise interactions (Lou et al., "Accurate Intelligible Models with Pairwise
Interactions", 2013).

The log-odds are a sum of lookup table entries, one per feature and one per selected feature pair. Tables are trained
by cyclic boosting: each term in turn fits a shallow tree to the current residuals, with a low learning rate so that
the effect is spread across correlated features. Pairs are selected by their gain after the main effects are fitted.
"""

import json
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Interaction tables are coarser: each cell spans this many bins of each feature.
PAIR_BIN_FACTOR = 8


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters."""

    bins: int = 256
    pairs: int = 6
    cycles: int = 40
    learning_rate: float = 0.1
    tree_depth: int = 2
    l2: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin ``edges`` per feature and a log-odds lookup table per main effect or interaction term."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def contributions(self, features: np.ndarray) -> dict[tuple[int, ...], np.ndarray]:
        """Return each term's contribution to the log-odds of each row."""
        bins = _bin_features(features, self.edges)
        return {
            term: table[_cell_indices(bins, term)]
            for term, table in self.tables.items()
        }

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return _sigmoid(
            sum(
                self.contributions(features).values(),
                np.full(len(features), self.intercept),
            )
        )

    def to_json(self) -> str:
        """Serialise the model to JSON for ``from_json``."""
        tables = [(term, table.tolist()) for term, table in self.tables.items()]
        edges = [feature_edges.tolist() for feature_edges in self.edges]
        return json.dumps(
            {"intercept": self.intercept, "edges": edges, "tables": tables}
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialise a model written by ``to_json``."""
        data = json.loads(text)
        tables = {tuple(term): np.array(table) for term, table in data["tables"]}
        return cls(
            data["intercept"],
            [np.array(feature_edges) for feature_edges in data["edges"]],
            tables,
        )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit a binary classifier on 0/1 labels. With no training rows, every predicted probability is 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    edges = [_compute_bin_edges(column, params.bins) for column in features.T]
    bins = _bin_features(features, edges)
    last_bins = np.array([len(feature_edges) for feature_edges in edges])
    log_odds = np.full(len(labels), intercept)

    def get_layout(term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(last_index + 1 for last_index in _cell_indices(last_bins, term))
        return np.ravel_multi_index(_cell_indices(bins, term), shape), shape

    def build_histograms(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the residuals and Hessians of the logistic loss per cell."""
        probs = _sigmoid(log_odds)
        row_stats = labels - probs, probs * (1 - probs)
        return np.stack(
            [
                np.bincount(cells, values, np.prod(shape)).reshape(shape)
                for values in row_stats
            ]
        )

    def boost(terms: list[tuple[int, ...]]) -> dict[tuple[int, ...], np.ndarray]:
        layouts = {term: get_layout(term) for term in terms}
        tables = {term: np.zeros(shape) for term, (_, shape) in layouts.items()}
        for _ in range(params.cycles):
            for term, (cells, shape) in layouts.items():
                histograms = build_histograms(cells, shape)
                l2 = params.l2
                tree = (
                    _fit_interaction_tree(histograms, l2)[1]
                    if len(term) == 2
                    else _fit_feature_tree(histograms, params.tree_depth, l2)
                )
                tables[term] += params.learning_rate * tree
                log_odds[:] += params.learning_rate * tree.ravel()[cells]
        return tables

    non_constant_features = np.flatnonzero(last_bins).tolist()
    tables = boost([(feature,) for feature in non_constant_features])
    pairs = combinations(
        [
            feature
            for feature in non_constant_features
            if last_bins[feature] >= PAIR_BIN_FACTOR
        ],
        2,
    )
    ranked_pairs = sorted(
        pairs,
        key=lambda pair: -_fit_interaction_tree(
            build_histograms(*get_layout(pair)), params.l2
        )[0],
    )
    return AdditiveModel(intercept, edges, tables | boost(ranked_pairs[: params.pairs]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, each at the midpoint of two adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
        )
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, features.T)
        ]
    )


def _cell_indices(bins: np.ndarray, term: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    return tuple(
        bins[feature] // (PAIR_BIN_FACTOR if len(term) == 2 else 1) for feature in term
    )


def _fit_feature_tree(histograms: np.ndarray, depth: int, l2: float) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histograms.sum(axis=1, keepdims=True)
    if not depth or histograms.shape[1] == 1:
        return np.full(histograms.shape[1], total[0] / (total[1] + l2))
    left = histograms.cumsum(axis=1)[:, :-1]
    split = (
        1 + sum(side[0] ** 2 / (side[1] + l2) for side in (left, total - left)).argmax()
    )
    return np.concatenate(
        [
            _fit_feature_tree(side, depth - 1, l2)
            for side in (histograms[:, :split], histograms[:, split:])
        ]
    )


def _fit_interaction_tree(
    histograms: np.ndarray, l2: float
) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits each of two features once, and return its gain and leaf value for each cell."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    row_sums = prefix_sums[:, :, -1:]
    col_sums = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    residuals, hessians = np.stack(
        [
            prefix_sums,
            row_sums - prefix_sums,
            col_sums - prefix_sums,
            total - row_sums - col_sums + prefix_sums,
        ],
        axis=1,
    )
    leaf_values = residuals / (hessians + l2)
    gains = (residuals * leaf_values).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    row_indices, col_indices = np.indices(gains.shape)
    return (
        gains.max(),
        leaf_values[:, split_row, split_col][
            2 * (row_indices > split_row) + (col_indices > split_col)
        ],
    )
