"""Gradient-boosted trees for binary classification, fitted on a bounded sample and scored in SQL."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

# L2 regularization shrinks the values of leaves with little supporting data.
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1e-6


@dataclass(frozen=True, order=True)
class Condition:
    feature: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.threshold) == self.above

    def sql(self, feature_names: Sequence[str]) -> str:
        return f"{feature_names[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class Tree:
    """A leaf with a ``value``, or a split on ``test`` with ``yes`` and ``no`` subtrees."""

    value: float = 0.0
    test: Condition | None = None
    yes: Tree | None = None
    no: Tree | None = None

    def predict(self, features: np.ndarray) -> np.ndarray | float:
        if self.test is None:
            return self.value
        child_predictions = self.yes.predict(features), self.no.predict(features)
        return np.where(self.test.holds(features), *child_predictions)

    def sql(self, feature_names: Sequence[str]) -> str:
        if self.test is None:
            return f"{self.value!r}D"
        return f"IF({self.test.sql(feature_names)}, {self.yes.sql(feature_names)}, {self.no.sql(feature_names)})"

    def paths(self) -> Iterator[tuple[Condition, ...]]:
        """Yield the conditions on the decision path to each non-root node."""
        if self.test is not None:
            negated = Condition(
                self.test.feature, not self.test.above, self.test.threshold
            )
            for condition, child in ((self.test, self.yes), (negated, self.no)):
                yield (condition,)
                yield from ((condition, *subpath) for subpath in child.paths())


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss and per-tree row and feature subsampling."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.3
    row_share: float = 0.7
    feature_share: float = 1.0
    min_leaf_rows: int = 2
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> list[Tree]:
        """Fit trees whose outputs sum to the log-odds of label 1. The first is the smoothed prior."""
        ensemble = [Tree(prior_log_odds(labels))]
        if len(np.unique(labels)) < 2:
            return ensemble
        rng = np.random.default_rng(self.seed)
        margins = np.full(len(labels), ensemble[0].value)
        sorted_idx = np.argsort(features, axis=0, kind="stable").T
        for _ in range(self.trees):
            probs = sigmoid(margins)
            sample_mask = rng.random(len(labels)) < self.row_share
            num_features = max(1, round(self.feature_share * len(sorted_idx)))
            columns = rng.permutation(len(sorted_idx))[:num_features]
            builder = _TreeBuilder(
                self, features, columns, labels - probs, probs * (1 - probs)
            )
            ensemble.append(
                builder.grow(
                    _filter_row_indices(sorted_idx[columns], sample_mask), self.depth
                )
            )
            margins += ensemble[-1].predict(features)
        return ensemble


@dataclass(frozen=True)
class _TreeBuilder:
    settings: Boosting
    features: np.ndarray
    columns: np.ndarray
    residuals: np.ndarray
    curvatures: np.ndarray

    def grow(self, row_idx: np.ndarray, depth: int) -> Tree:
        """Grow a subtree. ``row_idx[i]`` holds the node's row indices, sorted by ``columns[i]``."""
        split = self._best_test(row_idx) if depth and row_idx.shape[1] > 1 else None
        if split is None:
            step = self.residuals[row_idx[0]].sum() / (
                self.curvatures[row_idx[0]].sum() + _L2_PENALTY
            )
            return Tree(float(self.settings.learning_rate * step))
        split_mask = split.holds(self.features)
        yes, no = (
            self.grow(_filter_row_indices(row_idx, mask), depth - 1)
            for mask in (split_mask, ~split_mask)
        )
        return Tree(test=split, yes=yes, no=no)

    def _best_test(self, row_idx: np.ndarray) -> Condition | None:
        def score_leaf(residual_sum, hessian_sum):
            return residual_sum**2 / (hessian_sum + _L2_PENALTY)

        values = self.features[row_idx, self.columns[:, None]]
        prefix_sums = np.cumsum(
            [self.residuals[row_idx], self.curvatures[row_idx]], axis=2
        )
        left_sums = prefix_sums[..., :-1]
        totals = prefix_sums[..., -1:]
        gains = (
            score_leaf(*left_sums)
            + score_leaf(*(totals - left_sums))
            - score_leaf(*totals)
        )
        left_counts = np.arange(1, row_idx.shape[1])
        has_min_rows = (
            np.minimum(left_counts, left_counts[::-1]) >= self.settings.min_leaf_rows
        )
        gains *= (values[:, :-1] < values[:, 1:]) & has_min_rows
        column_idx, split_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[column_idx, split_idx] < _MIN_SPLIT_GAIN:
            return None
        threshold = values[column_idx, split_idx : split_idx + 2].mean()
        return Condition(int(self.columns[column_idx]), True, float(threshold))


def sample_training_rows(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by taking those with the smallest hash of ``key``."""
    return (
        df.selectExpr("*", f"xxhash64({key}) AS draw")
        .orderBy("draw", key)
        .limit(max_rows)
    )


def collect_training_matrix(
    sample_df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and ``label`` from ``sample_training_rows`` output in deterministic order."""
    columns = [f"double({sql}) AS c{i}" for i, sql in enumerate([*features, "label"])]
    table = sample_df.selectExpr(*columns).toArrow()
    matrix = np.column_stack([column.to_numpy() for column in table.columns])
    matrix = matrix[np.lexsort(matrix.T)]
    return matrix[:, :-1], matrix[:, -1]


def probability_sql(terms: Sequence[str]) -> str:
    """Build SQL for the sigmoid of a sum, adding terms pairwise to limit expression depth."""

    def build_sum(operands: Sequence[str]) -> str:
        mid = len(operands) // 2
        return (
            f"({build_sum(operands[:mid])} + {build_sum(operands[mid:])})"
            if mid
            else operands[0]
        )

    return f"1 / (1 + exp(-({build_sum(terms)})))"


def prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _filter_row_indices(row_idx: np.ndarray, mask: np.ndarray) -> np.ndarray:
    return row_idx[mask[row_idx]].reshape(len(row_idx), -1)
