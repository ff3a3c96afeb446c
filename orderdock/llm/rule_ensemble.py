"""RuleFit: a sparse ensemble of interpretable rules (Friedman and Popescu, 2008)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from orderdock.llm.trees import (
    Boosting,
    Condition,
    prior_log_odds,
    probability_sql,
    sigmoid,
)

Rule = tuple[Condition, ...]

# Convergence tolerance for the optimality conditions, as a fraction of the penalty.
_TOLERANCE = 0.01


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        boosting: Boosting,
        penalty: float,
    ) -> RuleEnsemble:
        """Extract candidate rules from boosted tree paths and select a sparse subset with lasso.

        Rules that match identical or complementary sets of rows are deduplicated, keeping the
        shortest. The ensemble has no rules unless both classes are present.
        """
        paths = (
            path for tree in boosting.fit(features, labels) for path in tree.paths()
        )
        candidates: dict[bytes, tuple[Rule, np.ndarray]] = {}
        for rule in sorted(map(_simplify_path, paths), key=len):
            matches = np.all([condition.holds(features) for condition in rule], axis=0)
            candidates.setdefault(
                np.packbits(matches ^ matches[0]).tobytes(), (rule, matches)
            )
        if not candidates:
            return cls(prior_log_odds(labels), {})
        rules, columns = zip(*candidates.values())
        intercept, weights = fit_lasso_logistic(
            np.column_stack(columns), labels, penalty
        )
        return cls(intercept, {rule: float(w) for rule, w in zip(rules, weights) if w})

    def sql(self, feature_names: Sequence[str]) -> str:
        """Build a SQL expression for the probability of label 1 over the given feature columns."""
        terms = (
            f"IF({rule}, {weight!r}D, 0D)"
            for rule, weight in self.describe(feature_names)
        )
        return probability_sql([f"{self.intercept!r}D", *terms])

    def describe(self, feature_names: Sequence[str]) -> list[tuple[str, float]]:
        """Return each rule's SQL predicate and weight, sorted by descending absolute weight."""
        return [
            (" AND ".join(condition.sql(feature_names) for condition in rule), weight)
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit the intercept and weights that minimize mean logistic loss + penalty * sum(|weights|).

    Runs accelerated proximal gradient descent with restarts until convergence, on the distinct
    rows weighted by frequency.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    packed = np.packbits(np.column_stack([rule_matrix, labels > 0]), axis=1)
    _, unique_idx, counts = np.unique(
        packed, axis=0, return_index=True, return_counts=True
    )
    sample_weights = counts / counts.sum()
    labels = labels[unique_idx]
    means = sample_weights @ rule_matrix[unique_idx]
    design = np.column_stack(
        [np.ones(len(unique_idx)), rule_matrix[unique_idx] - means]
    )
    step = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    shrinkage = np.append(0, np.full(len(means), step * penalty))

    weights = lookahead = np.zeros(design.shape[1])
    momentum = 0
    while True:
        updated = (
            lookahead
            - step * (sample_weights * (sigmoid(design @ lookahead) - labels)) @ design
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(lookahead - weights).max() <= _TOLERANCE * step * penalty:
            return float(weights[0] - weights[1:] @ means), weights[1:]
        momentum = (
            0 if (lookahead - weights) @ (weights - prev_weights) > 0 else momentum + 1
        )
        lookahead = weights + momentum / (momentum + 3) * (weights - prev_weights)


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last condition per feature and direction, since it is the tightest bound."""
    return tuple(sorted({(c.feature, c.above): c for c in path}.values()))
