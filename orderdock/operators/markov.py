"""Exact Markov chain absorption probabilities, computed by state elimination.

Eliminating a state redirects its incoming transitions along its outgoing ones. This requires no
subtraction or iteration to convergence, so cycles with low exit probability are handled exactly
and unreachable outcomes keep a probability of zero.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.operators.aggregate import aggregate
from orderdock.sources.scratch import materialize

# Intermediate states are eliminated with joins until at most this many remain. The rest are solved
# as a matrix on the driver.
MAX_MATRIX_STATES = 400


def compute_absorption_probabilities(
    transitions: DataFrame,
    outcomes: Sequence[str],
    max_matrix_states: int = MAX_MATRIX_STATES,
) -> DataFrame:
    """Return (source, target, chance): the probability that a walk from source ends in an outcome.

    ``transitions`` has string columns ``source`` and ``target`` and a positive weight ``chance``,
    which need not be normalised. A walk that hits a dead end has no outcome. Rows with zero
    probability are omitted.
    """
    transitions = _normalise_transitions(
        transitions.where(~F.col("source").isin(*outcomes))
    )
    while (
        intermediates := _find_intermediate_states(transitions)
    ).count() > max_matrix_states:
        transitions = _normalise_transitions(
            _eliminate_states(
                transitions, _select_independent_states(transitions, intermediates)
            )
        )
    redirected = _redirect_transitions(
        transitions, _solve_absorption_matrix(transitions, intermediates, outcomes)
    )
    absorbed = redirected.where(F.col("target").isin(*outcomes)).where("chance > 0")
    return aggregate(absorbed, ["source", "target"], chance="least(sum(chance), 1D)")


def _normalise_transitions(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay absorption, and scale each state's weights to sum to 1."""
    without_self_loops = transitions.where("source != target")
    merged = materialize(
        aggregate(
            without_self_loops, ["source", "target"], chance="double(sum(chance))"
        )
    )
    totals = materialize(aggregate(merged, ["source"], total="sum(chance)"))
    return merged.join(totals, "source").selectExpr(
        "source", "target", "chance / total AS chance"
    )


def _find_intermediate_states(transitions: DataFrame) -> DataFrame:
    """Return the states with both incoming and outgoing transitions.

    ``cost`` is in-degree * out-degree, the number of transitions that elimination would create.
    """
    endpoints = transitions.selectExpr(
        "stack(2, source, true, target, false) AS (source, leaves)"
    )
    costs = aggregate(
        endpoints, ["source"], cost="count_if(leaves) * count_if(NOT leaves)"
    )
    return materialize(costs.where("cost > 0"))


def _select_independent_states(
    transitions: DataFrame, intermediates: DataFrame
) -> DataFrame:
    """Select the states that are cheaper to eliminate than all their neighbours.

    The result is an independent set, and high-degree states are eliminated last.
    """
    ranked = intermediates.selectExpr(
        "source", "struct(cost, xxhash64(source), source) AS rank"
    )
    higher_cost_states = (
        transitions.join(ranked, "source")
        .join(ranked.selectExpr("source AS target", "rank AS target_rank"), "target")
        .selectExpr("IF(rank > target_rank, source, target) AS source")
    )
    return materialize(
        intermediates.join(higher_cost_states.distinct(), "source", "left_anti")
    )


def _eliminate_states(transitions: DataFrame, states: DataFrame) -> DataFrame:
    return _redirect_transitions(
        transitions, transitions.join(states, "source", "left_semi")
    )


def _redirect_transitions(transitions: DataFrame, outgoing: DataFrame) -> DataFrame:
    next_hops = outgoing.selectExpr(
        "source AS target", "target AS next", "chance AS next_chance"
    )
    return transitions.join(next_hops, "target", "left").selectExpr(
        "source",
        "coalesce(next, target) AS target",
        "chance * coalesce(next_chance, 1) AS chance",
    )


def _solve_absorption_matrix(
    transitions: DataFrame, intermediates: DataFrame, outcomes: Sequence[str]
) -> DataFrame:
    """Compute the absorption probabilities of the remaining states on the driver.

    The last matrix column represents all dead ends.
    """
    states = sorted(row.source for row in intermediates.collect())
    index = {state: i for i, state in enumerate([*states, *outcomes])}
    known_target = F.when(F.col("target").isin(*index), F.col("target"))
    outgoing = transitions.join(intermediates, "source", "left_semi").withColumn(
        "target", known_target
    )
    matrix = np.zeros((len(states), len(index) + 1))
    for source, target, probability in aggregate(
        outgoing, ["source", "target"], c="sum(chance)"
    ).collect():
        matrix[index[source], index.get(target, -1)] = probability

    for i, row in enumerate(matrix):
        row[i] = 0
        if not row.any():
            row[-1] = 1
        row /= row.sum()
        matrix += np.outer(matrix[:, i], row)
        matrix[:, i] = 0

    solution = {
        "source": pa.array(
            np.repeat(np.array(states, object), len(outcomes)), pa.string()
        ),
        "target": pa.array(list(outcomes) * len(states), pa.string()),
        "chance": matrix[:, len(states) : -1].ravel(),
    }
    return transitions.sparkSession.createDataFrame(pa.table(solution))
