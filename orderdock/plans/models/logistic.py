"""Train, save and apply a logistic regression model with SQL expressions as features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.sources.scratch import materialize, scratch_scope

# Probabilities are clipped to stay at least this far from 0 and 1.
_MARGIN = 1e-9

# Training normally converges in a few iterations. Reaching this limit raises an error.
MAX_PASSES = 100


def train(rows: DataFrame, features: Sequence[str], label: str, path: str) -> None:
    """Fit a model for the boolean expression ``label`` and save it to a new directory.

    With few features, iteratively reweighted least squares (IRLS) converges in a few iterations
    where gradient methods need dozens. A weak prior of one example per class keeps the fit
    well-defined for a new shop with no history or only one class.
    """
    examples = rows.selectExpr(
        f"{_feature_array_sql(features)} AS x",
        f"double({label}) AS label",
        "1D AS weight",
    )
    prior = rows.sparkSession.range(0, 2, 1, 1).selectExpr(
        _feature_array_sql(["0"] * len(features)), "double(id)", "0.01D"
    )
    estimator = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=1e-3,
        tol=1e-3,
        maxIter=MAX_PASSES,
    )
    with scratch_scope():
        training_data = materialize(examples.union(prior))
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector("x"))
        )
    if model.summary.numIterations >= MAX_PASSES:
        raise RuntimeError(
            f"the logistic model did not converge in {MAX_PASSES} passes"
        )
    model.save(path)


def score(rows: DataFrame, features: Sequence[str], path: str) -> DataFrame:
    """Add a ``probability`` column predicted by the model saved at ``path``."""
    model = GeneralizedLinearRegressionModel.load(path)
    scored = model.transform(
        rows.withColumn(
            "features", array_to_vector(F.expr(_feature_array_sql(features)))
        )
    )
    clipped = f"least(greatest(prediction, {_MARGIN}D), {1 - _MARGIN}D)"
    return scored.selectExpr(*rows.columns, f"{clipped} AS probability")


def _feature_array_sql(features: Sequence[str]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"
