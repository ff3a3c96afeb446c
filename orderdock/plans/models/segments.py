"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.functions.days import day_literal
from orderdock.operators.aggregate import aggregate
from orderdock.sources.scratch import materialize

_MEASURES = ("recency_days", "order_count", "total_amount")

# Iteration limit for k-means to converge. Reaching it raises an error.
MAX_PASSES = 500


def segment_customers(
    orders: DataFrame, as_of_date: str | date, segment_count: int, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardized RFM features."""
    customers = aggregate(
        orders,
        ["customer_id"],
        recency_days=f"greatest(datediff({day_literal(as_of_date)}, date(max(ordered_at))), 0)",
        order_count="count(*)",
        total_amount="sum(amount)",
    )
    customers = materialize(customers)
    log_exprs = [f"log1p(greatest(double({measure}), 0))" for measure in _MEASURES]
    stats = customers.selectExpr(
        *(
            f"struct(avg({x}), IF(min({x}) < max({x}), 1 / stddev_pop({x}), 0D))"
            for x in log_exprs
        )
    ).first()
    if stats[0][0] is None:
        return customers.selectExpr("*", "0 AS segment")

    scaled = ", ".join(
        f"({x} - {mean}D) * {scale}D" for x, (mean, scale) in zip(log_exprs, stats)
    )
    features = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled})"))
    )
    k_means = KMeans(
        k=segment_count,
        seed=seed,
        maxIter=MAX_PASSES,
        tol=0.01,
        predictionCol="segment",
    )
    model = k_means.fit(features)
    if model.summary.numIter >= MAX_PASSES:
        raise RuntimeError(f"the segments did not converge in {MAX_PASSES} passes")
    return model.transform(features).drop("features")
