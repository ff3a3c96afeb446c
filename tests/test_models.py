"""Tests for model quality on held-out orders, edge cases and target leakage."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from orderdock.plans.models import logistic, queries, volume
from orderdock.plans.models import segments as segmenting
from tests.brute_force.records import normalise_text
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    group_by,
    run_query,
    collect_sorted_tuples,
    write_dataset,
)

CUTOFF = at("2026-02-01")
FORECAST_CUTOFF = at("2026-02-15")


@pytest.fixture(params=["empty", "awkward", "sf0.01", "sf0.1"])
def data(request, datasets):
    return datasets(request.param)


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(probabilities, labels):
    return -np.mean(
        [math.log(p if label else 1 - p) for p, label in zip(probabilities, labels)]
    )


def test_repeat_purchase_auc_matches_or_beats_baselines(spark, data):
    expected = []
    for customer_id, orders in sorted(
        group_by(data["stg_orders"], "customer_id").items()
    ):
        times = [order["ordered_at"] for order in orders]
        if prior_times := [time for time in times if time < CUTOFF]:
            repurchased = any(
                CUTOFF <= time < CUTOFF + timedelta(days=28) for time in times
            )
            expected.append(
                (
                    customer_id,
                    len(prior_times),
                    repurchased,
                    max(prior_times).timestamp(),
                )
            )
    scored = collect_sorted_tuples(
        run_query(queries.repeat_purchase_model, spark, data)
    )
    assert [row[:3] for row in scored] == [row[:3] for row in expected]
    assert all(0 < row[3] < 1 for row in scored)
    if len(scored) > 1000:
        _, counts, labels, last_order_times = zip(*expected)
        model_auc = area_under_curve([row[3] for row in scored], labels)
        assert model_auc >= max(
            area_under_curve(counts, labels), area_under_curve(last_order_times, labels)
        )


def test_cancellation_log_loss_beats_base_rate(spark, data):
    labelled = [
        (
            order["ordered_at"] < CUTOFF,
            order["order_id"],
            normalise_text(order["status"]) == "cancelled",
        )
        for order in data["stg_orders"]
    ]
    scored = collect_sorted_tuples(
        run_query(queries.order_cancellation_model, spark, data)
    )
    assert [row[:2] for row in scored] == sorted(
        row[1:] for row in labelled if not row[0]
    )
    assert all(0 < row[2] < 1 for row in scored)
    if len(scored) > 1000:
        _, labels, probabilities = zip(*scored)
        base_rate = np.mean(
            [cancelled for is_training, _, cancelled in labelled if is_training]
        )
        assert log_loss(probabilities, labels) < 0.99 * log_loss(
            [base_rate] * len(labels), labels
        )


def test_segments_are_compact_and_converged(spark, data):
    segments_df = run_query(queries.customer_segments, spark, data)
    expected_features = data.sql("""
        SELECT customer_id, greatest(DATE '2026-03-01' - max(ordered_at)::DATE, 0) AS recency_days,
               count(*) AS order_count, sum(amount) AS total_amount
        FROM stg_orders GROUP BY customer_id""")
    assert_same_rows(segments_df.drop("segment"), expected_features.to_pylist())
    rows = collect_sorted_tuples(segments_df)
    assert {row[4] for row in rows} <= set(range(5))
    if len(rows) > 100:
        points = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assignments = np.array([row[4] for row in rows])
        assert set(assignments) == set(range(5))
        centroids = np.array(
            [points[assignments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert (nearest == assignments).mean() >= 0.95
        assert ((points - centroids[assignments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    hour = timedelta(hours=1)
    counts = Counter(
        (order["ordered_at"] - FORECAST_CUTOFF) // hour for order in data["stg_orders"]
    )
    rows = collect_sorted_tuples(run_query(queries.order_volume_forecast, spark, data))
    expected = [
        (FORECAST_CUTOFF + n * hour, counts[n], counts[n % 168 - 168])
        for n in range(336)
    ]
    assert [row[:3] for row in rows] == expected
    actual, naive, forecast = np.array([row[1:] for row in rows], float).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if actual.sum() >= 1000:
        assert ((forecast - actual) ** 2).mean() < ((naive - actual) ** 2).mean()


def test_forecast_is_robust_to_bulk_import_and_partial_first_week(spark):
    steady_df = spark.range(1, 24 * 24 * 10).selectExpr("id * 360 AS seconds_before")
    bulk_import_df = spark.range(3000).selectExpr("100000")
    orders_df = steady_df.union(bulk_import_df).selectExpr(
        f"timestamp_seconds({FORECAST_CUTOFF.timestamp():.0f} - seconds_before) AS ordered_at"
    )
    rows = collect_dicts(volume.forecast(orders_df, FORECAST_CUTOFF, weeks=1))
    assert np.median([row["forecast_orders"] for row in rows]) == pytest.approx(
        10, rel=0.05
    )
    assert max(row["forecast_orders"] for row in rows) < 15


def test_forecast_uses_full_history_and_is_robust_to_outlier_timestamps(spark):
    def forecast_weekly_total(*age_ranges):
        ages_df = reduce(
            DataFrame.union, (spark.range(*ages, 1) for ages in age_ranges)
        )
        ordered_at_expr = (
            f"timestamp_seconds({FORECAST_CUTOFF.timestamp():.0f} - id) AS ordered_at"
        )
        rows = collect_dicts(
            volume.forecast(
                ages_df.selectExpr(ordered_at_expr), FORECAST_CUTOFF, weeks=1
            )
        )
        return sum(row["forecast_orders"] for row in rows)

    week = 7 * 24 * 3600
    recent = (1, 13 * week, 360)
    older = (13 * week, 26 * week, 720)
    outliers = (2900 * week, 2901 * week, 3600)
    assert forecast_weekly_total(recent, outliers) == pytest.approx(1680)
    assert forecast_weekly_total(recent, older) > 1.05 * 1680


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (logistic, queries.repeat_purchase_model),
        (segmenting, queries.customer_segments),
    ],
)
def test_fit_raises_when_not_converged(spark, datasets, monkeypatch, module, query):
    monkeypatch.setattr(module, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        query(spark, datasets("sf0.001").path)


@pytest.mark.parametrize(
    ("query", "kept", "scores"),
    [
        (queries.repeat_purchase_model, False, ("customer_id", "probability")),
        (queries.order_cancellation_model, True, ("order_id", "probability")),
        (queries.order_volume_forecast, False, ("hour_start", "forecast_orders")),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_scores(
    spark, datasets, tmp_path, query, kept, scores
):
    data = datasets("sf0.001")
    altered_orders = [
        order
        | (
            {}
            if order["ordered_at"] < CUTOFF
            else dict(status="cancelled", loaded_at=CUTOFF)
        )
        for order in data["stg_orders"]
        if kept or order["ordered_at"] < CUTOFF
    ]
    altered_data = write_dataset(tmp_path, {"stg_orders": altered_orders})
    expected = collect_dicts(query(spark, data.path, CUTOFF))
    assert_same_rows(query(spark, altered_data.path, CUTOFF).select(*scores), expected)


def test_models_handle_identical_orders(spark, tmp_path):
    times = [at("2025-12-01"), at("2026-02-02")]
    orders = [
        (n, n // 2, "cancelled", Decimal(0), times[n % 2], CUTOFF) for n in range(12)
    ]
    path = write_dataset(tmp_path, {"stg_orders": orders}).path
    assert (
        len(
            set(
                collect_sorted_tuples(queries.customer_segments(spark, path), "segment")
            )
        )
        == 1
    )
    for query in (queries.repeat_purchase_model, queries.order_cancellation_model):
        assert [
            0 < p < 1
            for (p,) in collect_sorted_tuples(query(spark, path), "probability")
        ] == [True] * 6
