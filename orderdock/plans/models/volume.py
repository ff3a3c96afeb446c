"""Forecast hourly order volume as a weekly growth trend times hour-of-week seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from orderdock.functions.days import timestamp_literal, micros_between
from orderdock.operators.aggregate import aggregate
from orderdock.sources.scratch import materialize

_WEEK_HOURS = 168

# Spikes are detected by comparing the same hour of the week within a season of this many weeks.
_SEASON_WEEKS = 13

# Smoothing strength: an hour of the week needs about this many orders for its rate to deviate from
# the weekday times hour-of-day baseline.
_PRIOR_ORDERS = 200


def forecast(
    orders: DataFrame, cutoff: datetime, weeks: int, half_life_weeks: float = 6
) -> DataFrame:
    """Return hourly actuals, a naive last-week baseline and the forecast, starting at ``cutoff``.

    All earlier orders are used, with exponentially decaying weights that halve every
    ``half_life_weeks``. This discounts old patterns and makes decades-old outliers negligible.

    Orders are counted per hour in one pass. Later steps use an hourly grid that skips earlier weeks
    with no orders, so window sizes are bounded by the date range regardless of data volume.
    """
    start = timestamp_literal(cutoff)
    hour_offset = f"floor({micros_between(start, 'ordered_at')} / 3600e6)"
    counts = materialize(aggregate(orders, [f"{hour_offset} AS id"], orders="count(*)"))
    active_weeks = counts.where("id < 0").selectExpr(
        f"floor(id / {_WEEK_HOURS}) AS week"
    )
    hours = (
        active_weeks.union(orders.sparkSession.range(-1, weeks, 1, 1))
        .distinct()
        .selectExpr(f"week * {_WEEK_HOURS} AS first")
        .selectExpr(f"explode(sequence(first, first + {_WEEK_HOURS - 1})) AS id")
    )
    grid = hours.join(counts, "id", "left").selectExpr(
        f"timestampadd(HOUR, id, {start}) AS hour_start",
        f"floor(id / {_WEEK_HOURS}) AS week",
        "floor(id / 24) AS day",
        f"pmod(id, {_WEEK_HOURS}) AS slot",
        "coalesce(orders, 0) AS actual_orders",
        "IF(id < 0, coalesce(orders, 0), NULL) AS past",
        f"pow(2, week / {half_life_weeks}D) AS weight",
    )
    return (
        _with_trend_level(_with_seasonal_rate(_cap_spikes(grid)))
        .selectExpr(
            "week",
            "hour_start",
            "actual_orders",
            "sum(IF(week = -1, past, 0)) OVER (PARTITION BY slot) AS naive_orders",
            "coalesce(level * rate, 0D) AS forecast_orders",
        )
        .where("week >= 0")
        .drop("week")
    )


def _cap_spikes(grid: DataFrame) -> DataFrame:
    """Add ``usual``: historical counts with outliers, such as sales or bulk imports, capped.

    It is null on days before a season's first order, so a launch isn't mistaken for growth.
    """
    by_season = f"PARTITION BY floor(week / {_SEASON_WEEKS})"
    is_known = (
        f"past IS NOT NULL AND day >= min(IF(past > 0, day, NULL)) OVER ({by_season})"
    )
    upper_bound = f"3 * percentile(past, 0.5) OVER ({by_season}, slot, is_known) + 5"
    return grid.selectExpr("*", f"{is_known} AS is_known").selectExpr(
        *grid.columns, f"IF(is_known, least(past, {upper_bound}), NULL) AS usual"
    )


def _with_seasonal_rate(grid: DataFrame) -> DataFrame:
    """Add ``rate``: the expected order count for the row's hour of the week in an average week."""

    def weighted_sum(expr: str, key: str = "") -> str:
        return f"sum(weight * {expr}) OVER ({key and f'PARTITION BY {key}'})"

    def weighted_mean(key: str = "") -> str:
        return f"try_divide({weighted_sum('usual', key)}, {weighted_sum(is_observed, key)})"

    is_observed = "int(usual IS NOT NULL)"
    weekday_mean = f"coalesce({weighted_mean('slot DIV 24')}, {weighted_mean()})"
    rates = grid.selectExpr(
        "*",
        f"try_divide({weekday_mean} * {weighted_mean('slot % 24')}, {weighted_mean()}) AS plain_rate",
        f"coalesce({weighted_sum('usual', 'slot')}, 0) AS observed",
        f"{weighted_sum(is_observed, 'slot')} AS weeks_seen",
    )
    adjustment = (
        f"(observed + {_PRIOR_ORDERS}) / (plain_rate * weeks_seen + {_PRIOR_ORDERS})"
    )
    return rates.selectExpr(*grid.columns, f"plain_rate * {adjustment} AS rate")


def _with_trend_level(grid: DataFrame) -> DataFrame:
    """Add ``level``: the week's relative volume, from a log-linear trend fitted to past weeks."""
    over_week = "OVER (PARTITION BY week)"
    ratio = f"try_divide(sum(usual) {over_week}, sum(IF(usual IS NULL, 0D, rate)) {over_week})"

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(mass * {expr}) OVER (), sum(mass) OVER ())"

    centered = grid.selectExpr(
        "*", f"ln({ratio}) AS y", "weight * usual AS mass"
    ).selectExpr(
        "*", f"week - {weighted_mean('week')} AS x", f"{weighted_mean('y')} AS centre"
    )
    # The added constant is a ridge penalty that shrinks the slope toward zero when data is sparse.
    slope = "sum(mass * x * y) OVER () / (sum(mass * x * x) OVER () + 100)"
    return centered.selectExpr(*grid.columns, f"exp(centre + x * {slope}) AS level")
