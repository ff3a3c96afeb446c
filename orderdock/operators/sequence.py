"""Skew-safe window functions.

A standard window sorts all rows of a key in one task. This module detects hot keys by sampling and
range-partitions their rows into slices. The window runs within each slice, one summary row per
slice propagates running values across slice boundaries, and the two are combined. The result is
identical to a standard window: sampling only affects load balancing. Hot-key rows are read twice
per ``measure`` call, so they are materialized first. All other keys use a standard window.

    Sequences.of(orders, ["customer_id"], ["ordered_at", "order_id"]).measure(
        order_no=position(), spent=running_sum("amount"), gap_from=lag_value("ordered_at")
    ).rows
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import is_hot_key, key_hash, sample_for_skew
from orderdock.sources.scratch import materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over ``value``, defined by four SQL templates.

    ``within`` runs over a slice's rows, ``summary`` aggregates them, ``across`` runs over the key's
    slice summaries, and ``combine`` merges the ``within`` and ``across`` results.
    """

    value: str
    within: str
    summary: str
    across: str
    combine: str


def running_sum(value: str) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row."""
    return WindowMeasure(
        value,
        within=f"sum({{value}}) OVER ({{window}} {_RUNNING_FRAME})",
        summary="sum({value})",
        across=f"sum({{value}}) OVER ({{window}} {_PRECEDING_FRAME})",
        combine="coalesce({across} + {within}, {within}, {across})",
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the key, as a 64-bit integer."""
    return running_sum("1")


def total(value: str) -> WindowMeasure:
    """Return the sum over all rows of the key."""
    sum_expr = f"sum({{value}}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    return WindowMeasure(
        value, sum_expr, "sum({value})", sum_expr, "coalesce({across}, {within})"
    )


def last_non_null(value: str) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        value,
        within=f"last({{value}}, true) OVER ({{window}} {_RUNNING_FRAME})",
        summary="max_by({value}, {order}) FILTER (WHERE ({value}) IS NOT NULL)",
        across=f"last({{value}}, true) OVER ({{window}} {_PRECEDING_FRAME})",
        combine="coalesce({within}, {across})",
    )


def first(value: str) -> WindowMeasure:
    """Return the value from the key's first row."""
    first_expr = f"first({{value}}) OVER ({{window}} {_RUNNING_FRAME})"
    summary = "min_by({value}, {order})"
    return WindowMeasure(
        _wrap_in_struct(value),
        first_expr,
        summary,
        first_expr,
        "coalesce({across}, {within}).boxed",
    )


def lag_value(value: str) -> WindowMeasure:
    """Return the previous row's value, or null for the key's first row."""
    lag_expr = "lag({value}) OVER ({window})"
    summary = "max_by({value}, {order})"
    return WindowMeasure(
        _wrap_in_struct(value),
        lag_expr,
        summary,
        lag_expr,
        "coalesce({within}, {across}).boxed",
    )


def lead_value(value: str) -> WindowMeasure:
    """Return the next row's value, or null for the key's last row."""
    lead_expr = "lead({value}) OVER ({window})"
    summary = "min_by({value}, {order})"
    return WindowMeasure(
        _wrap_in_struct(value),
        lead_expr,
        summary,
        lead_expr,
        "coalesce({within}, {across}).boxed",
    )


def _wrap_in_struct(value: str) -> str:
    """Wrap ``value`` in a struct to distinguish a null value from a missing row."""
    return f"named_struct('boxed', {value})"


@dataclass(frozen=True)
class Sequences:
    """Rows ordered within each key. Chained ``measure`` and ``where`` calls share one shuffle."""

    _keys: Sequence[str]
    _order: Sequence[str]
    _plain: DataFrame
    _sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> Sequences:
        """Order ``df`` ascending per key, nulls first. Without keys, the table is one sequence.

        The ``order_by`` columns must be unique within a key. The input is counted and sampled, so
        pass a materialized table, or set ``sample_from`` to a cheaper DataFrame with a similar
        distribution of key and ordering values.
        """
        hot_key_hashes, split_points, split_count = _find_split_points(
            df if sample_from is None else sample_from, keys, order_by
        )
        if not split_count:
            return cls(keys, order_by, df)
        is_hot = is_hot_key(keys, hot_key_hashes)
        hot_df = df.where(is_hot).selectExpr("*", "0 AS _slice")
        sliced = _assign_slice_ids(
            hot_df, _point(keys, order_by), split_points, split_count
        )
        return cls(keys, order_by, df.where(f"NOT {is_hot}"), sliced)

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._plain
        return self._plain.unionByName(self._sliced.drop("_slice"))

    def where(self, condition: str) -> Sequences:
        sliced = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _plain=self._plain.where(condition), _sliced=sliced)

    def measure(self, **measures: WindowMeasure) -> Sequences:
        """Add one column per measure."""
        within = self._within(self._plain, self._keys, measures)
        plain = within.selectExpr(
            *self._plain.columns, *_build_combine_exprs(measures, "NULL")
        )
        if self._sliced is None:
            return replace(self, _plain=plain)

        materialized = materialize(self._sliced)
        slice_keys = [*self._keys, "_slice"]
        join_condition = F.expr(" AND ".join(f"{c} <=> _of_{c}" for c in slice_keys))
        across = F.broadcast(self._across_slices(materialized, measures))
        joined = self._within(materialized, slice_keys, measures).join(
            across, join_condition, "left"
        )
        sliced = joined.selectExpr(
            *materialized.columns, *_build_combine_exprs(measures, "_across_{name}")
        )
        return replace(self, _plain=plain, _sliced=sliced)

    def _within(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        window = _window_spec(partition_by, self._order)
        return df.selectExpr(
            "*",
            *(
                f"{m.within.format(value=m.value, window=window)} AS _within_{name}"
                for name, m in measures.items()
            ),
        )

    def _across_slices(
        self, sliced: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the cross-slice values for each slice: at most two rows per split point."""
        sort_key = f"struct({', '.join(self._order)})"
        summaries = aggregate(
            sliced,
            [*self._keys, "_slice"],
            **{
                f"_{n}": m.summary.format(value=m.value, order=sort_key)
                for n, m in measures.items()
            },
        )
        window = _window_spec(self._keys, ["_slice"])
        return summaries.selectExpr(
            *(f"{c} AS _of_{c}" for c in [*self._keys, "_slice"]),
            *(
                f"{m.across.format(value=f'_{name}', window=window)} AS _across_{name}"
                for name, m in measures.items()
            ),
        )


def _build_combine_exprs(
    measures: dict[str, WindowMeasure], across_template: str
) -> list[str]:
    return [
        f"{m.combine.format(within=f'_within_{name}', across=across_template.format(name=name))} AS {name}"
        for name, m in measures.items()
    ]


def _find_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[list[int], Column | None, int]:
    """Return the hot-key hashes, a constant array of their split points, and its length."""
    points = df.selectExpr(f"{_point(keys, order_by)} AS point")
    sample_result = sample_for_skew(points, min_rows=None if keys else 1)
    if sample_result is None:
        return [], None, 0

    # Every step-th point of the sorted sample is a candidate. It becomes a split point if the
    # previous candidate has the same key, meaning that the key spans a full step.
    sample, step = sample_result
    candidates_expr = (
        f"filter(sort_array(collect_list(point)), (p, i) -> i % {step} = 0)"
    )
    splits_df = (
        sample.selectExpr(f"{candidates_expr} AS steps")
        .selectExpr(
            "filter(steps, (p, i) -> p.key_hash = get(steps, i - 1).key_hash) AS cuts"
        )
        .selectExpr("array_distinct(cuts.key_hash)", "to_json(cuts)", "size(cuts)")
    )
    hashes, splits_json, split_count = splits_df.first()
    split_points = F.from_json(F.lit(splits_json), f"array<{points.dtypes[0][1]}>")
    return hashes, F.sort_array(split_points), split_count


def _assign_slice_ids(
    df: DataFrame, point_expr: str, split_points: Column, split_count: int
) -> DataFrame:
    """Set ``_slice`` to the number of split points <= the row, using an unrolled binary search."""
    columns = [c for c in df.columns if c != "_slice"]
    df = df.withColumns({"_point": F.expr(point_expr), "_cuts": split_points})
    for bit in reversed(range(split_count.bit_length())):
        next_index = f"_slice + {1 << bit}"
        probe = f"IF(try_element_at(_cuts, {next_index}) <= _point, {next_index}, _slice) AS _slice"
        df = df.selectExpr(*columns, probe, "_point", "_cuts")
    # explode() stops Catalyst from inlining the probes into each other when it plans a join.
    return df.selectExpr(*columns, "explode(array(_slice)) AS _slice")


def _point(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"struct({key_hash(keys)} AS key_hash, {', '.join(order_by)})"


def _window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(partition_by)} " if partition_by else ""
    )
    return f"{partition_clause}ORDER BY {', '.join(order_by)}"
