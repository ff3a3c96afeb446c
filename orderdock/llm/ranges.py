"""Split ordered rows into ranges of equal weight, and assign rows to ranges without a join."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, position, running_sum, total
from orderdock.sources.scratch import materialize, scratch_scope

# The boundaries are embedded in the query plan as a literal; this caps it at a few megabytes.
MAX_RANGES = 100_000


@dataclass(frozen=True)
class RangeBoundaries:
    """A constant array with the ``first`` key, ``number`` and ``rows_before`` of each range.

    A heavily weighted row can leave a range empty. Empty ranges are omitted.
    """

    listed: Column
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], num_ranges: int, weight: str = "1"
    ) -> RangeBoundaries:
        """Compute exact range boundaries over ``df``. ``order_by`` must be a unique key.

        Each row is assigned to the range containing the midpoint of its cumulative weight interval,
        so with equal weights the ranges' row counts differ by at most one.
        """
        if not 0 < num_ranges <= MAX_RANGES:
            raise ValueError(
                f"between 1 and {MAX_RANGES} ranges are possible, not {num_ranges}"
            )
        with scratch_scope():
            keys_df = materialize(
                df.selectExpr(*order_by, f"bigint({weight}) AS weight")
            )
            cumulative = Sequences.of(keys_df, [], order_by).measure(
                place=position(), so_far=running_sum("weight"), whole=total("weight")
            )
            doubled_midpoint = "CAST(2 * so_far - weight AS decimal(20, 0))"
            ranges_df = aggregate(
                cumulative.rows,
                [f"int({doubled_midpoint} * {num_ranges} DIV (2 * whole)) AS number"],
                first=f"min(struct({', '.join(order_by)}))",
                rows_before="min(place) - 1",
            ).selectExpr("collect_list(struct(first, number, rows_before)) AS listed")
            ranges_json, size = ranges_df.selectExpr(
                "to_json(listed)", "size(listed)"
            ).first()
        return cls(
            F.sort_array(
                F.from_json(F.lit(ranges_json), ranges_df.schema["listed"].dataType)
            ),
            size,
        )

    def find(self, key: Column) -> Column:
        """Return the range containing ``key``, a struct of the ordering columns."""
        return F.get(
            self.listed, F.greatest(self._count_up_to("first", key) - 1, F.lit(0))
        )

    def at_or_after(self, number: Column) -> Column:
        """Return the first non-empty range at or after ``number``, or null if there is none."""
        return F.get(self.listed, self._count_up_to("number", number - 1))

    def before(self, number: Column) -> Column:
        """Return the last non-empty range before ``number``, or null if there is none."""
        return F.get(self.listed, self._count_up_to("number", number - 1) - 1)

    def _count_up_to(self, field: str, value: Column) -> Column:
        """Count the ranges whose ``field`` is at most ``value``, using binary search."""

        def binary_search(target: Column) -> Column:
            def advance(count: Column, step: Column) -> Column:
                can_advance = (
                    F.try_element_at(self.listed, count + step)[field] <= target
                )
                return F.when(can_advance, count + step).otherwise(count)

            steps = F.array(
                *(F.lit(1 << bit) for bit in range(self.size.bit_length(), -1, -1))
            )
            return F.aggregate(steps, F.lit(0), advance)

        # Bind the value to a lambda argument so it is evaluated once rather than at every step.
        return F.transform(F.array(value), binary_search)[0]
