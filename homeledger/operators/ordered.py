"""Skew-tolerant window functions over ordered groups.

A regular window sorts each group in one task. Here a heavy (skewed) group is range-partitioned into
slices by its sort order. Each slice gets its own window, and one summary row per slice carries sums and
last values over to the following slices. Without heavy groups, the plan is a regular window.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from homeledger.operators.skew import (
    detect_heavy_groups,
    join_summary,
    get_hash_bucket_count,
)

# Slice boundaries are serialized with every task, so cap their number.
MAX_SLICES = 4_096


class _AnnotationSpec(NamedTuple):
    """The arguments of ``OrderedGroups.annotate``."""

    carried: Column | None
    sums_before: dict[str, Column]
    totals: dict[str, Column]
    firsts: dict[str, Column]
    highest_before: dict[str, Column]

    def over(self, window: WindowSpec) -> dict[str, Column]:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            name: F.coalesce(F.sum(value).over(preceding_frame), F.lit(0))
            for name, value in self.sums_before.items()
        }
        columns |= {
            name: F.sum(value).over(full_frame) for name, value in self.totals.items()
        }
        columns |= {
            name: F.first(value).over(full_frame) for name, value in self.firsts.items()
        }
        columns |= {
            name: F.max(value).over(preceding_frame)
            for name, value in self.highest_before.items()
        }
        if self.carried is not None:
            columns["previous"] = F.lag(self.carried).over(window)
        return columns


class OrderedGroups:
    """The rows of a table, grouped by ``keys`` and sorted within each group by ``order``.

    Keys must not be null, and ``order`` must be unique within a group. ``position`` is the numeric expression
    used to compute slice boundaries. It must be non-decreasing in sort order and defaults to the first order column.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        position: Column | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        self._position = (F.col(order[0]) if position is None else position).cast(
            "double"
        )
        self._heavy = detect_heavy_groups(rows, keys)
        self._slicer = (
            None if self._heavy is None else self._fit_slicer(rows.filter(self._heavy))
        )

    def annotate(
        self,
        rows: DataFrame,
        previous: Sequence[str] = (),
        sums_before: Mapping[str, Column] | None = None,
        totals: Mapping[str, Column] | None = None,
        firsts: Mapping[str, Column] | None = None,
        highest_before: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add window columns to ``rows``, which must be the original table or a subset of it.

        ``previous`` lists columns to lag by one row; they are returned in the struct ``previous``, which
        is null on a group's first row. ``sums_before`` adds sums over all preceding rows of the group, and
        ``totals`` sums over the whole group, each keyed by output column name. Summed values must not be null.
        ``firsts`` adds values from the group's first row, and ``highest_before`` maxima over the preceding rows.
        """
        lag_struct = F.struct(*previous) if previous else None
        spec = _AnnotationSpec(
            lag_struct,
            *[
                dict(exprs or {})
                for exprs in (sums_before, totals, firsts, highest_before)
            ],
        )
        if self._slicer is None:
            return rows.withColumns(
                spec.over(Window.partitionBy(*self._keys).orderBy(*self._order))
            )

        slice_keys = [*self._keys, "_slice"]
        sliced = self._with_slices(rows)
        partial_results = sliced.withColumns(
            spec.over(Window.partitionBy(*slice_keys).orderBy(*self._order))
        )
        carryovers = self._carry(sliced.filter(self._heavy), spec)
        carry = F.col("_carry")

        merged = {
            name: F.col(name) + F.coalesce(carry[name], F.lit(0))
            for name in spec.sums_before
        }
        merged |= {name: F.greatest(name, carry[name]) for name in spec.highest_before}
        for name in spec.totals | spec.firsts:
            merged[name] = F.when(carry.isNotNull(), carry[name]).otherwise(F.col(name))
        if previous:
            merged["previous"] = F.coalesce("previous", carry["previous"])
        return (
            partial_results.join(carryovers, slice_keys, "left")
            .withColumns(merged)
            .select(partial_results.columns)
            .drop("_slice")
        )

    def _fit_slicer(self, heavy_rows: DataFrame) -> Bucketizer:
        num_slices = min(get_hash_bucket_count(heavy_rows), MAX_SLICES)
        probabilities = [i / num_slices for i in range(1, num_slices)]
        positions = heavy_rows.select(self._position.alias("_position"))
        boundaries = sorted(
            set(positions.approxQuantile("_position", probabilities, 0.25 / num_slices))
        )
        return Bucketizer(
            splits=[-float("inf"), *boundaries, float("inf")],
            inputCol="_position",
            outputCol="_slice",
        )

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        position = F.when(self._heavy, self._position).otherwise(0.0)
        return self._slicer.transform(rows.withColumn("_position", position)).drop(
            "_position"
        )

    def _carry(self, heavy_rows: DataFrame, spec: _AnnotationSpec) -> DataFrame:
        """Compute each slice's carry-over values from the other slices in its group, as the struct ``_carry``."""
        order = F.struct(*self._order)
        aggregates = [
            F.sum(value).alias(name)
            for name, value in (spec.sums_before | spec.totals).items()
        ]
        aggregates += [
            F.min_by(value, order).alias(name) for name, value in spec.firsts.items()
        ]
        aggregates += [
            F.max(value).alias(name) for name, value in spec.highest_before.items()
        ]
        last_row = None
        if spec.carried is not None:
            aggregates.append(F.max_by(spec.carried, order).alias("_last_row"))
            last_row = F.col("_last_row")
        slice_spec = _AnnotationSpec(
            last_row, *[{name: F.col(name) for name in exprs} for exprs in spec[1:]]
        )
        cross_slice_columns = slice_spec.over(
            Window.partitionBy(*self._keys).orderBy("_slice")
        )
        carry = F.struct(
            *[value.alias(name) for name, value in cross_slice_columns.items()]
        )
        slice_summaries = heavy_rows.groupBy(*self._keys, "_slice").agg(*aggregates)
        return slice_summaries.select(*self._keys, "_slice", carry.alias("_carry"))


def with_next_event_time(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the time of the earliest event with the same keys strictly after each row's time.

    Both inputs are reduced to distinct timestamps per key and scanned in reverse chronological order. A skewed key
    is split into slices, however closely spaced its timestamps are. Keys and timestamps must not be null.
    """
    timestamp = F.col(time_column)
    time_keys = [*keys, time_column]
    minutes = (
        F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)
    # Built from wall-clock fields, since a cast would depend on the session time zone and its DST gaps.
    reverse_sort_key = -(minutes * 60 + F.date_part(F.lit("second"), timestamp))
    combined = rows.select(*time_keys, F.lit(False).alias("_is_event")).union(
        events.select(*time_keys, F.lit(True))
    )
    timeline = (
        combined.groupBy(time_keys)
        .agg(F.bool_or("_is_event").alias("_is_event"))
        .withColumn("_backwards", reverse_sort_key)
    )

    next_event_exprs = {
        "_next": F.when(F.col("_is_event"), F.struct("_backwards", time_column))
    }
    annotated = OrderedGroups(timeline, keys, ["_backwards"]).annotate(
        timeline, highest_before=next_event_exprs
    )
    next_event_times = annotated.select(
        *time_keys, F.col("_next")[time_column].alias(output_column)
    )
    return join_summary(rows, next_event_times, time_keys).select(
        *rows.columns, output_column
    )
