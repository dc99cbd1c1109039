"""Exact quantiles per group, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in the memory of one task, so it is used
only for groups known to be small. Heavy groups are aggregated to counts per value and ranked in
parallel slices, and the values at the target ranks are then selected.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.ordered import OrderedGroups
from homeledger.operators.skew import detect_heavy_groups
from homeledger.sources.scratch import materialize


class Quantile(NamedTuple):
    """The value at position ``(n - 1) * share`` of a sorted column, interpolated linearly."""

    column: str
    share: float


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *other_aggs: Column,
    copies: Column | int = 1,
) -> DataFrame:
    """Group by non-null ``keys`` and compute the named quantiles alongside ``other_aggs``.

    ``copies`` is the frequency weight of each row and applies only to the quantiles.
    """
    fractions_by_column: dict[str, list[float]] = {}
    for column, fraction in quantiles.values():
        fractions_by_column.setdefault(column, []).append(fraction)

    is_heavy = detect_heavy_groups(df, keys)
    is_small_group = F.lit(True) if is_heavy is None else ~is_heavy
    percentile_aggs = [
        F.percentile(F.when(is_small_group, F.col(column)), fractions, copies).alias(
            f"_{column}"
        )
        for column, fractions in fractions_by_column.items()
    ]
    aggregated = df.groupBy(*keys).agg(*other_aggs, *percentile_aggs)
    if is_heavy is not None:
        for column, fractions in fractions_by_column.items():
            heavy_quantiles = _quantiles_by_rank(
                df.filter(is_heavy), keys, column, fractions, F.lit(copies)
            )
            aggregated = aggregated.join(heavy_quantiles, list(keys), "left")
            aggregated = aggregated.withColumn(
                f"_{column}", F.coalesce("_ranked", f"_{column}")
            ).drop("_ranked")

    quantile_columns = {
        name: F.col(f"_{column}")[fractions_by_column[column].index(fraction)]
        for name, (column, fraction) in quantiles.items()
    }
    return aggregated.withColumns(quantile_columns).drop(
        *[f"_{column}" for column in fractions_by_column]
    )


def _quantiles_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: list[float],
    weight: Column,
) -> DataFrame:
    value = F.col(column)
    frequency = F.col("count")
    preceding_count = F.col("_smaller")
    value_counts = materialize(
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg(F.sum(weight).alias("count"))
    )
    ranked = OrderedGroups(value_counts, keys, [column]).annotate(
        value_counts, sums_before={"_smaller": frequency}, totals={"_size": frequency}
    )

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (preceding_count <= rank) & (rank < preceding_count + frequency),
                value.cast("double"),
            )
        )

    def interpolate_quantile(fraction: float) -> Column:
        position = (F.col("_size") - 1) * fraction
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        interpolated = (F.ceil(position) - position) * low + (
            position - F.floor(position)
        ) * high
        return F.when(low == high, low).otherwise(interpolated)

    group_quantiles = ranked.groupBy(*keys, "_size").agg(
        F.array(*map(interpolate_quantile, fractions)).alias("_ranked")
    )
    return group_quantiles.drop("_size")
