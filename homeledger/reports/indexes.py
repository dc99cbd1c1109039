"""Monthly price indexes fitted by weighted least squares.

Both indexes fit monthly levels to weighted pairwise comparisons of months. Spark aggregates the data to
one comparison per month pair, so the result's size depends on the number of months rather than the number
of listings. Each deal type's linear system is then solved in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.dimensions import get_dimension_members
from homeledger.operators.history import group_history_by_listing
from homeledger.reports.markets import with_unit_price
from homeledger.sources.tables import read_table, read_tables

# `gap` is the sum of log price differences (`month` minus `other`) over `weight` comparisons. `rows` is the
# row's contribution to the count reported for `month`. Each comparison appears once in each direction.
_COMPARISON_SCHEMA = (
    "deal_type string, month date, other date, weight double, gap double, rows bigint"
)

_INDEX_SCHEMA = "deal_type string, month date, rows bigint, price_index double"


def _fit_index_levels(comparisons: DataFrame, count_col: str) -> DataFrame:
    """Fit the index for months connected by comparisons to their deal type's earliest month (base 100)."""

    def solve_levels(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
        weights = (
            pairs_pdf.pivot(index="month", columns="other", values="weight")
            .fillna(0.0)
            .to_numpy()
        )
        monthly_totals = pairs_pdf.groupby(["deal_type", "month"], as_index=False)[
            ["rows", "gap"]
        ].sum()
        reachable = np.arange(len(monthly_totals)) == 0
        while (frontier := weights[reachable].any(axis=0) & ~reachable).any():
            reachable |= frontier
        weights = weights[np.ix_(reachable, reachable)]
        monthly_totals = monthly_totals[reachable]
        np.fill_diagonal(weights, 0.0)
        laplacian = np.diag(weights.sum(axis=1)) - weights
        log_levels = np.linalg.solve(
            laplacian[1:, 1:], monthly_totals["gap"].to_numpy()[1:]
        )
        return monthly_totals.drop(columns="gap").assign(
            price_index=100 * np.exp(np.append(0.0, log_levels))
        )

    month_pairs = comparisons.groupBy("deal_type", "month", "other").agg(
        *[F.sum(name).alias(name) for name in ("weight", "gap", "rows")]
    )
    index = month_pairs.groupBy("deal_type").applyInPandas(solve_levels, _INDEX_SCHEMA)
    return index.withColumnRenamed("rows", count_col)


def fit_repeat_price_index(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Fit a repeat-price index from each listing's consecutive history rows that start in different months."""
    prices = history.select(
        "history_id",
        "listing_id",
        "price",
        F.trunc("valid_from", "month").alias("month"),
    )
    month, price = F.col("month"), F.col("price")
    prev_month = F.col("previous.month")
    prev_price = F.col("previous.price")
    pairs = (
        group_history_by_listing(history)
        .annotate(prices, previous=["price", "month"])
        .where((price > 0) & (prev_price > 0) & (month != prev_month))
        .join(listings.select("listing_id", "deal_type"), "listing_id")
    )
    log_ratio = F.ln(price / prev_price)
    symmetric_pairs = F.stack(
        F.lit(2), month, prev_month, log_ratio, prev_month, month, -log_ratio
    ).alias("month", "other", "gap")
    comparisons = pairs.select(
        "deal_type", symmetric_pairs, F.lit(1.0).alias("weight"), F.lit(1).alias("rows")
    )
    return _fit_index_levels(comparisons, "pairs")


def fit_mix_adjusted_index(priced_listings: DataFrame) -> DataFrame:
    """Fit log unit price with fixed effects for segment (locality and property type) and month.

    The segment effects are eliminated algebraically: a segment with n listings, a in one month and b
    in another, contributes the difference in those months' mean log prices with weight a * b / n. Each
    task sums these weights over its segments using matrix products.
    """

    def build_comparisons(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for deal_type, segments in batch.groupby("deal_type"):
                months, month_indices = np.unique(
                    np.concatenate(segments["months"].to_list()), return_inverse=True
                )
                indices = (
                    np.repeat(np.arange(len(segments)), segments["months"].map(len)),
                    month_indices,
                )
                counts, sums = np.zeros((2, len(segments), len(months)))
                counts[indices], sums[indices] = (
                    np.concatenate(segments[name].to_list())
                    for name in ("counts", "sums")
                )
                shares = counts / counts.sum(axis=1, keepdims=True)
                yield pd.DataFrame(
                    {
                        "deal_type": deal_type,
                        "month": np.repeat(months, len(months)),
                        "other": np.tile(months, len(months)),
                        "weight": (counts.T @ shares).ravel(),
                        "gap": (sums.T @ shares - shares.T @ sums).ravel(),
                        "rows": np.diag(counts.sum(axis=0)).ravel().astype("int64"),
                    }
                )

    segment_keys = ["deal_type", "locality_id", "property_type_id"]
    monthly_stats = (
        priced_listings.where(F.col("published_on").isNotNull())
        .groupBy(*segment_keys, F.trunc("published_on", "month").alias("months"))
        .agg(F.count("*").alias("counts"), F.sum(F.ln("unit_price")).alias("sums"))
    )
    segments = monthly_stats.groupBy(*segment_keys).agg(
        F.collect_list(F.struct("months", "counts", "sums")).alias("cells")
    )
    segment_arrays = segments.select(
        "deal_type", "cells.months", "cells.counts", "cells.sums"
    )
    return _fit_index_levels(
        segment_arrays.mapInPandas(build_comparisons, _COMPARISON_SCHEMA), "listings"
    )


def _listings_with_deal_type(spark: SparkSession, data_dir: str) -> DataFrame:
    listings, lookups = read_tables(spark, data_dir, "listings", "lookups")
    return listings.join(get_dimension_members(lookups, "deal_type"), "deal_type_id")


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly asking price index adjusted for changes in the mix of locations and property types.

    Listings are only compared within the same locality and property type. Each deal type's first month has
    the base value of 100.
    """
    return fit_mix_adjusted_index(
        with_unit_price(_listings_with_deal_type(spark, data_dir))
    )


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of seller price revisions from successive prices of the same listings.

    Each deal type's first month has the base value of 100. ``pairs`` counts the consecutive price pairs that
    link the month to other months.
    """
    history = read_table(spark, data_dir, "listing_history")
    return fit_repeat_price_index(_listings_with_deal_type(spark, data_dir), history)
