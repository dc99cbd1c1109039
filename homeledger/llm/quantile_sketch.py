"""Mergeable quantile sketches stored as DataFrame rows.

Implements "DDSketch" (Masson, Rim and Lee, 2019): values are counted in buckets with geometrically increasing
boundaries, so every quantile estimate has a relative error of at most ``RELATIVE_ERROR``. Merging sums the counts and
is lossless and order-independent, so sketches of shards, days or sources combine into the sketch of the full dataset.

A sketch consists of the rows that match on all columns except ``bucket`` and ``weight``. Values must be non-negative.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.002
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, ignoring nulls. Each task shuffles one row per bucket, regardless of group size."""
    bucket = (
        F.when(F.col(value_col) > 0, F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value_col)))
        .otherwise(_ZERO_BUCKET)
        .cast("int")
    )
    return (
        df.dropna(subset=value_col)
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total count (``values``) and one estimate column per entry in ``quantiles``.

    Each quantile is the smallest value at which the cumulative fraction reaches the given probability.
    """
    keys = [column for column in sketches.columns if column not in ("bucket", "weight")]
    sketch_window = Window.partitionBy(*keys)
    ranked = sketches.withColumns(
        {
            "values": F.sum("weight").over(sketch_window),
            "rank": F.sum("weight").over(sketch_window.orderBy("bucket")),
        }
    )

    def estimate_quantile(q: float) -> Column:
        bucket = F.min(F.when(F.col("rank") >= F.col("values") * q, F.col("bucket")))
        return (
            2
            * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), bucket)
            / (1 + _BUCKET_GROWTH_FACTOR)
        )

    return ranked.groupBy(*keys, "values").agg(
        *[estimate_quantile(q).alias(name) for name, q in quantiles.items()]
    )
