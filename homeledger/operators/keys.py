"""Deduplicate by key, detect new keys, and generate surrogate ids."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.skew import join_summary, get_hash_bucket_count


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        [column if column in keys else f"_row.{column}" for column in df.columns]
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key occurs in ``batch``.

    If the batch is small, Spark broadcasts its keys and ``stored`` is scanned without a shuffle.
    """
    return join_summary(stored, batch.select(*keys).distinct(), keys, "left_semi")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``. Assumes ``batch`` has no skewed keys.

    An anti-join cannot broadcast its left side, so on its own it would shuffle the whole stored
    table for even the smallest batch. The stored keys are therefore semi-joined to the batch first:
    during the scan if the batch can be broadcast, otherwise after deduplication has removed any skew.
    """
    existing_keys = (
        stored.select(*keys)
        .distinct()
        .join(batch.select(*keys), list(keys), "left_semi")
    )
    return batch.join(existing_keys, list(keys), "left_anti").select(batch.columns)


def with_new_ids(
    df: DataFrame, id_column: str, last_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign unique surrogate ids above ``last_id``, without a global sort or a counting pass.

    Rows are bucketed by the hash of the first ``order_by`` column, and ids are interleaved across
    buckets. As a result, ids have few gaps, increase with ``order_by`` among rows that share its first
    column, and are deterministic across task retries.
    """
    num_buckets = get_hash_bucket_count(df)
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*order_by))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(order_by[0]), F.lit(num_buckets)))
        .withColumn(id_column, row_index * num_buckets + F.col("_lane") + (last_id + 1))
        .drop("_lane")
    )
