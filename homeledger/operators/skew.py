"""Mitigate data skew so tasks stay balanced when one key holds a large share of the rows."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.sources.files import SharedPath

# A group with more rows than this session setting is never processed by a single task.
HEAVY_ROWS_SETTING = "spark.homeledger.heavyGroupRows"
DEFAULT_HEAVY_ROWS = 50_000

MAX_LISTED_GROUPS = 1_000
BUCKETS_PER_PARTITION = 4
SMALL_BYTES_PER_CORE = 32 * 2**20
BROADCAST_FILES, BROADCAST_BYTES = 200, 8 * 2**20


def get_hash_bucket_count(rows: DataFrame) -> int:
    """Return the number of hash buckets needed to spread work evenly across the shuffle partitions."""
    return BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def detect_heavy_groups(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows in groups too large for one task, or None if there are no such groups.

    This runs one counting pass over the key columns. If there are more than ``MAX_LISTED_GROUPS`` heavy
    groups, all groups are treated as heavy, which is slower but still exact.
    """
    threshold = int(
        rows.sparkSession.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS))
    )
    group_hash = F.xxhash64(*keys)
    group_sizes = rows.groupBy(group_hash.alias("group")).count()
    heavy_groups = group_sizes.filter(F.col("count") > threshold).take(
        MAX_LISTED_GROUPS + 1
    )
    if not heavy_groups:
        return None
    return (
        group_hash.isin([row.group for row in heavy_groups])
        if len(heavy_groups) <= MAX_LISTED_GROUPS
        else F.lit(True)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a summary that was just aggregated by the same ``keys``.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
    summary would not, because Spark reuses its partitioning. Adding the key hash to the join keys forces
    a new shuffle of the summary, which costs nothing as long as it is small enough to broadcast.
    """
    left, right = (
        df.withColumn("_key_hash", F.xxhash64(*keys)) for df in (rows, summary)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition input read from a few small files across all cores before expensive per-row work.

    Larger tables are returned unchanged, without a shuffle, because their scan is already parallel.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small_input = _files_within(
        rows, max_files=num_cores - 1, max_bytes=num_cores * SMALL_BYTES_PER_CORE
    )
    return rows.repartition(num_cores) if is_small_input else rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or a subset of it, if its files are small; otherwise the join shuffles.

    Intended for low-cardinality tables, such as feeds or counties, where a shuffle would concentrate rows
    in a few tasks. The hint applies even on clusters with automatic broadcast joins disabled.
    """
    return F.broadcast(table) if is_small(table) else table


def is_small(table: DataFrame) -> bool:
    return _files_within(table, BROADCAST_FILES, BROADCAST_BYTES)


def _files_within(rows: DataFrame, max_files: int, max_bytes: int) -> bool:
    """Return whether the input files are within both limits. False for non-file sources, whose size is unknown."""
    # Keep the file list in the JVM; it is only transferred to Python if it is short.
    files = rows._jdf.inputFiles()
    cumulative_bytes = accumulate(
        SharedPath(rows.sparkSession, unquote(file)).size() for file in files
    )
    return 0 < len(files) <= max_files and all(
        total <= max_bytes for total in cumulative_bytes
    )
