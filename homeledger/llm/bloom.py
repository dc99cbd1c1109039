"""Blocked Bloom filter that excludes most unmatched rows from a join's shuffle.

Each key hashes to one 512-bit block and sets one bit in each of its eight words. At two bytes per key, the filter
can be broadcast even when the key set is far too large to, with a false positive rate of about 0.1%. Its size is
capped at 32 MB; beyond that, extra keys only send more false positives to the downstream exact join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
BLOCK_WORDS = 8
MAX_BLOCKS = 500_000


def split_by_membership(
    rows: DataFrame, members_df: DataFrame, key: str, bits_per_key: float = BITS_PER_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` is null or definitely not in ``members_df``, and possible matches.

    ``members_df`` should be materialized. Both outputs are filtered map-side and keep all columns of ``rows``.
    """
    num_blocks = (
        min(int(members_df.count() * bits_per_key) // (64 * BLOCK_WORDS), MAX_BLOCKS)
        + 1
    )
    block_index, masks = _bit_positions(F.col("key"), num_blocks)
    word_aggs = [
        F.bit_or(mask).alias(f"word_{index}") for index, mask in enumerate(masks)
    ]
    bloom_df = (
        members_df.select(F.col(key).alias("key"))
        .groupBy(block_index.alias("block"))
        .agg(*word_aggs)
    )

    # Cast to the member key type, since equal numbers of different widths hash differently.
    keyed_df = rows.select(
        F.struct("*").alias("row"),
        F.col(key).cast(members_df.schema[key].dataType).alias("key"),
    )
    probed_df = keyed_df.withColumn("block", block_index).join(
        F.broadcast(bloom_df), "block", "left"
    )
    bit_checks = [
        F.col(f"word_{index}").bitwiseAND(mask) != 0 for index, mask in enumerate(masks)
    ]
    is_candidate = F.coalesce(
        reduce(and_, bit_checks, F.col("key").isNotNull()), F.lit(False)
    )
    return probed_df.filter(~is_candidate).select("row.*"), probed_df.filter(
        is_candidate
    ).select("row.*")


def _bit_positions(key: Column, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return the key's block index and a single-bit mask per word, each derived from six bits of a second hash."""
    bit_hash = F.xxhash64(key, F.lit(1))
    offsets = [
        F.shiftrightunsigned(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BLOCK_WORDS)
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)
        for offset in offsets
    ]
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)), masks
