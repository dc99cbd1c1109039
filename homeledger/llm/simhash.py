"""Detect near-duplicate documents with SimHash, matching fingerprints by meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance r share a variant halfway between them. Each distinct fingerprint therefore
emits all variants within r // 2 bits, and the variant serves as the join key. For odd r, one of the two must flip an
extra bit. One of them has a majority of the differing bits set, so it is enough for each to also emit the variants
that clear r // 2 + 1 set bits: about 560 variants in total for r = 3, instead of 2,081.

Fingerprints that share a variant are not compared pairwise. Each is paired with the smallest fingerprint whose inner
ball contains the variant, which yields the same connected components. Pairs are deduplicated and verified by Hamming
distance. Exact duplicates share a fingerprint, and the ball size bounds the number of fingerprints per variant, so
there are no hot keys.

Texts with no words, including nulls, have fingerprint zero and are matched as usual. Texts are never truncated.
Duplicate rows count once, rows with a null ``doc_id`` are not compared, and empty input produces empty output.
"""

import json
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm.corpus import (
    explode_shingles,
    select_texts_with_id,
    lower_ascii,
    split_words,
    select_kept_documents,
)
from homeledger.operators.components import connected_components
from homeledger.operators.skew import join_summary
from homeledger.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

BITS, HALF = 64, 32
# Target number of inner-ball variants in each task's hash table.
VARIANTS_PER_TASK = 500_000


def find_near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``simhash_fingerprints`` output plus ``component_id``, the smallest ``doc_id`` in the connected component."""
    fingerprints = materialize(simhash_fingerprints(documents, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_similar_fingerprint_pairs(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    labelled = distinct_fingerprints.join(components, "fingerprint", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = join_summary(labelled, component_ids, ["component"])
    return join_summary(fingerprints, assignments, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component, with all columns."""
    components = find_near_duplicate_components(documents, shingle_words, max_distance)
    return select_kept_documents(
        documents,
        components.withColumn("kept", F.col("doc_id") == F.col("component_id")),
    )


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit ``fingerprint`` and its input row count ``n_rows``.

    A bit is set if it is set in the XXH64 hashes of more than half of the shingles, including duplicates. Words are
    split on ASCII whitespace and lowercased (A to Z only).
    """
    tokenized = select_texts_with_id(documents).select(
        "doc_id", split_words(lower_ascii(F.col("text"))).alias("words")
    )
    hashed = explode_shingles(tokenized, shingle_words).select(
        "doc_id", "start", F.xxhash64("shingle").alias("hash")
    )

    # Each sum packs the counters for two bit positions into its lower and upper 32 bits.
    counter_mask = (1 << HALF) + 1
    vote_sums = [
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(counter_mask)).alias(
            f"votes_{bit}"
        )
        for bit in range(HALF)
    ]
    n_rows = F.count_if(F.coalesce("start", F.lit(0)) == 0)
    vote_counts = hashed.groupBy("doc_id").agg(
        F.count("start").alias("shingles"), n_rows.alias("n_rows"), *vote_sums
    )

    def compute_majority_bit(bit: int) -> Column:
        votes = F.shiftrightunsigned(
            f"votes_{bit % HALF}", bit - bit % HALF
        ).bitwiseAND((1 << HALF) - 1)
        return F.shiftleft((2 * votes > F.col("shingles")).cast("bigint"), bit)

    fingerprint = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(compute_majority_bit, range(BITS))
    )
    fingerprint = F.when(F.col("shingles") > 0, fingerprint).otherwise(0)
    return vote_counts.select("doc_id", fingerprint.alias("fingerprint"), "n_rows")


def find_similar_fingerprint_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return similar ``source`` and ``target`` pairs from a materialized table of distinct ``fingerprint`` values.

    Each pair is within Hamming distance ``max_distance``, and any two fingerprints within that distance are connected
    directly or transitively.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError(
            "balls for more than 5 bits have tens of thousands of variants"
        )
    radius = max_distance // 2
    ball_masks = _bit_masks(*range(radius + 1))
    shell_masks = _bit_masks(radius + 1) if max_distance % 2 else []
    shuffle_partitions = int(
        distinct_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        shuffle_partitions,
        distinct_fingerprints.count() * len(ball_masks) // VARIANTS_PER_TASK,
    )
    fingerprint = F.col("fingerprint")
    mask = F.col("flips")
    mask_idx = F.col("number")
    fingerprints = distinct_fingerprints.select(fingerprint).repartition(
        n_partitions, fingerprint
    )

    def generate_variants(masks: list[int], output_col: str) -> DataFrame:
        """Generate fingerprint variants, partitioned by variant.

        Only the fingerprint and mask index are shuffled, because they compress far better than the variant itself.
        """
        mask_array = F.from_json(F.lit(json.dumps(masks)), "array<bigint>")
        exploded = fingerprints.select(
            fingerprint, F.posexplode(mask_array).alias("number", "flips")
        )
        filtered = exploded.filter(
            (mask_idx < len(ball_masks)) | (fingerprint.bitwiseAND(mask) == mask)
        )
        variant = fingerprint.bitwiseXOR(mask_array[mask_idx])
        return filtered.repartition(n_partitions, variant).select(
            variant.alias("variant"), fingerprint.alias(output_col)
        )

    representatives = (
        generate_variants(ball_masks, "target")
        .groupBy("variant")
        .agg(F.min("target").alias("target"))
    )
    candidates = generate_variants(ball_masks + shell_masks, "source").join(
        representatives.hint("shuffle_hash"), "variant"
    )
    hamming_distance = F.bit_count(F.col("source").bitwiseXOR(F.col("target")))
    return (
        candidates.select("source", "target")
        .distinct()
        .filter(hamming_distance.between(1, max_distance))
    )


def _bit_masks(*bit_counts: int) -> list[int]:
    """Return all signed 64-bit masks whose number of set bits is in ``bit_counts``."""
    signed_bits = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    return [
        sum(set_bits)
        for count in bit_counts
        for set_bits in combinations(signed_bits, count)
    ]
