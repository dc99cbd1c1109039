"""Cluster distinct paragraphs that share a MinHash LSH bucket and pass an exact similarity check.

To avoid an all-pairs comparison, each bucket member is first verified against the bucket's representative, its most
frequent paragraph. This connects nearly all buckets in linear time. Members of buckets that still span multiple
clusters go through an exact prefix filter, which only pairs paragraphs from different clusters that share a rare
shingle early enough to reach the threshold. No similar pair that shares a bucket is missed, whatever the bucket size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.corpus import (
    ceil_fraction,
    join_materialized,
    shingle_at,
    shingle_starts,
)
from homeledger.operators.components import connected_components
from homeledger.operators.skew import repartition_if_small, join_summary
from homeledger.sources.scratch import materialize


def find_bucket_members(paragraphs: DataFrame) -> DataFrame:
    """Return ``digest``, ``copies`` and first position for members of each ``bucket`` with multiple distinct paragraphs.

    Finding these buckets only shuffles the bucket key and a short hash of each paragraph's digest.
    """
    entries = (
        paragraphs.withColumn("mark", F.hash("digest"))
        .withColumn("bucket", F.explode("buckets"))
        .drop("buckets")
    )
    bucket_flags = entries.groupBy("bucket").agg(
        (F.min("mark") != F.max("mark")).alias("is_mixed")
    )
    colliding = join_materialized(
        entries,
        materialize(bucket_flags.filter("is_mixed").select("bucket")),
        ["bucket"],
    )
    first_occurrence = F.min(F.struct("doc_id", "start", "stop")).alias("first")
    members = colliding.groupBy("bucket", "digest").agg(
        F.count("*").alias("copies"), first_occurrence
    )
    return materialize(members.select("bucket", "digest", "copies", "first.*"))


def cluster_paragraphs(
    members: DataFrame, paragraph_texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return ``digest`` and ``cluster`` for the paragraphs from ``find_bucket_members``.

    ``paragraph_texts`` is a materialized table with the ``words`` of each paragraph.
    """
    representatives = members.groupBy("bucket").agg(
        F.max(F.struct("copies", "digest"))["digest"].alias("target")
    )
    initial_pairs = join_summary(members, representatives, ["bucket"]).select(
        F.col("digest").alias("source"), "target"
    )
    singletons = paragraph_texts.select("digest", F.col("digest").alias("cluster"))
    clusters = _merge_clusters(
        singletons,
        _filter_similar_pairs(initial_pairs, paragraph_texts, threshold, shingle_words),
    )

    assigned = members.join(clusters, "digest")
    cluster_bounds = assigned.groupBy("bucket").agg(
        F.min("cluster").alias("lowest"), F.max("cluster").alias("highest")
    )
    split_buckets = cluster_bounds.filter(F.col("lowest") != F.col("highest"))
    unresolved = materialize(
        join_summary(assigned, split_buckets, ["bucket"])
        .select("digest", "cluster")
        .distinct()
    )
    if unresolved.isEmpty():
        return clusters
    candidates = _prefix_filter_pairs(
        repartition_if_small(paragraph_texts).join(unresolved, "digest"),
        threshold,
        shingle_words,
    )
    cross_cluster_pairs = _filter_similar_pairs(
        candidates, paragraph_texts, threshold, shingle_words
    )
    return _merge_clusters(
        clusters,
        cross_cluster_pairs.select("cluster", "other_cluster").toDF("source", "target"),
    )


def _shingle_set(words_col: str, width: int) -> Column:
    """Return the distinct shingles of a column of space-separated words."""

    def to_shingles(words: Column) -> Column:
        return F.array_distinct(
            F.transform(
                shingle_starts(words, width),
                lambda start: shingle_at(words, start, width),
            )
        )

    # Bind the word array to a function argument so the split runs once rather than once per shingle.
    return F.transform(F.array(F.split(words_col, " ")), to_shingles)[0]


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return pairs of distinct paragraphs whose shingle sets have a Jaccard similarity of at least ``threshold``."""
    distinct_pairs = pairs.filter(F.col("source") != F.col("target")).distinct()
    with_texts = distinct_pairs.join(texts.toDF("source", "one"), "source").join(
        texts.toDF("target", "other"), "target"
    )

    def meets_threshold(sets: Column) -> Column:
        overlap = F.size(F.array_intersect(sets[0], sets[1]))
        return overlap >= ceil_fraction(
            threshold / (1 + threshold), F.size(sets[0]) + F.size(sets[1])
        )

    shingle_sets = F.array(_shingle_set("one", width), _shingle_set("other", width))
    return with_texts.filter(F.exists(F.array(shingle_sets), meets_threshold)).select(
        pairs.columns
    )


def _merge_clusters(clusters: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the clusters connected by ``edges``."""
    components = connected_components(edges).toDF("cluster", "united")
    joined = join_summary(clusters, components, ["cluster"], "left")
    return materialize(
        joined.select("digest", F.coalesce("united", "cluster").alias("cluster"))
    )


def _prefix_filter_pairs(
    paragraphs: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Generate cross-cluster candidate pairs by prefix filtering, with no false negatives.

    With each paragraph's shingles sorted from rarest to most common, the first shingle a similar pair shares must leave
    enough remaining shingles in both to reach the threshold. Paragraphs with the same cluster, size and remaining count
    are tested as one group.
    """
    shingle_sets = paragraphs.select(
        "digest",
        "cluster",
        F.explode(F.array(_shingle_set("words", width))).alias("all"),
    )
    shingles = shingle_sets.select(
        "digest",
        "cluster",
        F.size("all").alias("size"),
        F.explode("all").alias("shingle"),
    )
    shingles = materialize(shingles.withColumn("shingle", F.xxhash64("shingle")))
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("digest").orderBy(
        F.desc("holders"), "shingle"
    )
    size, remaining = F.col("size"), F.col("rest")
    prefixes = materialize(
        join_summary(shingles, shared_shingles, ["shingle"])
        .select(
            "shingle",
            "cluster",
            "size",
            F.row_number().over(frequency_window).alias("rest"),
            "digest",
        )
        .filter(remaining >= ceil_fraction(threshold, size))
    )

    overlap_ratio = threshold / (1 + threshold)
    join_keys = ["shingle", "other_cluster", "other_size", "other_rest"]
    prefix_index = prefixes.filter(
        remaining >= ceil_fraction(overlap_ratio, 2 * size)
    ).toDF(*join_keys, "target")
    candidates = join_summary(
        prefixes, prefix_index.select(join_keys).distinct(), ["shingle"]
    ).filter(
        (F.col("cluster") != F.col("other_cluster"))
        & (size >= F.col("other_size"))
        & (
            F.least(remaining, "other_rest")
            >= ceil_fraction(overlap_ratio, size + F.col("other_size"))
        )
    )
    return candidates.join(prefix_index, join_keys).select(
        F.col("digest").alias("source"), "target", "cluster", "other_cluster"
    )
