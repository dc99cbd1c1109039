"""Benchmark decontamination using a size-partitioned MinHash containment search.

A document contains a benchmark item if it includes a given fraction of the item's distinct word shingles. Fixed-length
signatures cannot detect this, because a short item has near-zero Jaccard similarity with a long document. Instead:

1. Items are partitioned by shingle count, in powers of two.
2. Each item is sketched by its k smallest shingle hashes, with k tuned to its partition's upper size bound.
3. Each document is sketched by its hashes up to the maximum sketch hash of the partitions whose items it is large
   enough to contain, so its sketch grows with its length.
4. Pairs whose sketches share enough hashes become candidates and are verified against the actual shingles.

A sketch has more hashes than a contained item is allowed to be missing, so there are no false negatives. Boilerplate
shared by many items would pair each of them with every document that includes it. Its hashes are therefore ranked
last, and enter a sketch only if boilerplate alone could bring the item to the containment threshold.

Words are case-insensitive runs of letters, marks and digits. In scripts without spaces, a whole clause is thus one
word, and an item that starts or ends mid-clause is missed. An item shorter than one shingle is matched as a whole.
Null, empty and wordless texts never match, and long texts are not truncated. Rows with a null id are ignored,
duplicate rows count once, and an empty table produces no matches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from homeledger.llm.bloom import split_by_membership
from homeledger.llm.corpus import (
    ceil_fraction,
    explode_shingles,
    select_texts_with_id,
    join_by_id,
    split_words,
    exclude_documents,
)
from homeledger.operators.skew import repartition_if_small, join_summary
from homeledger.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Target number of shared sketch hashes, so that a single coincidental match doesn't produce a candidate.
EXTRA_SKETCH_HASHES = 2
# A shingle that occurs in at least this many items is treated as boilerplate.
COMMON_SHINGLE_THRESHOLD = 8
MAX_BROADCAST_SHINGLES = 2_000_000


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item (``item_id``, ``text``) found in a document."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    index = materialize(_build_item_index(items, threshold, shingle_words))
    sketches = index.filter("in_sketch")
    agg_exprs = [
        F.max("hash").alias("ceiling"),
        F.min("needed").alias("min_size"),
        F.count("*").alias("hashes"),
    ]
    # Safe to collect: one row per power of two and shingle width, so a few dozen at most.
    partitions = sketches.groupBy("width", "max_size").agg(*agg_exprs).collect()

    texts = select_texts_with_id(documents)
    document_sketches = _document_shingles(texts, partitions).filter(
        F.col("hash") <= _max_sketch_hash(partitions)
    )
    n_sketch_hashes = sum(partition.hashes for partition in partitions)
    item_sketches = sketches.select("hash", "item_id", "needed_hashes")
    candidates = materialize(
        _join_index(
            document_sketches.select("doc_id", "hash"),
            item_sketches,
            n_sketch_hashes,
            "hash",
        )
        .groupBy("doc_id", "item_id", "needed_hashes")
        .agg(F.count_distinct("hash").alias("shared_hashes"))
        .filter(F.col("shared_hashes") >= F.col("needed_hashes"))
        .select("doc_id", "item_id")
    )
    return _verify_candidates(
        candidates,
        _document_shingles(join_by_id(texts, candidates, "semi"), partitions),
        index,
    )


def flag_contaminated(
    documents: DataFrame, items: DataFrame, threshold: float = MIN_CONTAINMENT
) -> DataFrame:
    """Return one row per document with ``contaminated``, ``n_items`` and the maximum ``containment`` (0 if none)."""
    matches = find_contained_items(documents, items, threshold)
    all_documents = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.lit(0.0).alias("containment")
    )
    return (
        matches.unionByName(all_documents, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("item_id") > 0).alias("contaminated"),
            F.count("item_id").alias("n_items"),
            F.max("containment").alias("containment"),
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, threshold: float = MIN_CONTAINMENT
) -> DataFrame:
    """Drop the documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(
        documents, find_contained_items(documents, items, threshold)
    )


def _words(text: str) -> Column:
    return split_words(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def _build_item_index(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return one row per item and distinct shingle. ``width`` and ``max_size`` identify the item's partition."""
    tokenized = items.filter(F.col("item_id").isNotNull()).select(
        "item_id", _words("text").alias("words")
    )
    shingles = (
        explode_shingles(tokenized, shingle_words)
        .filter(F.col("start").isNotNull())
        .select(
            "item_id",
            F.least(F.size("words"), F.lit(shingle_words)).alias("width"),
            "shingle",
        )
        .distinct()
    )
    boilerplate = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") >= COMMON_SHINGLE_THRESHOLD)
    )

    item_window = Window.partitionBy("item_id")
    size = F.col("size")
    max_size = F.col("max_size")
    max_misses = size - F.col("needed")
    n_rare_shingles = size - F.count("holders").over(item_window)
    target_length = max_size - ceil_fraction(threshold, max_size) + EXTRA_SKETCH_HASHES
    rank = F.row_number().over(
        item_window.orderBy(F.asc_nulls_first("holders"), "hash")
    )
    return (
        join_summary(shingles, boilerplate, ["shingle"], "left")
        .withColumns(
            {"hash": F.xxhash64("shingle"), "size": F.count("*").over(item_window)}
        )
        .withColumns(
            {
                "max_size": F.pow(2, F.ceil(F.log2(size))).cast("bigint"),
                "needed": ceil_fraction(threshold, size),
            }
        )
        .withColumn(
            "sketch_length",
            F.greatest(F.least(n_rare_shingles, target_length), max_misses + 1),
        )
        .withColumns(
            {
                "in_sketch": rank <= F.col("sketch_length"),
                "needed_hashes": F.col("sketch_length") - max_misses,
            }
        )
    )


def _verify_candidates(
    candidates: DataFrame, shingles: DataFrame, index: DataFrame
) -> DataFrame:
    """Filter candidate pairs by exact shingle containment. The cost per candidate is linear in the item's size."""
    n_rows = index.count()
    matched = _join_index(
        shingles.select("doc_id", "shingle"),
        index.select("shingle"),
        n_rows,
        "shingle",
        "semi",
    )
    return (
        repartition_if_small(candidates)
        .join(
            _broadcast_if_small(
                index.select("item_id", "shingle", "size", "needed"), n_rows
            ),
            "item_id",
        )
        .join(matched.distinct(), ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id", "size", "needed")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
        .select(
            "doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment")
        )
    )


def _document_shingles(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """Return document shingles and their hashes for every shingle width in the item index."""
    tokenized = texts.select("doc_id", _words("text").alias("words"))
    widths = sorted({partition.width for partition in partitions})
    shingle_dfs = [explode_shingles(tokenized, width) for width in widths] or [
        explode_shingles(tokenized.limit(0), 1)
    ]
    return reduce(lambda acc, df: acc.union(df), shingle_dfs).withColumn(
        "hash", F.xxhash64("shingle")
    )


def _max_sketch_hash(partitions: list[Row]) -> Column:
    """Return the largest sketch hash among the partitions whose items could fit in the document."""
    max_hash = F.lit(None).cast("bigint")
    for partition in sorted(partitions, key=lambda partition: partition.ceiling):
        max_hash = F.when(
            F.size("words") >= partition.min_size, partition.ceiling
        ).otherwise(max_hash)
    return max_hash


def _join_index(
    shingles: DataFrame, index_df: DataFrame, n_rows: int, key: str, how: str = "inner"
) -> DataFrame:
    """Join shingles to an index of ``n_rows`` rows.

    If the index is too large to broadcast, only the shingles that pass its Bloom filter are shuffled.
    """
    if n_rows > MAX_BROADCAST_SHINGLES:
        _, shingles = split_by_membership(shingles, index_df, key)
    return shingles.join(_broadcast_if_small(index_df, n_rows), key, how)


def _broadcast_if_small(shingles: DataFrame, n_rows: int) -> DataFrame:
    return F.broadcast(shingles) if n_rows <= MAX_BROADCAST_SHINGLES else shingles
