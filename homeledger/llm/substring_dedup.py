"""Remove paragraphs and passages that already appear in a document with a smaller id.

Paragraphs are hashed with MinHash, paired by LSH band collisions, verified by exact Jaccard similarity and clustered
by connected components. Each cluster is kept in its first document and removed from all others.

That alone misses a passage pasted into the middle of different paragraphs, so a word is also removed if it falls in a
window of ``min_words`` words, possibly crossing lines, that appears in an earlier document. Windows are compared by
hash, a whole span at a time, and individually only where documents share an anchor but not the surrounding span.
Duplicates within a single document are not removed.
"""

from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.bloom import split_by_membership
from homeledger.llm.corpus import select_texts_with_id, join_materialized, select_texts
from homeledger.llm.paragraph_clusters import find_bucket_members, cluster_paragraphs
from homeledger.llm.paragraphs import (
    Banding,
    extract_segments,
    compute_segment_signatures,
)
from homeledger.llm.tasks import Columns, map_slices
from homeledger.llm.words import Words, flatten_bytes
from homeledger.operators.skew import broadcast_if_small, join_summary
from homeledger.session import run_concurrently
from homeledger.sources.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MIN_WORDS = 50
# Shorter lines, such as "Yes." or the last word of a sentence, repeat by chance.
MIN_CHARS = 20

_POSITION_COLUMNS = ["doc_id", "start", "stop"]
_DEDUPLICATED_SCHEMA = """
    doc_id bigint, text string, removed_words bigint, removed_spans array<struct<start: int, stop: int>>,
    paragraph_words bigint"""


def remove_repeated_passages(
    documents: DataFrame,
    threshold: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    min_words: int = MIN_WORDS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Deduplicate paragraphs and passages across documents.

    Returns ``doc_id``, the remaining ``text``, ``removed_words`` and ``removed_spans`` (code point offsets into the
    original text). Of the removed words, ``paragraph_words`` counts those in duplicate paragraphs and ``passage_words``
    those only in duplicate passages. A paragraph is compared if its words, joined by spaces, have at least
    ``min_chars`` characters; pass 0 to compare all paragraphs.

    Each input row produces one output row, so duplicate rows are preserved and are not matched against each other.
    Null text is returned as an empty string, and long texts are never truncated. Rows with a null ``doc_id`` are
    not compared and are returned unchanged. Empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    spark = documents.sparkSession
    texts = select_texts_with_id(documents)
    scratch = ScratchSpace(spark)
    signatures = scratch.keep(
        compute_segment_signatures(
            texts, Banding.tuned(threshold), shingle_words, min_words, min_chars
        )
    )
    paragraphs = signatures.select(*_POSITION_COLUMNS, "digest", "buckets").filter(
        F.col("digest").isNotNull()
    )
    bucket_members, spans = run_concurrently(
        spark,
        lambda: find_bucket_members(paragraphs),
        lambda: _find_shared_spans(
            signatures.select(*_POSITION_COLUMNS, "anchor", "hash").filter(
                F.col("anchor").isNotNull()
            ),
            scratch,
        ),
    )
    segments = scratch.keep(
        extract_segments(
            texts, bucket_members, spans.filter(~F.col("is_copy")), min_words
        )
    )

    def match_paragraphs() -> DataFrame:
        paragraph_texts = scratch.keep(
            segments.select("digest", "words").dropna().dropDuplicates(["digest"])
        )
        return _find_duplicate_paragraphs(
            paragraphs,
            cluster_paragraphs(
                bucket_members, paragraph_texts, threshold, shingle_words
            ),
        )

    duplicate_paragraphs, duplicate_windows = run_concurrently(
        spark, match_paragraphs, lambda: _find_duplicate_windows(segments, min_words)
    )
    removals = materialize(
        _merge_removal_spans(
            duplicate_paragraphs,
            spans.filter("is_copy").select(_POSITION_COLUMNS).union(duplicate_windows),
        )
    )
    scratch.clear()
    with_removals = (
        select_texts(documents)
        .join(broadcast_if_small(removals), "doc_id", "left")
        .fillna(0, removals.columns[2:])
    )
    deduplicated = map_slices(
        with_removals, "text", _remove_spans, _DEDUPLICATED_SCHEMA
    )
    return deduplicated.withColumn(
        "passage_words", F.col("removed_words") - F.col("paragraph_words")
    )


def _doc_id_range_by_key(segments: DataFrame, *keys: str) -> DataFrame:
    return segments.groupBy(*keys).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )


def _find_later_occurrences(
    segments: DataFrame, doc_id_ranges: DataFrame, *keys: str
) -> DataFrame:
    """Return the positions of segments that occur outside the ``first`` document for their key."""
    first_docs = materialize(
        doc_id_ranges.filter(F.col("first") < F.col("last")).select(*keys, "first")
    )
    return (
        join_materialized(segments, first_docs, list(keys))
        .filter(F.col("doc_id") > F.col("first"))
        .select(_POSITION_COLUMNS)
    )


def _find_duplicate_paragraphs(paragraphs: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = paragraphs.join(broadcast_if_small(clusters), "digest", "left")
    clustered = joined.select(
        *_POSITION_COLUMNS, F.coalesce("cluster", "digest").alias("cluster")
    )
    return _find_later_occurrences(
        clustered, _doc_id_range_by_key(clustered, "cluster"), "cluster"
    )


def _find_shared_spans(spans: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return spans that appear in an earlier document or whose anchor also occurs in a different context."""
    repeated_anchors = scratch.keep(
        spans.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = scratch.keep(split_by_membership(spans, repeated_anchors, "anchor")[1])
    has_multiple_contexts = (F.min("hash") != F.max("hash")) & (
        F.min("doc_id") != F.max("doc_id")
    )
    anchors = (
        candidates.groupBy("anchor")
        .agg(has_multiple_contexts.alias("is_contested"))
        .filter("is_contested")
    )
    flagged = join_summary(
        candidates,
        _doc_id_range_by_key(candidates, "anchor", "hash"),
        ["anchor", "hash"],
    )
    flagged = join_summary(flagged, anchors, ["anchor"], "left").withColumn(
        "is_copy", F.col("doc_id") > F.col("first")
    )
    return scratch.keep(
        flagged.filter(F.col("is_copy") | F.col("is_contested")).select(
            *_POSITION_COLUMNS, "is_copy"
        )
    )


def _find_duplicate_windows(segments: DataFrame, window_size: int) -> DataFrame:
    exploded = segments.select(
        "doc_id", "start", "anchor", F.posexplode("hashes").alias("step", "hash")
    )
    start = F.col("start") + F.col("step")
    windows = exploded.withColumns({"start": start, "stop": start + window_size})
    return _find_later_occurrences(
        windows, _doc_id_range_by_key(windows, "hash", "anchor"), "hash", "anchor"
    )


def _merge_removal_spans(paragraphs: DataFrame, passages: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent word spans into ``stretches``.

    Also counts the words to remove, both in total and in duplicate paragraphs.
    """
    length = F.col("stop") - F.col("start")
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    spans = paragraphs.withColumn("whole", length).union(
        passages.withColumn("whole", F.lit(0))
    )
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("doc_id")
        .distinct()
        .withColumn(
            "is_apart", F.coalesce(F.col("start") > previous_max_stop, F.lit(True))
        )
        .withColumn("stretch", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sum("whole").alias("whole"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.array("start", "stop"))).alias("stretches"),
            F.sum(length).alias("removed_words"),
            F.sum("whole").alias("paragraph_words"),
        )
    )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    """Remove the word spans in ``stretches`` from each text.

    Whitespace is also removed on the side of each span with fewer line breaks, to preserve paragraph boundaries.
    """
    has_removals = rows["stretches"].is_valid()
    texts = rows["text"].filter(has_removals)
    words, cleaned_texts, removed_spans = Words(texts), [], []
    data = words.data.tobytes()
    doc_bounds = zip(pairwise(flatten_bytes(texts)[1]), pairwise(words.offsets))
    for word_spans, ((byte_start, byte_stop), (word_start, word_stop)) in zip(
        rows["stretches"].drop_null().to_pylist(), doc_bounds
    ):
        boundaries = [byte_start]
        for start, stop in word_spans:
            is_at_end, low, high = (
                word_start + stop == word_stop,
                word_start + start,
                word_start + stop,
            )
            if high <= word_stop:
                previous_end = words.ends[low - 1] if start else byte_start
                next_start = byte_stop if is_at_end else words.starts[high]
                low, high = words.starts[low], words.ends[high - 1]
                trim_leading = is_at_end or data.count(
                    b"\n", previous_end, low
                ) < data.count(b"\n", high, next_start)
                boundaries += (
                    (previous_end, high)
                    if start and trim_leading
                    else (low, next_start)
                )
        parts = [
            data[low:high].decode() for low, high in pairwise([*boundaries, byte_stop])
        ]
        char_offsets = list(accumulate(map(len, parts)))
        cleaned_texts.append("".join(parts[::2]))
        removed_spans.append(list(zip(char_offsets[::2], char_offsets[1::2])))
    removed_spans = iter(removed_spans)
    return {
        name: rows[name] for name in ("doc_id", "removed_words", "paragraph_words")
    } | {
        "text": pc.replace_with_mask(
            rows["text"], has_removals, pa.array(cleaned_texts, rows["text"].type)
        ),
        "removed_spans": [
            next(removed_spans) if has_spans else []
            for has_spans in has_removals.to_pylist()
        ],
    }
