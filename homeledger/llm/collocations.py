"""Mine collocations per language: phrases whose words occur together far more often than apart.

Texts are ASCII-lowercased and split into segments at ``.,;:!?`` and line breaks. A phrase is a word n-gram within a
segment, and all occurrences are counted, including overlapping ones. Counts are exact:

1. Each shard sorts the phrases starting at each of its words and builds one count automaton per prefix range.
2. A single shuffle groups the automata by range. Their union sums the weights and prunes infrequent paths.
3. Subphrases of the frequent phrases are routed to their ranges as acceptors and composed with the merged automata
   to look up their counts.

Each range covers about ``RANGE_CHARS`` of text, and the boundaries don't affect the result. Skew is limited: a heavily
repeated phrase costs one path per shard, and the continuations of a common phrase are spread across ranges.

Null texts are treated as empty and null languages as 'und'. Duplicate rows are counted, and texts are never truncated.
Only ``text`` and ``lang`` are read. The result is empty if there are no frequent phrases.
"""

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.count_automata import (
    Automata,
    Phrases,
    PrefixRanges,
    packed_columns,
)
from homeledger.llm.tasks import Columns, map_partitions, map_slices, slice_batches
from homeledger.llm.words import (
    unflatten_bytes,
    flatten_bytes,
    counts_to_group_indices,
    counts_to_offsets,
)
from homeledger.operators.skew import (
    broadcast_if_small,
    repartition_if_small,
    join_summary,
    get_hash_bucket_count,
)
from homeledger.sources.scratch import materialize

MIN_COUNT = 30
MAX_WORDS = 4
NESTED_PERCENT = 80
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

RANGE_CHARS = 4 * 2**20
PROBES_PER_RANGE = 128
PROBE_CHARS = 256
# Range boundaries (eight bytes each) are broadcast to every executor. Beyond this cap, the ranges get larger instead.
MAX_RANGES = 2**22
# Fan-in for multi-stage top-k. A task sorts the top phrases of this many buckets, never a whole language.
PARTITIONS_PER_ROUND = 32

_UPPERCASE_BYTES = bytes(range(ord("A"), ord("Z") + 1))
_NORMALIZATION_TABLE = bytes.maketrans(
    _UPPERCASE_BYTES + b"\t.,;:!?\v\f\r", _UPPERCASE_BYTES.lower() + b" " + b"\n" * 9
)


def top_collocations(
    documents: DataFrame,
    top: int = TOP_PHRASES,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    nested_percent: int = NESTED_PERCENT,
    range_chars: int = RANGE_CHARS,
) -> DataFrame:
    """Return the ``top`` collocations per language with their ``rank``, ordered by score, count and phrase bytes."""
    phrases = find_collocations(
        documents, min_count, max_words, nested_percent, range_chars
    )
    for level in reversed(
        range(ceil(log(get_hash_bucket_count(phrases), PARTITIONS_PER_ROUND)) + 1)
    ):
        bucket = F.pmod(F.xxhash64("phrase"), F.lit(PARTITIONS_PER_ROUND**level))
        rank = F.row_number().over(
            Window.partitionBy("lang", bucket).orderBy(
                F.desc("score"), F.desc("a"), "phrase"
            )
        )
        phrases = phrases.withColumn("rank", rank.cast("bigint")).filter(
            F.col("rank") <= top
        )
    return phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations(
    documents: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    nested_percent: int = NESTED_PERCENT,
    range_chars: int = RANGE_CHARS,
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` of two to ``max_words`` words whose count ``a`` is at least ``min_count``.

    ``score`` is the Dice coefficient in millionths, rounded down, at the phrase's lowest-scoring split (the first on
    ties). ``l`` and ``r`` are the counts of the left and right subphrases, and ``n`` is the language's total word
    count. A phrase is dropped if a longer frequent phrase contains it and has at least ``nested_percent`` percent of
    its count.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("a collocation has at least two words and one occurrence")
    texts = _tag_texts_with_language(documents)
    boundaries = texts.sparkSession.sparkContext.broadcast(
        _compute_range_boundaries(texts, max_words, range_chars)
    )
    automata = materialize(
        _merge_automata(
            _build_shard_automata(repartition_if_small(texts), boundaries, max_words),
            boundaries,
            max_words,
            min_count,
        )
    )

    is_total = F.col("size") == 0
    counts = _count_phrases(automata, max_words).withColumn(
        "size", F.size(_words()) - 2
    )
    counts = materialize(
        counts.filter(is_total | ((F.col("size") > 1) & (F.col("a") >= min_count)))
    )
    candidates = counts.filter(~is_total)
    totals = counts.filter(is_total).select("key", "a").toDF("label", "n")

    scored = _find_weakest_splits(
        _drop_nested_phrases(candidates, nested_percent, max_words),
        automata,
        boundaries,
        max_words,
    )
    return (
        scored.join(broadcast_if_small(totals), _subphrase_key(1, 0) == F.col("label"))
        .withColumn("lang", F.unhex(F.substr(_words()[0], F.lit(2))).cast("string"))
        .withColumn(
            "phrase", F.array_join(F.slice(_words(), 2, F.size(_words()) - 2), " ")
        )
        .select("lang", "phrase", "a", "l", "r", "n", "score")
    )


def _tag_texts_with_language(documents: DataFrame) -> DataFrame:
    """Append a newline to each non-null text and add a language label, hex-encoded so it is always a single word."""
    label = F.concat(
        F.lit("#"),
        F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))),
        F.lit(" "),
    )
    texts = documents.select(
        label.alias("label"), F.concat("text", F.lit("\n")).alias("text")
    )
    return texts.filter(F.col("text").isNotNull())


def _extract_longest_phrases(
    batch: pa.RecordBatch, max_words: int
) -> tuple[Phrases, np.ndarray]:
    """Return the longest phrase starting at each word, along with its source row index."""
    data, offsets = flatten_bytes(batch["text"])
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    is_break = data == 0x0A
    word_mask = ~is_break & (data != 0x20)
    starts, ends = np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
    word_mask[ends] = True
    word_bytes = np.where(is_break, np.uint8(0x20), data)[word_mask]
    words = unflatten_bytes(word_bytes, counts_to_offsets(ends - starts + 1))
    encoded = pa.concat_arrays(
        [words, batch["label"].cast(pa.large_binary())]
    ).dictionary_encode()
    word_ids, label_ids = np.split(encoded.indices.to_numpy(), [len(words)])

    row_idx = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
    )
    is_segment_start = np.zeros(len(words) + 1, bool)
    is_segment_start[np.searchsorted(starts, np.flatnonzero(is_break))] = True
    ids = [label_ids[row_idx], word_ids]
    for _ in range(max_words - 1):
        ids.append(np.where(is_segment_start[1:], -1, np.roll(ids[-1], -1)))
    return Phrases(np.stack(ids), encoded.dictionary), row_idx


def _compute_range_boundaries(
    texts: DataFrame, max_words: int, range_chars: int
) -> np.ndarray:
    """Compute range boundaries from phrases sampled at regular intervals. A small corpus gets one range per core."""
    stride = max(range_chars // PROBES_PER_RANGE, 1)
    text_length = F.length("text")
    first_position = F.floor(F.rand(seed=0) * stride) + 1
    sampled_texts = texts.withColumn("first", first_position).filter(
        F.col("first") <= text_length
    )
    samples = sampled_texts.withColumn(
        "place", F.explode(F.sequence("first", text_length, F.lit(stride)))
    )
    excerpt = F.concat(
        F.substr("text", F.col("place").cast("int"), F.lit(PROBE_CHARS)), F.lit("\n")
    )

    def encode_samples(batch: pa.RecordBatch) -> Columns:
        phrases, row_idx = _extract_longest_phrases(batch, max_words)
        # Start at the second word of each excerpt, since the first may be truncated.
        is_second_word = counts_to_group_indices(np.bincount(row_idx))[1] == 1
        return {
            "code": PrefixRanges(np.empty(0), max_words).codes(
                phrases._replace(ids=phrases.ids[:, is_second_word])
            )
        }

    codes = materialize(
        map_slices(
            samples.select("label", excerpt.alias("text")),
            "text",
            encode_samples,
            "code bigint",
        )
    )
    n_samples = codes.count()
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    step = max(min(PROBES_PER_RANGE, n_samples // n_cores), n_samples // MAX_RANGES + 1)
    boundaries = codes.orderBy("code").filter(
        F.monotonically_increasing_id() % step == 0
    )
    return np.unique(boundaries.toArrow()["code"].to_numpy())


def _automata_schema(max_words: int) -> str:
    return ", ".join(
        ["range int", *[f"{name} binary" for name in packed_columns(max_words + 1)]]
    )


def _build_count_automata(range_ids: np.ndarray, phrases: Phrases) -> Automata:
    keys = pa.table(
        {
            str(position): values
            for position, values in enumerate([range_ids, *phrases.ids])
        }
    )
    order = pc.sort_indices(
        keys, [(name, "ascending") for name in keys.column_names]
    ).to_numpy()
    return Automata.from_sorted(
        range_ids[order], phrases._replace(ids=phrases.ids.take(order, axis=1))
    )


def _build_shard_automata(
    texts: DataFrame, boundaries: Broadcast, max_words: int
) -> DataFrame:
    def build_automata(batch: pa.RecordBatch) -> Columns:
        ranges, (phrases, _) = PrefixRanges(
            boundaries.value, max_words
        ), _extract_longest_phrases(batch, max_words)
        range_ids = ranges.holding(ranges.codes(phrases))
        return {
            "range": np.unique(range_ids),
            **_build_count_automata(range_ids, phrases).packed(),
        }

    return map_slices(texts, "text", build_automata, _automata_schema(max_words))


def _merge_automata(
    automata: DataFrame, boundaries: Broadcast, max_words: int, min_count: int
) -> DataFrame:
    def merge_range(group: pa.Table) -> pa.Table:
        merged = Automata.unpack(group, max_words + 1).union(
            min_count, PrefixRanges(boundaries.value, max_words)
        )
        pa.default_memory_pool().release_unused()
        return pa.table(
            {"range": group["range"].take([0]), **merged.packed()}, group.schema
        )

    return automata.groupBy("range").applyInArrow(
        merge_range, _automata_schema(max_words)
    )


def _enumerate_paths(automata: Automata) -> Iterator[Columns]:
    """Yield path keys and counts. A ``key`` is the language label followed by a phrase, with a space after each word."""
    return (
        {"key": keys.cast(pa.string()), "a": counts}
        for keys, counts in automata.paths()
    )


def _sum_counts_by_key(paths: DataFrame) -> DataFrame:
    return paths.groupBy("key").agg(F.sum("a").alias("a"))


def _count_phrases(automata: DataFrame, max_words: int) -> DataFrame:
    def extract_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, f"words_{max_words}"):
            yield from _enumerate_paths(Automata.unpack(pa.table(batch), max_words + 1))

    return _sum_counts_by_key(
        map_partitions(automata, extract_counts, "key string, a bigint")
    )


def _look_up(
    keys: DataFrame, automata: DataFrame, boundaries: Broadcast, max_words: int
) -> DataFrame:
    """Look up the count of each distinct ``key``, summed over all ranges that contain it."""

    def assign_ranges(batch: pa.RecordBatch) -> Columns:
        ranges = PrefixRanges(boundaries.value, max_words)
        phrases = Phrases.parse(batch["key"], max_words + 1)
        first_range, last_range = ranges.covering(
            ranges.codes(phrases), (phrases.ids[1:] >= 0).sum(0)
        )
        key_idx, range_offset = counts_to_group_indices(last_range - first_range + 1)
        return {
            "range": first_range[key_idx] + range_offset,
            "key": batch["key"].take(key_idx),
        }

    def look_up_counts(queries: pa.Table, automaton: pa.Table) -> pa.Table:
        if not len(queries) or not len(automaton):
            return pa.schema({"key": pa.string(), "a": pa.int64()}).empty_table()
        acceptor = _build_count_automata(
            queries["range"].to_numpy(),
            Phrases.parse(queries["key"].combine_chunks(), max_words + 1),
        )
        return pa.concat_tables(
            map(
                pa.table,
                _enumerate_paths(
                    Automata.unpack(automaton, max_words + 1).compose(acceptor)
                ),
            )
        )

    keys_by_range = map_slices(
        keys, "key", assign_ranges, "range int, key string"
    ).groupBy("range")
    return _sum_counts_by_key(
        keys_by_range.cogroup(automata.groupBy("range")).applyInArrow(
            look_up_counts, "key string, a bigint"
        )
    )


def _words() -> Column:
    return F.split("key", " ")


def _subphrase_key(start: Column | int, size: Column | int) -> Column:
    """Build the key for the ``size``-word subphrase of ``key`` at the one-based position ``start``."""
    return F.concat_ws(" ", _words()[0], F.slice(_words(), start + 1, size), F.lit(""))


def _to_decimal(column_name: str) -> Column:
    return F.col(column_name).cast("decimal(20, 0)")


def _drop_nested_phrases(
    candidates: DataFrame, nested_percent: int, max_words: int
) -> DataFrame:
    subphrase_keys = [
        F.when(
            (F.col("size") > size) & (F.col("size") >= start + size - 1),
            _subphrase_key(start, size),
        )
        for size in range(2, max_words)
        for start in range(1, max_words - size + 2)
    ]
    nested = candidates.select(
        F.explode(F.array(*subphrase_keys).cast("array<string>")).alias("key"), "a"
    ).dropna()
    max_parent_counts = nested.groupBy("key").agg(F.max("a").alias("around"))
    is_standalone = F.col("around").isNull() | (
        _to_decimal("around") * 100 < _to_decimal("a") * nested_percent
    )
    return materialize(
        candidates.join(max_parent_counts, "key", "left")
        .filter(is_standalone)
        .drop("around")
    )


def _find_weakest_splits(
    candidates: DataFrame, automata: DataFrame, boundaries: Broadcast, max_words: int
) -> DataFrame:
    size, split_idx = F.col("size"), F.col("cut")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    splits = splits.withColumns(
        {
            "left": _subphrase_key(1, split_idx),
            "right": _subphrase_key(split_idx + 1, size - split_idx),
        }
    )
    subphrases = splits.select(
        F.explode(F.array("left", "right")).alias("key")
    ).distinct()
    counts = broadcast_if_small(
        materialize(_look_up(subphrases, automata, boundaries, max_words))
    )
    splits = join_summary(
        join_summary(splits, counts.toDF("left", "l"), ["left"]),
        counts.toDF("right", "r"),
        ["right"],
    )
    weakest_split = F.min(
        F.struct(dice_score("a", "l", "r").alias("score"), "cut", "l", "r")
    ).alias("weakest")
    return splits.groupBy("key", "a").agg(weakest_split).select("key", "a", "weakest.*")


def dice_score(joint_col: str, left_col: str, right_col: str) -> Column:
    """Compute the Dice coefficient of the count columns in millionths, rounded down. Decimals prevent overflow."""
    return F.call_function(
        "div",
        _to_decimal(joint_col) * (2 * SCORE_SCALE),
        _to_decimal(left_col) + _to_decimal(right_col),
    )
