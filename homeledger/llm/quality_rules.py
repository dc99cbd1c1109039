"""Quality rules with adaptive thresholds per language and source.

An outlier in one source can be normal in another: compounds increase word length, and listings contain many symbols.
Each signal therefore gets a quantile sketch per language and source, built from all documents with at least one word.
A document fails a rule if its signal is outside the outlier bounds (Tukey's fences), set at a multiple of the
interquartile range (IQR) beyond the quartiles. Unlike percentile cutoffs, these bounds reject nothing in a group
without outliers. Groups that are too small fall back to the merged sketch for their language, then for the corpus.

Text metrics are computed map-side. Only sketch buckets are shuffled, and the bounds are then joined to the metrics.
Two base rules apply to all groups: a text must have at least 50 words, and at most half of them may be repetition.

Null or empty texts have no words and fail the base rules; texts are never truncated. A null language or source forms
its own group. Every row is counted and produces one result, so duplicate rows are preserved. Bounds are inclusive.
Only ``doc_id``, ``text``, ``lang`` and ``source`` are read, and empty input produces empty output.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.llm import quantile_sketch
from homeledger.llm.corpus import exclude_documents
from homeledger.llm.tasks import Columns, map_slices
from homeledger.llm.words import (
    Words,
    flatten_bytes,
    counts_to_group_indices,
    counts_to_offsets,
)
from homeledger.operators.skew import broadcast_if_small, repartition_if_small
from homeledger.sources.scratch import materialize

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
MIN_GROUP_DOCUMENTS = 200
SYMBOLS = b"#*$%&|<>"

GROUP_KEYS = ["lang", "source"]
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
# Sketch scopes that can supply a group's bounds, mapped to their grouping columns. Ordered from most to least specific.
SCOPES = {"source": GROUP_KEYS, "language": ["lang"], "corpus": []}

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_STARTS_VISIBLE_CHARACTER = bytes(
    not bytes([byte]).isspace() and not 0x80 <= byte < 0xC0 for byte in range(256)
)


class Rule(NamedTuple):
    """An outlier rule on the ratio ``part / whole``, with bounds ``reach`` times the IQR beyond the quartiles.

    The IQR is floored at ``min_spread`` so that, for example, a single symbol is not an outlier in a group where most
    documents have none.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    reach: float = 3.0
    is_two_sided: bool = False

    def signal(self) -> Column:
        return F.when(F.col("n_words") > 0, F.try_divide(self.part, self.whole))


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=0.25, is_two_sided=True),
    Rule("symbols", "n_symbols", "n_words", min_spread=0.02),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
    earlier_sketches: DataFrame | None = None,
) -> DataFrame:
    """Return each document's metrics along with ``base_failed``, ``failed_rules`` and a ``kept`` flag.

    ``scope`` identifies which sketch supplied the bounds. Pass stored ``sketch_signals`` output as ``earlier_sketches``
    to evaluate a new batch against the whole corpus without rescanning it.
    """
    metrics = materialize(compute_text_metrics(documents))
    sketches = sketch_signals(metrics, rules)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    bounds = compute_outlier_bounds(materialize(sketches), rules, min_group_documents)
    bounds_by_rule = F.map_from_entries(
        F.collect_list(F.struct("rule", F.struct("low", "high")))
    ).alias("fences")
    group_bounds = bounds.groupBy(F.struct(*GROUP_KEYS).alias("group")).agg(
        bounds_by_rule, F.min("scope").alias("scope")
    )

    def flag_violation(rule: Rule) -> Column:
        rule_bounds = F.col("fences")[rule.name]
        return F.when(
            (rule.signal() < rule_bounds.low) | (rule.signal() > rule_bounds.high),
            rule.name,
        )

    n_words = F.col("n_words")
    return (
        metrics.join(
            broadcast_if_small(materialize(group_bounds)),
            F.struct(*GROUP_KEYS) == F.col("group"),
            "left",
        )
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        )
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(flag_violation, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(
            "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "failed_rules", "scope"
        )
    )


def drop_failing_documents(
    documents: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Keep documents that pass the quality rules or have a null ``doc_id``, with all columns."""
    return exclude_documents(
        documents, evaluate_quality_rules(documents, rules).filter(~F.col("kept"))
    )


def sketch_signals(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Build a quantile sketch per language, source and ``rule``."""
    signals = metrics.select(
        *GROUP_KEYS, *[rule.signal().alias(rule.name) for rule in rules]
    )
    return quantile_sketch.build_sketches(
        signals.unpivot(GROUP_KEYS, None, "rule", "value"),
        [*GROUP_KEYS, "rule"],
        "value",
    )


def compute_outlier_bounds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return ``low`` and ``high`` bounds per language, source and rule, with the ``scope`` and size of the sketch used."""

    def add_pool_key(df: DataFrame, scope: str) -> DataFrame:
        scope_keys = [
            F.when(F.lit(name in SCOPES[scope]), F.col(name)).alias(name)
            for name in GROUP_KEYS
        ]
        return df.withColumn(
            "pool",
            F.struct(
                F.lit(list(SCOPES).index(scope)).alias("width"), *scope_keys, "rule"
            ),
        )

    def expand_scopes(df: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, [add_pool_key(df, scope) for scope in SCOPES])

    pooled = quantile_sketch.merge(expand_scopes(sketches), ["pool"])
    is_eligible = (F.col("values") >= min_group_documents) | (
        F.col("pool.width") == len(SCOPES) - 1
    )
    quartiles = quantile_sketch.estimate_quantiles(
        pooled, {"lower": 0.25, "upper": 0.75}
    ).filter(is_eligible)
    candidates = expand_scopes(sketches.select(*GROUP_KEYS, "rule").distinct()).join(
        quartiles, "pool"
    )
    most_specific = candidates.groupBy(*GROUP_KEYS, "rule").agg(
        F.min(F.struct("pool.width", "values", "lower", "upper")).alias("best")
    )

    def get_rule_param(name: str) -> Column:
        return F.coalesce(
            *[F.when(F.col("rule") == rule.name, getattr(rule, name)) for rule in rules]
        )

    q1, q3 = F.col("best.lower"), F.col("best.upper")
    margin = get_rule_param("reach") * F.greatest(q3 - q1, get_rule_param("min_spread"))
    return most_specific.select(
        *GROUP_KEYS,
        "rule",
        F.when(get_rule_param("is_two_sided"), q1 - margin).alias("low"),
        (q3 + margin).alias("high"),
        F.lit(list(SCOPES))[F.col("best.width")].alias("scope"),
        F.col("best.values").alias("documents"),
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, language, source and ``METRIC_COLUMNS`` for each text, splitting words on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``SYMBOLS``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a trigram that occurs more than once in the text. Words and lines are compared without normalization.
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> Columns:
        words, (_, offsets) = Words(batch["text"]), flatten_bytes(batch["text"])

        def count_bytes(lookup_table: bytes) -> np.ndarray:
            mask = np.frombuffer(
                words.data.tobytes().translate(lookup_table) + b"\0", np.uint8
            )
            return np.add.reduceat(mask, offsets[:-1], dtype=np.int64) * (
                np.diff(offsets) > 0
            )

        n_lines, n_distinct_lines = _count_lines(batch["text"])
        return {name: batch[name] for name in ("doc_id", *GROUP_KEYS)} | {
            "n_words": np.diff(words.offsets),
            "word_chars": count_bytes(_STARTS_VISIBLE_CHARACTER),
            "n_symbols": count_bytes(_IS_SYMBOL),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": n_lines,
        }

    group_cols = [F.col(name).cast("string") for name in GROUP_KEYS]
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        *group_cols,
        F.coalesce("text", F.lit("")).alias("text"),
    )
    schema = f"doc_id bigint, lang string, source string, {' bigint, '.join(METRIC_COLUMNS)} bigint"
    return map_slices(
        repartition_if_small(texts), "text", compute_batch_metrics, schema
    )


def _ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer IDs in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_idx = counts_to_group_indices(lines_per_text.value_lengths().to_numpy())[0][
        has_word
    ]
    distinct_keys = np.unique(text_idx << 32 | _ids(lines)[has_word])
    return np.bincount(text_idx, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, position = counts_to_group_indices(np.diff(words.offsets))
    # Word IDs are scoped to each text, so trigrams never match across texts.
    word_ids = _ids(text_idx << 32 | _ids(words.spelt()))
    is_duplicate = np.bincount(word_ids)[word_ids] > 1
    trigram_ends = np.flatnonzero(
        (position >= 2)
        & is_duplicate
        & np.roll(is_duplicate, 1)
        & np.roll(is_duplicate, 2)
    )
    trigram_ids = _ids(
        _ids(word_ids[trigram_ends - 2] << 32 | word_ids[trigram_ends - 1]) << 32
        | word_ids[trigram_ends]
    )
    in_repeated_trigram = np.zeros(len(words), bool)
    in_repeated_trigram[
        np.subtract.outer(
            trigram_ends[np.bincount(trigram_ids)[trigram_ids] > 1], range(3)
        )
    ] = True
    return np.diff(counts_to_offsets(in_repeated_trigram)[words.offsets])
