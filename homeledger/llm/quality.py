"""Score document quality with attention-based multiple-instance learning.

Each document is a bag of passages covering its full text. A passage is encoded using learned embeddings of its hashed
words and suffixes, plus character distribution, word shape and repetition features. A gated attention network learns
how to weight the passages from document-level labels.

Feature extraction and scoring run map-side, without a shuffle. The network is half a megabyte in size and is trained
on the passage features of a bounded sample of the labelled documents.

A null or empty text is scored as a single empty passage. Each input row produces one score, so duplicate rows and null
``doc_id`` values are preserved, and empty input produces empty output.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.attention import TERM_BITS, Bags, GatedAttention
from homeledger.llm.corpus import select_texts
from homeledger.llm.tasks import Columns, filter_slices, map_slices
from homeledger.llm.words import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    counts_to_group_indices,
    splitmix64,
    counts_to_offsets,
)
from homeledger.operators.skew import repartition_if_small
from homeledger.sources.scratch import materialize

PASSAGE_WORDS, ENDING_BYTES = 64, 3
MIN_SCORE = 0.3
# Digits beyond this precision depend on how texts are batched.
SCORE_DIGITS = 12
MAX_TRAINING_DOCUMENTS = 20_000
MAX_TRAINING_PASSAGES = 500_000

# Byte classes used for passage features. Unlisted bytes, including control characters, count as symbols.
BYTE_CLASSES = {
    "symbol": b"",
    "letter": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "bracket": b"()[]{}<>\"'",
    "space": b" \t\r\v\f",
    "line_break": b"\n",
}
_BYTE_CLASS_IDS = {name: class_id for class_id, name in enumerate(BYTE_CLASSES)}
_BYTE_CLASS_TABLE = bytes(
    max(
        _BYTE_CLASS_IDS[name] * (byte in members)
        for name, members in BYTE_CLASSES.items()
    )
    for byte in range(256)
)
NUM_FEATURES = len(BYTE_CLASSES) + 9


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> GatedAttention:
    """Fit a model to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Whole documents are sampled in ``doc_id`` hash order, up to ``max_documents`` or ``max_passages``. Null labels are
    ignored, and multiple labels for a document are averaged. If there are no labelled documents, the model always
    predicts 0.5.
    """
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    labelled = (
        labels.select("doc_id", "quality")
        .dropna()
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = (
        labelled.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_documents)
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        instances, bag_sizes, terms, term_counts = extract_passage_features(
            batch["text"]
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "passages": bag_sizes,
        } | {
            "features": unflatten_bytes(
                instances, counts_to_offsets(bag_sizes) * instances.strides[0]
            ),
            "terms": unflatten_bytes(
                terms,
                counts_to_offsets(term_counts)[counts_to_offsets(bag_sizes)]
                * terms.itemsize,
            ),
            "term_counts": unflatten_bytes(
                term_counts, counts_to_offsets(bag_sizes) * term_counts.itemsize
            ),
        }

    def unpack_column(column: str, dtype: type) -> np.ndarray:
        return flatten_bytes(table[column].combine_chunks())[0].view(dtype)

    texts = select_texts(documents).join(F.broadcast(sample), "doc_id")
    schema = "doc_id bigint, label double, passages bigint, features binary, terms binary, term_counts binary"
    features = map_slices(texts, "text", featurize_batch, schema)
    eligible = (
        materialize(features)
        .filter(F.col("passages") <= max_passages)
        .dropDuplicates(["doc_id"])
    )
    running_totals = eligible.select(
        "doc_id", F.sum("passages").over(Window.orderBy(*sort_keys)).alias("so_far")
    )
    table = (
        eligible.join(running_totals.filter(F.col("so_far") <= max_passages), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )

    instances = unpack_column("features", np.float32).reshape(-1, NUM_FEATURES)
    bag_sizes = table["passages"].to_numpy()
    bags = Bags(
        instances,
        bag_sizes,
        unpack_column("terms", np.uint16),
        unpack_column("term_counts", np.uint16),
    )
    return GatedAttention.fit(bags, table["label"].to_numpy())


def score_documents(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1, where higher is better.

    ``n_passages``, ``top_passage`` (zero-based) and its weight ``top_attention`` help explain the score. Ties in
    attention go to the earliest passage.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        bags = extract_passage_features(batch["text"])
        predictions = model.apply(bags)
        bag_idx, position = counts_to_group_indices(bags.sizes)
        top_idx = np.lexsort([-predictions.attention.round(SCORE_DIGITS), bag_idx])[
            counts_to_offsets(bags.sizes)[:-1]
        ]
        return {
            "doc_id": batch["doc_id"],
            "score": predictions.scores.round(SCORE_DIGITS),
            "n_passages": bags.sizes,
            "top_passage": position[top_idx],
            "top_attention": predictions.attention[top_idx].round(SCORE_DIGITS),
        }

    schema = "doc_id bigint, score double, n_passages bigint, top_passage bigint, top_attention double"
    return map_slices(select_texts(documents), "text", score_batch, schema)


def drop_low_quality(
    documents: DataFrame, model: GatedAttention, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents that score at least ``min_score`` or have a null ``doc_id``, with all columns, in a single scan."""

    def compute_keep_mask(batch: pa.RecordBatch) -> pa.BooleanArray:
        scores = model.apply(
            extract_passage_features(batch["text"].fill_null(""))
        ).scores
        return pc.or_(
            pa.array(scores.round(SCORE_DIGITS) >= min_score), batch["doc_id"].is_null()
        )

    return filter_slices(repartition_if_small(documents), "text", compute_keep_mask)


def extract_passage_features(texts: pa.Array) -> Bags:
    """Split each text into evenly sized passages and extract their hashed terms and ``NUM_FEATURES`` numeric features.

    Each passage has at most ``PASSAGE_WORDS`` words.
    """
    words = Words(texts)
    word_counts = np.diff(words.offsets)
    bag_sizes = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    text_idx, position = counts_to_group_indices(word_counts)
    passage_idx = (
        counts_to_offsets(bag_sizes)[text_idx]
        + position * bag_sizes[text_idx] // word_counts[text_idx]
    )
    n_passages = int(bag_sizes.sum())

    class_ids = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    lengths = words.ends - words.starts
    hashes = words.hashes()
    bigram_hashes = splitmix64(np.where(position > 0, np.roll(hashes, 1), 0)) + hashes
    trigram_hashes = (
        splitmix64(np.where(position > 0, np.roll(bigram_hashes, 1), 0)) + hashes
    )
    word_features = [
        np.log(lengths),
        lengths <= 3,
        lengths > 20,
        class_ids[words.starts] == _BYTE_CLASS_IDS["capital"],
        class_ids[words.ends - 1] == _BYTE_CLASS_IDS["letter"],
        (hashes == np.roll(hashes, 1)) & (position > 0),
        _is_duplicate_in_group(hashes, passage_idx),
        _is_duplicate_in_group(trigram_hashes, text_idx),
    ]
    n_words = np.bincount(passage_idx, minlength=n_passages)
    means = [
        np.bincount(passage_idx, values, n_passages) / np.maximum(n_words, 1)
        for values in word_features
    ]
    columns = [
        *_byte_class_features(words, class_ids, n_words),
        *means,
        np.log1p(n_words),
    ]
    terms = np.column_stack([hashes, splitmix64(_word_suffixes(words))]) >> np.uint64(
        64 - TERM_BITS
    )
    instances = np.column_stack(columns).astype(np.float32, order="C")
    return Bags(
        instances,
        bag_sizes,
        terms.astype(np.uint16).ravel(),
        (terms.shape[1] * n_words).astype(np.uint16),
    )


def _word_suffixes(words: Words) -> np.ndarray:
    """Pack the last bytes of each word into an integer. Suffixes are informative even for out-of-vocabulary words."""
    positions = [
        np.maximum(words.ends - 1 - offset, words.starts)
        for offset in range(ENDING_BYTES)
    ]
    return sum(
        words.data[pos].astype(np.uint64) << np.uint64(8 * offset)
        for offset, pos in enumerate(positions)
    )


def _byte_class_features(
    words: Words, class_ids: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return one row per byte class with the square root of its relative frequency in each passage.

    Bytes are counted from the start of the passage's first word to the end of its last.
    """
    word_offsets = counts_to_offsets(n_words)
    has_words = n_words > 0
    byte_ranges = np.column_stack(
        [
            words.starts[word_offsets[:-1][has_words]],
            words.ends[word_offsets[1:][has_words] - 1],
        ]
    )
    counts = np.zeros((len(BYTE_CLASSES), len(n_words)))
    padded = np.pad(class_ids, (0, 1))
    for class_id in _BYTE_CLASS_IDS.values():
        counts[class_id, has_words] = np.add.reduceat(
            padded == class_id, byte_ranges.ravel(), dtype=np.int32
        )[::2]
    return np.sqrt(counts / np.maximum(counts.sum(0), 1))


def _is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once within their group."""
    codes = (
        pa.array(hashes + splitmix64(group_ids.astype(np.uint64)))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(codes)[codes] > 1
