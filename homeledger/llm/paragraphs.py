"""Split texts into paragraphs and spans and compute their signatures.

A paragraph is a line. A *window* is a fixed-length sequence of consecutive words, and its *anchor* is the minimum hash
of its half-length subwindows. Identical windows therefore have the same anchor regardless of position. Consecutive
windows with the same anchor form a *span*, and only spans are stored.

Words are split on ASCII whitespace, lowercased (A to Z only) and indexed from 0 within each text.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.corpus import join_by_id
from homeledger.llm.tasks import Columns, map_slices
from homeledger.llm.words import (
    Words,
    unflatten_bytes,
    counts_to_group_indices,
    splitmix64,
    counts_to_offsets,
)
from homeledger.sources.scratch import materialize

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Banding:
    """LSH banding for a MinHash signature of ``bands * rows`` values. Paragraphs collide if an entire band matches."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float = 0.995, max_hashes: int = 72
    ) -> "Banding":
        """Return the most selective banding whose collision probability at ``threshold`` is at least ``recall``."""
        for rows in range(max_hashes, 0, -1):
            miss_prob = 1 - threshold**rows
            if miss_prob ** (max_hashes // rows) <= 1 - recall:
                return cls(ceil(log(1 - recall, miss_prob)) if miss_prob else 1, rows)
        raise ValueError(
            f"{max_hashes} hashes are too few for a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands


def compute_segment_signatures(
    texts: DataFrame,
    banding: Banding,
    shingle_words: int,
    window: int,
    min_chars: int = 0,
) -> DataFrame:
    """Return one signature row per span and per paragraph of at least ``min_chars`` characters.

    Each row has a ``doc_id`` and a word range from ``start`` to ``stop``. Spans have an ``anchor`` and a ``hash``.
    Paragraphs have a 128-bit ``digest`` and LSH ``buckets``, one hash per band. A paragraph shorter than a shingle
    counts as a single shingle; it can only match exact duplicates, so it needs no buckets.
    """

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        hasher = _RollingHash(words)
        line_offsets = words.line_offsets()
        char_counts = (
            np.diff(
                counts_to_offsets(
                    pc.utf8_length(words.spelt().view(pa.large_string())).to_numpy() + 1
                )[line_offsets]
            )
            - 1
        )
        paragraphs = np.column_stack([line_offsets[:-1], line_offsets[1:]])[
            char_counts >= min_chars
        ]
        spans, anchors = hasher.spans(window)
        segments = np.vstack([paragraphs, spans])
        text_idx = np.searchsorted(words.offsets, segments[:, 0], "right") - 1

        needs_buckets = paragraphs[:, 1] - paragraphs[:, 0] >= shingle_words
        shingles = _shingle_hashes(hasher.word_hashes, shingle_words)
        buckets = _lsh_buckets(
            shingles, paragraphs[needs_buckets] - [0, shingle_words - 1], banding
        )
        paragraph_cols = {
            "digest": hasher.digests(paragraphs),
            "buckets": _to_list_array(buckets, needs_buckets * banding.bands),
        }
        span_cols = {
            "anchor": pa.array(anchors),
            "hash": pa.array(hasher.hashes(*spans.T)),
        }
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "start": segments[:, 0] - words.offsets[text_idx],
            "stop": segments[:, 1] - words.offsets[text_idx],
            **{
                name: pa.concat_arrays([col, pa.nulls(len(spans), col.type)])
                for name, col in paragraph_cols.items()
            },
            **{
                name: pa.concat_arrays([pa.nulls(len(paragraphs), col.type), col])
                for name, col in span_cols.items()
            },
        }

    schema = "doc_id bigint, start int, stop int, digest binary, buckets array<bigint>, anchor bigint, hash bigint"
    return map_slices(texts, "text", compute_signatures, schema)


def extract_segments(
    texts: DataFrame, paragraphs: DataFrame, spans: DataFrame, window: int
) -> DataFrame:
    """Extract the given paragraphs and spans by position in a single scan, emitting only the required fields.

    Paragraph rows have a ``digest`` and space-separated ``words``. Span rows have ``doc_id``, ``start``, ``anchor``
    and the ``hashes`` of their windows.
    """

    def select_positions(df: DataFrame, is_span: int) -> DataFrame:
        return df.select(
            "doc_id", F.array("start", "stop", F.lit(is_span)).alias("place")
        )

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        words, text_idx = (
            Words(batch["text"]),
            counts_to_group_indices(batch["places"].value_lengths().to_numpy())[0],
        )
        start, stop, is_span = (
            batch["places"].flatten().flatten().to_numpy().reshape(-1, 3).T
        )
        hasher, abs_starts, abs_stops = (
            _RollingHash(words),
            words.offsets[text_idx] + start,
            words.offsets[text_idx] + stop,
        )
        # Rows with the same doc_id may have different texts, so a range can be out of bounds.
        in_bounds = abs_stops <= words.offsets[text_idx + 1]
        text_idx, start, abs_starts, abs_stops, is_span = (
            values[in_bounds]
            for values in (text_idx, start, abs_starts, abs_stops, is_span)
        )
        window_counts = is_span * (abs_stops - abs_starts - window + 1)
        span_idx, offset = counts_to_group_indices(window_counts)
        lowercased = words.data.tobytes().lower()
        byte_ranges = zip(
            words.starts[abs_starts].tolist(),
            words.ends[abs_stops - 1].tolist(),
            is_span.tolist(),
        )
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "start": start,
            "digest": pc.if_else(
                is_span == 0,
                hasher.digests(np.column_stack([abs_starts, abs_stops])),
                None,
            ),
            "words": [
                None if skip else b" ".join(lowercased[begin:end].split())
                for begin, end, skip in byte_ranges
            ],
            "anchor": hasher.anchors(np.where(is_span, abs_starts, -1), window),
            "hashes": _to_list_array(
                hasher.hashes(
                    abs_starts[span_idx] + offset,
                    abs_starts[span_idx] + offset + window,
                ),
                window_counts,
            ),
        }

    positions = (
        select_positions(paragraphs, 0)
        .union(select_positions(spans, 1))
        .groupBy("doc_id")
        .agg(F.collect_set("place").alias("places"))
    )
    matched_texts = join_by_id(texts, materialize(positions))
    schema = "doc_id bigint, start int, digest binary, words string, anchor bigint, hashes array<bigint>"
    return map_slices(matched_texts, "text", extract_batch, schema)


class _RollingHash:
    """Polynomial rolling hash over word hashes. Uses prefix sums to hash any word range in constant time."""

    def __init__(self, words: Words):
        self._offsets = words.offsets
        self.word_hashes = words.hashes()
        powers, self._falling = (
            np.full(len(words), pow(_HASH_BASE, exponent, 2**64), np.uint64).cumprod()
            for exponent in (1, -1)
        )
        self._sums = np.pad(np.cumsum(self.word_hashes * powers), (1, 0))

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return ((self._sums[stops] - self._sums[starts]) * self._falling[starts]).view(
            np.int64
        )

    def digests(self, ranges: np.ndarray) -> pa.Array:
        """Return a 128-bit digest per range: its rolling hash followed by the sum of its bigram hashes."""
        bigram_sums = np.pad(
            np.cumsum(
                splitmix64(splitmix64(self.word_hashes[:-1]) + self.word_hashes[1:])
            ),
            (1, 0),
        ).view(np.int64)
        digest_parts = np.column_stack(
            [
                self.hashes(*ranges.T),
                bigram_sums[ranges[:, 1] - 1] - bigram_sums[ranges[:, 0]],
            ]
        )
        return unflatten_bytes(digest_parts, 16 * np.arange(len(ranges) + 1))

    def anchors(self, starts: np.ndarray, window: int) -> pa.Array:
        """Return the anchor of the window at each position in ``starts``, or null for negative positions."""
        subwindow_starts = np.add.outer(
            starts[starts >= 0], np.arange(window - window // 2 + 1)
        )
        anchors = np.zeros(len(starts), np.int64)
        anchors[starts >= 0] = self.hashes(
            subwindow_starts, subwindow_starts + window // 2
        ).min(1)
        return pa.array(anchors, mask=starts < 0)

    def spans(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges and anchors of all spans."""
        positions = np.arange(len(self.word_hashes))
        n_subwindows = window - window // 2 + 1
        starts = np.flatnonzero(
            positions + window <= np.repeat(self._offsets[1:], np.diff(self._offsets))
        )
        if not len(starts):
            return np.empty((0, 2), np.int64), starts
        subwindow_starts = positions[: len(positions) - window // 2 + 1]
        rolling_min = self.hashes(subwindow_starts, subwindow_starts + window // 2)
        covered = 1
        while step := min(covered, n_subwindows - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        anchors = rolling_min[starts]
        is_boundary = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        return (
            np.column_stack([starts[is_first], starts[is_last] + window]),
            anchors[is_first],
        )


def _to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values.ravel()
    )


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle starting at each word. Shingles that extend past the end of a text are invalid and never used."""
    padded = np.pad(word_hashes, (0, width))
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
    return hashes


def _lsh_buckets(
    shingles: np.ndarray, ranges: np.ndarray, banding: Banding
) -> np.ndarray:
    """Return one row of band hashes per range. Each MinHash permutation multiplies shingle hashes by an odd number."""
    lengths = ranges[:, 1] - ranges[:, 0]
    range_idx, offset = counts_to_group_indices(lengths)
    values = (shingles[ranges[range_idx, 0] + offset] >> np.uint64(32)).astype(
        np.uint32
    )
    starts = counts_to_offsets(lengths)[:-1]
    multipliers = splitmix64(
        np.arange(banding.bands * banding.rows, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    buckets = np.tile(
        splitmix64(np.arange(banding.bands, dtype=np.uint64)), (len(ranges), 1)
    )
    for i, multiplier in enumerate(multipliers):
        band = i // banding.rows
        buckets[:, band] = splitmix64(
            buckets[:, band] + np.minimum.reduceat(values * multiplier, starts)
        )
    return buckets.view(np.int64)
