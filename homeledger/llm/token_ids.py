"""Encode texts as token id lists using a per-word cache, and pack the lists into bytes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeledger.llm.words import (
    unflatten_bytes,
    flatten_bytes,
    is_space,
    counts_to_offsets,
)

CACHE_BYTES = 48 * 2**20


def unflatten_ids(ids: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split a flat array of ids into lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(ids, pa.int32())
    )


def flatten_ids(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids and the length of each list. Inverse of ``unflatten_ids``."""
    return id_lists.flatten().to_numpy(), id_lists.value_lengths().to_numpy()


def packed_ids(id_lists: pa.ListArray, width: int = 4) -> pa.LargeBinaryArray:
    """Pack each list as little-endian unsigned integers of ``width`` bytes."""
    ids, counts = flatten_ids(id_lists)
    return unflatten_bytes(ids.astype(f"<u{width}"), counts_to_offsets(counts) * width)


class CachedWordEncoder:
    """Encodes texts by splitting them after each word and calling ``encode_words`` only on cache misses.

    Each word includes its leading whitespace. The result matches encoding the whole text for any tokenizer
    whose tokens never extend from a word into the following whitespace.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_ends(data, text_offsets)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    self._encode_words(new_words.cast(pa.large_string()).to_pylist()),
                ]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._cache_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            keep_count = len(self._words) // 2
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        return ids


def _word_ends(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of whitespace that follows a known non-whitespace character.

    Only visible ASCII and U+00C0 to U+07FF count as known non-whitespace. Words are not split after other characters.
    """
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & is_space(data[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
