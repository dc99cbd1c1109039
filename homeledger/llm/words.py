"""Vectorised tokenisation of texts over their UTF-8 bytes, splitting on ASCII whitespace only."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = flatten_bytes(texts)
        in_word = np.pad(~is_space(self.data), 1)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spelt(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        return unflatten_bytes(
            self.data[~is_space(self.data)], counts_to_offsets(self.ends - self.starts)
        )

    def line_offsets(self) -> np.ndarray:
        """Return the word offsets that delimit each non-blank line, in the same format as ``offsets``."""
        return np.union1d(
            self.offsets,
            np.searchsorted(self.starts, np.flatnonzero(self.data == 0x0A)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, ASCII-lowercased and processed in eight-byte blocks."""
        lowered = self.data.tobytes().lower() + bytes(8)
        uint64_windows = np.ndarray(len(self.data), "<u8", lowered, strides=(1,))
        block_counts = (self.ends - self.starts + 7) // 8
        word_idx, block_idx = counts_to_group_indices(block_counts)
        block_starts = self.starts[word_idx] + 8 * block_idx
        values = (
            uint64_windows[block_starts]
            & _LOW_BYTE_MASKS[np.minimum(self.ends[word_idx] - block_starts, 8)]
        )
        return np.add.reduceat(
            splitmix64(splitmix64(values) + block_idx.astype(np.uint64)),
            counts_to_offsets(block_counts)[:-1],
        )
