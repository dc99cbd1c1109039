"""Weighted acyclic automata that map phrases to counts, stored as arrays so a task can process them in batches.

Each arc is labeled with one word, and its weight is the count of the phrase it completes. States are grouped into
layers by distance from the start state. Equivalent states within a layer of an automaton are merged, so phrases share
suffixes as well as prefixes. Each word includes its trailing space.

Phrases are range-partitioned by a code to which each word contributes a few bits of its hash. Phrases with a common
prefix therefore have adjacent codes, and even the continuations of one very frequent word can be split across ranges.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homeledger.llm.words import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    counts_to_group_indices,
    counts_to_offsets,
)

# Fields and dtypes of a layer as serialized for shuffles and storage. Words are concatenated into one buffer.
_PACKED_TYPES = {
    "fanouts": np.int32,
    "words": np.uint8,
    "weights": np.int64,
    "targets": np.int32,
}


class Phrases(NamedTuple):
    """Dictionary-encoded phrases.

    Each column of ``ids`` holds one phrase as indices into ``vocabulary``, padded with -1. The first word of a
    phrase is its language tag.
    """

    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def parse(cls, texts: pa.Array, depth: int) -> Self:
        data, offsets = flatten_bytes(texts)
        word_offsets = _word_boundaries(data)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        phrase_idx, word_idx = counts_to_group_indices(
            np.diff(np.searchsorted(word_offsets, offsets))
        )
        ids = np.full((depth, len(texts)), -1, np.int32)
        ids[word_idx, phrase_idx] = words.indices.to_numpy()
        return cls(ids, words.dictionary)


class PrefixRanges(NamedTuple):
    """Range partitioner for phrases of up to ``max_words`` words. ``borders`` holds the sorted range start codes."""

    borders: np.ndarray
    max_words: int

    def digits(self, words: pa.Array) -> np.ndarray:
        return (Words(words).hashes() >> np.uint64(64 - self._bits())).astype(np.int64)

    def span(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the number of codes spanned by the phrases that share a prefix of the given length."""
        return 1 << self._bits() * (self.max_words - length)

    def codes(self, phrases: Phrases) -> np.ndarray:
        digits = np.append(self.digits(phrases.vocabulary), 0)
        return sum(
            digits[phrases.ids[length]] * self.span(length)
            for length in range(1, self.max_words + 1)
        )

    def holding(self, codes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.borders, codes, "right").astype(np.int32)

    def covering(
        self, codes: np.ndarray, lengths: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last range in which occurrences of each phrase are counted."""
        return self.holding(codes), self.holding(codes + self.span(lengths) - 1)

    def _bits(self) -> int:
        return 62 // self.max_words


class Layer(NamedTuple):
    """Each state's out-degree, and the arcs grouped by source state. Targets are states of the next layer."""

    fanouts: np.ndarray
    words: pa.Array
    weights: np.ndarray
    targets: np.ndarray

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arcs of ``states`` as (source positions in ``states``, arc indices)."""
        source_idx, arc_offsets = counts_to_group_indices(self.fanouts[states])
        return (
            source_idx,
            counts_to_offsets(self.fanouts)[states][source_idx] + arc_offsets,
        )


class _TrieLayer(NamedTuple):
    """One layer of a forest of tries, holding each arc's parent (an arc or a root), word id and weight, in order."""

    parents: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    vocabulary: pa.Array


class Automata(NamedTuple):
    """A batch of automata. Automaton ``i`` starts at state ``i`` of the first layer and has ``sizes[:, i]`` states."""

    layers: list[Layer]
    sizes: np.ndarray

    @classmethod
    def from_sorted(cls, group_ids: np.ndarray, phrases: Phrases) -> Self:
        """Build one automaton per group that counts the group's phrases and all their prefixes.

        The input must be sorted by group and word ids. Each phrase reuses the previous phrase's path and adds arcs
        starting at the first word that differs.
        """
        differs = np.diff(group_ids, prepend=-1) != 0
        parents = np.cumsum(differs, dtype=np.int32) - 1
        n_roots = int(differs.sum())
        trie_layers = []
        for ids in phrases.ids:
            differs[1:] |= ids[1:] != ids[:-1]
            run_starts = np.flatnonzero(differs)
            has_word = ids[run_starts] >= 0
            weights = np.diff(run_starts, append=len(ids))[has_word]
            run_starts = run_starts[has_word]
            trie_layers.append(
                _TrieLayer(
                    parents[run_starts], ids[run_starts], weights, phrases.vocabulary
                )
            )
            parents = np.cumsum(differs & (ids >= 0), dtype=np.int32) - 1
        return cls._minimised(n_roots, trie_layers)

    def union(self, min_count: int, ranges: PrefixRanges) -> Self:
        """Merge the batch into a single automaton, summing the weights of identical paths.

        Arcs with a weight below ``min_count`` are pruned without visiting their descendants. Phrases that span
        multiple ranges have only partial counts here, so they are kept regardless of weight.
        """
        states = np.arange(self.sizes.shape[1])
        subsets = np.zeros_like(states)
        codes = np.zeros(1, np.int64)
        trie_layers = []
        for length, layer in enumerate(self.layers):
            source_idx, arcs = layer.arcs_of(states)
            words = layer.words.take(arcs).dictionary_encode()
            keys, key_idx = np.unique(
                subsets[source_idx] << 32 | words.indices.to_numpy(),
                return_inverse=True,
            )
            parents = keys >> 32
            ids = keys & 0xFFFFFFFF
            weights = np.zeros(len(keys), np.int64)
            np.add.at(weights, key_idx, layer.weights[arcs])

            codes = codes[parents] + (
                ranges.digits(words.dictionary)[ids] * ranges.span(length)
                if length
                else 0
            )
            keep = (weights >= min_count) | np.not_equal(
                *ranges.covering(codes, length)
            )
            trie_layers.append(
                _TrieLayer(parents[keep], ids[keep], weights[keep], words.dictionary)
            )
            active = keep[key_idx]
            states = layer.targets[arcs[active]]
            subsets = counts_to_offsets(keep)[key_idx[active]]
            codes = codes[keep]
        return self._minimised(1, trie_layers)

    def compose(self, other: Self) -> Self:
        """Intersect with ``other``, keeping the weights from ``self``. Both must hold a single automaton."""
        left_states = right_states = np.zeros(1, np.int64)
        trie_layers = []
        for left, right in zip(self.layers, other.layers):
            (left_pairs, left_arcs), (right_pairs, right_arcs) = left.arcs_of(
                left_states
            ), right.arcs_of(right_states)
            words = pa.concat_arrays(
                [left.words.take(left_arcs), right.words.take(right_arcs)]
            ).dictionary_encode()
            keys = (
                np.concatenate([left_pairs, right_pairs]) << 32
                | words.indices.to_numpy()
            )
            shared, left_idx, right_idx = np.intersect1d(
                *np.split(keys, [len(left_arcs)]), True, return_indices=True
            )
            left_arcs = left_arcs[left_idx]
            right_arcs = right_arcs[right_idx]
            trie_layers.append(
                _TrieLayer(
                    shared >> 32,
                    shared & 0xFFFFFFFF,
                    left.weights[left_arcs],
                    words.dictionary,
                )
            )
            left_states = left.targets[left_arcs]
            right_states = right.targets[right_arcs]
        return self._minimised(1, trie_layers)

    def paths(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the phrases that end at each layer, along with their counts."""
        states = np.arange(self.sizes.shape[1])
        empty = pa.scalar(b"", pa.large_binary())
        phrases = pa.repeat(empty, len(states))
        for layer in self.layers:
            source_idx, arcs = layer.arcs_of(states)
            phrases = pc.binary_join_element_wise(
                phrases.take(source_idx), layer.words.take(arcs), empty
            )
            states = layer.targets[arcs]
            yield phrases, layer.weights[arcs]

    def packed(self) -> dict[str, pa.Array]:
        """Serialize to ``packed_columns`` with one row per automaton, numbering each automaton's states from 0."""
        columns = {}
        for level, layer in enumerate(self.layers):
            state_ptr = counts_to_offsets(self.sizes[level])
            arc_ptr, (chars, word_ptr) = counts_to_offsets(layer.fanouts)[
                state_ptr
            ], flatten_bytes(layer.words)
            targets = layer.targets - counts_to_offsets(self.sizes[level + 1])[
                :-1
            ].repeat(np.diff(arc_ptr))
            parts = (
                (layer.fanouts, state_ptr),
                (chars, word_ptr[arc_ptr]),
                (layer.weights, arc_ptr),
                (targets, arc_ptr),
            )
            for (name, dtype), (values, offsets) in zip(_PACKED_TYPES.items(), parts):
                columns[f"{name}_{level}"] = unflatten_bytes(
                    values.astype(dtype), offsets * np.dtype(dtype).itemsize
                )
        return columns

    @classmethod
    def unpack(cls, table: pa.Table, depth: int) -> Self:
        def read(name: str, level: int) -> tuple[np.ndarray, np.ndarray]:
            data, offsets = flatten_bytes(table[f"{name}_{level}"].combine_chunks())
            values = data.view(_PACKED_TYPES[name])
            return values, np.diff(offsets) // values.itemsize

        layers = []
        sizes = [np.ones(len(table), np.int64)]
        for level in reversed(range(depth)):
            (fanouts, n_states), (chars, _), (weights, n_arcs), (targets, _) = (
                read(k, level) for k in _PACKED_TYPES
            )
            targets = targets + counts_to_offsets(sizes[0])[:-1].astype(
                np.int32
            ).repeat(n_arcs)
            layers.insert(
                0,
                Layer(
                    fanouts,
                    unflatten_bytes(chars, _word_boundaries(chars)),
                    weights,
                    targets,
                ),
            )
            sizes.insert(0, n_states)
        return cls(layers, np.stack(sizes))

    @classmethod
    def _minimised(cls, n_roots: int, trie_layers: list[_TrieLayer]) -> Self:
        """Minimize tries bottom-up, replacing each state with the first in its automaton that has identical arcs."""
        layer_root_ids = [np.arange(n_roots, dtype=np.int32)]
        for trie_layer in trie_layers:
            layer_root_ids.append(layer_root_ids[-1][trie_layer.parents])
        layers = []
        sizes = [np.ones(n_roots, np.int64)]
        targets = layer_root_ids.pop()
        for (parents, ids, weights, vocabulary), root_ids in zip(
            reversed(trie_layers), reversed(layer_root_ids)
        ):
            fanouts = np.bincount(parents, minlength=len(root_ids))
            arcs = np.column_stack([ids.astype(np.int64) << 32 | targets, weights])
            signatures = (
                unflatten_bytes(arcs, counts_to_offsets(fanouts) * 16)
                .dictionary_encode()
                .indices.to_numpy()
            )
            states = (
                pa.array(root_ids.astype(np.int64) << 32 | signatures)
                .dictionary_encode()
                .indices.to_numpy()
            )
            is_first = np.diff(np.maximum.accumulate(states), prepend=-1) > 0
            keep = is_first[parents]
            layers.insert(
                0,
                Layer(
                    fanouts[is_first],
                    vocabulary.take(ids[keep]),
                    weights[keep],
                    targets[keep],
                ),
            )
            sizes.insert(0, np.bincount(root_ids[is_first], minlength=n_roots))
            targets = states
        return cls(layers, np.stack(sizes))


def packed_columns(depth: int) -> list[str]:
    return [f"{name}_{level}" for level in range(depth) for name in _PACKED_TYPES]


def _word_boundaries(chars: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(chars == 0x20) + 1])
