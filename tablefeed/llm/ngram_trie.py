"""A trie of Elias-Fano sequences that stores one shard of n-grams.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017).
Each level stores the children of all nodes in the previous level. A child's word id is offset by the last
value of the preceding context, so both the level and the pointers into it are monotonic.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablefeed.llm.arrays import deserialize_arrays, runs, serialize_arrays
from tablefeed.llm.elias_fano import EliasFano, FixedWidthArray

# A common word uses its frequency rank as both key and id. A rare word is keyed by a hash of at
# least this value, and each trie assigns its rare words sequential ids starting at this offset.
RARE_WORD_OFFSET = 2**20
ABSENT = -1


def assign_word_ids(grams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the rare words, and the key columns converted to word ids."""
    ids = np.concatenate(grams)
    rare_indices = np.flatnonzero(ids >= RARE_WORD_OFFSET)
    rare_hashes, ranks = np.unique(ids[rare_indices], return_inverse=True)
    ids[rare_indices] = RARE_WORD_OFFSET + ranks
    return rare_hashes, ids.reshape(len(grams), -1)


class TrieLevel(NamedTuple):
    """One trie level. ``words`` has a leading zero, so the value at a node's pointer is its children's base offset."""

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, ids: np.ndarray, parent_count: int) -> TrieLevel:
        pointers = np.searchsorted(parents, np.arange(parent_count + 1))
        last_values = np.append(0, ids + 1)[pointers[1:]]
        bases = np.cumsum(last_values) - last_values
        return cls(
            EliasFano.of(pointers), EliasFano.of(np.append(0, bases[parents] + ids + 1))
        )

    def children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word id) pair, or ``ABSENT`` if there is none."""
        nodes = np.full(len(parents), ABSENT)
        valid_indices = np.flatnonzero((parents != ABSENT) & (ids != ABSENT))
        starts, run_ids = runs(parents[valid_indices])
        contexts = parents[valid_indices[starts]]
        bases = self.words[self.pointers[contexts]]
        ends = self.pointers[contexts + 1]
        position, is_equal = self.words.successor(
            bases[run_ids] + ids[valid_indices] + 1
        )
        nodes[valid_indices] = np.where(
            is_equal & (position <= ends[run_ids]), position - 1, ABSENT
        )
        return nodes


class NgramTrie(NamedTuple):
    """A trie of fixed-length n-grams that stores an integer value per n-gram and per context."""

    rare_words: EliasFano
    levels: list[TrieLevel]
    context_values: FixedWidthArray
    gram_values: FixedWidthArray

    @classmethod
    def of(
        cls,
        grams: Sequence[np.ndarray],
        context_values: np.ndarray,
        gram_values: np.ndarray,
    ) -> NgramTrie:
        """Build a trie from the key columns of distinct n-grams sorted in ascending order."""
        rare_hashes, columns = assign_word_ids(grams)
        levels = []
        parents = np.zeros(len(gram_values), np.int64)
        parent_count = 1
        for ids in columns:
            starts, nodes = runs(parents, ids)
            levels.append(
                TrieLevel.of(
                    parents[starts], ids[starts], parent_count if len(starts) else 1
                )
            )
            parents, parent_count = nodes, len(starts)
        return cls(
            EliasFano.of(rare_hashes),
            levels,
            FixedWidthArray.of(context_values),
            FixedWidthArray.of(gram_values),
        )

    def find(self, grams: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Look up the context values and n-gram values, returning 0 where missing. Sorted input is fastest."""
        nodes = contexts = np.zeros(len(grams[0]), np.int64)
        for level, keys in zip(self.levels, grams):
            starts, run_ids = runs(nodes, keys)
            contexts = nodes
            nodes = level.children(nodes[starts], self._ids(keys[starts]))[run_ids]
        return _values(self.context_values, contexts), _values(self.gram_values, nodes)

    def serialize(self) -> pa.Buffer:
        """Serialize the trie to an Arrow file of byte arrays, which ``load`` reads without copying."""
        sequences = [self.rare_words, *(seq for level in self.levels for seq in level)]
        parts = [
            self.context_values.data,
            self.gram_values.data,
            *(part for seq in sequences for part in seq.parts),
        ]
        return serialize_arrays({str(index): part for index, part in enumerate(parts)})

    @classmethod
    def load(cls, buffer: pa.Buffer) -> NgramTrie:
        context_values, gram_values, *parts = deserialize_arrays(buffer).values()
        rare_words, *sequences = map(EliasFano, parts[::2], parts[1::2])
        levels = list(map(TrieLevel, sequences[::2], sequences[1::2]))
        return cls(
            rare_words,
            levels,
            FixedWidthArray(context_values),
            FixedWidthArray(gram_values),
        )

    def _ids(self, keys: np.ndarray) -> np.ndarray:
        ids = keys.copy()
        is_rare = keys >= RARE_WORD_OFFSET
        position, is_known = self.rare_words.successor(keys[is_rare])
        ids[is_rare] = np.where(is_known, RARE_WORD_OFFSET + position, ABSENT)
        return ids


def _values(values: FixedWidthArray, nodes: np.ndarray) -> np.ndarray:
    return np.where(nodes == ABSENT, 0, values[np.maximum(nodes, 0)])
