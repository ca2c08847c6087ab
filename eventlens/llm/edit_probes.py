"""Vectorized hashing and Bloom filter probing of single-character word edits.

A word's key is the sum of one hash per (position, character) pair. The key of an edit can therefore
be derived from the word's key in constant time, without building the edited string.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm.arrays import get_bytes_and_offsets, lengths_to_offsets, splitmix64

# Words of this length or longer are rare, so they share the last shard.
MAX_SHARD = 32

# Two words per 64-bit block and eight bits per word give a false positive rate of 1 in 3,000.
_WORDS_PER_BLOCK = 2
_BITS_PER_WORD = 8
_PATTERN_BITS = 16


class Edits(NamedTuple):
    """Edits at indices ``places`` of the code point array, with each result's key and length."""

    places: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    new_letter: str


class CodePointBatch:
    """A batch of words as a flat code point array, with each code point's row and position."""

    def __init__(self, words: pa.Array):
        text = get_bytes_and_offsets(words)[0].tobytes().decode()
        self.letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.lengths = pc.utf8_length(words).to_numpy()
        self._offsets = lengths_to_offsets(self.lengths)
        self.rows = np.repeat(np.arange(len(words)), self.lengths)
        self.positions = np.arange(len(self.letters)) - self._offsets[self.rows]
        self._sums = _prefix_sums(_terms(self.positions, self.letters))
        self.keys = np.diff(self._sums[self._offsets])

    def edits(self, alphabet: np.ndarray) -> Iterator[Edits]:
        """Yield edits that cover each pair of words one edit apart exactly once, in one direction.

        Insertions are covered by deletions from the other word. Likewise, a character is only
        replaced by those before it in ``alphabet``, so listing common ones first reduces the work.
        """
        yield self._deletions()
        sort_order = np.argsort(alphabet)
        ranks = sort_order[np.searchsorted(alphabet, self.letters, sorter=sort_order)]
        indices = np.argsort(-ranks, kind="stable")
        rows = self.rows[indices]
        positions = self.positions[indices]
        partial_keys = self.keys[rows] - np.diff(self._sums)[indices]
        lengths = self.lengths[rows]
        n_rarer = len(indices) - np.cumsum(np.bincount(ranks))
        for code_point, n in zip(alphabet.tolist(), n_rarer[:-1]):
            keys = partial_keys[:n] + _terms(positions[:n], code_point)
            yield Edits(indices[:n], keys, lengths[:n], chr(code_point))

    def _deletions(self) -> Edits:
        # Deleting any character of a repeated run gives the same word, so only delete the first.
        indices = np.flatnonzero(
            (self.positions == 0) | (self.letters != np.roll(self.letters, 1))
        )
        rows = self.rows[indices]
        shifted_sums = _prefix_sums(_terms(self.positions - 1, self.letters))
        prefix_hashes = self._sums[indices] - self._sums[self._offsets[rows]]
        suffix_hashes = (
            shifted_sums[self._offsets[rows + 1]] - shifted_sums[indices + 1]
        )
        return Edits(indices, prefix_hashes + suffix_hashes, self.lengths[rows] - 1, "")


@dataclass(frozen=True)
class BloomShards:
    """One blocked Bloom filter per word length, stored contiguously (Putze et al., 2007).

    Each key maps to a single 64-bit block and a bit mask from the ``patterns`` table.
    """

    first_blocks: np.ndarray
    patterns: np.ndarray

    @classmethod
    def sized_for(cls, n_words_by_shard: Mapping[int, int]) -> "BloomShards":
        n_words = np.array(
            [n_words_by_shard.get(shard, 0) for shard in range(MAX_SHARD + 1)]
        )
        hashes = splitmix64(np.arange(_BITS_PER_WORD << _PATTERN_BITS)).reshape(
            -1, _BITS_PER_WORD
        )
        patterns = np.bitwise_or.reduce(np.uint64(1) << hashes % np.uint64(64), axis=1)
        return cls(
            lengths_to_offsets(n_words // _WORDS_PER_BLOCK + 1), patterns.view(np.int64)
        )

    @property
    def n_blocks(self) -> int:
        return int(self.first_blocks[-1])

    def shard_of(self, block: int) -> int:
        return int(np.searchsorted(self.first_blocks, block, "right")) - 1

    def locate(
        self, keys: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the block index and bit mask of each key."""
        shards = np.minimum(lengths, MAX_SHARD)
        high_bits = (keys >> np.uint64(_PATTERN_BITS)).view(np.int64)
        blocks = (
            self.first_blocks[shards] + high_bits % np.diff(self.first_blocks)[shards]
        )
        return blocks, self.patterns[keys.view(np.int64) & len(self.patterns) - 1]

    def passing(self, edits: Edits, first_block: int, bitset: np.ndarray) -> np.ndarray:
        """Return the indices of ``edits`` that hit ``bitset``, which starts at ``first_block``."""
        blocks, masks = self.locate(edits.keys, edits.lengths)
        blocks -= first_block
        hits = np.flatnonzero(bitset.take(blocks, mode="clip") & masks == masks)
        return hits[(blocks[hits] >= 0) & (blocks[hits] < len(bitset))]


def _terms(positions: np.ndarray, code_points: np.ndarray | int) -> np.ndarray:
    return splitmix64(positions << 32 | code_points)


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
