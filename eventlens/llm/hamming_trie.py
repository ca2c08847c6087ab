"""Vectorized Hamming distance join over binary tries of 64-bit keys."""

from collections.abc import Iterator

import numpy as np

_PAIRS_PER_STEP = 1 << 16


class Tries:
    """One path-compressed binary trie for each run of sorted ``keys`` between two ``offsets``.

    Node ``i`` is the leaf for key ``i``. Node ``len(keys) + i`` is the branch between keys ``i``
    and ``i + 1``. Keys under a node differ only in that node's lowest ``free_bits`` bits.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        keys, self._n_leaves = keys.view(np.uint64), len(keys)
        branch_bits = _bit_lengths(keys ^ np.roll(keys, -1))
        self._keys = np.tile(keys, 2)
        self._free_bits = np.concatenate([np.zeros_like(branch_bits), branch_bits])
        self._trie_of_key = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self._forks = np.delete(np.arange(len(keys)), offsets[1:] - 1)
        self._children = np.zeros((2, len(keys)), np.int64)

        # Build bottom-up from the lowest bit: each branch node merges its two adjacent subtries.
        subtrie_root = np.arange(len(keys))
        other_end = np.arange(len(keys))
        for n_bits in np.unique(branch_bits[self._forks]):
            branches = self._forks[branch_bits[self._forks] == n_bits]
            self._children[:, branches] = (
                subtrie_root[branches],
                subtrie_root[branches + 1],
            )
            first = other_end[branches]
            last = other_end[branches + 1]
            subtrie_root[first] = subtrie_root[last] = len(keys) + branches
            other_end[first], other_end[last] = last, first
        self._roots = subtrie_root[offsets[:-1]]

    def join(
        self, trie_pairs: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield key index pairs within Hamming distance ``max_distance`` for each pair of tries.

        A node pair is pruned once the distance between its prefixes exceeds ``max_distance``.
        Otherwise the higher node is expanded into its children. A self-join starts from the two
        children of each branch node.
        """
        is_self_join = trie_pairs[0] == trie_pairs[1]
        branches = self._forks[
            np.isin(self._trie_of_key[self._forks], trie_pairs[0, is_self_join])
        ]
        stack = [
            np.hstack(
                [self._children[:, branches], self._roots[trie_pairs[:, ~is_self_join]]]
            )
        ]
        while stack:
            a, b = stack.pop()
            free_a = self._free_bits[a]
            free_b = self._free_bits[b]
            distances = np.bitwise_count(
                (self._keys[a] ^ self._keys[b]) >> np.maximum(free_a, free_b)
            )
            is_near = distances <= max_distance
            a_is_higher = free_a >= free_b
            a, b = (
                np.where(a_is_higher, a, b)[is_near],
                np.where(a_is_higher, b, a)[is_near],
            )

            is_branch = a >= self._n_leaves
            yield a[~is_branch], b[~is_branch]
            children = self._children[:, a[is_branch] - self._n_leaves].ravel()
            pairs = np.stack([children, np.tile(b[is_branch], 2)])
            for start in range(0, len(children), _PAIRS_PER_STEP):
                stack.append(pairs[:, start : start + _PAIRS_PER_STEP])


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
