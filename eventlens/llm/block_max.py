"""Exact top-k sparse vector search with a block-max inverted index (Chakrabarti et al., 2011).

A search first scans the postings of the query's rare or high-weight terms. Common, low-weight terms
have long posting lists and contribute little to the score. Per-block maximum weights give an upper
bound on that contribution, so only candidates that can still reach the top k are fully scored.
"""

import sys
from collections.abc import Callable, Iterable

import numpy as np

from eventlens.llm.arrays import (
    SparseRows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Query terms below this fraction of the maximum weight are low-weight. Affects performance only.
_LOW_WEIGHT_THRESHOLD = 0.25
_ROUNDING_MARGIN = 1 + 1e-4


class BlockMaxIndex:
    """An index of positive-weight vectors with zero-based ids, built in three ``read_chunks`` passes.

    A term is common if the fraction of vectors containing it exceeds ``common_share``. Score ties
    are broken by ``ranks``, lowest first.
    """

    def __init__(
        self,
        read_chunks: Callable[[], Iterable[SparseRows]],
        ranks: np.ndarray,
        n_terms: int,
        block_size: int = 64,
        common_share: float = 0.015,
    ):
        doc_freqs = np.zeros(n_terms, np.int64)
        chunk_offsets = [0]
        for chunk in read_chunks():
            np.add.at(doc_freqs, chunk.features, 1)
            chunk_offsets.append(chunk_offsets[-1] + chunk.n_rows)
        is_common = doc_freqs > max(common_share * len(ranks), block_size // 8)
        self._common_nos = np.where(is_common, np.cumsum(is_common) - 1, -1).astype(
            np.int32
        )
        self._common = self._common_parts(read_chunks())
        self._ranks = ranks
        self._starts = lengths_to_offsets(doc_freqs)

        # Group vectors with similar common-term norms into blocks to keep the upper bounds tight.
        # Each block is one column of a 2D grid of vector positions.
        common_chunks = [
            self._common.between(*bounds)
            for bounds in zip(chunk_offsets, chunk_offsets[1:])
        ]
        norms = np.sqrt(
            np.concatenate(
                [[], *(common.sums(common.values**2) for common in common_chunks)]
            )
        )
        self._grid = block_size, len(ranks) // block_size + 1
        block_ids, grid_rows = np.divmod(np.argsort(np.argsort(norms)), block_size)
        positions = grid_rows * self._grid[1] + block_ids
        self._vector_nos = np.full(self._grid, -1)
        self._vector_nos[grid_rows, block_ids] = np.arange(len(ranks))
        self._longest = np.zeros(self._grid[1])
        np.maximum.at(self._longest, block_ids, norms)

        self._maxima = np.zeros((is_common.sum(), self._grid[1]), np.float32)
        position_dtype = np.min_scalar_type(self._vector_nos.size)
        self._postings = np.empty(
            self._starts[-1], [("place", position_dtype), ("weight", "f4")]
        )
        write_offsets = self._starts[:-1].copy()
        for row_offset, chunk, common in zip(
            chunk_offsets, read_chunks(), common_chunks
        ):
            cells = (
                common.features.astype(int) * self._grid[1]
                + block_ids[row_offset + common.owners]
            )
            np.maximum.at(self._maxima.ravel(), cells, common.values)
            order = np.argsort(chunk.features)
            term_offsets = run_offsets(chunk.features[order])
            terms = chunk.features[order[term_offsets[:-1]]]
            slots = concat_ranges(write_offsets[terms], np.diff(term_offsets))
            self._postings["place"][slots] = positions[row_offset + chunk.owners[order]]
            self._postings["weight"][slots] = chunk.values[order]
            write_offsets[terms] += np.diff(term_offsets)

        # Also store the longest posting list as a dense grid, which is faster to accumulate.
        self._fullest = int(doc_freqs.argmax())
        self._fullest_grid = np.zeros(self._grid)
        self._add_postings(self._fullest_grid, np.array([self._fullest]), np.ones(1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and positive dot products of the top ``k`` vectors, highest first."""
        is_most_frequent = terms == self._fullest
        score_grid = self._fullest_grid * weights[is_most_frequent].sum()
        terms = terms[~is_most_frequent]
        weights = weights[~is_most_frequent]
        common_ids = self._common_nos[terms]
        is_deferred = (common_ids >= 0) & (
            weights < _LOW_WEIGHT_THRESHOLD * weights.max(initial=0)
        )
        deferred_terms = terms[is_deferred]
        deferred_ids = common_ids[is_deferred]
        deferred_weights = weights[is_deferred]
        self._add_postings(score_grid, terms[~is_deferred], weights[~is_deferred])
        candidates, scores = self._contenders(
            score_grid, deferred_ids, deferred_weights, k
        )

        starts = self._common.offsets[candidates]
        lengths = self._common.offsets[candidates + 1] - starts
        if (
            lengths.sum()
            <= (self._starts[deferred_terms + 1] - self._starts[deferred_terms]).sum()
        ):
            scores = scores + self._common_products(
                starts, lengths, deferred_ids, deferred_weights
            )
        else:
            self._add_postings(score_grid, deferred_terms, deferred_weights)
            candidates, scores = self._contenders(
                score_grid, deferred_ids[:0], deferred_weights[:0], k
            )
        if len(candidates) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            candidates = candidates[is_top_k]
            scores = scores[is_top_k]
        top_k = np.lexsort((self._ranks[candidates], -scores))[
            : min(k, np.count_nonzero(scores))
        ]
        return candidates[top_k], scores[top_k]

    def _common_parts(self, chunks: Iterable[SparseRows]) -> SparseRows:
        id_dtype = np.min_scalar_type(self._common_nos.max(initial=0))
        lengths, features, weights = (
            [np.zeros(0, dtype)] for dtype in (int, id_dtype, "f4")
        )
        for chunk in chunks:
            common_ids = self._common_nos[chunk.features]
            lengths.append(chunk.sums(common_ids >= 0).astype(int))
            features.append(common_ids[common_ids >= 0].astype(id_dtype))
            weights.append(chunk.values[common_ids >= 0].astype("f4"))
        return SparseRows(
            lengths_to_offsets(np.concatenate(lengths)),
            *map(np.hstack, (features, weights))
        )

    def _add_postings(
        self, score_grid: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        starts = self._starts[terms]
        ends = self._starts[terms + 1]
        buffer = self._postings.data
        posting_lists = map(
            buffer.__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        postings = np.frombuffer(b"".join(posting_lists), self._postings.dtype)
        products = np.repeat(weights, ends - starts)
        products *= postings["weight"]
        np.add.at(score_grid.ravel(), postings["place"], products)

    def _contenders(
        self,
        score_grid: np.ndarray,
        deferred_ids: np.ndarray,
        deferred_weights: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and partial scores of vectors that can reach the k-th best block score.

        Each block's maximum weights and largest common-term norm bound what deferred terms can add.
        """
        block_scores = score_grid.max(axis=0)
        threshold = max(
            np.partition(block_scores, -k)[-k] if len(block_scores) >= k else 0,
            sys.float_info.min,
        )
        block_max_bounds = deferred_weights.astype(np.float32) @ self._maxima.take(
            deferred_ids, axis=0
        )
        upper_bounds = _ROUNDING_MARGIN * np.minimum(
            block_max_bounds,
            np.sqrt(deferred_weights @ deferred_weights) * self._longest,
        )
        positions = np.flatnonzero(score_grid >= threshold - upper_bounds)
        candidates = self._vector_nos.take(positions)
        return candidates[candidates >= 0], score_grid.take(positions[candidates >= 0])

    def _common_products(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        common_ids: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        query = np.zeros(len(self._maxima))
        query[common_ids] = weights
        entries = concat_ranges(starts, lengths)
        scores = np.zeros(len(lengths))
        products = query.take(self._common.features.take(entries))
        products *= self._common.values.take(entries)
        scores[lengths > 0] = np.add.reduceat(
            products, lengths_to_offsets(lengths)[:-1][lengths > 0]
        )
        return scores
