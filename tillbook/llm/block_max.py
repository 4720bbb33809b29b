"""Exact top-k search by dot product over sparse vectors, with a block-max inverted index.

Rows are split into blocks, and the index stores each term's maximum weight per block (Ding and Suel, "Faster top-k
document retrieval using block-max indexes", 2011). This gives an upper bound on the score of every row in a block, so
blocks whose bound is below the current k-th best score are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillbook.llm.arrays import counts_to_offsets, concat_ranges

# Round scores to this many decimals so that equal vectors tie regardless of floating-point summation order.
_DECIMALS = 10


@dataclass(frozen=True)
class SparseRows:
    """The non-zero entries of `count` vectors in COO format, sorted by row. Weights must be non-negative."""

    count: int
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in pairwise(
            self.row.searchsorted(np.arange(self.count + 1)).tolist()
        ):
            yield self.term[start:end], self.weight[start:end]


class BlockMaxIndex:
    def __init__(
        self, vectors: SparseRows, num_terms: int, block_rows: int = 128
    ) -> None:
        num_blocks = -(-vectors.count // block_rows)
        cell_ids = vectors.term * num_blocks + vectors.row // block_rows
        sort_order = np.argsort(cell_ids, kind="stable")
        sizes = np.bincount(cell_ids, minlength=num_terms * num_blocks)
        maxima = np.zeros(num_terms * num_blocks)
        np.maximum.at(maxima, cell_ids, vectors.weight)

        self._block_rows = block_rows
        self._place = vectors.row[sort_order] % block_rows
        self._weight = vectors.weight[sort_order]
        self._starts, self._sizes, self._maxima = (
            values.reshape(num_terms, num_blocks)
            for values in (counts_to_offsets(sizes)[:-1], sizes, maxima)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of up to `k` top rows with positive scores. Ties go to the lower index."""
        rows, scores = np.empty(0, np.int64), np.empty(0)
        if not len(terms):
            return rows, scores
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending_blocks):
            batch_rows, batch_scores = self._score_blocks(
                terms, weights, pending_blocks[:batch_size]
            )
            is_candidate = (
                batch_scores >= scores[-1] if len(scores) == k else batch_scores > 0
            )
            rows = np.append(rows, batch_rows[is_candidate])
            scores = np.append(scores, batch_scores[is_candidate])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            if len(scores) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DECIMALS >= scores[-1]
                ]
            batch_size *= 8
        return rows, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sizes = self._sizes[terms[:, None], blocks].ravel()
        postings = concat_ranges(self._starts[terms[:, None], blocks].ravel(), sizes)
        term, block = np.divmod(np.repeat(np.arange(len(sizes)), sizes), len(blocks))
        products = self._weight[postings] * weights[term]
        scores = np.bincount(
            block * self._block_rows + self._place[postings],
            products,
            len(blocks) * self._block_rows,
        )
        return (
            blocks[:, None] * self._block_rows + np.arange(self._block_rows)
        ).ravel(), scores.round(_DECIMALS)
