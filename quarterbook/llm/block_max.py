"""Exact nearest-neighbour search on sparse non-negative vectors with a block-max index (Ding and Suel, 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from quarterbook.llm.batches import concat_ranges


class SparseVector(NamedTuple):
    """A sparse vector stored as term ids in ascending order and their weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits each term's postings into one run per row block and stores each run's max weight.

    The maxima give an upper bound on the score of every row in a block, so a search prunes blocks that cannot
    reach the top k. The bounds are tight when similar rows are adjacent.
    """

    def __init__(
        self, vectors: Sequence[SparseVector], n_terms: int, block_rows: int = 32
    ):
        rows = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        terms, weights = (
            np.concatenate(
                [np.zeros(0, int), *(vector[field_idx] for vector in vectors)]
            )
            for field_idx in range(2)
        )
        order = np.lexsort((rows, terms))
        self._rows = rows[order]
        self._weights = weights[order]
        self._n_blocks = len(vectors) // block_rows + 1
        run_keys, self._run_starts, self._run_lengths = np.unique(
            terms[order] * self._n_blocks + self._rows // block_rows,
            return_index=True,
            return_counts=True,
        )
        self._run_blocks, self._run_maxima = (
            run_keys % self._n_blocks,
            np.maximum.reduceat(self._weights, self._run_starts),
        )
        self._first_run = np.searchsorted(
            run_keys // self._n_blocks, np.arange(n_terms + 1)
        )
        self.postings_read = 0

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive inner product and their scores, breaking ties by lowest row index."""
        n_runs = self._first_run[query.terms + 1] - self._first_run[query.terms]
        runs = concat_ranges(self._first_run[query.terms], n_runs)
        query_weights = np.repeat(query.weights, n_runs)
        upper_bounds = np.bincount(
            self._run_blocks[runs],
            query_weights * self._run_maxima[runs],
            self._n_blocks,
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        rows = np.zeros(0, int)
        scores = np.zeros(0)
        batch_size = 2
        while len(pending_blocks):
            in_batch = np.isin(
                self._run_blocks[runs], pending_blocks[:batch_size], kind="table"
            )
            new_rows, new_scores = self._scores(runs[in_batch], query_weights[in_batch])
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def _scores(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._run_starts[runs], self._run_lengths[runs])
        self.postings_read += len(postings)
        scores = np.bincount(
            self._rows[postings],
            np.repeat(query_weights, self._run_lengths[runs]) * self._weights[postings],
        )
        return np.flatnonzero(scores), scores[scores != 0]
