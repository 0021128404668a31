"""Exact nearest-neighbour search over sparse unit vectors with a block-max inverted index (Ding and Suel, 2011).

Vectors are grouped into blocks. A term's postings within one block form a *run*, whose maximum
weight is stored. A search scores blocks in descending order of their similarity upper bound, and
terminates early when no remaining block can contribute to the top k.
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import ranges

_INITIAL_BLOCKS = 4


class SparseVector(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray


class Neighbours(NamedTuple):
    rows: np.ndarray
    similarities: np.ndarray
    blocks_opened: int


class BlockMaxIndex:
    """An inverted index of non-empty vectors with positive weights and term IDs below `n_terms`."""

    def __init__(self, vectors: list[SparseVector], n_terms: int, block_rows: int = 32):
        # Upper bounds are tighter when a block's vectors share their top-weighted term, with similar weights.
        sort_keys = [
            (vector.terms[vector.weights.argmax()], vector.weights.max())
            for vector in vectors
        ]
        self._rows = np.array(
            sorted(range(len(vectors)), key=sort_keys.__getitem__), int
        )
        sorted_vectors = [vectors[row] for row in self._rows]
        terms = np.concatenate(
            [np.empty(0, int), *(vector.terms for vector in sorted_vectors)]
        )
        term_order = np.argsort(terms, kind="stable")
        self._weights = np.concatenate(
            [np.empty(0), *(vector.weights for vector in sorted_vectors)]
        )[term_order]
        self._places = np.repeat(
            np.arange(len(sorted_vectors)),
            [len(vector.terms) for vector in sorted_vectors],
        )[term_order]

        terms = terms[term_order]
        blocks = self._places // block_rows
        self._run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_sizes = np.diff(self._run_starts, append=len(terms))
        self._run_blocks = blocks[self._run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_runs = np.searchsorted(
            terms[self._run_starts], np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> Neighbours:
        """Return the `k` most similar vectors that share a term with the query, breaking ties by lowest row index."""
        first_runs = self._first_runs[query.terms]
        run_counts = self._first_runs[query.terms + 1] - first_runs
        runs = ranges(first_runs, run_counts)
        query_weights = np.repeat(query.weights, run_counts)
        upper_bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        block_order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        block_ranks = np.zeros(len(upper_bounds), int)
        block_ranks[block_order] = np.arange(len(block_order))
        run_ranks = block_ranks[self._run_blocks[runs]]

        rows = np.empty(0, int)
        similarities = np.empty(0)
        n_scored_blocks = 0
        n_candidate_blocks = len(block_order)
        threshold = np.finfo(float).tiny
        while n_scored_blocks < n_candidate_blocks:
            end_rank = min(
                n_candidate_blocks, max(_INITIAL_BLOCKS, 3 * n_scored_blocks)
            )
            run_mask = (run_ranks >= n_scored_blocks) & (run_ranks < end_rank)
            new_rows, new_similarities = self._score(
                runs[run_mask], query_weights[run_mask], threshold
            )
            rows = np.append(rows, new_rows)
            similarities = np.append(similarities, new_similarities)
            top_k = np.lexsort((rows, -similarities))[:k]
            rows = rows[top_k]
            similarities = similarities[top_k]
            n_scored_blocks = end_rank
            if len(rows) == k:
                threshold = similarities[-1]
                n_candidate_blocks = np.count_nonzero(upper_bounds >= threshold)
        return Neighbours(rows, similarities, n_scored_blocks)

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and similarities of the vectors in `runs` that score at least `threshold`."""
        sizes = self._run_sizes[runs]
        postings = ranges(self._run_starts[runs], sizes)
        similarities = np.bincount(
            self._places[postings],
            np.repeat(query_weights, sizes) * self._weights[postings],
        )
        positions = np.flatnonzero(similarities >= threshold)
        return self._rows[positions], similarities[positions]
