"""Exact sparse nearest-neighbour search with a block-max index (Ding and Suel, SIGIR 2011)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 64

_INITIAL_BATCH_BLOCKS = 8
# Round similarities so that ties do not depend on floating-point summation order.
_DECIMALS = 9


class SparseVector(NamedTuple):
    """Distinct term ids and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Posting lists split into one run per block of vectors, with each run's maximum weight.

    The maxima give an upper bound on the dot product with any vector in a block. Blocks are scored
    in descending order of that bound until no remaining block can enter the top k. Pruning works
    best when similar vectors are adjacent.
    """

    def __init__(
        self,
        vectors: Sequence[SparseVector],
        vocab_size: int,
        block_size: int = BLOCK_SIZE,
    ):
        terms = np.concatenate(
            [np.empty(0, int), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(vector.weights for vector in vectors)])
        vector_ids = np.repeat(
            np.arange(len(vectors)), [len(vector.terms) for vector in vectors]
        )
        term_order = np.argsort(terms, kind="stable")
        terms = terms[term_order]
        blocks = vector_ids[term_order] // block_size
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )

        self._block_size = block_size
        self._seats = vector_ids[term_order] % block_size
        self._weights = weights[term_order]
        self._run_starts = np.append(run_starts, len(terms))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_starts = np.searchsorted(
            terms[run_starts], np.arange(vocab_size + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k vector ids and scores by positive dot product. Lower ids win ties."""
        runs, lengths = _expand_ranges(self._term_starts, query.terms)
        blocks = self._run_blocks[runs]
        query_weights = np.repeat(query.weights, lengths)
        upper_bounds = np.bincount(
            blocks, query_weights * self._run_maxima[runs]
        ).round(_DECIMALS)
        block_order = np.argsort(-upper_bounds)
        ranks = np.argsort(block_order)[blocks]

        ids, scores = np.empty(0, int), np.empty(0)
        start = 0
        batch_size = _INITIAL_BATCH_BLOCKS
        threshold = 10.0**-_DECIMALS
        while (
            start < len(block_order) and upper_bounds[block_order[start]] >= threshold
        ):
            in_batch = (ranks >= start) & (ranks < start + batch_size)
            products = self._products(
                runs[in_batch], query_weights[in_batch], ranks[in_batch] - start
            )
            candidates = np.flatnonzero(products >= threshold)
            batch_ranks, offsets = np.divmod(candidates, self._block_size)
            ids = np.append(
                ids, block_order[start + batch_ranks] * self._block_size + offsets
            )
            scores = np.append(scores, products[candidates])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            start = start + batch_size
            batch_size = 2 * batch_size
            threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores

    def _products(
        self, runs: np.ndarray, query_weights: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Compute the dot products within the runs' blocks, concatenated in block rank order."""
        postings, lengths = _expand_ranges(self._run_starts, runs)
        positions = np.repeat(ranks * self._block_size, lengths) + self._seats[postings]
        term_scores = np.repeat(query_weights, lengths) * self._weights[postings]
        return np.bincount(positions, term_scores).round(_DECIMALS)


def _expand_ranges(
    starts: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``[starts[i], starts[i + 1])`` and their lengths."""
    lengths = starts[indices + 1] - starts[indices]
    shifts = starts[indices + 1] - np.cumsum(lengths)
    return np.repeat(shifts, lengths) + np.arange(lengths.sum()), lengths
