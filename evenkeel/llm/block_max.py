"""Inverted index with block-max pruning for exact nearest-neighbour search by cosine similarity.

The indexed vectors are grouped into blocks, and each posting list stores its maximum weight per
block (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). A search
combines these maxima into an upper bound per block, scores blocks in descending order of bound,
and stops when every remaining bound is below the k-th best score.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from evenkeel.llm.arrays import lengths_to_offsets, concat_ranges

# Round similarities to this many digits so that equal vectors tie regardless of summation order.
_DIGITS = 12


class SparseVector(NamedTuple):
    """Sparse vector of term IDs and their positive weights."""

    terms: np.ndarray
    weights: np.ndarray

    def norm(self) -> float:
        """Return the L2 norm."""
        return math.sqrt(self.weights @ self.weights)

    def unit(self) -> "SparseVector":
        """Return the vector normalised to unit length."""
        return SparseVector(self.terms, self.weights / self.norm())


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and vector, with offsets and maximum weights per term and block."""

    block_size: int
    maxima: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls, vectors: Sequence[SparseVector], n_terms: int, block_size: int = 64
    ) -> "BlockMaxIndex":
        """Index the vectors. Upper bounds are tightest when similar vectors are adjacent."""
        terms = np.concatenate(
            [np.empty(0, np.int64), *(vector.terms for vector in vectors)]
        )
        weights = np.concatenate(
            [np.empty(0), *(vector.unit().weights for vector in vectors)]
        )
        term_counts = np.array([len(vector.terms) for vector in vectors], np.int64)
        vector_ids = np.repeat(np.arange(len(vectors), dtype=np.int32), term_counts)
        n_blocks = -(-len(vectors) // block_size)
        term_block_ids = terms * n_blocks + vector_ids // block_size
        maxima = np.zeros(n_terms * n_blocks)
        np.maximum.at(maxima, term_block_ids, weights)
        offsets = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=len(maxima))
        ).astype(np.int32)
        order = np.argsort(term_block_ids, kind="stable")
        maxima_by_term = maxima.reshape(n_terms, n_blocks)
        return cls(
            block_size, maxima_by_term, offsets, vector_ids[order], weights[order]
        )

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of the ``k`` nearest vectors.

        Only vectors that share a term with ``query`` are considered. Results are sorted by
        descending similarity, with ties broken by the lower index.
        """
        query = query.unit()
        upper_bounds = query.weights @ self.maxima[query.terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch_ids, batch_scores = self._score(query, pending_blocks[:batch_size])
            ids = np.append(ids, batch_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + 10.0**-_DIGITS >= scores[-1]
                ]
        return ids, scores

    def _score(
        self, query: SparseVector, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scores of vectors in ``blocks`` that share a term with ``query``."""
        term_block_ids = (query.terms[:, None] * self.maxima.shape[1] + blocks).ravel()
        lengths = self.offsets[term_block_ids + 1] - self.offsets[term_block_ids]
        postings = concat_ranges(self.offsets[term_block_ids], lengths)
        query_weights = np.repeat(query.weights, len(blocks)).repeat(lengths)
        scores = np.bincount(
            self.owners[postings], query_weights * self.weights[postings]
        )
        vector_ids = np.flatnonzero(scores)
        return vector_ids, scores[vector_ids].round(_DIGITS)
