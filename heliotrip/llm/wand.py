"""Block-max WAND top-k retrieval over one shard of an inverted index, vectorised over windows of documents.

Documents are numbered in length order and split into blocks. For each posting list longer than the block size, the
index stores a maximum term frequency and a document bitmap per block. A query scans the blocks in windows of
increasing size, using its current k-th best score as the threshold:

- Blocks whose score upper bound is below the threshold are skipped.
- In the remaining blocks, the longest lists (the tail) are deferred and the others (the lead) are scored first. A
  document is a pivot if its lead score plus the tail's block maxima reaches the threshold.
- Tail lists are evaluated only at the pivots, using the bitmaps. The pivots' full scores raise the threshold.

Lists no longer than the block size are always in the lead. Pruning never drops a document that could enter the top k.

Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from heliotrip.llm.arrays import lengths_to_offsets, ranges, mark_run_starts

BLOCK_DOCS = 64
# Round scores so that floating-point summation order within a shard does not affect tie-breaking.
SCORE_DECIMALS = 6

_WINDOW_GROWTH = 12
_FIRST_WINDOW_BLOCKS = 8
# Cap the tail's upper bound at this share of the threshold. A share near 1 would make every document a pivot.
_TAIL_SHARE = 0.6
_SMALL_LOOKUP_THRESHOLD = 2048


class TopK:
    """Collector for a query's top k hits, ordered by descending score and then ascending document id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.doc_ids = np.zeros(0, np.int64)
        self.scores = np.zeros(0)
        self.threshold = np.finfo(float).tiny

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge fully scored documents that meet the threshold into the top k."""
        is_competitive = scores >= self.threshold
        if not is_competitive.any():
            return
        doc_ids = np.concatenate([self.doc_ids, doc_ids[is_competitive]])
        scores = np.concatenate(
            [self.scores, scores[is_competitive].round(SCORE_DECIMALS)]
        )
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.threshold = max(
                self.threshold, self.scores[-1] - 10.0**-SCORE_DECIMALS
            )


class Postings(NamedTuple):
    """A shard's concatenated posting lists, with per-block bitmaps and maximum term frequencies for long lists."""

    list_sizes: np.ndarray
    docs: np.ndarray
    tfs: np.ndarray
    block_docs: np.ndarray
    block_tfs: np.ndarray

    @classmethod
    def of(
        cls, n_docs: int, list_sizes: np.ndarray, docs: np.ndarray, tfs: np.ndarray
    ) -> Postings:
        """Build block metadata for posting lists. `docs` are positions in the shard, ascending within each list."""
        is_long = list_sizes > BLOCK_DOCS
        n_blocks = -(-n_docs // BLOCK_DOCS)
        in_long_list = np.repeat(is_long, list_sizes)
        block, bit = np.divmod(docs[in_long_list], BLOCK_DOCS)
        flat_indices = (
            np.repeat(np.arange(is_long.sum()) * n_blocks, list_sizes[is_long]) + block
        )
        run_starts = np.flatnonzero(mark_run_starts(flat_indices))
        bitmaps, max_tfs = (
            np.zeros(is_long.sum() * n_blocks, dtype) for dtype in (np.uint64, np.int32)
        )
        bitmaps[flat_indices[run_starts]] = np.bitwise_or.reduceat(
            np.uint64(1) << bit.astype(np.uint64), run_starts
        )
        max_tfs[flat_indices[run_starts]] = np.maximum.reduceat(
            tfs[in_long_list], run_starts
        )
        return cls(list_sizes, docs, tfs, bitmaps, max_tfs)


class Searcher:
    """Query evaluator for one shard. The impact of a term frequency `tf` is `tf / (tf + damping)`.

    `scored` counts fully scored documents, and `read` counts the postings, block maxima and bitmaps accessed.
    """

    def __init__(
        self, doc_ids: np.ndarray, dampings: np.ndarray, postings: Postings
    ) -> None:
        self.scored = self.read = 0
        self._doc_ids, self._docs = doc_ids, postings.docs
        self._impacts = postings.tfs / (postings.tfs + dampings[postings.docs])
        self._sizes = postings.list_sizes
        self._starts = lengths_to_offsets(postings.list_sizes)
        self._n_blocks = -(-len(doc_ids) // BLOCK_DOCS)

        is_long = postings.list_sizes > BLOCK_DOCS
        self._row_of = np.cumsum(is_long, dtype=np.int32) - 1
        self._bitmaps = postings.block_docs.reshape(-1, self._n_blocks)
        offset_deltas = np.column_stack(
            [self._starts[:-1][is_long], np.bitwise_count(self._bitmaps)]
        )
        self._block_starts = np.cumsum(offset_deltas, axis=1)
        max_tfs = postings.block_tfs.reshape(-1, self._n_blocks)
        min_damping = np.minimum.reduceat(
            dampings, np.arange(0, len(doc_ids), BLOCK_DOCS)
        )
        self._block_maxima = max_tfs / (np.maximum(max_tfs, 1) + min_damping)

        ends = _FIRST_WINDOW_BLOCKS * _WINDOW_GROWTH ** np.arange(4)
        self._windows = list(
            pairwise([0, *ends[ends < self._n_blocks], self._n_blocks])
        )

    def search(self, terms: np.ndarray, weights: np.ndarray, top_k: TopK) -> None:
        """Collect competitive documents into `top_k`. A score is the sum of weight times impact over the terms."""
        sizes = self._sizes[terms]
        long_indices, short_indices = np.split(
            np.argsort(-sizes), [np.count_nonzero(sizes > BLOCK_DOCS)]
        )
        short_scores = self._sum(
            self._starts[terms[short_indices]],
            sizes[short_indices],
            weights[short_indices],
        )
        rows = self._row_of[terms[long_indices]]
        weights = weights[long_indices]
        # Row n holds the per-block upper bound on the score contribution of the n longest lists.
        tail_bounds = np.zeros((len(rows) + 1, self._n_blocks))
        np.cumsum(
            self._block_maxima[rows] * weights[:, None], axis=0, out=tail_bounds[1:]
        )
        block_bounds = short_scores.max(axis=1) + tail_bounds[-1]
        self.read += len(rows) * self._n_blocks

        # Small windows are only needed to establish an initial threshold.
        for start, end in (
            self._windows if len(top_k.scores) < top_k.k else [(0, self._n_blocks)]
        ):
            active = np.zeros(self._n_blocks + 2, bool)
            active[start + 1 : end + 1] = block_bounds[start:end] >= top_k.threshold
            edges = np.flatnonzero(active[1:] != active[:-1])
            active = active[1:-1]
            if not len(edges):
                continue
            n_tail = int(
                np.searchsorted(
                    tail_bounds[1:] @ active,
                    _TAIL_SHARE * top_k.threshold * active.sum(),
                )
            )
            spans = self._block_starts[rows[n_tail:, None], edges].reshape(-1, 2)
            lead_scores = self._sum(
                spans[:, 0],
                spans[:, 1] - spans[:, 0],
                np.repeat(weights[n_tail:], len(edges) // 2),
            )
            lead_scores += short_scores
            pivots = np.flatnonzero(
                lead_scores
                >= np.where(active, top_k.threshold - tail_bounds[n_tail], np.inf)[
                    :, None
                ]
            )
            scores = lead_scores.ravel()[pivots]
            while n_tail and len(pivots):
                # Score the higher-weight half of the tail first, since it prunes most pivots.
                n_remaining = (
                    n_tail // 2 if n_tail * len(pivots) > _SMALL_LOOKUP_THRESHOLD else 0
                )
                scores += weights[n_remaining:n_tail] @ self._impacts_at(
                    rows[n_remaining:n_tail], pivots
                )
                is_competitive = (
                    scores + tail_bounds[n_remaining, pivots // BLOCK_DOCS]
                    >= top_k.threshold
                )
                n_tail = n_remaining
                pivots = pivots[is_competitive]
                scores = scores[is_competitive]
            top_k.offer(self._doc_ids[pivots], scores)
            self.scored += len(pivots)

    def _sum(
        self, starts: np.ndarray, sizes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum weighted impacts per document over the given posting ranges, returning one row per block."""
        posting_indices = ranges(starts, sizes)
        self.read += len(posting_indices)
        scores = np.zeros(self._n_blocks * BLOCK_DOCS)
        np.add.at(
            scores,
            self._docs.take(posting_indices),
            self._impacts.take(posting_indices) * np.repeat(weights, sizes),
        )
        return scores.reshape(-1, BLOCK_DOCS)

    def _impacts_at(self, rows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Return each long list's impact on each document, locating postings by bitmap rank (prefix popcount)."""
        self.read += len(rows) * len(docs)
        blocks, bits = np.divmod(docs, BLOCK_DOCS)
        prefix_bits = self._bitmaps[rows[:, None], blocks] << (
            BLOCK_DOCS - 1 - bits
        ).astype(np.uint64)
        posting_indices = (
            self._block_starts[rows[:, None], blocks]
            + np.bitwise_count(prefix_bits)
            - 1
        )
        return self._impacts[posting_indices] * (prefix_bits.view(np.int64) < 0)
