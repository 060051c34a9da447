"""Vectorised overlap counts for pairs of sorted sets, pruned with the PPJoin+ suffix filter."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from heliotrip.llm.arrays import ranges, unpack_lists

# A token's low bits hold its hash. The high bits only set the sort order, so they can be reused for a pair index.
HASH_BITS = 56

_PAIRS_PER_SORT = 1 << (64 - HASH_BITS)
_SUFFIX_FILTER_DEPTH = 2


class TokenSets(NamedTuple):
    """Sorted token sets, stored as ranges of one flat array."""

    tokens: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> TokenSets:
        """Build token sets from an Arrow array of sorted lists."""
        tokens, offsets = unpack_lists(lists)
        return cls(tokens, offsets[:-1], offsets[1:])

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return self.ends - self.starts

    def take(self, selection: np.ndarray | slice) -> TokenSets:
        """Select sets by index array, boolean mask or slice."""
        return TokenSets(self.tokens, self.starts[selection], self.ends[selection])

    def split(self, pivots: np.ndarray) -> tuple[TokenSets, TokenSets]:
        """Split each set into tokens <= its pivot and tokens > its pivot, using a vectorised binary search."""
        low, high = self.starts.copy(), self.ends.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_above = self.tokens[middle] > pivots[active]
            high[active[is_above]], low[active[~is_above]] = (
                middle[is_above],
                middle[~is_above] + 1,
            )
        return self._replace(ends=low), self._replace(starts=low)


def count_filtered_overlaps(
    x: TokenSets, y: TokenSets, min_overlap: np.ndarray
) -> np.ndarray:
    """Count each pair's shared tokens, returning 0 where the suffix filter rules out reaching `min_overlap`."""
    overlaps = np.zeros(len(min_overlap), np.int64)
    pairs = np.flatnonzero(np.minimum(x.sizes, y.sizes) >= min_overlap)
    x = x.take(pairs)
    y = y.take(pairs)
    min_overlap = min_overlap[pairs]
    last_in_prefix = np.minimum(
        x.tokens[x.ends - min_overlap], y.tokens[y.ends - min_overlap]
    )
    (x_prefix, x), (y_prefix, y) = x.split(last_in_prefix), y.split(last_in_prefix)
    prefix_overlap = _count_overlaps(x_prefix, y_prefix)
    is_candidate = (
        prefix_overlap + overlap_upper_bounds(x, y, _SUFFIX_FILTER_DEPTH) >= min_overlap
    )
    overlaps[pairs[is_candidate]] = prefix_overlap[is_candidate] + _count_overlaps(
        x.take(is_candidate), y.take(is_candidate)
    )
    return overlaps


def overlap_upper_bounds(x: TokenSets, y: TokenSets, depth: int) -> np.ndarray:
    """Bound each pair's overlap by recursively splitting at a pivot and summing the smaller set size on each side."""
    bounds = np.minimum(x.sizes, y.sizes)
    if depth and len(pairs := np.flatnonzero(bounds)):
        x, y = x.take(pairs), y.take(pairs)
        middle = (y.starts + y.ends) // 2
        lower, upper = x.split(y.tokens[middle])
        has_pivot = (lower.sizes > 0) & (x.tokens[lower.ends - 1] == y.tokens[middle])
        left_bound = overlap_upper_bounds(
            lower._replace(ends=lower.ends - has_pivot),
            y._replace(ends=middle),
            depth - 1,
        )
        bounds[pairs] = (
            left_bound
            + has_pivot
            + overlap_upper_bounds(upper, y._replace(starts=middle + 1), depth - 1)
        )
    return bounds


def _count_overlaps(x: TokenSets, y: TokenSets) -> np.ndarray:
    """Count shared tokens by sorting both sides' (pair index, hash) keys and counting adjacent duplicates."""

    def pack_keys(sets: TokenSets) -> np.ndarray:
        hashes = sets.tokens[ranges(sets.starts, sets.sizes)] & ((1 << HASH_BITS) - 1)
        return np.repeat(np.arange(len(sets.starts)) << HASH_BITS, sets.sizes) | hashes

    counts = np.zeros(len(x.starts), np.int64)
    for batch in (
        slice(start, start + _PAIRS_PER_SORT)
        for start in range(0, len(counts), _PAIRS_PER_SORT)
    ):
        keys = np.sort(
            np.concatenate([pack_keys(x.take(batch)), pack_keys(y.take(batch))])
        )
        shared = keys[1:][keys[1:] == keys[:-1]]
        counts[batch] = np.bincount(
            (shared >> HASH_BITS) % _PAIRS_PER_SORT, minlength=len(counts[batch])
        )
    return counts
