"""Most-significant-digit (MSD) radix sort of suffixes, limited to their first `depth` bytes.

A window is a suffix truncated to that depth. Its first digit is its anchor: the hash and position of its minimiser,
a substring determined only by the window's content. Equal windows have equal anchors, as do most adjacent windows,
so a run of adjacent windows can be shuffled to its bucket as one text segment. The remaining digits are the window's
bytes, eight at a time, so windows that share a bucket after the last pass are byte-for-byte identical.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from heliotrip.llm.arrays import (
    uint64_prefix_keys,
    splitmix64,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
    run_offsets,
)

_DIGIT_BYTES = 8
MIN_DEPTH = 20


@dataclass(frozen=True)
class AnchorRuns:
    """Runs of consecutive windows that share an anchor."""

    row: np.ndarray  # index of the text containing the run
    start: np.ndarray  # offset of the run's first window in that text
    count: np.ndarray  # number of windows in the run
    anchor: np.ndarray  # hash of the anchor
    lead: np.ndarray  # offset of the anchor in the first window

    def where(self, selection: np.ndarray) -> AnchorRuns:
        """Select runs by boolean mask or index array."""
        return AnchorRuns(*(field[selection] for field in vars(self).values()))

    def parts(self, window_mask: np.ndarray) -> AnchorRuns:
        """Return the sub-runs selected by `window_mask`, which has one flag per window in order."""
        offsets = lengths_to_offsets(self.count)
        is_run_start = mark_run_starts(window_mask)
        is_run_start[offsets[:-1]] = True
        boundaries = run_offsets(is_run_start)
        run_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        shift = boundaries[:-1] - offsets[run_indices]
        parents = self.where(run_indices)
        sub_runs = AnchorRuns(
            parents.row,
            parents.start + shift,
            np.diff(boundaries),
            parents.anchor,
            parents.lead - shift,
        )
        return sub_runs.where(window_mask[boundaries[:-1]])


def get_anchor_length(depth: int) -> int:
    """Return the anchor length in bytes. Longer anchors match by chance less often; shorter ones give longer runs."""
    return depth * 2 // 5 // _DIGIT_BYTES * _DIGIT_BYTES


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> AnchorRuns:
    """Group all windows of the given texts into runs that share an anchor."""
    digits = uint64_prefix_keys(data)
    n_candidates = depth - get_anchor_length(depth) + 1
    # Compute a sliding minimum by doubling. The low bits hold the position, so ties resolve to the leftmost.
    min_hashes = digits * 0x9E3779B97F4A7C15 & 0xFFFFFFFF00000000 | np.arange(
        len(data), dtype=np.uint64
    )
    width = 1
    while step := min(width, n_candidates - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step

    n_windows = np.maximum(np.diff(offsets) - depth + 1, 0)
    window_starts = ranges(offsets[:-1], n_windows)
    minimisers = min_hashes[window_starts]
    boundaries = run_offsets(mark_run_starts(minimisers))
    run_starts = window_starts[boundaries[:-1]]
    anchor_starts = (minimisers[boundaries[:-1]] & 0xFFFFFFFF).view(np.int64)
    anchor = np.zeros(len(anchor_starts), np.uint64)
    for digit_offset in range(0, get_anchor_length(depth), _DIGIT_BYTES):
        anchor = splitmix64(anchor ^ digits[anchor_starts + digit_offset])
    row = np.searchsorted(offsets, run_starts, "right") - 1
    return AnchorRuns(
        row,
        run_starts - offsets[row],
        np.diff(boundaries),
        anchor.view(np.int64),
        anchor_starts - run_starts,
    )


def flag_duplicate_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    base_offsets: np.ndarray,
    runs: AnchorRuns,
    depth: int,
) -> np.ndarray:
    """Flag each window in `runs` that duplicates an earlier one. `base_offsets` holds each text's corpus position."""
    positions = ranges(offsets[runs.row] + runs.start, runs.count)
    anchor_ids = np.unique(runs.anchor, return_inverse=True)[1]
    first_digits = ranges((anchor_ids + 1) * depth - runs.lead, runs.count)
    indices, is_group_start = group_equal_suffixes(data, positions, first_digits, depth)

    corpus_pos = ranges(base_offsets[runs.row] + runs.start, runs.count)[indices]
    group_offsets = run_offsets(is_group_start)
    is_duplicate = np.zeros(len(positions), bool)
    is_duplicate[indices] = corpus_pos > np.repeat(
        np.minimum.reduceat(corpus_pos, group_offsets[:-1]), np.diff(group_offsets)
    )
    return is_duplicate


def group_equal_suffixes(
    data: np.ndarray, positions: np.ndarray, first_digits: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes at `positions` by their first `depth` bytes.

    Return the indices of non-unique suffixes in sorted order, and a mask marking the start of each equal group.
    Singleton buckets are dropped immediately, and a bucket is only re-sorted when the current digit splits it.
    """
    digits = uint64_prefix_keys(data)
    indices = np.argsort(first_digits, kind="stable")
    indices, is_group_start = _drop_singleton_groups(
        indices, mark_run_starts(first_digits[indices])
    )
    active_positions = positions[indices]
    # The last digit overlaps the previous one so that bytes beyond `depth` are never compared.
    for digit_offset in [
        *range(0, depth - _DIGIT_BYTES, _DIGIT_BYTES),
        depth - _DIGIT_BYTES,
    ]:
        digit = digits[digit_offset:][active_positions]
        split_points = np.flatnonzero(mark_run_starts(digit) & ~is_group_start)
        if not len(split_points):
            continue
        bucket_offsets = run_offsets(is_group_start)
        split_buckets = np.unique(
            np.searchsorted(bucket_offsets, split_points, "right") - 1
        )
        sizes = bucket_offsets[split_buckets + 1] - bucket_offsets[split_buckets]
        slots = ranges(bucket_offsets[split_buckets], sizes)
        order = slots[np.lexsort((digit[slots], np.repeat(split_buckets, sizes)))]
        indices[slots] = indices[order]
        is_group_start[slots] |= mark_run_starts(digit[order])
        indices, is_group_start = _drop_singleton_groups(indices, is_group_start)
        active_positions = positions[indices]
    return indices, is_group_start


def _drop_singleton_groups(
    indices: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    not_singleton = ~(is_group_start & np.roll(is_group_start, -1))
    return indices[not_singleton], is_group_start[not_singleton]
