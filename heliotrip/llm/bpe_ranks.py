"""A rank-based byte-level BPE vocabulary that encodes pieces as token ids and decodes ids back to bytes."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa

from heliotrip.errors import InputError
from heliotrip.llm import arrays

# Pieces up to this length are merged in vectorised rounds, one merge per piece per round. Longer pieces use a heap.
_SHORT_PIECE_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class MergeRanks:
    """A mapping from tokens to their merge ranks, which also serve as token ids.

    Encoding starts from single bytes and repeatedly merges the adjacent pair that forms the lowest-ranked token,
    until no pair forms a token. Ties go to the leftmost pair.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    @classmethod
    def parse(cls, content: str) -> MergeRanks:
        """Parse the `.tiktoken` format: one base64-encoded token and its rank per line."""
        fields = content.split()
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2], strict=True)
            }
        )

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Pieces must be non-empty."""
        is_long = arrays.get_lengths(pieces) > _SHORT_PIECE_BYTES
        long_ids = pa.array(
            map(self._merge_by_heap, pieces.filter(is_long).to_pylist()),
            pa.list_(pa.int32()),
        )
        ids = pa.concat_arrays(
            [self._merge_in_rounds(pieces.filter(~is_long)), long_ids]
        )
        return ids.take(
            np.where(
                is_long, np.sum(~is_long) + np.cumsum(is_long), np.cumsum(~is_long)
            )
            - 1
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, which may end mid-character. Raise `InputError` for unknown ids."""
        values, offsets = arrays.unpack_lists(ids)
        out_of_range = (values < 0) | (values >= len(self._tokens))
        tokens = self._tokens.take(pa.array(values, mask=out_of_range))
        if tokens.null_count:
            raise InputError(f"{tokens.null_count} ids are not in the vocabulary")
        data, token_offsets = arrays.unpack_bytes(tokens)
        return arrays.pack_bytes(data, token_offsets[offsets])

    @cached_property
    def _tokens(self) -> pa.Array:
        by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    @cached_property
    def _merges(self) -> np.ndarray:
        """The merge lookup table: row 0 holds the sorted keys of all mergeable pairs, and row 1 their merged ranks."""
        ranks = self._ranks
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return np.array([*sorted(merges), (np.iinfo(np.int64).max, _NO_MERGE)]).T.copy()

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._merges
        pair_keys = left << 32 | right
        idx = np.searchsorted(keys, pair_keys)
        return np.where(keys[idx] == pair_keys, ranks[idx], _NO_MERGE)

    def _merge_in_rounds(self, pieces: pa.Array) -> pa.Array:
        """Apply BPE merges in vectorised rounds, starting with the longest pieces.

        Pieces with the same token count form one matrix. Pieces that merge a pair move on to the next round's matrix,
        which has one column fewer.
        """
        data, offsets = arrays.unpack_bytes(pieces)
        sizes = np.diff(offsets)
        result = np.full(len(data), -1, np.int32)
        max_width = int(sizes.max(initial=1))
        starts = np.zeros(0, np.int64)
        ids = np.zeros((0, max_width), np.int64)
        pair_ranks = np.zeros((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_starts = offsets[:-1][sizes == width]
            columns = np.arange(width)
            new_ids = self._byte_ids[data[new_starts[:, None] + columns]]
            new_ranks = np.pad(
                self._joined(new_ids[:, :-1], new_ids[:, 1:]),
                ((0, 0), (0, 1)),
                constant_values=_NO_MERGE,
            )
            starts = np.append(starts, new_starts)
            ids = np.vstack([ids, new_ids])
            pair_ranks = np.vstack([pair_ranks, new_ranks])

            merge_idx = pair_ranks.argmin(axis=1)
            merged_ids = pair_ranks[np.arange(len(merge_idx)), merge_idx]
            can_merge = merged_ids != _NO_MERGE
            result[starts[~can_merge, None] + columns] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_idx[:, None])
            starts = starts[can_merge]
            merge_idx = merge_idx[can_merge]
            merged_ids = merged_ids[can_merge]
            ids = ids[keep_mask].reshape(len(merge_idx), width - 1)
            pair_ranks = pair_ranks[keep_mask].reshape(len(merge_idx), width - 1)
            ids[np.arange(len(merge_idx)), merge_idx] = merged_ids
            for left in (merge_idx - 1, merge_idx):
                rows = np.flatnonzero((left >= 0) & (left < width - 2))
                pair_ranks[rows, left[rows]] = self._joined(
                    ids[rows, left[rows]], ids[rows, left[rows] + 1]
                )
        return arrays.pack_lists(
            result[result >= 0], arrays.lengths_to_offsets(result >= 0)[offsets]
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece, using a linked list of token offsets and a min-heap of candidate merges."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                if (
                    rank := self._ranks.get(piece[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(
                        candidates, (rank, start, middle, token_ends[middle])
                    )

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
