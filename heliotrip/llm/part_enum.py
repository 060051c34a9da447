"""PartEnum signatures over the characters of words.

A word's character multiset is encoded as a binary vector with one dimension for the first "a", one for the second "a"
and so on. An insertion or deletion flips one bit and a substitution flips two, so words at edit distance 1 are within
Hamming distance 2.

The dimensions are partitioned into groups, and each group into parts. By the pigeonhole principle, some group has at
most `HAMMING_DISTANCE // groups` differing bits, so similar vectors agree on all but that many of its parts. A
signature is the vector's projection onto one such combination of parts. All combinations are enumerated, so similar
vectors always share a signature.

Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays

HAMMING_DISTANCE = 2

_LETTER_BITS = 21


@dataclass(frozen=True)
class PartEnum:
    """The number of groups and parts per group. More parts produce more signatures and fewer false positives."""

    groups: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.groups < 1 or self.parts <= HAMMING_DISTANCE // self.groups:
            raise SettingsError(
                "each group needs more parts than its share of the differing bits"
            )

    def choices(self) -> list[tuple[int, ...]]:
        """Return the part indices covered by each signature. Parts are numbered consecutively across groups."""
        n_matching_parts = self.parts - HAMMING_DISTANCE // self.groups
        groups = (
            range(n * self.parts, (n + 1) * self.parts) for n in range(self.groups)
        )
        return [
            subset
            for group in groups
            for subset in combinations(group, n_matching_parts)
        ]

    def signatures(self, words: pa.Array) -> pa.Array:
        """Return each word's hashed signatures. Collisions can cause false positives but never false negatives."""
        rows, dimensions = _hash_letter_dimensions(words)
        part_indices = dimensions % np.uint64(self.groups * self.parts)
        projections = np.zeros((len(words), self.groups * self.parts), np.uint64)
        np.add.at(projections, (rows, part_indices), arrays.splitmix64(dimensions))

        subset_sums = projections[:, self.choices()].sum(axis=2)
        signatures = arrays.splitmix64(
            subset_sums + np.arange(subset_sums.shape[1], dtype=np.uint64)
        ).view(np.int64)
        return arrays.pack_lists(
            signatures.ravel(), subset_sums.shape[1] * np.arange(len(words) + 1)
        )


def _hash_letter_dimensions(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's row index and a hash of its dimension: (code point, occurrence index in the word)."""
    data, _ = arrays.unpack_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    rows = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).fill_null(0).to_numpy()
    )
    sorted_keys = np.sort(rows << _LETTER_BITS | code_points)
    runs = arrays.run_offsets(arrays.mark_run_starts(sorted_keys))
    occurrence_indices = np.arange(len(sorted_keys)) - np.repeat(
        runs[:-1], np.diff(runs)
    )
    return rows, arrays.splitmix64(
        occurrence_indices << _LETTER_BITS | sorted_keys % (1 << _LETTER_BITS)
    )
