"""Vectorised word tokenisation and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliotrip.llm.arrays import (
    uint64_prefix_keys,
    splitmix64,
    lengths_to_offsets,
    pack_bytes,
    ranges,
    offsets_to_row_indices,
    mark_run_starts,
    unpack_bytes,
)

# Lookup tables of the bytes allowed in a word, one per tokenisation rule. Both accept all non-ASCII characters.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, with ASCII letters lower-cased. Null texts have no words."""

    data: np.ndarray  # concatenated text bytes, with a space after each text
    text_offsets: np.ndarray  # start byte offset of each text
    edges: np.ndarray  # alternating start and exclusive end byte offsets of each word
    offsets: np.ndarray  # index of each text's first word

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Tokenise texts into maximal runs of the bytes allowed by `word_bytes`."""
        lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        data, text_offsets = unpack_bytes(pc.binary_join_element_wise(lowered, "", " "))
        is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(data, text_offsets, edges, np.searchsorted(edges, text_offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        """The start byte offset of each word."""
        return self.edges[::2]

    @property
    def ends(self) -> np.ndarray:
        """The exclusive end byte offset of each word."""
        return self.edges[1::2]

    def strings(self) -> pa.Array:
        """Return the words as a binary array."""
        words_and_separators = pack_bytes(
            self.data, np.append(self.edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self.edges), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash per word by summing its eight-byte chunks, each hashed with its position."""
        n_chunks = (self.ends - self.starts + 7) // 8
        chunk_offsets = lengths_to_offsets(n_chunks)
        chunk_starts = np.repeat(
            self.starts - 8 * chunk_offsets[:-1], n_chunks
        ) + 8 * np.arange(chunk_offsets[-1])
        remaining_bytes = (np.repeat(self.ends, n_chunks) - chunk_starts).astype(
            np.uint64
        )
        chunks = uint64_prefix_keys(self.data)[chunk_starts] >> (
            8 * (8 - np.minimum(remaining_bytes, 8))
        )
        return np.add.reduceat(
            splitmix64(chunks ^ splitmix64(remaining_bytes)), chunk_offsets[:-1]
        )


def build_shingle_sets(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of each text's distinct shingles of `width` words.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    n_words = np.diff(offsets)
    padded_offsets = lengths_to_offsets(n_words + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], n_words)] = word_hashes
    rolling_hashes = padded
    for step in range(1, width):
        rolling_hashes = splitmix64(rolling_hashes[:-1]) + padded[step:]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = rolling_hashes[ranges(padded_offsets[:-1], n_shingles)]
    shingle_offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(shingle_offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = mark_run_starts(shingles, offsets_to_row_indices(shingle_offsets))
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[shingle_offsets]
