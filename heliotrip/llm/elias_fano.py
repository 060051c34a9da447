"""Elias-Fano encoding of a non-decreasing sequence, with random access via select queries.

For n values up to u, the low floor(log2(u / n)) bits of each value are stored verbatim. The high bits are unary-coded
in a bit vector, where value i sets bit `high + i`. This takes at most 2 + ceil(log2(u / n)) bits per value. Reading
value i requires locating the i-th set bit, starting from an index of the 32-bit position of every 256th set bit.

Vigna, "Quasi-Succinct Indices", WSDM 2013.
"""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE_INTERVAL = 256
# Header fields: value count, number of low bits per value, and number of 64-bit words in the bit vector.
_HEADER = struct.Struct("<III")
_MAX_VALUES = 1 << 30


def encode(values: np.ndarray) -> bytes:
    """Encode sorted unsigned integers as a header, bit vector, select samples and low bits, all little-endian."""
    values, count = np.asarray(values, np.uint64), len(values)
    if count > _MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(
            f"Elias-Fano coding needs at most {_MAX_VALUES} values that never decrease"
        )
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    set_positions = (values >> width).astype(np.int64) + np.arange(count)
    high = np.zeros((set_positions.max(initial=0) // 64 + 1) * 64, bool)
    high[set_positions] = True
    sections = [
        np.packbits(high, bitorder="little"),
        set_positions[::_SAMPLE_INTERVAL].astype("<u4"),
        np.packbits(_unpack_bits(values)[:, :width], bitorder="little"),
    ]
    return _HEADER.pack(count, width, len(high) // 64) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """A view of an encoded sequence that decodes values on demand."""

    def __init__(self, encoded: bytes) -> None:
        self._count, self._width, n_words = _HEADER.unpack_from(encoded)
        self._high = np.frombuffer(encoded, "<u8", n_words, _HEADER.size)
        samples_offset = _HEADER.size + self._high.nbytes
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _SAMPLE_INTERVAL), samples_offset
        )
        self._low = np.frombuffer(encoded, np.uint8)[
            samples_offset + self._samples.nbytes :
        ]

    def __len__(self) -> int:
        return self._count

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self._count)).any():
            raise IndexError(f"the sequence has {self._count} values")
        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        low = (
            (self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1)
            << np.arange(self._width)
        ).sum(axis=1)
        return (self._select(indices) - indices).astype(
            np.uint64
        ) << self._width | low.astype(np.uint64)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given zero-based ranks."""
        samples = self._samples[ranks // _SAMPLE_INTERVAL].astype(np.uint64)
        word_idx = (samples >> 6).astype(np.int64)
        to_skip = ranks % _SAMPLE_INTERVAL
        words = self._high[word_idx] >> (samples & 63) << (samples & 63)
        pending = np.arange(len(ranks))
        while len(
            pending := pending[np.bitwise_count(words[pending]) <= to_skip[pending]]
        ):
            to_skip[pending] -= np.bitwise_count(words[pending])
            word_idx[pending] += 1
            words[pending] = self._high[word_idx[pending]]
        return 64 * word_idx + (
            _unpack_bits(words).cumsum(axis=1, dtype=np.uint8) <= to_skip[:, None]
        ).sum(axis=1)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
