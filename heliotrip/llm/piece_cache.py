"""Encode each distinct text piece once and store its token ids in a compact, size-bounded cache."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from heliotrip.llm.arrays import pack_lists

CACHE_BYTES = 24 << 20
# Each lookup scans the whole cache, so batch about this much text per lookup.
LOOKUP_BYTES = 4 << 20


class PieceCache:
    """An LRU cache mapping text pieces to token ids.

    Pieces from the latest lookup move to the front, and the least recently used are evicted from the end.
    """

    def __init__(self, max_bytes: int = CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        pieces: pa.Array,
        offsets: np.ndarray,
        encode_misses: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return each text's token ids, given all pieces in order and the offset of each text's first piece."""
        dict_encoded = pc.dictionary_encode(pieces)
        distinct = dict_encoded.dictionary
        match_indices = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode_misses(distinct.take(misses))]).take(
            cache_indices
        )
        self._remember(distinct, ids, np.flatnonzero(match_indices < 0))

        ids_per_piece = ids.take(dict_encoded.indices)
        return pack_lists(
            ids_per_piece.values, ids_per_piece.offsets.to_numpy()[offsets]
        )

    def _remember(
        self, pieces: pa.Array, ids: pa.Array, unused_indices: np.ndarray
    ) -> None:
        pieces = pa.concat_arrays([pieces, self._pieces.take(unused_indices)])
        ids = pa.concat_arrays([ids, self._ids.take(unused_indices)])
        entry_bytes = (
            pc.binary_length(pieces).to_numpy()
            + 4 * np.diff(ids.offsets.to_numpy())
            + 8
        )
        n_retained = int(np.searchsorted(np.cumsum(entry_bytes), self._max_bytes))
        self._pieces, self._ids = pieces[:n_retained], ids[:n_retained]
