"""Binary token file format that supports random access to documents without an uncompressed offset table.

    token ids   all documents' token ids concatenated, as little-endian unsigned integers of 2 or 4 bytes
    boundaries  Elias-Fano: each document's starting token offset, followed by the end offset of the last
    doc ids     Elias-Fano: ascending document ids, relative to the first. Documents with a null id come after these
    footer      token count, first document id, byte sizes of the two sequences, token id width, magic bytes

The token ids come first, so a trainer can memory-map the file as a plain array.
"""

from __future__ import annotations

import struct
from bisect import bisect_left

import numpy as np
import pyarrow as pa

from heliotrip.errors import StoreError
from heliotrip.llm import elias_fano
from heliotrip.llm.arrays import lengths_to_offsets

_FOOTER = struct.Struct("<QqIII8s")
_MAGIC_BYTES = b"HTTOKEN1"


class TokenFileWriter:
    """Streams documents to an open file. Documents must be added in ascending id order, with nulls last."""

    def __init__(self, stream: pa.NativeFile, id_bytes: int) -> None:
        self._stream, self._id_bytes = stream, id_bytes
        self._names = [np.zeros(0, np.int64)]
        self._lengths = [np.zeros(0, np.int64)]
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append a batch of documents, given their concatenated token ids and per-document token counts."""
        self._stream.write(token_ids.astype(f"<u{self._id_bytes}").tobytes())
        self._names.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_docs += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the document boundaries, document ids and footer."""
        doc_ids = np.concatenate(self._names)
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        boundaries = elias_fano.encode(
            lengths_to_offsets(np.concatenate(self._lengths))
        )
        encoded_doc_ids = elias_fano.encode((doc_ids - first_doc_id).view(np.uint64))
        footer = _FOOTER.pack(
            self.n_tokens,
            first_doc_id,
            len(boundaries),
            len(encoded_doc_ids),
            self._id_bytes,
            _MAGIC_BYTES,
        )
        self._stream.write(boundaries + encoded_doc_ids + footer)


class TokenFileReader:
    """Random-access reader for an open token file. Documents are indexed from 0 in write order."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer = source.read_at(_FOOTER.size, max(source.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC_BYTES):
            raise StoreError("this is not a finished token file")
        n_tokens, self._first_name, boundary_bytes, doc_id_bytes, self._id_bytes, _ = (
            _FOOTER.unpack(footer)
        )
        if (
            n_tokens * self._id_bytes + boundary_bytes + doc_id_bytes + _FOOTER.size
            != source.size()
        ):
            raise StoreError(
                "this token file does not have the size that its footer states"
            )
        sequences = source.read_at(
            boundary_bytes + doc_id_bytes, n_tokens * self._id_bytes
        )
        self._boundaries = elias_fano.EliasFano(sequences[:boundary_bytes])
        self._names = elias_fano.EliasFano(sequences[boundary_bytes:])

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, end: int) -> np.ndarray:
        """Return the starting token offset of each document in `[start, end)`, plus the end offset of the last."""
        return self._boundaries.take(np.arange(start, end + 1)).view(np.int64)

    def doc_ids(self, start: int, end: int) -> pa.Array:
        """Return the ids of the documents in `[start, end)`."""
        non_null_ids = (
            self._names.take(np.arange(start, min(end, len(self._names)))).view(
                np.int64
            )
            + self._first_name
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(end - start - len(non_null_ids), pa.int64()),
            ]
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at token offsets `[start, end)`."""
        content = self._source.read_at(
            (end - start) * self._id_bytes, start * self._id_bytes
        )
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def document(self, index: int) -> np.ndarray:
        """Read the token ids of the document at `index`."""
        return self.ids(*self.offsets(index, index + 1))

    def first_from(self, token_offset: int) -> int:
        """Return the index of the first document starting at or after `token_offset`, or `len(self)` if none does."""
        return bisect_left(
            range(len(self)),
            token_offset,
            key=lambda index: self.offsets(index, index)[0],
        )
