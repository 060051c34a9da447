"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks, which are shuffled across tasks and pre-tokenised in parallel.
A chunk may start in the middle of a pre-token, so its leading boundaries can be wrong. Because the regex has no
lookbehind, once a boundary matches one from the scan of the preceding text, all later boundaries are correct.
The chunks are stitched together at that boundary, and the pre-tokens are then encoded as token ids. A text that fits
in a single chunk needs no stitching and is encoded without a shuffle.

The token ids are identical to those from a single pass over the whole text. Special tokens are not supported.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    first,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from heliotrip.errors import SettingsError
from heliotrip.llm.bpe_ranks import MergeRanks
from heliotrip.llm.frames import select_document_columns
from heliotrip.llm.piece_cache import LOOKUP_BYTES, PieceCache
from heliotrip.llm.pre_tokens import PreTokeniser
from heliotrip.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch
from heliotrip.sources.files import Location

# Truncating a text only affects boundaries within this many characters of the end, e.g. "'ll" becomes "'" and "l".
_BOUNDARY_MARGIN_CHARS = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings: a chunk starts every `stride` characters and overlaps the next by `overlap` characters."""

    stride: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if self.stride < 1 or self.overlap < 0:
            raise SettingsError(
                "chunks need a positive stride, and an overlap that is not negative"
            )

    def cut(self, text: str) -> list[str]:
        """Split a text into overlapping chunks."""
        return [
            text[start : start + self.stride + self.overlap]
            for start in range(0, len(text), self.stride)
        ]

    def stitch(
        self, splitter: PreTokeniser, chunks: list[str], boundaries: list[list[int]]
    ) -> list[str]:
        """Reassemble the original text's pre-tokens from its `chunks` and the `sure_boundaries` of each chunk.

        If adjacent chunks share no boundary in their overlap (e.g. a pre-token is longer than the overlap), fall back
        to scanning the full text until the boundaries realign.
        """
        text = "".join(chunk[: self.stride] for chunk in chunks)
        pattern, merged_boundaries = splitter.pattern_for(text), [0]
        while (position := merged_boundaries[-1]) < len(text):
            chunk_idx, offset = divmod(position, self.stride)
            chunk_boundaries = boundaries[chunk_idx]
            idx = bisect_left(chunk_boundaries, offset)
            if idx + 1 < len(chunk_boundaries) and chunk_boundaries[idx] == offset:
                merged_boundaries += [
                    chunk_idx * self.stride + boundary
                    for boundary in chunk_boundaries[idx + 1 :]
                ]
            else:
                merged_boundaries.append(pattern.match(text, position).end())
        return [text[start:end] for start, end in pairwise(merged_boundaries)]


def sure_boundaries(splitter: PreTokeniser, chunk: str) -> list[int]:
    """Return the pre-token start offsets in a chunk that cannot be affected by the text that follows it."""
    boundaries = list(accumulate(map(len, splitter.split(chunk)), initial=0))
    return boundaries[: bisect_left(boundaries, len(chunk) - _BOUNDARY_MARGIN_CHARS)]


class BytePairCodec:
    """BPE encoder and decoder for a single vocabulary, which is broadcast once."""

    def __init__(self, spark: SparkSession, ranks: MergeRanks) -> None:
        self._encoder = spark.sparkContext.broadcast(_Encoder(ranks))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Create a codec from a `.tiktoken` ranks file. Executors do not need a copy of the file."""
        return cls(spark, MergeRanks.parse(Location(spark, path).read_text()))

    def encode(
        self, docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
    ) -> DataFrame:
        """Return `doc_id` and `ids` (an array of ints) for every input row, including duplicates and null doc ids.

        A null or empty text produces no token ids. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored,
        and empty input returns no rows.
        """
        texts = select_document_columns(docs).withColumn(
            "text", coalesce("text", lit(""))
        )
        fits_one_chunk = octet_length("text") <= chunking.stride + chunking.overlap
        output_schema = "doc_id long, ids array<int>"
        encoded_short = map_batches(
            texts.where(fits_one_chunk),
            partial(_encode_whole_texts, self._encoder),
            output_schema,
        )

        # Key chunks by content hash so that task retries are deterministic and duplicate rows are processed only once.
        long_texts = texts.where(~fits_one_chunk).withColumn(
            "digest", sha2("text", 256)
        )
        chunks = map_batches(
            long_texts,
            partial(_split_into_chunks, chunking),
            "doc_id long, digest string, number long, text string",
        )
        unique_chunks = chunks.groupBy("doc_id", "digest", "number").agg(
            first("text").alias("text"), count("*").alias("copies")
        )
        scanned_chunks = unique_chunks.withColumn(
            "boundaries",
            make_arrow_udf(
                partial(_find_chunk_boundaries, self._encoder), "array<int>"
            )("text"),
        )
        chunks_by_doc = scanned_chunks.groupBy("doc_id", "digest", "copies").agg(
            sort_array(collect_list(struct("number", "text", "boundaries"))).alias(
                "chunks"
            )
        )
        encoded_long = map_batches(
            chunks_by_doc,
            partial(_encode_chunked_texts, self._encoder, chunking),
            output_schema,
        )
        return encoded_short.unionByName(encoded_long)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. A null array produces no bytes.

        The result is binary because a slice of a text's ids may split a multi-byte character.
        """
        encoder = self._encoder
        return make_arrow_udf(
            lambda id_lists: encoder.value.ranks.decode(id_lists), "binary"
        )(ids)


class _Encoder:
    """The broadcast vocabulary and pre-tokeniser. Each Python worker keeps its own cache and reuses it across tasks."""

    def __init__(self, ranks: MergeRanks) -> None:
        self.ranks, self.splitter = ranks, PreTokeniser()
        self._cache = PieceCache()

    def encode(self, pieces_per_text: Iterable[list[str]]) -> pa.Array:
        texts = pa.concat_arrays(
            [pa.array([pieces], pa.list_(pa.binary())) for pieces in pieces_per_text]
        )
        return self._cache.encode(
            texts.values, texts.offsets.to_numpy(), self.ranks.encode_pieces
        )


def _to_python_strings(texts: pa.Array) -> Iterable[str]:
    return (
        text.decode(errors="replace") for text in texts.cast(pa.binary()).to_pylist()
    )


def _encode_whole_texts(encoder: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch(batches, "text", LOOKUP_BYTES):
        ids = encoder.value.encode(
            map(encoder.value.splitter.split, _to_python_strings(batch["text"]))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def _split_into_chunks(chunking: ChunkingConfig, batches: Batches) -> Batches:
    for batch in rebatch(batches, "text"):
        for row_idx, text in enumerate(_to_python_strings(batch["text"])):
            chunks = chunking.cut(text)
            keys = {
                name: pa.repeat(batch[name][row_idx], len(chunks))
                for name in ("doc_id", "digest")
            }
            yield pa.record_batch(
                {**keys, "number": np.arange(len(chunks)), "text": chunks}
            )


def _find_chunk_boundaries(encoder: Broadcast, chunks: pa.Array) -> pa.Array:
    return pa.array(
        map(partial(sure_boundaries, encoder.value.splitter), chunks.to_pylist()),
        pa.list_(pa.int32()),
    )


def _encode_chunked_texts(
    encoder: Broadcast, chunking: ChunkingConfig, batches: Batches
) -> Batches:
    stitch = partial(chunking.stitch, encoder.value.splitter)
    for batch in rebatch(batches, "chunks", LOOKUP_BYTES // chunking.stride + 1):
        ids = encoder.value.encode(
            stitch(
                chunks.values.field("text").to_pylist(),
                chunks.values.field("boundaries").to_pylist(),
            )
            for chunks in batch["chunks"]
        )
        encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        copy_counts = batch["copies"].to_numpy()
        for copy_idx in range(copy_counts.max()):
            yield encoded.filter(copy_counts > copy_idx)
