"""Exact substring deduplication across a corpus.

A byte is removed if it lies in a window of `min_bytes` UTF-8 bytes that also occurs earlier: in a document with a
smaller id, or earlier in the same one. Windows never cross documents, may overlap, and are matched on the original input.

The windows are deduplicated with a distributed radix sort (see `suffix_sort`):

1. Count the anchors (first radix digits). A window in a singleton bucket is unique, so its bytes are not shuffled.
2. Each task sorts and deduplicates its remaining windows locally, so even a passage found in a third of all
   documents is shuffled only once per slice of text.
3. Repartition each slice's first occurrences by anchor and sort them to the full depth.

Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows
with the same id and text count as one document and get the same result. Texts shorter than a window are unchanged,
long texts are searched in full, other columns are ignored, and an empty input produces no rows.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays
from heliotrip.llm.census import find_duplicate_keys
from heliotrip.llm.frames import select_document_columns
from heliotrip.llm.suffix_sort import (
    MIN_DEPTH,
    AnchorRuns,
    get_anchor_length,
    find_anchor_runs,
    flag_duplicate_windows,
)
from heliotrip.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch
from heliotrip.sources.scratch import materialise, workspace

# Skew threshold: a bucket with more runs than this (e.g. a common line) is split by the hash of each full window.
CROWDED_RUNS = 1024

_SEGMENT_SCHEMA = "doc_id long, owner long, start long, count long, anchor long, lead long, bytes binary"
_REPEAT_SCHEMA = "doc_id long, owner long, start long, count long"
_DEDUP_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def find_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the merged duplicate `spans` (start, end) and the `kept` bytes for each input row.

    Spans are byte offsets and may split a character, so `kept` is not necessarily valid UTF-8.
    """
    deduped_df = _with_repeats_removed(
        select_document_columns(docs), min_bytes, whole_characters=False
    )
    n_bytes = coalesce(octet_length("row.text"), lit(0)).cast("long")
    return deduped_df.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "cut.spans", "cut.kept"
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove duplicate passages from `text`, preserving all other columns.

    A character is removed entirely if any of its bytes is removed. Documents left with no text are dropped, but
    those that were already empty or null are returned unchanged.
    """
    is_unchanged = size("cut.spans") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("cut.kept").cast("string"))
    deduped_df = _with_repeats_removed(docs, min_bytes, whole_characters=True).where(
        is_unchanged | (length("cut.kept") > 0)
    )
    return deduped_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _document_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string")).alias(
        "owner"
    )


def _with_repeats_removed(
    docs: DataFrame, depth: int, whole_characters: bool
) -> DataFrame:
    if depth < MIN_DEPTH:
        raise SettingsError(f"a repeated passage must have at least {MIN_DEPTH} bytes")
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), _document_hash()
    ).alias("key")
    joined_df = docs.select(join_key, struct("*").alias("row")).join(
        _find_repeated_spans(docs, depth), "key", "left"
    )
    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    dedup_udf = make_arrow_udf(
        partial(_remove_spans, whole_characters), _DEDUP_RESULT_SCHEMA
    ).asNondeterministic()
    return joined_df.select(
        "row",
        dedup_udf(col("row.text").cast("string"), "spans.start", "spans.end").alias(
            "cut"
        ),
    )


def _find_repeated_spans(docs: DataFrame, depth: int) -> DataFrame:
    """Return the `key` and unmerged duplicate `spans` of each document that contains duplicate windows."""
    texts = (
        select_document_columns(docs)
        .where(octet_length("text") >= depth)
        .select("doc_id", _document_hash(), "text")
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    expected_runs = 2 * n_bytes // (depth - get_anchor_length(depth))
    with workspace(docs.sparkSession, "suffixes") as save:
        shared_anchors = save(
            find_duplicate_keys(texts, partial(_compute_anchors, depth), expected_runs),
            "shared-anchors",
        )
        candidates = texts.join(
            shared_anchors.groupBy("owner").agg(collect_set("key").alias("shared")),
            "owner",
        )
        segments = save(
            map_batches(
                candidates, partial(_dedupe_within_slices, depth), _SEGMENT_SCHEMA
            ),
            "pieces",
        )

        hot_anchors = shared_anchors.where(col("total") > CROWDED_RUNS).select(
            col("key").alias("anchor"), "total"
        )
        hot_anchors = save(hot_anchors.hint("rebalance"), "crowded")
        bucketed = _split_hot_anchors(
            segments.where(col("bytes").isNotNull()), hot_anchors, depth
        )
        bucketed = bucketed.repartition("anchor").sortWithinPartitions(
            "anchor", asc_nulls_last("doc_id"), "owner", "start"
        )
        duplicates = map_batches(
            bucketed, partial(_find_repeats_in_buckets, depth), _REPEAT_SCHEMA
        )
        duplicates = duplicates.unionByName(
            segments.where(col("bytes").isNull()).select(*duplicates.columns)
        )

        span = struct("start", (col("start") + col("count") + depth - 1).alias("end"))
        spans = duplicates.groupBy("doc_id", "owner").agg(
            collect_set(span).alias("spans")
        )
        return materialise(
            spans.select(struct("doc_id", "owner").alias("key"), "spans"), "repeats"
        )


def _split_hot_anchors(
    segments: DataFrame, hot_anchors: DataFrame, depth: int
) -> DataFrame:
    """Explode segments with hot anchors into single windows, each keyed by the hash of all its bytes."""

    def replace_if_hot(value: Column, name: str) -> Column:
        return when(col("total").isNotNull(), value).otherwise(col(name)).alias(name)

    last_offset = (
        when(col("total").isNotNull(), col("count") - 1).otherwise(0).cast("int")
    )
    window = substring("bytes", col("skip") + 1, depth)
    return (
        segments.join(hot_anchors, "anchor", "left")
        .withColumn("skip", explode(sequence(lit(0), last_offset)))
        .select(
            "doc_id",
            "owner",
            (col("start") + col("skip")).alias("start"),
            replace_if_hot(xxhash64(window), "anchor"),
            replace_if_hot(lit(0), "lead"),
            replace_if_hot(window, "bytes"),
        )
    )


def _compute_anchors(depth: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    runs = find_anchor_runs(*arrays.unpack_bytes(texts), depth)
    return runs.anchor, np.searchsorted(runs.row, np.arange(len(texts) + 1))


def _dedupe_within_slices(depth: int, batches: Batches) -> Batches:
    """Yield runs of windows with shared anchors. `bytes` is set for a slice's first occurrences and null otherwise."""
    for batch in rebatch(batches, "text"):
        data, offsets = arrays.unpack_bytes(batch["text"])
        runs = find_anchor_runs(data, offsets, depth)
        runs = runs.where(
            pc.is_in(pa.array(runs.anchor), batch["shared"].flatten()).to_numpy(
                zero_copy_only=False
            )
        )
        is_duplicate = flag_duplicate_windows(
            data, offsets, _compute_document_offsets(batch), runs, depth
        )

        originals = runs.parts(~is_duplicate)
        duplicates = runs.parts(is_duplicate)
        lengths = originals.count + depth - 1
        content = data[arrays.ranges(offsets[originals.row] + originals.start, lengths)]
        for part, text in (
            (originals, arrays.pack_bytes(content, arrays.lengths_to_offsets(lengths))),
            (duplicates, pa.nulls(len(duplicates.row), pa.binary())),
        ):
            fields = {
                "start": part.start,
                "count": part.count,
                "anchor": part.anchor,
                "lead": part.lead,
                "bytes": text,
            }
            yield _build_document_batch(batch, part.row, fields)


def _find_repeats_in_buckets(depth: int, batches: Batches) -> Batches:
    """Yield the duplicate windows in segments that are sorted by anchor and then by corpus position."""
    carryover: list[pa.RecordBatch] = []
    for incoming in rebatch(batches, "bytes"):
        batch = pa.concat_batches([*carryover, incoming])
        data, offsets = arrays.unpack_bytes(batch["bytes"])
        start, anchor, lead = (
            batch[name].to_numpy() for name in ("start", "anchor", "lead")
        )
        runs = AnchorRuns(
            np.arange(len(batch)),
            np.zeros_like(start),
            np.diff(offsets) - depth + 1,
            anchor,
            lead,
        )
        is_duplicate = flag_duplicate_windows(
            data, offsets, _compute_document_offsets(batch) + start, runs, depth
        )
        duplicates = runs.parts(is_duplicate)
        yield _build_document_batch(
            batch,
            duplicates.row,
            {
                "start": start[duplicates.row] + duplicates.start,
                "count": duplicates.count,
            },
        )

        # The last bucket may continue in the next batch. Only segments with a first occurrence need to carry over.
        has_first_occurrence = (
            arrays.row_sums(~is_duplicate, arrays.lengths_to_offsets(runs.count)) > 0
        )
        carryover = [batch.filter(has_first_occurrence & (anchor == anchor[-1]))]


def _compute_document_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return a base offset per row that preserves document order, spaced so that a byte position can be added."""
    has_null_id = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    sort_keys = (
        batch["owner"].to_numpy(),
        batch["doc_id"].fill_null(0).to_numpy(),
        has_null_id,
    )
    order = np.lexsort(sort_keys)
    base_offsets = np.empty(len(batch), np.int64)
    base_offsets[order] = (
        np.cumsum(arrays.mark_run_starts(*(key[order] for key in sort_keys))) << 32
    )
    return base_offsets


def _build_document_batch(
    batch: pa.RecordBatch, indices: np.ndarray, fields: dict[str, object]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(indices),
            "owner": batch["owner"].take(indices),
            **fields,
        }
    )


def _remove_spans(
    whole_characters: bool, texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
) -> pa.Array:
    data, offsets = arrays.unpack_bytes(texts)
    (starts, span_offsets), (ends, _) = arrays.unpack_lists(
        span_starts
    ), arrays.unpack_lists(span_ends)
    row = arrays.offsets_to_row_indices(span_offsets)
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[offsets[row] + starts]
            ends = ends + is_continuation[offsets[row] + ends]

    starts, ends = arrays.merge_spans((row << 32) + starts, (row << 32) + ends)
    row = starts >> 32
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    span_offsets = np.searchsorted(row, np.arange(len(offsets)))
    remaining_bytes = np.delete(
        data, arrays.ranges(offsets[row] + starts, ends - starts)
    )
    return arrays.make_struct_array(
        spans=arrays.pack_lists(
            arrays.make_struct_array(start=starts, end=ends), span_offsets
        ),
        kept=arrays.pack_bytes(
            remaining_bytes,
            offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets],
        ),
    )
