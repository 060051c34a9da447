"""Detect benchmark contamination by finding passages from benchmark questions and answers in a corpus.

Texts are normalised to words: runs of digits, letters (A to Z lower-cased) and non-ASCII characters. Every n-gram of
`window_words` consecutive words in an item is a pattern, and a shorter item is a single pattern. All patterns are
compiled into one Aho-Corasick automaton, which workers on the same host share through a memory-mapped file. Each
document is scanned once in its input partition, and matches are mapped back to character offsets in the original
text. Documents are never shuffled or written out.

A null text has no words, and an item without words matches nothing. Rows with the same `item_id` form one item, and a
null `item_id` is treated as the empty string. Each document is checked on its full text alone, regardless of its other
columns or of null or duplicate ids. An empty benchmark matches nothing, and an empty corpus returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays
from heliotrip.llm.aho_corasick import Automaton
from heliotrip.llm.frames import select_document_columns
from heliotrip.llm.shared_files import SharedFile
from heliotrip.llm.tasks import make_arrow_udf
from heliotrip.llm.words import ALPHANUMERIC, Words

_SPANS_SCHEMA = (
    "array<struct<first_word: long, last_word: long, start: long, end: long>>"
)
_HITS_SCHEMA = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items: a DataFrame with an `item_id`, and the names of its question and answer columns.

    Building the automaton takes up to 40 times the items' size in driver memory, and half as much on each executor's
    disk. Benchmarks larger than `max_bytes` are therefore rejected unless the limit is raised explicitly.
    """

    items: DataFrame
    columns: Sequence[str] = ("text",)
    window_words: int = 10
    max_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise SettingsError("a window needs at least one word")

    def texts(self) -> pa.Table:
        """Collect the distinct (`item_id`, `text`) pairs into an Arrow table."""
        item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
        text = explode(
            array(*(self.items[name].cast("string") for name in self.columns))
        ).alias("text")
        texts = (
            self.items.select(item_id, text).where(col("text").isNotNull()).distinct()
        )
        total_bytes = (
            texts.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0]
            or 0
        )
        if total_bytes > self.max_bytes:
            raise SettingsError(
                f"the benchmark has {total_bytes} bytes; raise max_bytes if there is memory for its automaton"
            )
        return texts.toArrow()


def find_contamination(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted as strings) and `spans` for every input row.

    `n_hit` counts the words covered by a matching n-gram. Each span merges overlapping matches, and holds the indices
    `first_word` and `last_word` and the offsets `start` and `end`, where `text[start:end]` is the matched passage.
    """
    hits_df = _with_hits(select_document_columns(docs), benchmark).select(
        "row.doc_id", "hits.*"
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.last_word - span.first_word + 1,
    )
    return hits_df.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        sort_array("item_ids").alias("item_ids"),
        "spans",
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows that contain any benchmark n-gram, preserving all columns."""
    return _with_hits(docs, benchmark).where(size("hits.spans") == 0).select("row.*")


def _with_hits(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    matcher = SharedFile(
        docs.sparkSession,
        _BenchmarkMatcher(benchmark.texts(), benchmark.window_words),
        "automaton",
    )
    hits = make_arrow_udf(lambda texts: matcher.mapped().match(texts), _HITS_SCHEMA)(
        col("row.text").cast("string")
    )
    return docs.select(struct("*").alias("row")).withColumn("hits", hits)


class _BenchmarkMatcher:
    """An n-gram matcher holding the benchmark's automaton, vocabulary and mapping from patterns to source items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded_words = pc.dictionary_encode(words.strings())
        encoded_ids = pc.dictionary_encode(items["item_id"].combine_chunks())
        n_words = np.diff(words.offsets)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        lengths = np.repeat(np.minimum(n_words, window_words), n_windows)
        self._vocabulary = encoded_words.dictionary
        self._item_ids = encoded_ids.dictionary
        self._automaton = Automaton(
            encoded_words.indices.to_numpy(),
            arrays.ranges(words.offsets[:-1], n_windows),
            lengths,
        )
        self._sources = np.unique(
            self._automaton.pattern_states << 32
            | np.repeat(encoded_ids.indices.to_numpy(), n_windows)
        )

    def match(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, ALPHANUMERIC)
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        # Insert an out-of-vocabulary sentinel after each text so that matches cannot cross text boundaries.
        ends, states = self._automaton.scan(np.insert(symbols, words.offsets[1:], -1))
        rows = (
            np.searchsorted(words.offsets + np.arange(len(texts) + 1), ends, "right")
            - 1
        )
        first_words, last_words = arrays.merge_spans(
            ends - rows - self._automaton.depths(states) + 1, ends - rows
        )
        return arrays.make_struct_array(
            n_words=np.diff(words.offsets),
            spans=_to_source_spans(words, first_words, last_words),
            item_ids=self._items_found(rows, states, len(texts)),
        )

    def _items_found(
        self, rows: np.ndarray, states: np.ndarray, n_texts: int
    ) -> pa.Array:
        row_state_keys = np.unique(rows << 32 | states)
        starts, ends = (
            np.searchsorted(self._sources, (row_state_keys & 0xFFFFFFFF) + step << 32)
            for step in (0, 1)
        )
        item_indices = self._sources[arrays.ranges(starts, ends - starts)] & 0xFFFFFFFF
        row_item_keys = np.unique(
            np.repeat(row_state_keys >> 32, ends - starts) << 32 | item_indices
        )
        offsets = np.searchsorted(row_item_keys >> 32, np.arange(n_texts + 1))
        return arrays.pack_lists(
            self._item_ids.take(row_item_keys & 0xFFFFFFFF), offsets
        )


def _to_source_spans(
    words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> pa.Array:
    """Convert sorted ranges of batch-wide word indices to per-text spans with word and character offsets."""
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    offsets = np.searchsorted(first_words, words.offsets)
    rows = arrays.offsets_to_row_indices(offsets)
    text_starts = to_char_offsets(words.text_offsets[rows])
    spans = arrays.make_struct_array(
        first_word=first_words - words.offsets[rows],
        last_word=last_words - words.offsets[rows],
        start=to_char_offsets(words.starts[first_words]) - text_starts,
        end=to_char_offsets(words.ends[last_words]) - text_starts,
    )
    return arrays.pack_lists(spans, offsets)
