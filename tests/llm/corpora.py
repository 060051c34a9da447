"""Small synthetic corpora for tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Docs = Sequence[tuple[int | None, str | None]]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key owner node size digest tokens cut hits spans ids score shard slot tie origin findings host rule a.b "
    "first level leaf proof position word n signature record paths layout formatted offset"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text with a skewed word distribution and some accented words."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(f"{'wéx'[word_id % 3]}{word_id}" for word_id in word_ids)


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a copy of `text` with `n_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def make_edge_case_rows() -> Docs:
    """Return rows covering nulls, empty, blank and very long texts, duplicate rows, and duplicate and extreme IDs."""
    return [
        (900_001, None),
        (900_002, ""),
        (900_003, " \t\r\n\x0b\x0c "),
        (900_004, "One"),
        (900_005, "ONE"),
        (900_006, "Ünïcode 漢字 😀 no break \x00 nul it's <|endoftext|>  \n"),
        (900_007, generate_text(907, 60)),
        (900_007, generate_text(907, 60)),
        (900_008, generate_text(908, 50)),
        (900_008, generate_text(909, 50)),
        (None, generate_text(910, 50)),
        (None, generate_text(908, 50)),
        (None, None),
        (900_009, generate_text(911, 40_000)),
        (900_010, "a" * 70_000),
        (-(1 << 62), generate_text(912, 30)),
        ((1 << 63) - 2, generate_text(913, 30)),
    ]


def make_docs_df(
    spark: SparkSession,
    rows: Docs,
    column_names: Sequence[str] = ("doc_id", "text"),
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from (id, text) rows."""
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array([row[1] for row in rows], pa.string()),
    ]
    return spark.createDataFrame(
        pa.table(columns, names=list(column_names))
    ).repartition(partitions)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def to_multiset(rows: DataFrame | Iterable[Sequence[object]]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_vocabulary_path(filename: str) -> str:
    """Return the path to a public tokenizer's vocabulary file."""
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"
