"""Score document quality with an additive model over full-text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring is a single pass with no shuffle. Scores depend
only on the text, so identical texts get the same score regardless of their ids (even null or duplicate) and other
columns. Null text is scored as empty text. Training on an empty table gives a model that scores every text 0.5.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from heliotrip.llm import arrays
from heliotrip.llm.additive_model import AdditiveModel, BoostingParams
from heliotrip.llm.frames import bounded_sample, select_document_columns
from heliotrip.llm.tasks import make_arrow_udf
from heliotrip.llm.words import NON_SPACE, Words, build_shingle_sets

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 50_000

# The fraction of a text's bytes in each class is a feature. A byte belongs to the first class that lists it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "line_break": b"\n",
    "space": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": string.punctuation.encode(),
    "control": bytes(range(0x80)),
    "non_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_TO_CLASS = bytes(
    next(n for n, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
    for byte in range(256)
)
_LETTER_KINDS = [
    list(_BYTE_CLASSES).index(name)
    for name in ("lower_case", "upper_case", "non_ascii")
]

FEATURES = [
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "non_letter_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
]


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for empty text."""
    data, offsets = arrays.unpack_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    bin_indices = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), np.diff(offsets))
        + byte_classes
    )
    byte_counts = np.bincount(
        bin_indices, minlength=len(texts) * len(_BYTE_CLASSES)
    ).reshape(len(texts), -1)

    words = Words.of(texts, NON_SPACE)
    hashes = words.hashes()
    sizes = words.ends - words.starts
    n_words = np.diff(words.offsets)
    first_byte_classes = np.frombuffer(_BYTE_TO_CLASS, np.uint8)[
        words.data[words.starts]
    ]
    is_consecutive_repeat = ~arrays.mark_run_starts(
        hashes, arrays.offsets_to_row_indices(words.offsets)
    )
    word_features = [
        sizes,
        sizes <= 3,
        sizes > 20,
        ~np.isin(first_byte_classes, _LETTER_KINDS),
        is_consecutive_repeat,
    ]
    word_counts = [arrays.row_sums(values, words.offsets) for values in word_features]
    for ngram_size in (1, 3):
        n_distinct = np.diff(build_shingle_sets(hashes, words.offsets, ngram_size)[1])
        word_counts.append(np.maximum(n_words - ngram_size + 1 - n_distinct, 0))

    byte_shares = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    return np.column_stack(
        [byte_shares, np.log1p(n_words), *(word_counts / np.maximum(n_words, 1))]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to `labels` (`doc_id`, `quality`: 1 for good) on at most `max_rows` documents sampled by hash.

    Null ids, labels other than 0 and 1, and ids with conflicting labels are dropped. Rows are deduplicated.
    Only the sampled labels are broadcast, and only the sample's features are collected to the driver.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sample = bounded_sample(consistent_labels, max_rows, ["doc_id"])
    features_udf = make_arrow_udf(_extract_feature_lists, "array<double>")
    examples = select_document_columns(docs).join(broadcast(sample), "doc_id")
    examples = examples.select(
        "doc_id", features_udf("text").alias("features"), "label"
    ).distinct()
    table = examples.orderBy(xxhash64("doc_id", "features")).limit(max_rows).toArrow()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(feature_matrix, table["label"].to_numpy(), boosting)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability (0 to 1, never null) that a text is high quality."""
    score_udf = make_arrow_udf(
        lambda texts: pa.array(model.probability(text_features(texts))), "double"
    )
    return score_udf(text.cast("string"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all columns."""
    return docs.where(quality_score(col("text"), model) >= threshold)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return arrays.pack_lists(
        text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )
