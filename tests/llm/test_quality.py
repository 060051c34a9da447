"""Tests for the additive model and the quality classifier, evaluated on held-out rows."""

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from heliotrip.llm import quality
from heliotrip.llm.additive_model import AdditiveModel, BoostingParams
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:1] * len(text.split())),
]


def example(n):
    text = generate_text(n, 15 + n % 80)
    return n, text if n % 4 else TEXT_CORRUPTIONS[n % 3](text)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (5, 7),
        (9999, 0),
    ]
    docs = add_conflicting_columns(
        make_docs_df(spark, [*map(example, range(400)), *make_edge_case_rows()])
    )
    return quality.train_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_rows=250
    )


def test_drops_unseen_low_quality_documents_and_preserves_columns(spark, model):
    rows = list(map(example, range(1000, 1300)))
    filtered_df = quality.drop_low_quality(
        add_conflicting_columns(make_docs_df(spark, rows)), model
    )
    assert to_multiset(filtered_df) == to_multiset(
        add_conflicting_columns(
            make_docs_df(spark, [row for row in rows if row[0] % 4])
        )
    )


def test_scores_edge_case_rows_and_treats_null_as_empty(spark, model):
    scores = (
        make_docs_df(spark, make_edge_case_rows())
        .select("text", quality.quality_score(col("text"), model))
        .collect()
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_scores_match_reference_table_lookups(spark, model):
    def compute_expected_score(text):
        (row,) = quality.text_features(pa.array([text or ""]))
        cells = (
            tuple(bisect_left(edges, row[i]) for i, edges in zip(t.features, t.edges))
            for t in model.terms
        )
        return 1 / (
            1
            + math.exp(
                -model.intercept
                - sum(term.table[cell] for term, cell in zip(model.terms, cells))
            )
        )

    docs = make_docs_df(spark, [*map(example, range(500, 560)), *make_edge_case_rows()])
    scores = dict(
        docs.select("text", quality.quality_score(col("text"), model)).collect()
    )
    assert scores == pytest.approx(
        {text: compute_expected_score(text) for text in scores}
    )


def test_model_without_training_data_predicts_one_half(spark):
    untrained_model = quality.train_quality_model(
        make_docs_df(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert untrained_model.probability(
        quality.text_features(pa.array(["text"]))
    ).tolist() == [0.5]
    assert (
        quality.drop_low_quality(make_docs_df(spark, []), untrained_model).collect()
        == []
    )


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            quality.FEATURES,
            quality.text_features(pa.array([None, "Go go go go 42!"]))[1],
            strict=True,
        )
    )
    expected = {
        "upper_case_share": 1 / 15,
        "digit_share": 2 / 15,
        "mean_word_bytes": 2.2,
        "stutter_share": 0.6,
    }
    expected |= {
        "non_letter_word_share": 0.2,
        "repeated_word_share": 0.6,
        "repeated_trigram_share": 0.2,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(fitted_model):
        return np.mean(
            (fitted_model.probability(features[3000:]) > 0.5) == labels[3000:]
        )

    baseline_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], BoostingParams(n_pairs=n))
        for n in (0, 1)
    )
    assert pairwise_model.terms[-1].features == [1, 3]
    assert (
        compute_accuracy(baseline_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        AdditiveModel.from_json(pairwise_model.to_json()).probability(features)
        == pairwise_model.probability(features)
    ).all()


def test_fit_handles_single_class_and_constant_features():
    assert (
        AdditiveModel.fit(np.ones((30, 3)), np.ones(30)).probability(np.zeros((1, 3)))[
            0
        ]
        > 0.9
    )
