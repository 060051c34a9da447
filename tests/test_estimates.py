"""Tests for approximate results: sketches are compared with exact values and models are evaluated on held-out rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from heliotrip.jobs import learn
from heliotrip.labels import DroopVerdict, ManualVerdict
from heliotrip.models import risk, shapes, verdicts
from heliotrip.operators import cohorts, profiling
from heliotrip.queries import compliance, quality
from heliotrip.queries.folders import build_raw_study
from tests.rows import make_input_df, rows_of, table
from tests.sql_check import SqlStatementRunner

PREDICTORS_SCHEMA = (
    "distance double, standard_version string, size_group string, manufacturer string"
)


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sql(large) -> SqlStatementRunner:
    return SqlStatementRunner(large)


@pytest.fixture(scope="module")
def study(spark, large):
    return build_raw_study(spark, large)


def join_with_expected(actual: DataFrame, expected) -> pd.DataFrame:
    """Join actual and expected on all shared columns, asserting a non-empty one-to-one match."""
    merged = (
        actual.toArrow()
        .to_pandas()
        .merge(expected.to_pandas(), how="outer", indicator=True, validate="1:1")
    )
    assert len(merged) > 0 and (merged["_merge"] == "both").all()
    return merged


def assert_within_one_percentile(
    groups: pd.DataFrame, quantiles: dict[str, float]
) -> None:
    for column, quantile in quantiles.items():
        for values, estimate in zip(groups["all_values"], groups[column]):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.01 and (
                values <= estimate
            ).mean() >= quantile - 0.01


def test_approx_distinct_circuit_counts_are_within_five_percent(spark, large, sql):
    exact = sql.select(
        """SELECT period, count(*) AS readings, count(DISTINCT c_id) AS exact
           FROM (SELECT c_id, make_timestamp(epoch_us(ts))::VARCHAR AS t, unnest([t[:10], t[:7], 'all']) AS period
                 FROM readings WHERE ts IS NOT NULL AND c_id IS NOT NULL) GROUP BY ALL"""
    )
    periods = join_with_expected(quality.approx_reporting_circuits(spark, large), exact)
    assert (
        (periods["circuits"] - periods["exact"]).abs()
        <= np.maximum(2, 0.05 * periods["exact"])
    ).all()
    assert rows_of(
        profiling.count_reporting_circuits(
            make_input_df("readings", [(None, 1), (1, None)])
        )
    ) == [("all", 0, 0)]


def test_voltage_quantiles(spark, sample, sample_sql):
    exact = sample_sql.select(
        """SELECT s_postcode, count(*) AS readings, list(v) AS all_values FROM dedupe_readings
           JOIN raw_metadata USING (c_id) WHERE v > 0 AND s_postcode IS NOT NULL GROUP BY ALL""",
        "dedupe_readings",
        "raw_metadata",
    )
    groups = join_with_expected(quality.approx_voltage_quantiles(spark, sample), exact)
    assert_within_one_percentile(groups, {"v_p05": 0.05, "v_p50": 0.5, "v_p95": 0.95})


def test_response_bands(study, sql):
    exact = sql.select(
        """SELECT run_id, ts, standard_version, count(*) AS circuits, list(c_id_norm_power) AS all_values
           FROM raw_normalised WHERE c_id_norm_power IS NOT NULL AND event_power >= 0.1 GROUP BY ALL""",
        "raw_normalised",
    )
    groups = join_with_expected(cohorts.compute_response_bands(study.normalised), exact)
    assert_within_one_percentile(groups, {"p10": 0.1, "p50": 0.5, "p90": 0.9})


def test_review_queue_positions_are_consecutive_from_one_per_run(
    spark, sample, sample_sql
):
    expected = sample_sql.select("SELECT run_id, c_id FROM raw_sample", "raw_sample")
    for _, run in join_with_expected(
        compliance.review_queue(spark, sample), expected
    ).groupby("run_id"):
        assert sorted(run["position"]) == list(range(1, len(run) + 1))


def test_risk_model_beats_base_rate_and_scores_unseen_circuits_after_reload(
    study, sql, tmp_path
):
    snapshot = learn.train_risk_model(study, tmp_path)
    expected = sql.select(
        """SELECT run_id, c_id, disconnected, site_id % 5 = 0 AS held_out
           FROM raw_sample JOIN event_zones USING (run_id, site_id) WHERE usable AND distance IS NOT NULL""",
        "raw_sample",
        "event_zones",
    )
    predictions = join_with_expected(snapshot.read(learn.RISKS), expected)
    training = predictions[~predictions["held_out"]]
    held_out = predictions[predictions["held_out"]]
    base_rate = training["disconnected"].mean()

    def log_loss(probability) -> float:
        return -np.log(
            np.where(held_out["disconnected"], probability, 1 - probability)
        ).mean()

    assert training["risk"].mean() == pytest.approx(base_rate, abs=0.005)
    assert snapshot.notes["held_out_log_loss"] == pytest.approx(
        log_loss(held_out["risk"])
    )
    assert log_loss(held_out["risk"]) < 0.98 * log_loss(base_rate)

    unseen_df = table(
        PREDICTORS_SCHEMA,
        [(km, "Transition", "<30 kW", "never seen") for km in (10, 5000)],
    )
    (_, near_risk), (_, far_risk) = rows_of(
        risk.RiskModel.load(snapshot.notes["risk_model"]).score(unseen_df),
        "distance",
        "risk",
    )
    assert 0 < far_risk < near_risk < 1


@pytest.mark.parametrize("outcomes", [[], [False] * 50])
def test_risk_stays_in_range_with_empty_or_single_class_training_data(outcomes):
    model = risk.RiskModel.fit(
        table(
            f"disconnected boolean, {PREDICTORS_SCHEMA}",
            [(y, 9, "s", "z", "m") for y in outcomes],
        )
    )
    ((probability,),) = rows_of(
        model.score(table(PREDICTORS_SCHEMA, [(9, "s", "z", "m")])), "risk"
    )
    assert 0 < probability < 0.02 if outcomes else probability == pytest.approx(0.5)


def test_verdict_model_beats_majority_class_baseline(study, sql, tmp_path):
    snapshot = learn.train_verdict_model(
        study, study.event.lookups["analyst_edits"], tmp_path
    )
    expected = sql.select(
        f"""SELECT run_id, c_id, if(latest IN {ManualVerdict.DROOP}, latest, NULL) AS manual_label, c_id % 5 = 0 AS held_out
            FROM droop_compliance LEFT JOIN (
                SELECT run_id, c_id, last(new_value ORDER BY edit_id) AS latest FROM analyst_edits
                WHERE field = 'manual_droop_compliance' GROUP BY ALL) USING (run_id, c_id)
            WHERE compliance_status IS DISTINCT FROM 'Undefined'""",
        "droop_compliance",
    )
    predictions = join_with_expected(snapshot.read(learn.SUGGESTED_VERDICTS), expected)
    assert predictions["predicted_label"].isin(ManualVerdict.DROOP).all()
    labelled = predictions.dropna(subset="manual_label")
    ((majority_class, _),) = Counter(
        labelled[~labelled["held_out"]]["manual_label"]
    ).most_common(1)
    held_out = labelled[labelled["held_out"]]
    accuracy = (held_out["predicted_label"] == held_out["manual_label"]).mean()
    assert snapshot.notes["held_out_accuracy"] == pytest.approx(accuracy)
    assert accuracy >= (held_out["manual_label"] == majority_class).mean() + 0.25


@pytest.mark.parametrize(
    ("label", "suggestion"), [(None, "Unsure"), ("Compliant", "Compliant")]
)
def test_predicts_verdicts_with_zero_or_one_labelled_example(label, suggestion):
    feature_schema = ", ".join(
        f"{name} double" for name in verdicts.FEATURE_COLUMNS[1:]
    )
    circuits = table(
        f"manual_label string, compliance_status string, {feature_schema}",
        [(label, DroopVerdict.COMPLIANT), ()],
    )
    assert (
        rows_of(verdicts.predict_verdicts(circuits, circuits), "predicted_label")
        == [(suggestion,)] * 2
    )


def test_clusters_have_lower_squared_error_than_response_categories(
    study, sql, tmp_path
):
    snapshot = learn.cluster_response_shapes(study, tmp_path)
    expected = sql.select(
        """SELECT run_id, c_id, coalesce(response_category, 'NA') AS category,
                  list(greatest(0, least(1.5, c_id_norm_power)) ORDER BY ts) AS trace
           FROM raw_normalised JOIN raw_responses USING (run_id, c_id)
           WHERE event_power >= 0.1 AND elapsed IN range(60, 601, 60) AND c_id_norm_power IS NOT NULL
           GROUP BY ALL HAVING count(*) = 10""",
        "raw_normalised",
        "raw_responses",
    )
    members = join_with_expected(snapshot.read(learn.SHAPE_MEMBERS), expected)
    traces = pd.DataFrame(np.stack(members["trace"]))
    centroids = traces.groupby(members["cluster"]).mean()
    distances = np.linalg.norm(
        traces.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(members)), centroids.index.get_indexer(members["cluster"])
    ]
    assert members["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert (assigned_distances**2).sum() < (
        (traces - traces.groupby(members["category"]).transform("mean")) ** 2
    ).to_numpy().sum()
    assert [
        row[2:] for row in rows_of(snapshot.read(learn.SHAPE_CLUSTERS))
    ] == pytest.approx(centroids.to_numpy())


@pytest.mark.parametrize(
    "levels", [[], [0.5], [0.0, 1.0, 0.0, 1.0], [0.0, 0.1, 0.2, 0.3, 0.4, 0.5]]
)
def test_fewer_distinct_traces_than_clusters(levels):
    schema = "run_id bigint, c_id bigint, " + ", ".join(
        f"{name} double" for name in shapes.TRACE_COLUMNS
    )
    result = shapes.cluster_traces(
        table(schema, [(1, c_id, *[level] * 10) for c_id, level in enumerate(levels)])
    )
    assert rows_of(result.members, "distance") == [(0.0,)] * len(levels)
    assert result.clusters.count() == len(set(levels))
