"""End-to-end analysis tests on the small fleet, covering verdicts, settings and persisted results."""

from __future__ import annotations

import json
import shutil
from datetime import timedelta

import pytest

from heliotrip.errors import SettingsError
from heliotrip.jobs import fleet
from heliotrip.labels import DroopVerdict, ReconnectionVerdict, Response, Variant
from heliotrip.plans.delivery import Delivery
from heliotrip.plans.event import Event
from heliotrip.plans.runs import Runs
from heliotrip.plans.study import Study
from heliotrip.settings import (
    EXTRA_TABLES,
    CohortFilter,
    DroopRules,
    LabelFilter,
    Settings,
)
from heliotrip.sources.inputs import Inputs
from tests import small_fleet
from tests.rows import T0, make_input_df, rows_of, collect_column, write_inputs

BOTH_VARIANTS_SETTINGS = Settings(
    variants=Variant.ALL,
    grouping=("manufacturer",),
    proportion_label="zone",
    extra_tables=EXTRA_TABLES,
)


@pytest.fixture(scope="module")
def dataset(small):
    return Delivery(small)


@pytest.fixture(scope="module")
def runs(small):
    return Runs(small["event_runs"])


@pytest.mark.parametrize(
    ("cohort", "expected"),
    [
        (CohortFilter(), list(range(1, 12))),
        (CohortFilter(postcodes=(5000, 5999), manufacturers=("Even",)), [2, 4, 6]),
        (CohortFilter(sites=(101, 102), circuits=(2, 3), models=("M1",)), [2]),
        (CohortFilter(sizes=("30-100kW",)), []),
        (CohortFilter(standards=("Transition",)), []),
        (CohortFilter(max_site_kw=4), []),
    ],
)
def test_cohort_filter_selects_matching_circuits(
    small, dataset, runs, cohort, expected
):
    cohort_df = Study(
        Event(dataset, runs, small, Settings(cohort=cohort)), Variant.CLEAN
    ).cohort
    assert [c_id for (c_id,) in rows_of(cohort_df, "c_id")] == expected


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (Settings(labels=LabelFilter(responses=(Response.DROPOUT, None))), [7]),
        (
            Settings(
                labels=LabelFilter(
                    zones=("2 Zone",), reconnection=(ReconnectionVerdict.COMPLIANT,)
                )
            ),
            [11],
        ),
        (
            Settings(
                labels=LabelFilter(compliance=(DroopVerdict.COMPLIANT,)),
                droop=DroopRules(threshold=0),
            ),
            [1, 2, 3, 9, 10],
        ),
    ],
)
def test_label_filter_applies_to_final_labels(small, dataset, runs, settings, expected):
    circuits_df = Study(Event(dataset, runs, small, settings), Variant.CLEAN).circuits()
    assert [c_id for _, c_id in rows_of(circuits_df)] == expected


@pytest.mark.parametrize(
    ("labels", "factor"),
    [
        (LabelFilter(responses=(Response.CURTAIL,)), 0.8),
        (LabelFilter(compliance=(DroopVerdict.COMPLIANT,)), 1.6),
    ],
)
def test_only_response_filter_excludes_circuits_from_site_output(
    spark, tmp_path, labels, factor
):
    circuits = [(1, 101, "pv_site", 1), (2, 101, "pv_site", 1), (6, 106, "pv_site", 1)]
    inputs = Inputs(
        spark, write_inputs(tmp_path, {**small_fleet.tables(), "circuits": circuits})
    )
    study = Study(
        Event(
            Delivery(inputs),
            Runs(inputs["event_runs"]),
            inputs,
            Settings(labels=labels),
        ),
        Variant.RAW,
    )
    performance_rows = rows_of(
        study.performance, "ts", "site_id", "site_performance_factor"
    )
    assert [row[1:] for row in performance_rows if row[0] == 0] == [(101, factor)]


def test_missing_lookups_skip_off_grid_filter_and_leave_droop_undefined(spark, dataset):
    study = Study(Event(dataset, Runs.single(spark, "SA", T0)), Variant.CLEAN)
    assert (
        collect_column(study.circuits("compliance_status"), "compliance_status")
        == [DroopVerdict.UNDEFINED] * 12
    )


@pytest.mark.parametrize(
    ("offsets", "expected"), [((), [1, 2]), ((7,), [3]), ((0, 7), [1, 2, 3])]
)
def test_configured_offsets_override_most_common_offset(
    spark, tmp_path, offsets, expected
):
    readings = [(0, 1, 60, 1.0), (0, 2, 60, 1.0), (7, 3, 60, 1.0), (9, 4, 60, 1.0)]
    inputs = Inputs(
        spark, write_inputs(tmp_path, {**small_fleet.tables(), "readings": readings})
    )
    event = Event(
        Delivery(inputs), Runs(inputs["event_runs"]), inputs, Settings(offsets=offsets)
    )
    assert [
        c_id for _, c_id in rows_of(Study(event, Variant.RAW).circuits())
    ] == expected


def test_runs_reject_duplicate_ids_and_naive_timestamps(spark):
    with pytest.raises(SettingsError, match="id of its own"):
        Runs(make_input_df("event_runs", [small_fleet.RUN, small_fleet.RUN]))
    with pytest.raises(SettingsError, match="time zone"):
        Runs.single(spark, "SA", T0.replace(tzinfo=None))


def test_long_run_logs_warning(spark, caplog):
    Runs.single(spark, "SA", T0, after=timedelta(hours=3))
    assert "more than two hours" in caplog.text
