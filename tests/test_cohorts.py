"""Tests for cohort aggregations with non-default groupings, zones, disconnection areas and the manual review queue."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from heliotrip.labels import Response
from heliotrip.operators import cohorts, location
from tests.rows import rows_of, table, collect_column


@pytest.fixture(scope="module")
def circuits():
    return table(
        "c_id bigint, zone string, model string, response_category string, s_postcode int, distance double",
        [
            (1, None, "a", Response.DISCONNECT, 1, None),
            (2, None, "a", None, 3, 5.0),
            (3, None, None, Response.DROP_TO_ZERO, 2, 5.0),
            (4, "1 Zone", "a", Response.DISCONNECT, None, None),
        ],
    ).withColumns({"run_id": lit(1), "variant": lit("raw")})


def test_response_shares_without_grouping_columns(circuits):
    assert rows_of(
        cohorts.compute_response_shares(circuits, []), "series_x", "series_y", "share"
    ) == [
        ("3 Drop to Zero-raw", "All", 0.25),
        ("4 Disconnect-raw", "All", 0.5),
        ("NA-raw", "All", 0.25),
    ]


def test_proportions_for_high_cardinality_column_keep_null_groups(circuits):
    proportions = cohorts.compute_category_proportions(
        circuits, "model", ["zone", "model"]
    )
    assert rows_of(
        proportions,
        "zone",
        "model",
        "sample_count",
        "sub_population_size",
        "proportion",
    ) == [
        (None, None, 1, 3, 0.3333),
        (None, "a", 2, 3, 0.6667),
        ("1 Zone", "a", 1, 1, 1.0),
    ]


def test_cohort_counts_ignore_circuit_id_in_grouping(circuits):
    counts = cohorts.count_cohort_circuits(circuits, ["model", "c_id"])
    assert rows_of(counts, "model", "sample_count") == [(None, 1), ("a", 3)]


def test_cumulative_rates_are_ordered_by_distance_nulls_last_then_postcode(circuits):
    rates = cohorts.disconnection_rate_by_distance(circuits, ["zone", "c_id"])
    assert rows_of(rates, "system_count", "s_postcode", "num_disconnects") == [
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 2),
    ]


def test_zone_outer_radius_is_exclusive():
    df = table("distance double", [(None,), (299.9,), (300,), (800,), (1000,)])
    zones = collect_column(
        location.with_zone(df, (300, 600, 1000)), "zone", by="distance"
    )
    assert zones == [None, "1 Zone", "2 Zone", "3 Zone", "4 Undefined"]


def test_areas_cluster_transitively_and_split_at_postcodes_without_disconnections():
    # Neighbours on the equator are 9.9 km apart. Postcode 100 has no disconnections, so it splits the chain.
    chained_rows = [
        (1, n, 0 if n == 100 else 1, 4, 0.0, 170 + 0.089 * n) for n in range(150)
    ]
    isolated_rows = [
        (2, 1, 1, 1, 0.0, 0.0),
        (2, 2, 1, 1, 0.0, 0.0899),
        (2, 3, 1, 1, None, None),
    ]
    postcodes = table(
        "run_id bigint, s_postcode int, num_disconnects bigint, system_count bigint, lat double, lon double",
        chained_rows + isolated_rows,
    )
    assert rows_of(
        location.cluster_disconnection_areas(postcodes).drop("s_postcode").distinct()
    ) == [
        (1, 0, 100, 400, 100),
        (1, 101, 49, 196, 49),
        (2, 1, 1, 1, 1),
        (2, 2, 1, 1, 1),
    ]
