"""Score manufacturers across many disturbances, adjusting for the exposure of their inverters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    min_by,
    struct,
    try_divide,
)

from heliotrip.labels import DroopVerdict, ReconnectionVerdict, Response
from heliotrip.operators.response import is_disconnected

# The circuit summary columns used to build a scorecard.
SCORED_COLUMNS = (
    "manufacturer",
    "standard_version",
    "zone",
    "response_category",
    "compliance_status",
    "reconnection_compliance_status",
)

_PEER_GROUP_KEY = ("event_name", "region", "zone", "standard_version")


def select_observations(summary: DataFrame, runs: DataFrame) -> DataFrame:
    """Select one observed response per circuit and disturbance, preferring the shortest duration, then the lowest run id."""
    observed = summary.where(col("response_category").isin(*Response.OBSERVED))
    preferred_observation = min_by(
        struct("region", *SCORED_COLUMNS), struct("duration", "run_id")
    ).alias("finest")
    joined = observed.join(
        runs.select("run_id", "event_name", "region", "duration"), "run_id"
    )
    return (
        joined.groupBy("event_name", "c_id")
        .agg(preferred_observation)
        .select("event_name", "c_id", "finest.*")
    )


def build_manufacturer_scorecard(observations: DataFrame) -> DataFrame:
    """Compute actual versus expected disconnections and compliance rates per manufacturer and standard.

    Raw trip rates are biased against manufacturers that are common near disturbances, so each row from
    `select_observations` is expected to trip at the rate of its peer group (same disturbance, region, zone and standard).
    Observations are pre-aggregated, so each peer group's window holds only one row per manufacturer.
    """
    droop = col("compliance_status")
    reconnection = col("reconnection_compliance_status")
    counts = {
        "seen": F.count("*"),
        "tripped": count_if(is_disconnected()),
        "droop_good": count_if(droop == DroopVerdict.COMPLIANT),
        "droop_graded": count_if(
            droop.isin(
                DroopVerdict.COMPLIANT,
                DroopVerdict.RESPONDING,
                DroopVerdict.NON_COMPLIANT,
            )
        ),
        "ramp_good": count_if(reconnection == ReconnectionVerdict.COMPLIANT),
        "ramp_graded": count_if(
            reconnection.isin(
                ReconnectionVerdict.COMPLIANT, ReconnectionVerdict.NON_COMPLIANT
            )
        ),
    }
    peer_window = Window.partitionBy(*_PEER_GROUP_KEY)
    return (
        observations.groupBy(*_PEER_GROUP_KEY, "manufacturer")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn(
            "expected",
            F.sum("tripped").over(peer_window)
            / F.sum("seen").over(peer_window)
            * col("seen"),
        )
        .groupBy("manufacturer", "standard_version")
        .agg(
            count_distinct("event_name").alias("events"),
            F.sum("seen").alias("observations"),
            F.sum("tripped").alias("disconnections"),
            F.sum("expected").alias("expected_disconnections"),
            try_divide(F.sum("tripped"), F.sum("expected")).alias("trip_ratio"),
            try_divide(F.sum("droop_good"), F.sum("droop_graded")).alias(
                "droop_compliant_share"
            ),
            try_divide(F.sum("ramp_good"), F.sum("ramp_graded")).alias(
                "reconnection_compliant_share"
            ),
        )
    )
