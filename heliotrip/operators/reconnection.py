"""Measure how fast circuits reconnected after tripping. The standard requires a six-minute ramp.

All steps use windows partitioned by run and circuit, so the whole chain needs one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lag,
    least,
    try_divide,
    unix_seconds,
    when,
)

from heliotrip.functions.times import SECONDS_PER_MINUTE
from heliotrip.labels import ReconnectionVerdict
from heliotrip.operators.response import is_disconnected
from heliotrip.operators.selection import (
    TRACE_KEY,
    ordered_trace_window,
    seconds_since_t0,
    full_trace_window,
)
from heliotrip.settings import ReconnectionRules

# The required delay before an inverter reconnects, and the required ramp time to full output.
WAIT_SECONDS = 60
RAMP_SECONDS = 360


def compute_ramp_rates(daily_normalised: DataFrame) -> DataFrame:
    """Return the readings from t0 onwards with `ramp_rate`, the change in output per minute since the previous reading."""
    norm_power = col("c_id_daily_norm_power")
    window = ordered_trace_window()
    elapsed_minutes = (
        unix_seconds("ts") - unix_seconds(lag("ts").over(window))
    ) / SECONDS_PER_MINUTE
    power_delta = norm_power - lag(norm_power).over(window)
    return daily_normalised.where("ts >= t0").withColumn(
        "ramp_rate", try_divide(power_delta, elapsed_minutes)
    )


def with_milestones(
    ramps: DataFrame, rules: ReconnectionRules = ReconnectionRules()
) -> DataFrame:
    """Add three milestone timestamps to each of a circuit's rows, each null if it never occurred.

    `t_off` is the last time it was disconnected, and `t_on` the first time after that it was reconnected. `t_lim`
    is the first time after `t_off` that its ramp slowed sharply, as it does when irradiance limits output.
    """
    ts = col("ts")
    norm_power = col("c_id_daily_norm_power")
    norm_power_at_t0 = col("pre_event_norm_power")
    is_off = (ts > col("t0")) & (
        norm_power < norm_power_at_t0 * rules.disconnected_level
    )
    is_reconnected = (ts > col("t_off")) & (
        norm_power > norm_power_at_t0 * rules.reconnected_level
    )
    is_resource_limited = (ts > col("t_off")) & (
        col("ramp_change") < rules.resource_limit_change
    )
    window = full_trace_window()
    return ramps.withColumns(
        {
            "t_off": F.max(when(is_off, ts)).over(window),
            "ramp_change": col("ramp_rate")
            - lag("ramp_rate").over(ordered_trace_window()),
        }
    ).withColumns(
        {
            "t_on": F.min(when(is_reconnected, ts)).over(window),
            "t_lim": F.min(when(is_resource_limited, ts)).over(window),
        }
    )


def measure_reconnections(
    ramps: DataFrame, rules: ReconnectionRules = ReconnectionRules()
) -> DataFrame:
    """Compute milestones, minutes to reconnect and output gained while over the ramp rate limit, per run and circuit.

    The ramp is assessed from `t_off` until the circuit reconnects or is limited by irradiance. If it never
    reconnects, the ramp is assessed to the end of the time range.
    """
    ts, rate = col("ts"), col("ramp_rate")
    in_ramp_period = (ts >= col("t_off")) & (
        isnull("t_on") | (ts <= least("t_on", "t_lim"))
    )
    ramp_above_threshold = when(
        rate > rules.ramp_rate_limit, rate * (col("d") / SECONDS_PER_MINUTE)
    ).otherwise(0.0)
    return (
        with_milestones(ramps, rules)
        .groupBy(*TRACE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("pre_event_norm_power", "t_off", "t_on", "t_lim")
            ),
            F.max(when(in_ramp_period, rate)).alias("max_ramp_rate"),
            F.sum(when(in_ramp_period, ramp_above_threshold)).alias(
                "ramp_above_threshold"
            ),
        )
        .withColumn(
            "reconnection_time",
            (unix_seconds("t_on") - unix_seconds("t_off")) / SECONDS_PER_MINUTE,
        )
    )


def with_reconnection_status(
    circuits: DataFrame,
    metrics: DataFrame,
    rules: ReconnectionRules = ReconnectionRules(),
    how: str = "left",
) -> DataFrame:
    """Join the `measure_reconnections` output to per-run circuit rows that have a `response_category`.

    Only disconnected circuits with metrics get a verdict. A circuit that stays off never exceeds the ramp rate
    limit, so it counts as compliant; it can be identified by its null `reconnection_time`.
    """
    ramp_above_threshold = col("ramp_above_threshold")
    verdict = (
        when(ramp_above_threshold.isNull(), ReconnectionVerdict.CANNOT_BE_SET)
        .when(
            ramp_above_threshold < rules.compliant_below, ReconnectionVerdict.COMPLIANT
        )
        .when(
            ramp_above_threshold > rules.non_compliant_above,
            ReconnectionVerdict.NON_COMPLIANT,
        )
        .otherwise(ReconnectionVerdict.UNSURE)
    )
    return (
        circuits.join(metrics.withColumn("verdict", verdict), TRACE_KEY, how)
        .withColumn(
            "reconnection_compliance_status", when(is_disconnected(), col("verdict"))
        )
        .drop("verdict")
    )


def with_target_ramp(
    readings: DataFrame, ramp_seconds: int = RAMP_SECONDS
) -> DataFrame:
    """Add `target_norm_power`: the ramp of an ideal inverter that tripped in the interval after t0."""
    elapsed = seconds_since_t0() - col("d") - WAIT_SECONDS
    target = when(elapsed.between(0, ramp_seconds), elapsed / ramp_seconds)
    return readings.withColumn("target_norm_power", target)
