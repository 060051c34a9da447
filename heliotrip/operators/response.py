"""Classify each circuit's response in the minutes after a disturbance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    first,
    isnotnull,
    lag,
    try_divide,
    when,
)

from heliotrip.functions.nulls import null_safe_isin
from heliotrip.labels import Response, LoadSheddingStatus
from heliotrip.operators.selection import (
    TRACE_KEY,
    ordered_trace_window,
    seconds_since_t0,
    full_trace_window,
)
from heliotrip.settings import ResponseRules


def is_disconnected() -> Column:
    """Return whether `response_category` indicates that output dropped to zero. Never null."""
    return null_safe_isin(
        "response_category", (Response.DROP_TO_ZERO, Response.DISCONNECT)
    )


def is_usable() -> Column:
    """Return whether `response_category` is conclusive enough to include the circuit in rate calculations. Never null."""
    return ~null_safe_isin(
        "response_category", (None, Response.NOT_ENOUGH_DATA, Response.UNDEFINED)
    )


def compute_response_features(
    readings: DataFrame, rules: ResponseRules = ResponseRules()
) -> DataFrame:
    """Compute the depth and duration of the power drop within the response window, per run and circuit.

    `event_power` is the first power value in the window. `num_con_zeros` is 0 if power never dropped to zero,
    and otherwise 1 plus the number of consecutive pairs of zero readings. Any null power value makes both
    `min_norm_power` and `num_con_zeros` null.
    """
    event_power = col("event_power")
    norm_power = try_divide("power_kw", event_power)
    is_zero = (event_power > rules.off_below_kw) & (norm_power < rules.zero_level)
    was_zero = try_divide("previous_kw", event_power) < rules.zero_level
    consecutive_zeros = when(
        bool_or(is_zero), 1 + count_if(is_zero & was_zero)
    ).otherwise(0)
    is_complete = bool_and(isnotnull("power_kw"))
    return (
        readings.where(seconds_since_t0().between(0, rules.window_seconds))
        .withColumns(
            {
                "event_power": first("power_kw").over(full_trace_window()),
                "previous_kw": lag("power_kw").over(ordered_trace_window()),
            }
        )
        .groupBy(*TRACE_KEY)
        .agg(
            F.max("d").alias("d"),
            F.max(event_power).alias("event_power"),
            (count("*") - 1).alias("num_data_points"),
            when(is_complete, F.min(norm_power)).alias("min_norm_power"),
            when(is_complete, consecutive_zeros).alias("num_con_zeros"),
        )
    )


def with_response_category(
    circuits: DataFrame,
    features: DataFrame,
    load_shedding: DataFrame,
    rules: ResponseRules = ResponseRules(),
) -> DataFrame:
    """Add `response_category` to per-run circuit rows, with the features and load shedding status it is derived from.

    A meter that stopped reporting because of load shedding is classified as a dropout, regardless of its readings.
    """
    min_norm_power = col("min_norm_power")
    consecutive_zeros = col("num_con_zeros")
    category = (
        when(col("ufls_status") == LoadSheddingStatus.DROPOUT, Response.DROPOUT)
        .when(
            col("num_data_points") * col("d") < rules.window_seconds,
            Response.NOT_ENOUGH_DATA,
        )
        .when(col("event_power") < rules.off_below_kw, Response.OFF_AT_T0)
        .when(min_norm_power.isNull(), None)
        .when(min_norm_power >= rules.ride_through_level, Response.RIDE_THROUGH)
        .when(consecutive_zeros == 0, Response.CURTAIL)
        .when(consecutive_zeros == 1, Response.DROP_TO_ZERO)
        .otherwise(Response.DISCONNECT)
    )
    joined = circuits.join(features, TRACE_KEY, "left").join(
        load_shedding, TRACE_KEY, "left"
    )
    return joined.withColumn("response_category", category).drop("d")
