"""Normalise power so that circuits and sites of any size can be compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from heliotrip.functions.nulls import finite, agg_propagating_nulls
from heliotrip.operators.readings import with_max_power
from heliotrip.operators.selection import full_trace_window
from heliotrip.session import dealt_by

# A site running at or below this fraction of its capacity at t0 has no usable baseline for normalisation.
_MIN_FACTOR_AT_T0 = 0.00001


def _value_at_t0(column: str, window: WindowSpec) -> Column:
    return F.max(when(col("ts") == col("t0"), col(column))).over(window)


def with_norm_power(readings: DataFrame) -> DataFrame:
    """Add `event_power`, the circuit's power exactly at t0, and `c_id_norm_power`, power normalised by that value."""
    return readings.withColumn(
        "event_power", _value_at_t0("power_kw", full_trace_window())
    ).withColumn("c_id_norm_power", finite(try_divide("power_kw", "event_power")))


def with_daily_norm_power(readings: DataFrame, power_ranges: DataFrame) -> DataFrame:
    """Apply `with_norm_power`, and also normalise power at each reading and at t0 by the circuit's all-time maximum."""
    return with_norm_power(with_max_power(readings, power_ranges)).withColumns(
        {
            "c_id_daily_norm_power": finite(try_divide("power_kw", "max_power")),
            "pre_event_norm_power": finite(try_divide("event_power", "max_power")),
        }
    )


def compute_site_performance(
    readings: DataFrame, site_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute output as a fraction of capacity per run, site and timestamp, and normalise it by its value at t0.

    Circuits without a reading contribute nothing, but a reading with null power makes the total null.
    `site_columns` are passed through to the result.
    """
    factor = col("site_performance_factor")
    factor_at_t0 = col("factor_at_t0")
    return (
        dealt_by(readings, "site_id", "ts")
        .groupBy("run_id", "site_id", "ts", "t0", "sum_ac", *site_columns)
        .agg(
            try_divide(agg_propagating_nulls(F.sum, "power_kw"), "sum_ac").alias(
                "site_performance_factor"
            )
        )
        .transform(dealt_by, "run_id", "site_id")
        .withColumn(
            "factor_at_t0",
            _value_at_t0(
                "site_performance_factor", Window.partitionBy("run_id", "site_id")
            ),
        )
        .withColumn(
            "site_norm_power",
            when(factor_at_t0 > _MIN_FACTOR_AT_T0, factor / factor_at_t0),
        )
        .drop("t0", "sum_ac", "factor_at_t0")
    )
