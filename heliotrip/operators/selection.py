"""Select the readings for an analysis by run, time offset and cohort.

Downstream steps are keyed by run and circuit. Each group has at most one row per second of the run's time
range, regardless of the circuit's total reading count, so window partitions cannot become skewed.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    row_number,
    sequence,
    unix_seconds,
)

from heliotrip.functions.nulls import null_safe_isin
from heliotrip.functions.times import SECONDS_PER_DAY, period_number, time_offset
from heliotrip.labels import PV_TYPES
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.readings import MEASURES, with_day
from heliotrip.settings import CohortFilter

TRACE_KEY = ["run_id", "c_id"]


def ordered_trace_window() -> WindowSpec:
    """Return a window partitioned by run and circuit and ordered by timestamp."""
    return Window.partitionBy(*TRACE_KEY).orderBy("ts")


def full_trace_window() -> WindowSpec:
    """Return an unbounded window per run and circuit, ordered to reuse the sort of `ordered_trace_window`."""
    return ordered_trace_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def seconds_since_t0() -> Column:
    """Return the seconds elapsed from a run's t0 to a reading."""
    return unix_seconds("ts") - unix_seconds("t0")


def join_time_windows(
    readings: DataFrame, circuit_regions: DataFrame, windows: DataFrame
) -> DataFrame:
    """Join each reading to the time windows in its `region` that contain it.

    A window runs from `first_second` to `last_second`, in epoch seconds. Exploding windows by day turns the
    range join into an equi-join, so a reading is only compared with the windows that overlap its day.
    """
    start = col("first_second")
    end = col("last_second")
    days = explode(
        sequence(
            period_number(start, SECONDS_PER_DAY), period_number(end, SECONDS_PER_DAY)
        )
    )
    return (
        with_day(readings)
        .join(circuit_regions, "c_id")
        .join(windows.where(start <= end).withColumn("day", days), ["region", "day"])
        .where(unix_seconds("ts").between(start, end))
    )


def select_run_readings(
    readings: DataFrame, circuit_regions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Select each run's repaired readings by region, duration and time range, deduplicated by circuit and timestamp.

    A reading delivered with the run's duration takes precedence over one repaired to that duration. The result
    includes the run's `t0`, the circuit's `is_sized`, and an `is_first` flag on each circuit's earliest reading.
    """
    windows = runs.select(
        "run_id",
        "region",
        "duration",
        "t0",
        unix_seconds("load_start").alias("first_second"),
        unix_seconds("load_end").alias("last_second"),
    )
    dedupe_window = Window.partitionBy(*TRACE_KEY).orderBy(
        "ts", col("d_key") != col("d")
    )
    measures = [name for name in MEASURES if name in readings.columns]
    return (
        join_time_windows(readings, circuit_regions, windows)
        .where("d = duration")
        .withColumn("previous_ts", lag("ts").over(dedupe_window))
        .where("previous_ts IS DISTINCT FROM ts")
        .select(
            *TRACE_KEY,
            "ts",
            "d",
            *measures,
            "t0",
            "is_sized",
            isnull("previous_ts").alias("is_first"),
        )
    )


def count_circuits_by_offset(
    run_readings: DataFrame, allowed_offsets: Collection[int] = ()
) -> DataFrame:
    """Count circuits per run and starting time offset, marking the most common offset as the run's default.

    Only circuits with a known site capacity are counted. `allowed_offsets` restricts the offsets considered.
    """
    offsets = run_readings.where("is_sized").withColumn(
        "time_offset", time_offset("ts", "d")
    )
    rank_window = Window.partitionBy("run_id").orderBy(desc("circuits"), "time_offset")
    return (
        filter_by_allowlists(offsets, {"time_offset": allowed_offsets})
        .groupBy("run_id", "time_offset")
        .agg(count_if("is_first").alias("circuits"))
        .withColumn("is_default", row_number().over(rank_window) == 1)
    )


def with_alignment(
    run_readings: DataFrame, grids: DataFrame, offsets: Collection[int] = ()
) -> DataFrame:
    """Add an `aligned` flag for readings that match `offsets`, or the run's `grid_offset` if none are given."""
    offset = time_offset("ts", "d")
    is_aligned = offset.isin(*offsets) if offsets else offset == col("grid_offset")
    joined = join_lookup(
        run_readings, grids.select("run_id", "grid_offset"), "run_id", spread_by="c_id"
    )
    return joined.withColumn("aligned", is_aligned).drop("grid_offset")


def select_cohort(
    described_circuits: DataFrame,
    off_grid: DataFrame | None = None,
    cohort: CohortFilter = CohortFilter(),
) -> DataFrame:
    """Select on-grid solar circuits with a known standard that pass the site capacity limit and every allowlist."""
    eligible = described_circuits.where(
        col("con_type").isin(*PV_TYPES)
        & (col("sum_ac") <= cohort.max_site_kw)
        & isnotnull("standard_version")
    )
    allowlists = {
        "size_group": cohort.sizes,
        "standard_version": cohort.standards,
        "s_postcode": cohort.postcodes,
        "manufacturer": cohort.manufacturers,
        "model": cohort.models,
        "site_id": cohort.sites,
        "c_id": cohort.circuits,
    }
    filtered = filter_by_allowlists(eligible, allowlists)
    if off_grid is None:
        return filtered
    postcodes = off_grid.select(col("postcode").alias("s_postcode"))
    return join_lookup(filtered, postcodes, "s_postcode", "left_anti", spread_by="c_id")


def filter_by_allowlists(
    df: DataFrame, allowlists: Mapping[str, Collection[object]]
) -> DataFrame:
    """Keep rows that match the allowlist for every given column. An empty allowlist allows all values."""
    for column, values in allowlists.items():
        if values:
            df = df.where(null_safe_isin(column, values))
    return df
