"""Parse grid frequency, detect over-frequency episodes and compute a compliant inverter's ideal response.

An episode starts when frequency reaches 50.25 Hz and ends on the first recovered sample (`calm`): one that ends
a minute in which frequency never exceeded 50.15 Hz. Episode length is unbounded, so a long series is split into
*segments* (`piece`) that end at a recovered sample or an hour boundary. Each hour is processed independently, and
only one summary row per segment passes through the per-region window that links segments into episodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from heliotrip.errors import InputError
from heliotrip.functions.nulls import finite
from heliotrip.functions.parsing import parse_time
from heliotrip.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    LOCAL_OFFSET_HOURS,
    TimeRange,
    local_string_in_time_ranges,
    period_number,
    explode_periods,
)
from heliotrip.labels import REGIONS
from heliotrip.operators.keyed import get_latest_per_key
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise

# AS4777.2 over-frequency response: output falls linearly to zero between 50.25 and 52 Hz.
EPISODE_START_HZ = 50.25
DROOP_RANGE_HZ = 1.75
RECOVERY_HZ = 50.15
RECOVERY_SECONDS = 60

_SEGMENT_KEY = ["region", "hour", "piece"]


def validate_log_columns(columns: Sequence[str], regions: Sequence[str]) -> None:
    """Refuse a frequency log that has an unknown column, or lacks its time or a requested region."""
    names = {name.lower() for name in columns}
    unknown = names - {ORDER_COLUMN, "ts", *(region.lower() for region in REGIONS)}
    missing = {"ts", *(region.lower() for region in regions)} - names
    if unknown or missing:
        raise InputError(
            f"the frequency log has unknown columns {sorted(unknown)} and lacks {sorted(missing)}"
        )


def parse_log_timestamps(log: DataFrame) -> DataFrame:
    """Parse the log's local time strings into timestamps; invalid values become null."""
    return log.withColumn("ts", parse_time(col("ts"), LOCAL_OFFSET_HOURS))


def unpivot_regions(wide_log: DataFrame, regions: Sequence[str] = REGIONS) -> DataFrame:
    """Unpivot a log with one row per timestamp into (`region`, `ts`, `f`) rows, keeping only finite values."""
    region_cols = [col(region.lower()).alias(region) for region in regions]
    unpivoted = wide_log.select("ts", *region_cols).unpivot(
        "ts", list(regions), "region", "f"
    )
    return unpivoted.where(finite("f").isNotNull()).select("region", "ts", "f")


def build_frequency_series(
    log: DataFrame,
    regions: Sequence[str] = REGIONS,
    time_ranges: Sequence[TimeRange] | None = None,
) -> DataFrame:
    """Build one series per region from the raw log, deduplicating timestamps by keeping the last delivered row.

    If `time_ranges` is given, the scan skips most rows outside them.
    """
    validate_log_columns(log.columns, regions)
    filtered = (
        log
        if time_ranges is None
        else log.where(local_string_in_time_ranges(time_ranges))
    )
    return unpivot_regions(
        get_latest_per_key(parse_log_timestamps(filtered), ["ts"]), regions
    )


def ideal_output(peak_hz: Column) -> Column:
    """Return the fraction of output an inverter may keep after frequency peaks at `peak_hz`; 1 if it is null."""
    return greatest(
        least(1 - (peak_hz - EPISODE_START_HZ) / DROOP_RANGE_HZ, lit(1.0)), lit(0.0)
    )


def _is_recovered_at(second: Column) -> Column:
    return isnull("last_high") | (second - col("last_high") >= RECOVERY_SECONDS)


def _with_recovery_flag(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the recovery flag `calm`, and the epoch seconds of the `last_high` and `previous` samples."""
    second = unix_seconds("ts")
    time_window = Window.partitionBy(*key).orderBy("ts")
    running_window = time_window.rowsBetween(Window.unboundedPreceding, 0)
    history_cols = {
        "last_high": F.max(when(col("f") > RECOVERY_HZ, second)).over(running_window),
        "previous": lag(second).over(time_window),
    }
    return series.withColumns(history_cols).withColumn("calm", _is_recovered_at(second))


def _with_segments(series: DataFrame, key: Sequence[str]) -> DataFrame:
    """Number the segments and add the episode start time and running peak frequencies within each.

    `peak_since_opening` excludes the sample that starts the episode.
    """
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*key, "piece")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ts, f = col("ts"), col("f")
    return (
        series.withColumn("piece", count_if("calm").over(preceding_window))
        .withColumn(
            "opened_at", F.min(when(f >= EPISODE_START_HZ, ts)).over(running_window)
        )
        .withColumn(
            "peak_since_opening",
            F.max(when(ts > col("opened_at"), f)).over(running_window),
        )
        .withColumn("peak_in_piece", F.max(f).over(running_window))
    )


def select_candidate_samples(series: DataFrame) -> DataFrame:
    """Select samples that may belong to an episode starting in their hour or continuing from an earlier one."""
    second = unix_seconds("ts")
    key = ["region", "hour"]
    # Nearly all samples are recovered and follow a recovered one in the same hour. Drop them before the later windows.
    previous = col("previous")
    is_steady_state = period_number(previous, SECONDS_PER_HOUR).eqNullSafe(
        col("hour")
    ) & _is_recovered_at(previous)
    return (
        series.withColumn(
            "hour", explode_periods(second, SECONDS_PER_HOUR, RECOVERY_SECONDS - 1)
        )
        .transform(_with_recovery_flag, key)
        .where(
            (col("hour") == period_number(second, SECONDS_PER_HOUR)) & ~is_steady_state
        )
        .transform(_with_segments, key)
        .where("piece = 0 OR opened_at IS NOT NULL")
        .select(
            *_SEGMENT_KEY,
            "ts",
            "f",
            "calm",
            "opened_at",
            "peak_in_piece",
            "peak_since_opening",
        )
    )


def summarise_segments(candidates: DataFrame) -> DataFrame:
    """Aggregate the output of `select_candidate_samples` to one row per segment.

    Each row depends only on its own hour and the preceding minute.
    """
    return candidates.groupBy(*_SEGMENT_KEY).agg(
        F.max("ts").alias("end_ts"),
        F.min("opened_at").alias("opened_at"),
        bool_or("calm").alias("closed"),
        count("*").alias("samples_in_piece"),
        count("opened_at").alias("samples_since_opening"),
        F.max("peak_in_piece").alias("peak_in_piece"),
        F.max("peak_since_opening").alias("peak_since_opening"),
    )


def _effective_peak() -> Column:
    return when(col("continues"), col("peak_in_piece")).otherwise(
        col("peak_since_opening")
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Keep the segments that belong to an episode, adding the `episode` number and a `continues` flag."""
    time_window = Window.partitionBy("region").orderBy("end_ts")
    opens = isnotnull("opened_at")
    continues = col("continues")
    is_open_at_end = when(col("closed"), False).when(opens, True)
    was_open = last(is_open_at_end, ignorenulls=True).over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn("continues", coalesce(was_open, lit(False)))
        .where(continues | opens)
        .withColumn("episode", count_if(~continues).over(time_window))
    )


def summarise_episodes(segments: DataFrame) -> DataFrame:
    """Aggregate `summarise_segments` output for the full series to one row per episode. The last may still be open."""
    sample_count = when(col("continues"), col("samples_in_piece")).otherwise(
        col("samples_since_opening")
    )
    return (
        _link_segments(segments)
        .groupBy("region", "episode")
        .agg(
            F.min("opened_at").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            bool_or("closed").alias("closed"),
            F.sum(sample_count).alias("samples"),
            F.max("peak_in_piece").alias("peak_f"),
            ideal_output(F.max(_effective_peak())).alias("min_norm_power"),
        )
        .drop("episode")
    )


def compute_ideal_response(series: DataFrame) -> DataFrame:
    """Return every sample within an episode, with the episode number and the ideal `norm_power`.

    The ideal is 1 at the first sample. It then follows the running peak of the later samples, so it never increases.
    """
    candidates = materialise(select_candidate_samples(series), "episode-candidates")
    episode_window = Window.partitionBy("region", "episode").orderBy("end_ts")
    earlier_peak = F.max(_effective_peak()).over(
        episode_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    episode_segments = _link_segments(summarise_segments(candidates)).select(
        *_SEGMENT_KEY, "episode", "continues", earlier_peak.alias("earlier_peak")
    )
    norm_power = ideal_output(greatest("earlier_peak", _effective_peak()))
    return (
        candidates.join(episode_segments, _SEGMENT_KEY)
        .where("continues OR opened_at IS NOT NULL")
        .select("region", "ts", "episode", "f", norm_power.alias("norm_power"))
    )


def compute_run_curves(series: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's ideal response, using only its region's frequency within the run's time range.

    A run's range is short, so hourly partitioning is unnecessary.
    """
    first_day, last_day = (
        period_number(unix_seconds(name), SECONDS_PER_DAY)
        for name in ("load_start", "load_end")
    )
    run_days = runs.withColumn("day", explode(sequence(first_day, last_day)))
    return (
        series.withColumn("day", period_number(unix_seconds("ts"), SECONDS_PER_DAY))
        .join(run_days, ["region", "day"])
        .where("ts BETWEEN load_start AND load_end")
        .transform(_with_recovery_flag, ["run_id"])
        .transform(_with_segments, ["run_id"])
        .where("opened_at IS NOT NULL")
        .select(
            "run_id",
            "ts",
            "f",
            ideal_output(col("peak_since_opening")).alias("norm_power"),
        )
    )


def downsample_curves(curves: DataFrame, sampling_grids: DataFrame) -> DataFrame:
    """Average each run's curve over its metering intervals, (time_group - duration, time_group].

    `sampling_grids` gives each run's `duration` and `grid_offset`. Partial intervals at both ends are trimmed.
    """
    second = unix_seconds("ts")
    duration = col("duration")
    # Sorting by time also makes the summation order of each mean deterministic.
    time_window = Window.partitionBy("run_id").orderBy("ts")
    run_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_in_interval = pmod(second - col("grid_offset"), duration)
    time_group = timestamp_seconds(second + pmod(-offset_in_interval, duration))
    return (
        curves.join(sampling_grids, "run_id")
        .withColumns(
            {
                "first_whole": F.min(when(offset_in_interval == 1, col("ts"))).over(
                    run_window
                ),
                "last_whole": F.max(when(offset_in_interval == 0, col("ts"))).over(
                    run_window
                ),
            }
        )
        .where("ts BETWEEN first_whole AND last_whole")
        .groupBy("run_id", time_group.alias("time_group"))
        .agg(max_by("f", "ts").alias("f"), avg("norm_power").alias("norm_power"))
    )
