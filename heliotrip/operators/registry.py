"""Forward-fill the running totals of the installed capacity registry and split them by standard version.

Every window here is partitioned by registry series, which has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    dayofmonth,
    explode,
    first,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    when,
)

from heliotrip.functions.equipment import standard_version
from heliotrip.functions.nulls import finite
from heliotrip.functions.parsing import parse_date
from heliotrip.functions.times import local_date
from heliotrip.labels import REGIONS, SizeGroup, Standard
from heliotrip.operators.keyed import join_lookup, get_latest_per_key
from heliotrip.sources.schemas import ORDER_COLUMN

OTHER_MANUFACTURERS = "Other"


def forward_fill_daily(registry_by_size: DataFrame) -> DataFrame:
    """Forward-fill totals to every day in the registry's date range, per region and size group."""
    parsed = _parse_dates(registry_by_size)
    grid = (
        _build_date_spine(parsed, keep=lambda date: lit(True))
        .select(explode("dates").alias("date"))
        .withColumn("state", explode(lit(list(REGIONS))))
        .withColumn("sizegroup", explode(lit(list(SizeGroup.ALL))))
    )
    return _forward_fill(parsed, grid, ["state", "sizegroup"])


def forward_fill_monthly(registry_by_manufacturer: DataFrame) -> DataFrame:
    """Forward-fill totals to the first of every month in the registry's date range, per region and manufacturer."""
    parsed = _parse_dates(registry_by_manufacturer).fillna(
        {"manufacturer": OTHER_MANUFACTURERS}
    )
    months = _build_date_spine(parsed, keep=lambda date: dayofmonth(date) == 1)
    grid = (
        parsed.select("manufacturer")
        .distinct()
        .select("manufacturer", explode(months.scalar()).alias("date"))
        .withColumn("state", explode(lit(list(REGIONS))))
    )
    return _forward_fill(parsed, grid, ["state", "manufacturer"])


def _parse_dates(registry: DataFrame) -> DataFrame:
    return registry.withColumn("date", parse_date(col("date"))).where(
        "date IS NOT NULL"
    )


def _build_date_spine(
    registry: DataFrame, keep: Callable[[Column], Column]
) -> DataFrame:
    return registry.agg(
        F.filter(sequence(F.min("date"), F.max("date")), keep).alias("dates")
    )


def _forward_fill(
    registry: DataFrame, grid: DataFrame, series_key: Sequence[str]
) -> DataFrame:
    """Fill each grid row with its series' latest totals on or before its date. Missing totals default to 0."""
    defaults = {"number": 0, "capacity": 0.0}
    observed = (
        get_latest_per_key(registry, ["date", *series_key])
        .withColumn("capacity", finite("capacity"))
        .fillna(defaults)
    )
    fill_window = Window.partitionBy(*series_key).orderBy(
        "date", asc_nulls_last(ORDER_COLUMN)
    )
    return (
        observed.unionByName(grid, allowMissingColumns=True)
        .withColumns(
            {name: last(name, ignorenulls=True).over(fill_window) for name in defaults}
        )
        .where(isnull(ORDER_COLUMN))
        .select("date", *series_key, *defaults)
        .fillna(defaults)
    )


def _with_standard_version(filled: DataFrame) -> DataFrame:
    renamed = filled.withColumnsRenamed({"state": "s_state", "sizegroup": "size_group"})
    return renamed.withColumn(
        "standard_version", standard_version(col("date"), col("s_state"))
    )


def _with_standard_capacity(
    totals: DataFrame, baseline: Column, *columns: str
) -> DataFrame:
    return totals.select(
        "date", "s_state", *columns, "capacity", baseline.alias("initial_cap")
    ).withColumn("standard_capacity", col("capacity") - col("initial_cap"))


def capacity_by_standard(daily: DataFrame) -> DataFrame:
    """Add the cumulative kW installed under each row's standard to the `forward_fill_daily` output.

    A standard's baseline is the latest total strictly below all totals in its period. If the total is flat
    across a change of standard, the last increase before the change therefore counts towards both standards.
    """
    series_window = Window.partitionBy("s_state", "size_group")
    capacity = col("capacity")
    standard = col("standard_version")
    versions_by_column = {
        f"lowest_{index}": version for index, version in enumerate(Standard.ALL[1:])
    }
    min_capacities = {
        name: F.min(when(standard == version, capacity)).over(series_window)
        for name, version in versions_by_column.items()
    }
    baseline = when(standard == Standard.OF_2005, 0.0)
    for name, version in versions_by_column.items():
        last_below_min = max_by(capacity, when(capacity < col(name), col("date")))
        baseline = baseline.when(
            standard == version, last_below_min.over(series_window)
        )
    baseline = coalesce(baseline, min_by(capacity, "date").over(series_window))
    return _with_standard_capacity(
        _with_standard_version(daily).withColumns(min_capacities),
        baseline,
        "size_group",
        "standard_version",
    )


def capacity_by_manufacturer(monthly: DataFrame) -> DataFrame:
    """Add the cumulative kW installed under each row's standard to the `forward_fill_monthly` output.

    A standard's baseline is the highest total before its period, so a flat total gives 0 and a falling one a negative value.
    """
    series_key = ["s_state", "manufacturer"]
    preceding_window = (
        Window.partitionBy(*series_key)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    standard_window = Window.partitionBy(*series_key, "standard_version").orderBy(
        "date"
    )
    totals = _with_standard_version(monthly).withColumn(
        "highest_before", F.max("capacity").over(preceding_window)
    )
    baseline = coalesce(first("highest_before").over(standard_window), lit(0.0))
    return _with_standard_capacity(
        totals, baseline, "manufacturer", "standard_version", "number"
    )


def get_capacity_as_of(manufacturer_capacity: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each manufacturer's kW per standard in a run's region, as of the run's local start date."""
    run_dates = runs.select(
        "run_id",
        col("region").alias("s_state"),
        local_date("load_start").alias("run_date"),
    )
    return (
        join_lookup(
            manufacturer_capacity, run_dates, "s_state", spread_by="manufacturer"
        )
        .where("date <= run_date")
        .groupBy("run_id", "standard_version", "manufacturer")
        .agg(
            F.max("date").alias("as_of"),
            max_by("standard_capacity", "date").alias("registry_capacity"),
        )
    )
