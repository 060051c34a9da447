"""Aggregations that summarise circuits by cohort.

`circuits` always has one row per run, variant and circuit, and includes the columns listed in `grouping`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from heliotrip.functions.binomial import lower_bound, upper_bound
from heliotrip.functions.nulls import null_safe_isin, or_missing
from heliotrip.labels import Response
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.profiling import compute_quantile_bands
from heliotrip.operators.response import is_disconnected, is_usable
from heliotrip.settings import DEFAULT_CONFIDENCE, DEFAULT_GROUPING, ResponseRules
from heliotrip.sources.scratch import materialise

_RUN_VARIANT_KEY = ["run_id", "variant"]

# Grouping columns whose cardinality grows with fleet size.
_HIGH_CARDINALITY_COLUMNS = ("manufacturer", "model", "site_id", "c_id")


def series_name(columns: Sequence[str]) -> Column:
    """Build a legend label by joining the column values with hyphens, or 'All' if there are no columns."""
    return concat_ws("-", *map(or_missing, columns)) if columns else lit("All")


def _without(grouping: Sequence[str], *columns: str) -> list[str]:
    return [name for name in grouping if name not in columns]


def aggregate_cohort_series(
    readings: DataFrame,
    grouping: Sequence[str] = DEFAULT_GROUPING,
    exclude_off_at_t0: bool = True,
) -> DataFrame:
    """Compute total power and mean normalised power, voltage and frequency per cohort and timestamp.

    `readings` must be normalised and include their circuit's labels. Circuits that were off at t0 have very large
    normalised values, so by default they are excluded from the normalised power mean only.
    """
    norm_power = col("c_id_norm_power")
    if exclude_off_at_t0:
        norm_power = when(
            ~null_safe_isin("response_category", [Response.OFF_AT_T0]), norm_power
        )
    return readings.groupBy(*_RUN_VARIANT_KEY, "ts", *grouping).agg(
        series_name(["variant", *grouping]).alias("series"),
        coalesce(F.sum("power_kw"), lit(0.0)).alias("power_kw"),
        avg(norm_power).alias("c_id_norm_power"),
        avg("v").alias("voltage"),
        avg("f").alias("frequency"),
    )


def compute_response_bands(
    normalised: DataFrame, rules: ResponseRules = ResponseRules()
) -> DataFrame:
    """Compute normalised power quantiles per run, timestamp and standard for circuits that were on at t0."""
    on_at_t0 = normalised.where(
        isnotnull("c_id_norm_power") & (col("event_power") >= rules.off_below_kw)
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return compute_quantile_bands(
        on_at_t0,
        ["run_id", "ts", "standard_version"],
        "c_id_norm_power",
        quantiles,
        "circuits",
    )


def count_cohort_circuits(
    circuits: DataFrame, grouping: Sequence[str] = DEFAULT_GROUPING
) -> DataFrame:
    """Count the circuits in each cohort."""
    return circuits.groupBy(*_RUN_VARIANT_KEY, *_without(grouping, "c_id")).agg(
        count("*").alias("sample_count")
    )


def _count_with_shares(
    circuits: DataFrame, group_columns: Sequence[str], subgroup_columns: Sequence[str]
) -> DataFrame:
    """Count `circuits` per subgroup, adding the group's `total` and the subgroup's `share` of it."""
    counts = circuits.groupBy(*group_columns, *subgroup_columns).agg(
        count("*").alias("circuits")
    )
    high_cardinality_columns = [
        name for name in _HIGH_CARDINALITY_COLUMNS if name in subgroup_columns
    ]
    if high_cardinality_columns:
        # A group may have too many subgroups for one window partition. A struct key makes the join null-safe.
        keyed = materialise(counts, "counts").withColumn(
            "whole", struct(*group_columns)
        )
        totals = keyed.groupBy("whole").agg(F.sum("circuits").alias("total"))
        with_totals = join_lookup(
            keyed, totals, "whole", spread_by=high_cardinality_columns[-1]
        ).drop("whole")
    else:
        with_totals = counts.withColumn(
            "total", F.sum("circuits").over(Window.partitionBy(*group_columns))
        )
    return with_totals.withColumn("share", col("circuits") / col("total"))


def compute_response_shares(
    circuits: DataFrame, grouping: Sequence[str] = DEFAULT_GROUPING
) -> DataFrame:
    """Count circuits per response category and cohort, with their share of the run's total."""
    cohort_columns = _without(grouping, "response_category", "c_id")
    return (
        _count_with_shares(
            circuits, ["run_id"], ["variant", "response_category", *cohort_columns]
        )
        .drop("total")
        .withColumn("series_x", series_name(["response_category", "variant"]))
        .withColumn("series_y", series_name(cohort_columns))
    )


def compute_zone_shares(circuits: DataFrame) -> DataFrame:
    """Count circuits per zone and response category, with their share of the zone's total."""
    shares = _count_with_shares(
        circuits, [*_RUN_VARIANT_KEY, "zone"], ["response_category"]
    )
    return shares.withColumnRenamed("total", "zone_circuits")


def compute_category_proportions(
    circuits: DataFrame,
    label_column: str,
    grouping: Sequence[str] = DEFAULT_GROUPING,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Compute each `label_column` value's proportion of its cohort, with confidence bounds, to four decimal places."""
    return (
        _count_with_shares(
            circuits,
            [*_RUN_VARIANT_KEY, *_without(grouping, label_column, "c_id")],
            [label_column],
        )
        .drop("share")
        .withColumnsRenamed(
            {"circuits": "sample_count", "total": "sub_population_size"}
        )
        .transform(
            with_confidence_bounds, "sample_count", "sub_population_size", confidence
        )
        .withColumns(
            {
                name: bround(name, 4)
                for name in ("proportion", "lower_bound", "upper_bound")
            }
        )
        .withColumn("width", col("upper_bound") - col("lower_bound"))
    )


def with_confidence_bounds(
    counts: DataFrame,
    successes: str,
    trials: str,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Add `proportion`, `lower_bound` and `upper_bound` from success and trial counts; null if there are no trials."""
    x, n = col(successes), col(trials)
    return counts.withColumns(
        {
            "proportion": try_divide(x, n),
            "lower_bound": lower_bound(x, n, confidence),
            "upper_bound": upper_bound(x, n, confidence),
        }
    )


def count_disconnections(circuits: DataFrame, grouping: Sequence[str]) -> DataFrame:
    """Count circuits with a known response, and those that disconnected, per run and group. Expects one variant."""
    return (
        circuits.where(is_usable())
        .groupBy("run_id", *grouping)
        .agg(
            count("*").alias("sample_size"),
            count_if(is_disconnected()).alias("disconnections"),
        )
    )


def _count_by_postcode(circuits: DataFrame, *columns: str) -> DataFrame:
    return circuits.groupBy(*_RUN_VARIANT_KEY, *columns).agg(
        count_if(is_disconnected()).alias("num_disconnects"),
        count("*").alias("system_count"),
    )


def disconnection_rate_by_distance(
    circuits: DataFrame, grouping: Sequence[str] = DEFAULT_GROUPING
) -> DataFrame:
    """Compute each cohort's cumulative disconnection rate over postcodes ordered by distance from the disturbance."""
    cohort_columns = _without(grouping, "zone", "s_postcode", "site_id", "c_id")
    window = Window.partitionBy(*_RUN_VARIANT_KEY, *cohort_columns).orderBy(
        asc_nulls_last("distance"), "s_postcode"
    )
    return (
        _count_by_postcode(
            circuits.where("s_postcode IS NOT NULL"),
            *cohort_columns,
            "s_postcode",
            "distance",
        )
        .withColumns(
            {
                name: F.sum(name).over(window)
                for name in ("num_disconnects", "system_count")
            }
        )
        .withColumn("percentage", col("num_disconnects") / col("system_count"))
    )


def disconnection_rate_by_postcode(circuits: DataFrame) -> DataFrame:
    """Compute each postcode's disconnection rate to two decimal places, with its coordinates for mapping."""
    rate = bround(col("num_disconnects") / col("system_count"), 2).alias(
        "percentage_disconnect"
    )
    return _count_by_postcode(circuits, "s_postcode", "lat", "lon").select(
        *_RUN_VARIANT_KEY,
        "s_postcode",
        "num_disconnects",
        "system_count",
        rate,
        "lat",
        "lon",
    )
