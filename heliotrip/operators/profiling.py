"""Profile a dataset to set up an analysis or to sanity-check a large delivery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    percentile_approx,
    struct,
    substring_index,
)

from heliotrip.functions.times import utc_date
from heliotrip.operators.keyed import HotKeys, join_lookup

# Maximum relative standard deviation of an approximate distinct count.
_DISTINCT_COUNT_RSD = 0.0125

# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000

_OVERALL_LABEL = "all"

# Maps each cohort filter to the site column it applies to.
_SITE_FILTERS = {
    "postcodes": "s_postcode",
    "manufacturers": "manufacturer",
    "models": "model",
    "sites": "site_id",
}


def list_filter_options(eligible_circuits: DataFrame) -> DataFrame:
    """List the available values of each cohort `filter` per `variant`, with the number of matching circuits.

    The input must hold site names in the form that filters match on: rolled up, such as 'SMA SMA', or cleaned.
    """
    filters = {**_SITE_FILTERS, "circuits": "c_id"}
    string_columns = (
        col(column).cast("string").alias(name) for name, column in filters.items()
    )
    values = eligible_circuits.select("variant", *string_columns).unpivot(
        "variant", list(filters), "filter", "value"
    )
    return (
        values.where("value IS NOT NULL")
        .groupBy(*values.columns)
        .agg(count("*").alias("circuits"))
    )


def profile_dataset(
    readings: DataFrame, circuits: DataFrame, inverters: DataFrame
) -> DataFrame:
    """Return one row with the time range, most frequent timestamp (an event time estimate) and distinct metadata counts."""
    reading_stats = (
        readings.groupBy("ts")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            min_by("ts", struct(-col("count"), "ts")).alias("commonest_ts"),
        )
    )
    site_stats = inverters.agg(
        *(count_distinct(column).alias(name) for name, column in _SITE_FILTERS.items())
    )
    circuit_stats = circuits.agg(count_distinct("c_id").alias("circuits"))
    stats = reading_stats.unionByName(site_stats, allowMissingColumns=True).unionByName(
        circuit_stats, allowMissingColumns=True
    )
    return stats.agg(*(F.max(name).alias(name) for name in stats.columns))


def count_reporting_circuits(readings: DataFrame) -> DataFrame:
    """Return exact reading counts and approximate distinct circuit counts per UTC day, per month and overall.

    The HyperLogLog sketch keeps only maxima, so estimates are unaffected by row order or duplicates.
    """
    daily_counts = (
        readings.where("ts IS NOT NULL AND c_id IS NOT NULL")
        .groupBy(utc_date("ts").alias("date"), "c_id")
        .count()
    )
    day = col("date").cast("string")
    period = explode(array(day, substring_index(day, "-", 2), lit(_OVERALL_LABEL)))
    zero_total_row = readings.sparkSession.range(1, numPartitions=1).select(
        lit(_OVERALL_LABEL).alias("period"), lit(0).alias("readings")
    )
    return (
        daily_counts.select(
            period.alias("period"), col("count").alias("readings"), "c_id"
        )
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("readings").alias("readings"),
            approx_count_distinct("c_id", _DISTINCT_COUNT_RSD).alias("circuits"),
        )
    )


def compute_quantile_bands(
    df: DataFrame,
    key_columns: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    count_as: str,
) -> DataFrame:
    """Compute the exact row count and a column's named approximate quantiles per key, using mergeable sketches."""
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return df.groupBy(*key_columns).agg(
        count("*").alias(count_as),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def compute_voltage_quantiles(
    readings: DataFrame, enriched_circuits: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute p5, median and p95 supply voltage per postcode. A voltage of 0 is a meter fault and is excluded."""
    postcodes = enriched_circuits.where("s_postcode IS NOT NULL").select(
        "c_id", "s_postcode"
    )
    readings_with_postcode = join_lookup(
        readings.where("v > 0"), postcodes, "c_id", spread_by="ts", hot=hot_keys
    )
    quantiles = {"v_p05": 0.05, "v_p50": 0.5, "v_p95": 0.95}
    return compute_quantile_bands(
        readings_with_postcode, ["s_postcode"], "v", quantiles, count_as="readings"
    )
