"""Clean site metadata: normalise manufacturer names, fix capacity units and correct for missing inverters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    pmod,
    rint,
    shiftleft,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
)

from heliotrip.functions.nulls import (
    change_flag,
    if_else,
    finite,
    agg_propagating_nulls,
)
from heliotrip.functions.times import SECONDS_PER_DAY, period_number
from heliotrip.labels import MISSING, PV_TYPES
from heliotrip.operators.keyed import SALT_COLUMN, join_lookup, get_latest_per_key
from heliotrip.operators.metadata import (
    PREMISES_COLUMNS,
    first_row_aggregates,
    concat_in_delivery_order,
)

MIXED_MANUFACTURERS = "Mixed"

# `ac` should be in kW and `dc` in W. Treat `ac` as W when both it and the ac/dc ratio exceed these thresholds.
_WATTS_ABOVE_AC = 150
_WATTS_RATIO_THRESHOLD = 0.1

# A capacity below this fraction of the observed peak indicates panels or inverters missing from the metadata.
_MIN_DC_PEAK_RATIO = 0.9
_MIN_AC_PEAK_RATIO = 0.6

# Split each site-day into one bucket per this many circuits, which keeps tasks small even for 1 s meters.
_CIRCUITS_PER_PARTITION = 8

CLEANED_SITE_COLUMNS = (
    "site_id",
    *PREMISES_COLUMNS,
    "manufacturer",
    "model",
    "rows_grouped",
    "ac_dc_ratio",
    "ac_old",
    "dc_old",
    "max_power_kw",
    "ac",
    "dc",
    "change_ac",
    "change_dc",
)


def map_manufacturers(inverters: DataFrame, manufacturer_map: DataFrame) -> DataFrame:
    """Map `manufacturer` to its registry name, or null if unmapped, keeping the original in `source_name`."""
    name_lookup = get_latest_per_key(manufacturer_map, ["source_name"]).select(
        "source_name", col("canonical_name").alias("manufacturer")
    )
    raw_inverters = inverters.withColumnRenamed("manufacturer", "source_name")
    return join_lookup(
        raw_inverters, name_lookup, "source_name", "left", spread_by="site_id"
    )


def fix_ac_units(inverters: DataFrame) -> DataFrame:
    """Convert `ac` values given in W to kW. `ac_old` and `ac_dc_ratio` reflect the values before conversion."""
    ac, dc = col("ac"), col("dc")
    ratio = try_divide(ac, dc)
    in_watts = (ac > _WATTS_ABOVE_AC) & ((dc == 0) | (ratio > _WATTS_RATIO_THRESHOLD))
    return inverters.withColumns({"ac": finite(ac), "dc": finite(dc)}).withColumns(
        {"ac": if_else(in_watts, ac / 1000, ac), "ac_old": ac, "ac_dc_ratio": ratio}
    )


def rollup_corrected_sites(
    inverters: DataFrame, manufacturer_map: DataFrame
) -> DataFrame:
    """Correct inverter rows and aggregate them to one row per site. A total is null if any of its inputs is null."""
    manufacturer = (
        when(bool_or(isnull("manufacturer")), MISSING)
        .when(F.min("manufacturer") != F.max("manufacturer"), MIXED_MANUFACTURERS)
        .otherwise(F.min("manufacturer"))
    )
    return (
        fix_ac_units(
            map_manufacturers(inverters.where("site_id IS NOT NULL"), manufacturer_map)
        )
        .groupBy("site_id")
        .agg(
            *first_row_aggregates(*PREMISES_COLUMNS),
            *(
                agg_propagating_nulls(F.sum, name).alias(name)
                for name in ("ac", "ac_old", "dc")
            ),
            agg_propagating_nulls(avg, "ac_dc_ratio").alias("ac_dc_ratio"),
            count("*").alias("rows_grouped"),
            manufacturer.alias("manufacturer"),
        )
        .join(concat_in_delivery_order(inverters, "model"), "site_id")
    )


def select_solar_circuits(circuits: DataFrame) -> DataFrame:
    """Select the solar circuits that contribute to site peak power, adding their count per site as `site_circuits`."""
    solar_circuits = circuits.where(_is_solar()).select(
        "c_id", "site_id", "con_type", "polarity"
    )
    circuit_counts = solar_circuits.groupBy("site_id").agg(
        count("*").alias("site_circuits")
    )
    return join_lookup(solar_circuits, circuit_counts, "site_id", spread_by="c_id")


def compute_site_peak_power(power: DataFrame) -> DataFrame:
    """Compute each site's maximum total solar power at any one timestamp.

    If a circuit reports several durations at a timestamp, only the shortest is used. If `power` retains the salted
    partitioning of a shuffle join with `select_solar_circuits`, only readings of multi-circuit sites are reshuffled.
    """
    solar_power = power.where(isnotnull("power_kw") & _is_solar())
    is_salted = {SALT_COLUMN, "site_circuits"} <= set(power.columns)
    totals = (
        _sum_power_from_slices(solar_power)
        if is_salted
        else _sum_power_by_timestamp(solar_power)
    )
    return totals.groupBy("site_id").agg(F.max("power_kw").alias("max_power_kw"))


def _is_solar() -> Column:
    return isnotnull("site_id") & col("con_type").isin(*PV_TYPES)


def _sum_power_by_timestamp(solar_power: DataFrame) -> DataFrame:
    """Deduplicate and sum power per site and timestamp in one shuffle, as neither step reduces the row count much."""
    # Pack (d, d_key) into one sort key. Spark can hash-aggregate with a bigint, but a struct would force a sort.
    sort_key = shiftleft(col("d").cast("bigint"), 32).bitwiseOR(
        col("d_key").cast("bigint") + 2**31
    )
    return (
        solar_power.repartition("site_id", "ts")
        .groupBy("site_id", "ts", "c_id")
        .agg(min_by("power_kw", sort_key).alias("power_kw"))
        .groupBy("site_id", "ts")
        .agg(F.sum("power_kw").alias("power_kw"))
    )


def _sum_power_from_slices(solar_power: DataFrame) -> DataFrame:
    """Sum site power from salted partitions, where all rows for a circuit and timestamp share one salt value.

    A single-circuit site needs no sum, so only its maximum per salt is kept. Other sites are repartitioned by site and
    day, because partitioning by timestamp would scatter a site's partial maxima across more tasks as the data grows.
    """
    dedupe_window = Window.partitionBy("c_id", SALT_COLUMN).orderBy("ts", "d", "d_key")
    is_only_circuit = col("site_circuits") == 1
    n_buckets = ceil(col("site_circuits") / _CIRCUITS_PER_PARTITION)
    day_bucket = period_number(unix_seconds("ts"), SECONDS_PER_DAY) * n_buckets + pmod(
        xxhash64("ts"), n_buckets
    )
    bucket = when(is_only_circuit, col(SALT_COLUMN)).otherwise(day_bucket)
    ts = when(~is_only_circuit, col("ts"))
    return (
        solar_power.withColumn("previous_ts", lag("ts").over(dedupe_window))
        .where("previous_ts IS DISTINCT FROM ts")
        .groupBy(
            "c_id", SALT_COLUMN, "site_id", bucket.alias("part"), ts.alias("instant")
        )
        .agg(F.max("power_kw").alias("power_kw"))
        .repartition("site_id", "part")
        .groupBy("site_id", "part", "instant")
        .agg(F.sum("power_kw").alias("power_kw"))
    )


def rescale_dc(sites: DataFrame) -> DataFrame:
    """Scale up DC capacity that is too low for the observed peak, assuming the site has several equal arrays."""
    dc = col("dc")
    multiplier = _capacity_multiplier(
        dc / 1000, _MIN_DC_PEAK_RATIO, col("max_power_kw")
    )
    rescaled = sites.withColumns({"dc_old": dc, "dc": dc * multiplier})
    return rescaled.withColumn("change_dc", change_flag("dc", "dc_old"))


def rescale_ac(sites: DataFrame) -> DataFrame:
    """Scale up AC capacity that is too low for the peak, to cover DC capacity if that is unchanged, else the peak."""
    ac = col("ac")
    target_kw = if_else(col("change_dc") == 0, col("dc") / 1000, col("max_power_kw"))
    rescaled = sites.withColumn(
        "ac", ac * _capacity_multiplier(ac, _MIN_AC_PEAK_RATIO, target_kw)
    )
    return rescaled.withColumn("change_ac", change_flag("ac", "ac_old"))


def _capacity_multiplier(
    capacity_kw: Column, min_peak_ratio: float, target_kw: Column
) -> Column:
    """Return the whole multiplier that reaches `target_kw`, 1 if the capacity fits the peak, or null if unknown."""
    peak = col("max_power_kw")
    is_undersized = (peak != 0) & (
        try_divide(capacity_kw, F.abs(peak)) < min_peak_ratio
    )
    # Avoid F.ceil: it returns a bigint, which a power spike can overflow.
    ratio = try_divide(target_kw, capacity_kw)
    return if_else(
        is_undersized, rint(ratio) + (rint(ratio) < ratio).cast("double"), lit(1.0)
    )


def clean_sites(corrected_sites: DataFrame, peaks: DataFrame) -> DataFrame:
    """Build the cleaned site table, including original values and change flags.

    Sites without solar readings cannot be validated, so their capacities are set to null.
    """
    with_peak = corrected_sites.join(peaks, "site_id", "left")
    return rescale_ac(rescale_dc(with_peak)).select(*CLEANED_SITE_COLUMNS)
