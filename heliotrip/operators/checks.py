"""Data-quality checks. Each returns its results as a DataFrame, and the calling job decides whether to fail."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    unix_seconds,
    when,
)

from heliotrip.functions.equipment import TRANSITION_START_DATE, date_literal
from heliotrip.functions.nulls import finite, null_safe_isin
from heliotrip.functions.parsing import parse_date
from heliotrip.labels import REGIONS, SizeGroup
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.metadata import aggregate_site_totals
from heliotrip.settings import ResponseRules

MIN_SHARED_IDS = 10

# Valid states for analysed sites, and the wider set allowed in the registry.
SITE_STATES = (*REGIONS, "ACT")
REGISTRY_STATES = (*SITE_STATES, "NT")


def check_id_overlap(
    readings: DataFrame,
    circuits: DataFrame,
    inverters: DataFrame,
    min_shared: int = MIN_SHARED_IDS,
) -> DataFrame:
    """Count the join keys shared by related tables. Low overlap means they come from different data deliveries."""
    circuit_overlap = _count_id_overlap(
        "c_id", readings.where("ts IS NOT NULL"), circuits
    )
    site_overlap = _count_id_overlap("site_id", circuits, inverters)
    return circuit_overlap.unionByName(site_overlap).withColumn(
        "passed", col("shared") >= min_shared
    )


def _count_id_overlap(id_column: str, left: DataFrame, right: DataFrame) -> DataFrame:
    tagged_ids = left.select(id_column, lit(True).alias("is_left")).union(
        right.select(id_column, lit(False))
    )
    in_left = col("in_left")
    in_right = col("in_right")
    return (
        tagged_ids.where(isnotnull(id_column))
        .groupBy(id_column)
        .agg(
            bool_or("is_left").alias("in_left"),
            bool_or(~col("is_left")).alias("in_right"),
        )
        .agg(
            lit(id_column).alias("id_name"),
            count_if(in_left & in_right).alias("shared"),
            count_if(~in_right).alias("left_only"),
            count_if(~in_left).alias("right_only"),
        )
    )


def _site_rules(states: Collection[str]) -> dict[str, Column]:
    def count_conflicting_values(column: str) -> Column:
        distinct_count = count_distinct(column) + bool_or(isnull(column)).cast("int")
        return when(distinct_count > 1, distinct_count).otherwise(0)

    return {
        "unknown state": count_if(~null_safe_isin("s_state", states)),
        "missing ac": count_if(finite("ac").isNull()),
        "several states": count_conflicting_values("s_state"),
        "several postcodes": count_conflicting_values("s_postcode"),
    }


def check_sites(
    inverters: DataFrame, states: Collection[str] = SITE_STATES
) -> DataFrame:
    """Return one row per site and violated rule, with the number of offending rows or values."""
    return _count_violations(
        inverters.where("site_id IS NOT NULL"), ["site_id"], _site_rules(states)
    ).where("violations > 0")


def find_suspect_sites(
    inverters: DataFrame, runs: DataFrame, reading_counts: DataFrame
) -> DataFrame:
    """Return sites in each run's region with an invalid or conflicting location, with circuit and reading counts.

    `reading_counts` holds a `count` per run, site and circuit. `outside_region` flags a site that has an inverter
    row in the run's region but is labelled with a different state.
    """
    rules = {
        rule.replace(" ", "_"): count
        for rule, count in _site_rules(SITE_STATES).items()
        if rule != "missing ac"
    }
    flags = inverters.groupBy("site_id").agg(
        *((count > 0).alias(rule) for rule, count in rules.items())
    )
    locations = aggregate_site_totals(inverters).select(
        "site_id", "s_state", "s_postcode"
    )
    regions = inverters.select("site_id", col("s_state").alias("region")).distinct()
    suspect_sites = (
        flags.where(" OR ".join(rules))
        .join(locations, "site_id", "left")
        .join(regions, "site_id")
    )
    site_counts = reading_counts.groupBy("run_id", "site_id").agg(
        F.count("*").alias("circuits"), F.sum("count").alias("readings")
    )
    outside_region = coalesce(col("s_state") != col("region"), lit(False)).alias(
        "outside_region"
    )
    return (
        join_lookup(
            suspect_sites,
            runs.select("run_id", "region"),
            "region",
            spread_by="site_id",
        )
        .join(site_counts, ["run_id", "site_id"], "left")
        .select(
            "run_id",
            "site_id",
            *rules,
            "s_state",
            "s_postcode",
            outside_region,
            "circuits",
            "readings",
        )
        .fillna({"circuits": 0, "readings": 0})
    )


def _registry_rules() -> dict[str, Column]:
    return {
        "date": parse_date(col("date")).isNull(),
        "sizegroup": ~null_safe_isin("sizegroup", SizeGroup.ALL),
        "state": ~null_safe_isin("state", REGISTRY_STATES),
        "capacity": finite("capacity").isNull(),
    }


def check_registry(registry: DataFrame) -> DataFrame:
    """Count rule violations in the registry-by-size table. Its history must extend back to the oldest standard."""
    rules = {
        rule: count_if(is_invalid) for rule, is_invalid in _registry_rules().items()
    }
    is_pre_transition = parse_date(col("date")) < date_literal(TRANSITION_START_DATE)
    rules["history"] = (count_if(is_pre_transition) == 0).cast("bigint")
    return _count_violations(registry, [], rules)


def find_invalid_registry_rows(registry: DataFrame) -> DataFrame:
    """Return the registry-by-size rows that violate a rule, listing the invalid columns in `faults`."""
    invalid_columns = concat_ws(
        ", ",
        *(when(is_invalid, rule) for rule, is_invalid in _registry_rules().items()),
    )
    return registry.withColumn("faults", invalid_columns).where("faults != ''")


def check_postcodes(postcodes: DataFrame) -> DataFrame:
    """Count rows with a null postcode or a missing or non-finite coordinate."""
    rules = {name: count_if(finite(name).isNull()) for name in ("lon", "lat")}
    return _count_violations(
        postcodes, [], {"postcode": count_if(isnull("postcode")), **rules}
    )


def check_lookups(registry: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Combine the results of `check_registry` and `check_postcodes` into one table."""
    registry_results = check_registry(registry).select(
        lit("registry_by_size").alias("table_name"), "*"
    )
    postcode_results = check_postcodes(postcodes).select(
        lit("postcodes").alias("table_name"), "*"
    )
    return registry_results.unionByName(postcode_results).withColumn(
        "passed", col("violations") == 0
    )


def _count_violations(
    df: DataFrame, key: list[str], rules: Mapping[str, Column]
) -> DataFrame:
    counts = df.groupBy(*key).agg(*(count.alias(rule) for rule, count in rules.items()))
    return counts.unpivot(key, list(rules), "rule", "violations")


def check_runs(
    runs: DataFrame,
    readings: DataFrame,
    rules: ResponseRules = ResponseRules(),
    carried: Collection[str] = (),
) -> DataFrame:
    """Check that each run's load range contains t0 and the response window, and that a reading exists at t0.

    `carried` lists the columns of `runs` to pass through to the output.
    """
    counts = readings.groupBy("run_id").agg(
        F.count("*").alias("readings"),
        count_if(col("ts") == col("t0")).alias("readings_at_t0"),
    )
    start, end, t0 = (unix_seconds(name) for name in ("load_start", "load_end", "t0"))
    is_ordered = start < end
    t0_in_range = t0.between(start, end)
    window_in_range = t0 + rules.window_seconds <= end
    return (
        runs.join(counts, "run_id", "left")
        .fillna({"readings": 0, "readings_at_t0": 0})
        .select(
            "run_id",
            *carried,
            "readings",
            "readings_at_t0",
            is_ordered.alias("start_before_end"),
            t0_in_range.alias("t0_in_range"),
            window_in_range.alias("window_in_range"),
            (
                is_ordered & t0_in_range & window_in_range & (col("readings_at_t0") > 0)
            ).alias("passed"),
        )
    )
