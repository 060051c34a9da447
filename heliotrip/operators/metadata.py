"""Reduce circuits, sites and lookups to one row per key, and join them into per-circuit metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    isnotnull,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
)

from heliotrip.functions.equipment import (
    parse_install_date,
    size_group,
    standard_version,
)
from heliotrip.functions.nulls import finite, or_missing
from heliotrip.labels import ManualVerdict
from heliotrip.operators.keyed import join_lookup, get_latest_per_key
from heliotrip.sources.schemas import ORDER_COLUMN

MANUAL_DROOP = "manual_droop_compliance"
MANUAL_RECONNECTION = "manual_reconnect_compliance"
MANUAL_LABELS = (MANUAL_DROOP, MANUAL_RECONNECTION)
CIRCUIT_COLUMNS = ("c_id", "site_id", "con_type", "polarity", *MANUAL_LABELS)

# Site columns taken from the first inverter row, even if the value is null or later rows conflict.
PREMISES_COLUMNS = ("s_state", "s_postcode", "pv_installation_year_month")

# These strings grow with a site's inverter count, so they are joined to circuits only when an output needs them.
NAME_COLUMNS = ("manufacturer", "model")

_BLOCK_BITS = 16


def get_latest_circuits(raw_circuits: DataFrame) -> DataFrame:
    """Return the latest record for each circuit, with the manual verdicts initialised to `NOT_SET`."""
    default_verdicts = dict.fromkeys(MANUAL_LABELS, lit(ManualVerdict.NOT_SET))
    return (
        get_latest_per_key(raw_circuits, ["c_id"])
        .drop(ORDER_COLUMN)
        .withColumns(default_verdicts)
    )


def get_postcode_centres(postcodes: DataFrame) -> DataFrame:
    """Return the latest centre of each postcode, dropping postcodes whose latest row has no valid coordinates."""
    latest = get_latest_per_key(postcodes, ["postcode"]).drop(ORDER_COLUMN)
    return latest.where(finite("lon").isNotNull() & finite("lat").isNotNull())


def with_coordinates(df: DataFrame, centres: DataFrame, *, spread_by: str) -> DataFrame:
    """Add the `lat` and `lon` of each row's `s_postcode`, or nulls if the postcode is unknown."""
    lookup = centres.withColumnRenamed("postcode", "s_postcode")
    return join_lookup(df, lookup, "s_postcode", "left", spread_by=spread_by)


def first_row_aggregates(*columns: str) -> list[Column]:
    """Return aggregate expressions that take each column from a group's first row in delivery order."""
    return [min_by(name, ORDER_COLUMN).alias(name) for name in columns]


def concat_in_delivery_order(inverters: DataFrame, *columns: str) -> DataFrame:
    """Concatenate each column's values per site in delivery order, separated by spaces.

    Rows are pre-aggregated in blocks of consecutive positions. However many rows a site has, no task sorts
    more than one block of them at a time, and the final aggregation holds little more than its output string.
    """

    def ordered_concat(column: str) -> Column:
        values = collect_list(struct(ORDER_COLUMN, or_missing(column).alias("text")))
        return array_join(sort_array(values)["text"], " ").alias(column)

    concat_exprs = [ordered_concat(column) for column in columns]
    blocks = inverters.groupBy("site_id", shiftright(ORDER_COLUMN, _BLOCK_BITS)).agg(
        F.min(ORDER_COLUMN).alias(ORDER_COLUMN), *concat_exprs
    )
    return blocks.groupBy("site_id").agg(*concat_exprs)


def _filter_valid_capacity(inverters: DataFrame) -> DataFrame:
    return inverters.where(isnotnull("site_id") & finite("ac").isNotNull())


def aggregate_site_names(inverters: DataFrame) -> DataFrame:
    """Aggregate only the `NAME_COLUMNS` of `rollup_sites`."""
    return concat_in_delivery_order(_filter_valid_capacity(inverters), *NAME_COLUMNS)


def aggregate_site_totals(inverters: DataFrame) -> DataFrame:
    """Aggregate all columns of `rollup_sites` except `NAME_COLUMNS`."""
    first_ac = min_by("ac", ORDER_COLUMN)
    return (
        _filter_valid_capacity(inverters)
        .groupBy("site_id")
        .agg(
            *first_row_aggregates(*PREMISES_COLUMNS),
            F.sum("ac").alias("sum_ac"),
            first_ac.alias("first_ac"),
            size_group(first_ac).alias("size_group"),
        )
    )


def rollup_sites(inverters: DataFrame) -> DataFrame:
    """Aggregate uncorrected inverter rows to one row per site, ignoring rows without a capacity."""
    sites = aggregate_site_totals(inverters).join(
        aggregate_site_names(inverters), "site_id"
    )
    return sites.select(
        "site_id", *PREMISES_COLUMNS, "sum_ac", "first_ac", *NAME_COLUMNS, "size_group"
    )


def to_site_totals(cleaned_sites: DataFrame) -> DataFrame:
    """Convert cleaned sites to the `aggregate_site_totals` schema, deriving the size group from total capacity."""
    ac = col("ac")
    return cleaned_sites.where(ac.isNotNull()).select(
        "site_id",
        *PREMISES_COLUMNS,
        ac.alias("sum_ac"),
        ac.alias("first_ac"),
        size_group(ac).alias("size_group"),
    )


def with_standard(sites: DataFrame) -> DataFrame:
    """Add each site's `install_date` and the `standard_version` in force in its state on that date."""
    return sites.withColumn(
        "install_date", parse_install_date("pv_installation_year_month")
    ).withColumn(
        "standard_version", standard_version(col("install_date"), col("s_state"))
    )


def enrich_circuits(circuits: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each circuit to its site's columns and standard, dropping circuits with no matching site."""
    return join_lookup(
        circuits.select(*CIRCUIT_COLUMNS),
        with_standard(sites),
        "site_id",
        spread_by="c_id",
    )


def circuit_regions(circuits: DataFrame, inverters: DataFrame) -> DataFrame:
    """Return (`c_id`, `region`) pairs that map each circuit to every state in its site's inverter rows.

    `is_sized` is true if any of the site's rows has a capacity, in which case `rollup_sites` keeps the site.
    """
    regions = (
        inverters.groupBy("site_id", col("s_state").alias("region"))
        .agg(bool_or(finite("ac").isNotNull()).alias("is_sized"))
        .withColumn("is_sized", bool_or("is_sized").over(Window.partitionBy("site_id")))
    )
    return join_lookup(
        circuits.select("c_id", "site_id"), regions, "site_id", spread_by="c_id"
    ).drop("site_id")
