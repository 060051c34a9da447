"""Sunrise and sunset times by location, using the sunrise equation. Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    asin,
    col,
    cos,
    datediff,
    floor,
    radians,
    rint,
    sin,
    try_divide,
    when,
)

from heliotrip.functions.equipment import date_literal
from heliotrip.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    format_time_of_day,
    local_second_of_day,
    utc_date,
)
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.metadata import first_row_aggregates

# Panels generate some power in twilight, so the daylight window is padded by this much at both ends.
_TWILIGHT_SECONDS = SECONDS_PER_HOUR

_AXIAL_TILT = 23.4397
_SUN_ALTITUDE_AT_HORIZON = -0.833


def with_daylight(locations: DataFrame) -> DataFrame:
    """Add the twilight-padded daylight window for each row's `lat`, `lon` and `date`, in local time.

    `dawn` and `dusk` are seconds since midnight; `sunrise` and `sunset` are the same times as strings. All are null
    where the sun does not rise or does not set.
    """
    lat = col("lat")
    lon_fraction = col("lon") / 360
    solar_day, anomaly, longitude, declination, noon, half_day = temp_cols = [
        col(name)
        for name in (
            "_solar_day",
            "_anomaly",
            "_longitude",
            "_declination",
            "_noon",
            "_half_day",
        )
    ]
    days = datediff("date", date_literal("2000-01-01"))
    centre = (
        1.9148 * _sin_degrees(anomaly)
        + 0.02 * _sin_degrees(2 * anomaly)
        + 0.0003 * _sin_degrees(3 * anomaly)
    )
    hour_angle_cosine = try_divide(
        math.sin(math.radians(_SUN_ALTITUDE_AT_HORIZON))
        - _sin_degrees(lat) * sin(declination),
        cos(radians(lat)) * cos(declination),
    )
    hour_angle = when(F.abs(hour_angle_cosine) <= 1, F.degrees(acos(hour_angle_cosine)))

    def to_local_seconds(days_after_noon_utc: Column, offset_seconds: int) -> Column:
        return local_second_of_day(
            floor((days_after_noon_utc * SECONDS_PER_DAY) % SECONDS_PER_DAY)
            + (12 * SECONDS_PER_HOUR + offset_seconds)
        )

    return (
        locations.withColumn(
            "_solar_day", rint(days - 0.0009 + lon_fraction) + 0.0009 - lon_fraction
        )
        .withColumn("_anomaly", 357.5291 + 0.98560028 * solar_day)
        .withColumn("_longitude", anomaly + centre + 282.9372)
        .withColumn(
            "_declination",
            asin(math.sin(math.radians(_AXIAL_TILT)) * _sin_degrees(longitude)),
        )
        .withColumn(
            "_noon",
            solar_day
            + 0.0053 * _sin_degrees(anomaly)
            - 0.0069 * _sin_degrees(2 * longitude),
        )
        .withColumn("_half_day", hour_angle / 360)
        .withColumn("dawn", to_local_seconds(noon - half_day, -_TWILIGHT_SECONDS))
        .withColumn("dusk", to_local_seconds(noon + half_day, _TWILIGHT_SECONDS))
        .withColumns(
            {
                "sunrise": format_time_of_day(col("dawn")),
                "sunset": format_time_of_day(col("dusk")),
            }
        )
        .drop(*temp_cols)
    )


def join_circuit_postcodes(circuits: DataFrame, inverters: DataFrame) -> DataFrame:
    """Add the `postcode` from each site's first inverter row, dropping circuits whose site is unknown."""
    sites = inverters.groupBy("site_id").agg(*first_row_aggregates("s_postcode"))
    return join_lookup(circuits, sites, "site_id", spread_by="c_id").withColumnRenamed(
        "s_postcode", "postcode"
    )


def compute_daylight_bounds(
    readings: DataFrame, located_circuits: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the padded sunrise and sunset for every postcode and UTC date that has circuit readings."""
    circuit_dates = (
        readings.where("ts IS NOT NULL")
        .select("c_id", utc_date("ts").alias("date"))
        .distinct()
    )
    postcode_dates = (
        circuit_dates.join(located_circuits, "c_id")
        .select("postcode", "date")
        .distinct()
    )
    locations = postcode_dates.join(centroids, "postcode")
    return with_daylight(locations).select("postcode", "date", "sunrise", "sunset")


def with_circuit_daylight(
    located_circuits: DataFrame, centroids: DataFrame, date: Column
) -> DataFrame:
    """Add each circuit's daylight window on `date`; null if its postcode has no centroid."""
    daylight = with_daylight(centroids.withColumn("date", date)).drop(
        "lat", "lon", "date"
    )
    return join_lookup(located_circuits, daylight, "postcode", "left", spread_by="c_id")


def _sin_degrees(degrees: Column) -> Column:
    return sin(radians(degrees))
