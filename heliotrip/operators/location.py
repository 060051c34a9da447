"""Locate sites relative to a disturbance and cluster the neighbouring postcodes that it affected."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from heliotrip.functions.geo import EARTH_RADIUS_KM, distance_km, to_cartesian_km
from heliotrip.labels import Zone
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.metadata import with_coordinates
from heliotrip.settings import Settings
from heliotrip.sources.scratch import materialise

LOCATION_COLUMNS = ("lat", "lon", "distance", "zone")

# A grid cell's three indices are packed into one integer ID, so neighbouring cells are at fixed offsets.
_CELL_STRIDES = (2**42, 2**21, 1)
_NEARBY_CELLS = [
    sum(offset * stride for offset, stride in zip(offsets, _CELL_STRIDES))
    for offsets in product(range(-2, 3), repeat=3)
    if any(offsets)
]


def join_sites_to_runs(
    sites: DataFrame, inverters: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return one row per site and run where the run's region matches any of the site's inverter rows."""
    regions = inverters.select("site_id", col("s_state").alias("region")).distinct()
    located = sites.join(regions, "site_id")
    return join_lookup(
        located, runs.select("run_id", "region"), "region", spread_by="site_id"
    ).drop("region")


def with_distance(
    run_sites: DataFrame, centroids: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add the postcode centroid and its `distance` in km from the event to each (run, site) row."""
    events = runs.select("run_id", "event_lat", "event_lon")
    located = with_coordinates(run_sites, centroids, spread_by="site_id")
    return (
        join_lookup(located, events, "run_id", spread_by="site_id")
        .withColumn(
            "distance", distance_km(*map(col, ("lat", "lon", "event_lat", "event_lon")))
        )
        .drop("event_lat", "event_lon")
    )


def with_zone(
    df: DataFrame, radii_km: Sequence[float] = Settings.zone_radii_km
) -> DataFrame:
    """Add `zone`: the innermost ring containing the row's `distance`, or null if the distance is null."""
    distance = col("distance")
    zone = when(distance.isNull(), None)
    for ring, radius in zip(Zone.RINGS, radii_km, strict=True):
        zone = zone.when(distance < radius, ring)
    return df.withColumn("zone", zone.otherwise(Zone.BEYOND))


def cluster_disconnection_areas(
    postcodes: DataFrame, min_rate: float = 0.25, link_km: float = 10.0
) -> DataFrame:
    """Cluster each run's postcodes whose disconnection rate is at least `min_rate`, using single linkage.

    Postcodes less than `link_km` apart are linked. They are bucketed into 3D grid cells small enough that all
    postcodes in a cell are linked. A semi-join then checks only whether a postcode has any neighbour in each
    nearby cell, which avoids emitting postcode pairs.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(link_km / (2 * EARTH_RADIUS_KM))
    cell_size_km = 0.99 * chord_km / math.sqrt(3)
    coords = to_cartesian_km(col("lat"), col("lon"))
    cell_id = sum(
        floor(coord / cell_size_km) * stride
        for coord, stride in zip(coords, _CELL_STRIDES)
    )
    is_affected = isnotnull("lat") & (
        col("num_disconnects") >= min_rate * col("system_count")
    )
    affected = materialise(
        postcodes.where(is_affected).withColumn("node", cell_id), "hit-postcodes"
    )

    probes = affected.withColumn("neighbour", explode(lit(_NEARBY_CELLS))).selectExpr(
        "run_id", "node", "node + neighbour AS neighbour", "lat", "lon"
    )
    others = affected.selectExpr(
        "run_id AS other_run",
        "node AS other_node",
        "lat AS other_lat",
        "lon AS other_lon",
    )
    is_linked = expr("run_id = other_run AND neighbour = other_node") & (
        distance_km(*map(col, ("lat", "lon", "other_lat", "other_lon"))) < link_km
    )
    components = connected_components(
        affected, probes.join(others, is_linked, "left_semi")
    )

    area_window = Window.partitionBy("run_id", "component")
    return affected.join(components, ["run_id", "node"]).select(
        "run_id",
        "s_postcode",
        F.min("s_postcode").over(area_window).alias("area_id"),
        F.count("*").over(area_window).alias("area_postcodes"),
        F.sum("system_count").over(area_window).alias("area_circuits"),
        F.sum("num_disconnects").over(area_window).alias("area_disconnects"),
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, per run.

    `edges` must list each edge in both directions, as `node` and `neighbour`. Uses randomised contraction: each
    iteration reseeds a hash and merges every node into its lowest-hashed neighbour, so the graph shrinks
    geometrically and even a long path needs few iterations (Bögeholz, Brand and Todor, ICDE 2020).
    """
    # Self-loops track each original node as `member` and allow a node to be its own representative.
    self_loops = nodes.selectExpr(
        "run_id", "node", "node AS neighbour", "node AS member"
    )
    graph = self_loops.unionByName(
        edges.select("run_id", "node", "neighbour"), allowMissingColumns=True
    )
    for seed in count():
        graph = materialise(graph.distinct(), "components")
        if graph.where("member IS NULL").isEmpty():
            break
        representative = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
        node_mapping = graph.groupBy("run_id", "node").agg(
            representative.alias("merged")
        )
        graph = (
            graph.join(node_mapping, ["run_id", "node"])
            .join(
                node_mapping.toDF("run_id", "neighbour", "merged_neighbour"),
                ["run_id", "neighbour"],
            )
            .selectExpr(
                "run_id", "merged AS node", "merged_neighbour AS neighbour", "member"
            )
            .where("node != neighbour OR member IS NOT NULL")
        )
    return graph.selectExpr("run_id", "member AS node", "node AS component")
