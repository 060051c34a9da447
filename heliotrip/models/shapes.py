"""Cluster response and recovery traces to find patterns that the fixed categories do not distinguish."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    when,
)

from heliotrip.functions.times import SECONDS_PER_MINUTE
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.selection import TRACE_KEY, seconds_since_t0
from heliotrip.settings import ResponseRules
from heliotrip.sources.scratch import materialise

# A trace holds the normalised power at each of the first ten whole minutes after t0.
TRACE_COLUMNS = {
    f"minute_{minute}": minute * SECONDS_PER_MINUTE for minute in range(1, 11)
}

# Clip spikes to this value so that a few outliers cannot form their own cluster.
_MAX_NORM_POWER = 1.5


class TraceClusters(NamedTuple):
    """Clustering output: each trace's `cluster` and `distance` to its centroid, and each cluster's `size` and centroid."""

    members: DataFrame
    clusters: DataFrame


def build_response_traces(
    normalised: DataFrame, rules: ResponseRules = ResponseRules()
) -> DataFrame:
    """Pivot readings into one row of `TRACE_COLUMNS` per run and circuit that was on at t0 and has all ten values."""
    elapsed = seconds_since_t0()
    clipped_power = greatest(lit(0.0), least(lit(_MAX_NORM_POWER), "c_id_norm_power"))
    return (
        normalised.where(
            isnotnull("c_id_norm_power") & (col("event_power") >= rules.off_below_kw)
        )
        .groupBy(*TRACE_KEY)
        .agg(
            *(
                F.max(when(elapsed == offset, clipped_power)).alias(name)
                for name, offset in TRACE_COLUMNS.items()
            )
        )
        .dropna()
    )


def cluster_traces(
    traces: DataFrame, max_clusters: int = 6, seed: int = 1
) -> TraceClusters:
    """Group the traces of all runs into at most `max_clusters` clusters using k-means."""
    points = materialise(traces, "traces").withColumn("trace", array(*TRACE_COLUMNS))
    distinct_traces = [
        trace for (trace,) in points.select("trace").distinct().take(max_clusters + 1)
    ]
    if len(distinct_traces) <= max_clusters:
        # Spark's k-means fails with fewer distinct points than clusters, so assign each point its own cluster.
        sorted_traces = lit(sorted(distinct_traces)).cast("array<array<double>>")
        assigned = points.withColumn(
            "cluster", array_position(sorted_traces, col("trace")).cast("int") - 1
        )
    else:
        points = points.withColumn("features", array_to_vector(col("trace")))
        k_means = KMeans(
            k=max_clusters,
            initSteps=max_clusters,
            maxIter=100,
            predictionCol="cluster",
            seed=seed,
        )
        assigned = k_means.fit(points).transform(points)

    means = (avg(name).alias(f"mean_{name}") for name in TRACE_COLUMNS)
    centroids = materialise(
        assigned.groupBy("cluster").agg(count("*").alias("size"), *means),
        "cluster-means",
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in TRACE_COLUMNS)
    )
    members = join_lookup(assigned, centroids, "cluster", spread_by="c_id")
    return TraceClusters(
        members.select(*TRACE_KEY, "cluster", distance.alias("distance")), centroids
    )
