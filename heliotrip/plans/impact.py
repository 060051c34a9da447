"""Find the runs affected by a change to a store, so that the others need not be recomputed.

A run depends on its region's readings within its time range and around its t0, and on the cleaned metadata and min/max
power of those readings' circuits. The last two use the full history, so a reading from another year can also affect a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, sha2, struct, to_json, unix_seconds

from heliotrip.labels import Variant
from heliotrip.operators.readings import FAST_DURATION, filter_circuits_with_pushdown
from heliotrip.operators.selection import join_time_windows
from heliotrip.plans.runs import Runs
from heliotrip.plans.store import Store
from heliotrip.settings import SheddingRules


def find_changed_circuits(old_store: Store, new_store: Store) -> DataFrame:
    """Return the `c_id` of each circuit whose cleaned metadata or power range differs between two store snapshots."""

    def compute_row_digests(store: Store) -> DataFrame:
        metadata = store.with_names(
            store.described_circuits(Variant.CLEAN), Variant.CLEAN
        )
        power_ranges = store.power_ranges(store.circuits).select(
            "c_id", "lowest_kw", "highest_kw"
        )
        # A site's name columns can be long, so shuffle only a digest of each row.
        digest = sha2(to_json(struct("*")), 256).alias("digest")
        return metadata.select("c_id", digest).union(
            power_ranges.select("c_id", digest)
        )

    unmatched_digests = (
        compute_row_digests(old_store)
        .union(compute_row_digests(new_store))
        .groupBy("c_id", "digest")
        .count()
        .where("count = 1")
    )
    return unmatched_digests.select("c_id").distinct()


def find_affected_runs(
    store: Store,
    runs: Runs,
    changed_readings: DataFrame,
    changed_circuits: DataFrame,
    rules: SheddingRules,
) -> set[int]:
    """Return the IDs of runs that may depend on `changed_readings` or on any reading from `changed_circuits`.

    The scan is pruned to the runs' time ranges and to row groups that contain a changed circuit.
    """
    spans = [
        *runs.load_spans(),
        *runs.spans_around_t0(rules.pre_seconds, rules.post_seconds),
    ]
    circuit_readings = filter_circuits_with_pushdown(
        store.readings(spans), changed_circuits
    )
    start, end, t0 = map(unix_seconds, ("load_start", "load_end", "t0"))
    window_bounds = (
        # A reading just before a window can affect the duration repair of one inside it.
        struct(
            (window_start - FAST_DURATION).alias("first_second"),
            window_end.alias("last_second"),
        )
        for window_start, window_end in (
            (start, end),
            (t0 - rules.pre_seconds, t0 + rules.post_seconds),
        )
    )
    windows = runs.table.select("run_id", "region", inline(array(*window_bounds)))
    reading_times = changed_readings.select("c_id", "ts").union(
        circuit_readings.select("c_id", "ts")
    )
    affected_runs = (
        join_time_windows(reading_times, store.circuit_regions, windows)
        .select("run_id")
        .distinct()
    )
    return {run_id for (run_id,) in affected_runs.collect()}
