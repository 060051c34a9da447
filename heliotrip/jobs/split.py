"""Partition a delivery of readings by state, so each state's team gets its own directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from heliotrip.functions.times import format_utc_timestamp
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.readings import MEASURES
from heliotrip.session import run_in_parallel
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import PartitionSpec, Snapshot, commit

STATE_READINGS = "readings"
CIRCUITS_WITHOUT_STATE = "circuits_without_state"
ROW_COUNTS = "row_counts"

# Spark zero-pads part file numbers to five digits, so file names only sort in order up to this limit.
_MAX_NAME_ORDERED_FILES = 100_000


def split_by_state(inputs: Inputs, output: str) -> Snapshot:
    """Write the raw readings partitioned by state, the circuits without a state, and the row counts, as CSV.

    A reading is written to every state that its circuit maps to in any input row, so the output can have
    more rows than the input. Each state's directory is itself a valid input for building a store.
    """
    inputs.check("readings", "circuits", "sites")
    spark, readings = inputs.spark, inputs["readings"]
    circuit_states = materialise(
        get_circuit_states(inputs["circuits"], inputs["sites"]), "circuit-states"
    )
    circuits_with_state = circuit_states.where("s_state IS NOT NULL")
    readings_with_state = join_lookup(
        readings, circuits_with_state, "c_id", spread_by=ORDER_COLUMN
    )
    counts_by_circuit = readings.groupBy("c_id").count()
    reports = {
        CIRCUITS_WITHOUT_STATE: counts_by_circuit.select("c_id")
        .dropna()
        .join(circuits_with_state, "c_id", "left_anti"),
        ROW_COUNTS: _count_rows_by_state(
            counts_by_circuit.join(circuit_states, "c_id", "left"), readings
        ),
    }
    with commit(spark, output) as draft:
        run_in_parallel(
            spark,
            partial(
                draft.write,
                STATE_READINGS,
                _restore_source_order(readings_with_state),
                "csv",
                PartitionSpec("state", col("state")),
            ),
            partial(draft.write_all, reports, "csv"),
        )
    return Snapshot(spark, output)


def _restore_source_order(readings: DataFrame) -> DataFrame:
    """Range-partition and sort the readings so that file and line order preserve `src_order`, then drop that column."""
    n_partitions = min(
        int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_NAME_ORDERED_FILES,
    )
    partitioned = readings.withColumnRenamed("s_state", "state").repartitionByRange(
        n_partitions, "state", ORDER_COLUMN
    )
    columns = (format_utc_timestamp("ts").alias("ts"), "c_id", "d", *MEASURES)
    return partitioned.sortWithinPartitions("state", ORDER_COLUMN).select(
        "state", *columns
    )


def get_circuit_states(circuits: DataFrame, inverters: DataFrame) -> DataFrame:
    """Return the distinct (`c_id`, `s_state`) pairs across all input rows. The state is null for an unknown site."""
    site_states = inverters.select("site_id", "s_state").distinct()
    joined = join_lookup(
        circuits.where("c_id IS NOT NULL"),
        site_states,
        "site_id",
        "left",
        spread_by=ORDER_COLUMN,
    )
    return joined.select("c_id", "s_state").distinct()


def _count_rows_by_state(
    counts_by_circuit: DataFrame, readings: DataFrame
) -> DataFrame:
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counts_by_circuit.groupBy("s_state")
        .agg(F.sum("count").alias("row_count"), count("c_id").alias("circuits"))
        .withColumn("rows_before", readings.agg(count("*")).scalar())
        .withColumn("rows_after", F.sum("row_count").over(global_window))
    )
