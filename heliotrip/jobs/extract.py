"""Export readings for external analysis: selected circuits' histories, or all readings resampled to one minute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from heliotrip.operators.readings import READING_COLUMNS
from heliotrip.operators.resampling import resample_to_minutes
from heliotrip.plans.dataset import Dataset
from heliotrip.sources.snapshots import Snapshot, commit
from heliotrip.sources.time_tables import TimePartitionedTable

CIRCUIT_HISTORIES = "circuit_histories"
RESAMPLED_READINGS = "resampled_readings"


def write_histories(
    dataset: Dataset, circuit_ids_df: DataFrame, output: str
) -> Snapshot:
    """Write all repaired readings for each `c_id` in `circuit_ids_df` as CSV."""
    with commit(dataset.spark, output) as txn:
        txn.write(
            CIRCUIT_HISTORIES,
            dataset.histories(circuit_ids_df).select(*READING_COLUMNS),
            "csv",
        )
    return Snapshot(dataset.spark, output)


def write_resampled(dataset: Dataset, output: str) -> Snapshot:
    """Resample all readings to one minute and write them as time-partitioned Parquet. A rerun overwrites the table."""
    resampled_df = resample_to_minutes(
        dataset.readings(), dataset.circuits, dataset.busy_circuits
    )
    with commit(dataset.spark, output) as txn:
        table = TimePartitionedTable(
            txn,
            RESAMPLED_READINGS,
            time_column="minute_end",
            other_keys=["c_id"],
            sought_by="c_id",
        )
        table.write(resampled_df, as_stored=True)
    return Snapshot(dataset.spark, output)
