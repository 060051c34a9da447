"""Build one store per region from that region's partition of a delivery."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from heliotrip.errors import StoreError
from heliotrip.jobs.build import build_report, build_store
from heliotrip.jobs.split import STATE_READINGS, get_circuit_states, split_by_state
from heliotrip.labels import REGIONS
from heliotrip.plans.store import Store
from heliotrip.session import run_in_parallel
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.snapshots import Snapshot, commit

REGION_COUNTS = "region_counts"
READINGS_WITHOUT_REGION = "readings_without_region"


def build_region_stores(
    inputs: Inputs, output: str, min_shared_ids: int = 0
) -> dict[str, Store]:
    """Partition the readings by state, and build `output/stores/REGION` from each market region's files.

    Each store gets the other tables in full. An interrupted job resumes by skipping completed stores, and rerunning
    a completed job raises `StoreError`. The counts of readings per region and without a region are written last.
    """
    spark, split_snapshot = inputs.spark, Snapshot(inputs.spark, output)
    if REGION_COUNTS in split_snapshot:
        raise StoreError(f"{output} already holds finished regional stores")
    inputs.check("postcodes", "manufacturer_map")
    if STATE_READINGS not in split_snapshot:
        split_snapshot = split_by_state(inputs, output)

    def build_region(region: str) -> tuple[Store, DataFrame]:
        (partition_dir,), store_path = (
            split_snapshot.folders(STATE_READINGS, [region]),
            f"{output}/stores/{region}",
        )
        region_inputs = inputs.with_table("readings", partition_dir)
        if not Snapshot(spark, store_path).number:
            build_store(region_inputs, store_path, min_shared_ids=min_shared_ids)
        store = Store.open(spark, store_path)
        counts = build_report(region_inputs, store, ["readings"]).select(
            lit(region).alias("region"), "*"
        )
        return store, counts.drop("table_name")

    regions = [
        region for region in REGIONS if region in split_snapshot.parts(STATE_READINGS)
    ]
    results = run_in_parallel(
        spark, *(partial(build_region, region) for region in regions)
    )
    empty_counts = spark.range(0).select(lit("").alias("region"))
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (df for _, df in results),
        empty_counts,
    )
    with commit(spark, output) as draft:
        draft.write_all(
            {
                REGION_COUNTS: counts,
                READINGS_WITHOUT_REGION: _count_readings_without_region(inputs),
            },
            "csv",
        )
    return {region: store for region, (store, _) in zip(regions, results)}


def _count_readings_without_region(inputs: Inputs) -> DataFrame:
    circuits_with_region = get_circuit_states(
        inputs["circuits"], inputs["sites"]
    ).where(col("s_state").isin(*REGIONS))
    unmatched_counts = (
        inputs["readings"]
        .groupBy("c_id")
        .count()
        .join(circuits_with_region, "c_id", "left_anti")
    )
    return unmatched_counts.agg(coalesce(F.sum("count"), lit(0)).alias("readings"))
