"""Run-level tables loaded from a dataset, independent of cohort and metadata variant."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from heliotrip.functions.times import time_offset
from heliotrip.labels import REGIONS, Variant
from heliotrip.operators.checks import check_runs, find_suspect_sites
from heliotrip.operators.coverage import detect_load_shedding
from heliotrip.operators.droop import droop_targets
from heliotrip.operators.frequency import (
    downsample_curves,
    build_frequency_series,
    compute_run_curves,
)
from heliotrip.operators.keyed import checksum, join_in_bounded_tasks
from heliotrip.operators.readings import with_power
from heliotrip.operators.selection import (
    TRACE_KEY,
    count_circuits_by_offset,
    select_cohort,
    select_run_readings,
    with_alignment,
)
from heliotrip.plans.dataset import Dataset
from heliotrip.plans.runs import Runs
from heliotrip.session import computed_once, run_in_parallel
from heliotrip.settings import Settings
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.scratch import materialise


class Event:
    """Lazily computed readings, time grids and ideal responses for a set of runs.

    `lookups` may contain `grid_frequency` and `off_grid_postcodes`. Without the first, no run has an ideal
    response. Without the second, every site is treated as on-grid. With `skip_failed`, runs that fail
    their `checks` get no time grid, and therefore no aligned readings or results.
    """

    def __init__(
        self,
        dataset: Dataset,
        runs: Runs,
        lookups: Inputs | None = None,
        settings: Settings = Settings(),
        *,
        skip_failed: bool = False,
    ) -> None:
        self.dataset = dataset
        self.runs = runs
        self.lookups = lookups or Inputs(dataset.spark)
        self.settings = settings
        self.skip_failed = skip_failed

    def select_readings(self) -> DataFrame:
        """Return each run's readings without materialising them. Use `readings` for repeated access."""
        readings_in_range = self.dataset.readings(self.runs.load_spans())
        return select_run_readings(
            readings_in_range, self.dataset.circuit_regions, self.runs.table
        )

    @computed_once
    def readings(self) -> DataFrame:
        """Materialised readings for each run, across all connection types."""
        return materialise(self.select_readings(), "run-readings")

    def described_readings(self) -> DataFrame:
        """Join each run's readings to circuit metadata and add power, giving one row per reading and variant."""
        dataset = self.dataset

        def materialise_metadata(variant: str) -> DataFrame:
            return materialise(
                dataset.with_names(dataset.described_circuits(variant), variant),
                "named-circuits",
            )

        readings, *metadata_dfs = run_in_parallel(
            dataset.spark,
            lambda: self.readings,
            *(partial(materialise_metadata, variant) for variant in dataset.variants),
        )
        enriched = with_power(
            join_in_bounded_tasks(
                readings, reduce(DataFrame.unionByName, metadata_dfs), "c_id"
            )
        )
        return enriched.withColumn("time_offset", time_offset("ts", "d"))

    @computed_once
    def checks(self) -> DataFrame:
        """Results of validating each run's time range and t0 against its readings."""
        return self._run_facts.drop("duration", "grid_offset")

    @computed_once
    def faulty_sites(self) -> DataFrame:
        """Each run's sites with an unknown or conflicting state or postcode, and their share of the raw sample."""
        cohort = select_cohort(
            self.dataset.described_circuits(Variant.RAW),
            self.lookups.get("off_grid_postcodes"),
        )
        aligned = with_alignment(
            self.readings, self._run_facts, self.settings.offsets
        ).where("aligned")
        sample = (
            aligned.groupBy(*TRACE_KEY)
            .count()
            .join(cohort.select("c_id", "site_id"), "c_id")
        )
        return materialise(
            find_suspect_sites(self.dataset.inverters, self.runs.table, sample),
            "faulty-sites",
        )

    @computed_once
    def passing_runs(self) -> DataFrame:
        """The runs that pass their checks."""
        return self.runs.table.join(self.checks.where("passed"), "run_id", "left_semi")

    @computed_once
    def offsets(self) -> DataFrame:
        """Circuit counts by run and reporting offset in seconds."""
        return count_circuits_by_offset(self.readings, self.settings.offsets)

    @computed_once
    def grids(self) -> DataFrame:
        """Each run's time grid: its `duration` and the most common `grid_offset` among its meters."""
        runs = self._run_facts.where("passed") if self.skip_failed else self._run_facts
        return runs.where("grid_offset IS NOT NULL").select(
            "run_id", "grid_offset", "duration"
        )

    @computed_once
    def flagged(self) -> DataFrame:
        """Each run's readings, with an `aligned` flag marking those on the run's time grid."""
        return with_alignment(self.readings, self.grids, self.settings.offsets)

    @computed_once
    def aligned_circuits(self) -> DataFrame:
        """Distinct (run, circuit) pairs with a reading on the run's time grid."""
        return self.flagged.where("aligned").select(*TRACE_KEY).distinct()

    def detect_shedding(self) -> DataFrame:
        """Detect meters that stopped reporting at each run's t0. Use `shedding` for repeated access."""
        rules = self.settings.shedding
        readings_in_range = self.dataset.readings(
            self.runs.spans_around_t0(rules.pre_seconds, rules.post_seconds)
        )
        return detect_load_shedding(
            readings_in_range, self.dataset.circuit_regions, self.runs.table, rules
        )

    @computed_once
    def shedding(self) -> DataFrame:
        """Materialised result of `detect_shedding`, based on readings of all durations."""
        return materialise(self.detect_shedding(), "shedding")

    @computed_once
    def curves(self) -> DataFrame:
        """Each run's ideal over-frequency response at one-second resolution."""
        frequency_log = self.lookups.get("grid_frequency")
        regions = [region for region in REGIONS if region in self.runs.regions]
        if frequency_log is not None and regions:
            series = build_frequency_series(
                frequency_log, regions, self.runs.load_spans()
            )
        else:
            series = self.runs.table.limit(0).selectExpr(
                "region", "t0 AS ts", "double(NULL) AS f"
            )
        return materialise(compute_run_curves(series, self.runs.table), "curves")

    @computed_once
    def downsampled_curves(self) -> DataFrame:
        """Each run's ideal response, downsampled to its time grid."""
        return downsample_curves(
            *run_in_parallel(
                self.dataset.spark, lambda: self.curves, lambda: self.grids
            )
        )

    @computed_once
    def droop_targets(self) -> DataFrame:
        """The downsampled curves, with the timestamps at which circuits are assessed against them."""
        return materialise(
            droop_targets(self.curves, self.downsampled_curves, self.settings.droop),
            "targets",
        )

    @computed_once
    def lookup_digests(self) -> dict[int, str]:
        """Mapping of run ID to a checksum of the lookup data that the run's results depend on.

        The frequency log is only hashed via each run's ideal response, so appending to it does not invalidate other runs.
        """

        def compute_lookup_checksum(name: str) -> str | None:
            table = self.lookups.get(name)
            return (
                None if table is None else table.agg(checksum(table.columns)).first()[0]
            )

        def compute_curve_checksums() -> dict[int, str]:
            return dict(
                self.curves.groupBy("run_id")
                .agg(checksum(self.curves.columns))
                .collect()
            )

        lookup_names = ["off_grid_postcodes"]
        if "upscaled_series" in self.settings.extra_tables:
            lookup_names.append("registry_by_size")
        curve_checksums, *lookup_checksums = run_in_parallel(
            self.dataset.spark,
            compute_curve_checksums,
            *(partial(compute_lookup_checksum, name) for name in lookup_names),
        )
        return {
            run_id: f"{curve_checksums.get(run_id)} {lookup_checksums}"
            for run_id in self.runs.ids
        }

    @computed_once
    def _run_facts(self) -> DataFrame:
        """Validation results and time grid for every run, computed in a single job."""
        checks = check_runs(
            self.runs.table, self.readings, self.settings.response, carried=["duration"]
        )
        default_offsets = self.offsets.where("is_default").selectExpr(
            "run_id", "time_offset AS grid_offset"
        )
        return materialise(checks.join(default_offsets, "run_id", "left"), "run-facts")
