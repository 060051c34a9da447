"""Analysis of one cohort across a set of runs, using one metadata variant."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from heliotrip.errors import SettingsError
from heliotrip.labels import Variant
from heliotrip.operators import (
    cohorts,
    droop,
    location,
    normalise,
    reconnection,
    registry,
    response,
    upscaling,
)
from heliotrip.operators.coverage import SHEDDING_COLUMNS
from heliotrip.operators.keyed import fits_broadcast, join_in_bounded_tasks, join_lookup
from heliotrip.operators.metadata import NAME_COLUMNS
from heliotrip.operators.readings import with_max_power, with_power
from heliotrip.operators.selection import TRACE_KEY, filter_by_allowlists, select_cohort
from heliotrip.plans.event import Event
from heliotrip.session import computed_once, dealt_by, run_in_parallel
from heliotrip.sources.scratch import materialise

# Output columns of `Study.circuits`, grouped by the step they depend on.
_DROOP_DEPENDENT_COLUMNS = {"compliance_status", "worst_margin", "best_early_margin"}
_RECONNECTION_DEPENDENT_COLUMNS = {
    "pre_event_norm_power",
    "reconnection_time",
    "max_ramp_rate",
    "ramp_above_threshold",
    "reconnection_compliance_status",
}
_RESPONSE_DEPENDENT_COLUMNS = {
    "response_category",
    "min_norm_power",
    "num_con_zeros",
    *SHEDDING_COLUMNS,
    *_DROOP_DEPENDENT_COLUMNS,
    *_RECONNECTION_DEPENDENT_COLUMNS,
}


class Study:
    """A cohort's readings at each normalisation stage, and its circuits' response and compliance results."""

    def __init__(self, event: Event, variant: str) -> None:
        if variant not in Variant.ALL:
            raise SettingsError(
                f"the variant must be one of {Variant.ALL}, not {variant!r}"
            )
        self.event = event
        self.variant = variant
        self.dataset = event.dataset
        self.settings = event.settings

    @computed_once
    def cohort(self) -> DataFrame:
        """The circuits in the study and their metadata, excluding the name columns."""
        cohort_filter = self.settings.cohort
        circuits = self.dataset.described_circuits(self.variant)
        if cohort_filter.manufacturers or cohort_filter.models:
            circuits = self.dataset.with_names(circuits, self.variant)
        return select_cohort(
            circuits, self.event.lookups.get("off_grid_postcodes"), cohort_filter
        ).drop(*NAME_COLUMNS)

    @computed_once
    def power_ranges(self) -> DataFrame:
        """All-time minimum and maximum power for each circuit in the cohort."""
        return self.dataset.power_ranges(self.cohort)

    @computed_once
    def readings(self) -> DataFrame:
        """The cohort's readings with their power, regardless of time grid alignment."""
        self._load()
        return self._in_cohort(self.event.readings)

    @computed_once
    def flagged(self) -> DataFrame:
        """The cohort's readings, with an `aligned` flag marking those on the run's time grid."""
        self._load(grids=True)
        return self._in_cohort(self.event.flagged)

    @computed_once
    def aligned(self) -> DataFrame:
        """Readings aligned to the time grid, which can be aggregated and compared by timestamp."""
        return self.flagged.where("aligned")

    @computed_once
    def normalised(self) -> DataFrame:
        """The aligned readings, with power normalised by its value at t0."""
        return normalise.with_norm_power(self._aligned_by(*TRACE_KEY))

    @computed_once
    def daily_normalised(self) -> DataFrame:
        """The normalised readings, with power also normalised by the circuit's maximum."""
        self._load(grids=True, power_ranges=True)
        return normalise.with_daily_norm_power(
            self._aligned_by("c_id"), self.power_ranges
        )

    @computed_once
    def performance(self) -> DataFrame:
        """Each reported site's output as a fraction of its capacity.

        The response allowlist determines which circuits contribute to the output. The other label allowlists
        only determine which sites are reported.
        """
        self._load(grids=True)
        readings = with_power(
            join_in_bounded_tasks(
                self.event.flagged.where("aligned"), self._carried, "c_id"
            )
        )
        label_filter = self.settings.labels
        if label_filter.responses:
            allowed_circuits = filter_by_allowlists(
                self.responses, {"response_category": label_filter.responses}
            )
            readings = readings.join(allowed_circuits, TRACE_KEY, "left_semi")
        if label_filter.by_column():
            join_keys = ["run_id", "site_id"]
            reported_sites = materialise(
                self.circuits("site_id").select(*join_keys).distinct(), "reported-sites"
            )
            readings = join_lookup(
                readings, reported_sites, join_keys, "left_semi", spread_by="c_id"
            )
        return normalise.compute_site_performance(
            readings, ["s_state", "standard_version"]
        )

    @computed_once
    def site_compliance(self) -> DataFrame:
        """Each site's error against the ideal over-frequency response, with its compliance status."""
        self._load(droop_targets=True)
        return droop.site_compliance(self.performance, self.event.droop_targets)

    @computed_once
    def features(self) -> DataFrame:
        """Depth and duration of each circuit's power drop."""
        return response.compute_response_features(self.readings, self.settings.response)

    @computed_once
    def responses(self) -> DataFrame:
        """The response category of every cohort circuit that has a reading, aligned or not."""
        self._load(shedding=True)
        reporting_circuits = self.event.readings.select(*TRACE_KEY).distinct()
        return (
            self._with_response(reporting_circuits)
            .join(self.cohort, "c_id")
            .select(*TRACE_KEY, "response_category")
        )

    @computed_once
    def ramps(self) -> DataFrame:
        """The aligned readings from t0 onwards, with each circuit's ramp rates."""
        self._load(grids=True, power_ranges=True)
        post_event_readings = self.aligned.where("ts >= t0")
        return reconnection.compute_ramp_rates(
            normalise.with_daily_norm_power(post_event_readings, self.power_ranges)
        )

    @computed_once
    def reconnections(self) -> DataFrame:
        """Reconnection time and ramp rate metrics for each circuit in `ramps`."""
        return reconnection.measure_reconnections(
            self.ramps, self.settings.reconnection
        )

    @computed_once
    def graded_reconnections(self) -> DataFrame:
        """The `reconnections`, with a compliance status for those that follow a disconnection."""
        self._load(grids=True, power_ranges=True, shedding=True)
        circuits = self._with_response(self.event.aligned_circuits)
        rules = self.settings.reconnection
        return reconnection.with_reconnection_status(
            circuits, self.reconnections, rules, how="inner"
        )

    def circuits(self, *columns: str) -> DataFrame:
        """Return one row per run and circuit that has an aligned reading and passes the label filter.

        `columns` may be any circuit summary columns. Only the steps required by them and the filter are run.
        """
        event, settings = self.event, self.settings
        filters = settings.labels.by_column()

        def requires_any(step_columns: Collection[str]) -> bool:
            return any(name in step_columns for name in (*columns, *filters))

        self._load(
            grids=True,
            shedding=requires_any(_RESPONSE_DEPENDENT_COLUMNS),
            droop_targets=requires_any(_DROOP_DEPENDENT_COLUMNS),
            power_ranges=requires_any({"max_power", *_RECONNECTION_DEPENDENT_COLUMNS}),
        )
        df = event.aligned_circuits
        if requires_any(_RESPONSE_DEPENDENT_COLUMNS):
            df = self._with_response(df)
        if requires_any(_DROOP_DEPENDENT_COLUMNS):
            df = droop.with_droop_status(
                df, self.aligned, event.droop_targets, settings.droop
            )
        if requires_any(_RECONNECTION_DEPENDENT_COLUMNS):
            df = reconnection.with_reconnection_status(
                df, self.reconnections, settings.reconnection
            )
        df = df.join(self.cohort, "c_id")
        if requires_any({"max_power"}):
            df = with_max_power(df, self.power_ranges)
        if requires_any(location.LOCATION_COLUMNS):
            with_distances = location.with_distance(
                df, self.dataset.centres, event.runs.table
            )
            df = location.with_zone(with_distances, settings.zone_radii_km)
        if requires_any(NAME_COLUMNS):
            df = self.dataset.with_names(df, self.variant)
        return filter_by_allowlists(df, filters).select(
            *dict.fromkeys([*TRACE_KEY, *columns])
        )

    def series(self, group_columns: Sequence[str]) -> DataFrame:
        """Return time series of power, normalised power, voltage and frequency for each cohort."""
        labels = materialise(
            self.circuits("variant", "response_category", *group_columns), "labels"
        )
        readings = self.normalised.select(
            *TRACE_KEY, "ts", "power_kw", "c_id_norm_power", "v", "f"
        )
        exclude_off = self.settings.mean_excludes_off_at_t0
        return cohorts.aggregate_cohort_series(
            readings.join(labels, TRACE_KEY), group_columns, exclude_off
        )

    def upscaled_power(self) -> DataFrame:
        """Estimate the installed fleet's power over time. Requires `registry_by_size` in the event's lookups."""
        daily_registry = registry.forward_fill_daily(
            self.event.lookups["registry_by_size"]
        )
        return upscaling.upscale_power(
            self.performance, registry.capacity_by_standard(daily_registry)
        )

    def upscaled_series(self) -> DataFrame:
        """Return `series` by standard, the only grouping shared with the registry, with fleet power added."""
        by_standard = self.series(["standard_version"])
        return upscaling.upscaled_series(
            self.upscaled_power(), by_standard, self.event.runs.table
        )

    def with_performance(self, readings: DataFrame) -> DataFrame:
        """Join `site_performance_factor` onto aligned readings by run, site and timestamp."""
        join_keys = ["run_id", "site_id", "ts"]
        factors = materialise(
            self.performance.select(*join_keys, "site_performance_factor"),
            "performance",
        )
        return join_lookup(readings, factors, join_keys, "left", spread_by="c_id")

    @computed_once
    def _carried(self) -> DataFrame:
        """The cohort metadata columns that are joined onto its readings."""
        return self.cohort.select(
            "c_id",
            "polarity",
            "site_id",
            "s_state",
            "sum_ac",
            "standard_version",
            "size_group",
        )

    def _in_cohort(self, readings: DataFrame) -> DataFrame:
        return with_power(readings.join(self._carried, "c_id"))

    def _aligned_by(self, *partition_keys: str) -> DataFrame:
        """Repartition `aligned` readings by circuit, or by run and circuit, into bounded-size tasks in one shuffle."""
        self._load(grids=True)
        if fits_broadcast(self._carried):
            return dealt_by(self.aligned, *partition_keys)
        cohort = (
            self.event.aligned_circuits.join(self._carried, "c_id")
            if "run_id" in partition_keys
            else self._carried
        )
        return with_power(
            dealt_by(self.event.flagged.where("aligned"), *partition_keys).join(
                cohort, list(partition_keys)
            )
        )

    def _with_response(self, df: DataFrame) -> DataFrame:
        rules = self.settings.response
        return response.with_response_category(
            df, self.features, self.event.shedding, rules
        )

    def _load(
        self,
        *,
        grids: bool = False,
        shedding: bool = False,
        droop_targets: bool = False,
        power_ranges: bool = False,
    ) -> None:
        """Precompute the next step's input tables in parallel, as they would otherwise be computed sequentially."""
        event = self.event
        self.dataset.prepare(self.variant)
        loaders = [
            (True, lambda: self.dataset.circuit_regions),
            (True, lambda: self.cohort),
            (True, lambda: event.readings),
            (grids, lambda: event.grids),
            (shedding, lambda: event.shedding),
            (droop_targets, lambda: event.droop_targets),
            (power_ranges, lambda: self.power_ranges),
        ]
        run_in_parallel(
            self.dataset.spark, *(loader for required, loader in loaders if required)
        )
