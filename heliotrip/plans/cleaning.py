"""Clean site and circuit metadata using the full history of meter readings."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from heliotrip.operators.circuit_cleaning import (
    compute_circuit_totals,
    clean_circuits,
    build_energy_profiles,
)
from heliotrip.operators.daylight import with_circuit_daylight, join_circuit_postcodes
from heliotrip.operators.keyed import fits_broadcast, join_lookup
from heliotrip.operators.readings import compute_interval_power, power_range_aggregates
from heliotrip.operators.site_cleaning import (
    clean_sites,
    rollup_corrected_sites,
    compute_site_peak_power,
    select_solar_circuits,
)
from heliotrip.plans.dataset import CleanedTables, Dataset
from heliotrip.session import computed_once, needs_multiple_tasks, run_in_parallel
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise


class CleaningPlan:
    """Pipeline that cleans a dataset's metadata.

    Day and night are defined by sunrise and sunset on `daylight_date`, which defaults to the first UTC date with
    a reading. For a fixed date, sites are independent, so `only_sites` can restrict cleaning to a subset of `site_id`
    values. Power ranges are computed per `period`, an expression over the reading timestamp.
    """

    def __init__(
        self,
        dataset: Dataset,
        daylight_date: date | None = None,
        *,
        only_sites: DataFrame | None = None,
        period: Column | None = None,
    ) -> None:
        self.dataset = dataset
        self._given_date = daylight_date
        self._only_sites = only_sites
        self._period = (lit(0) if period is None else period).alias("period")
        self._known_totals: DataFrame | None = None

    @computed_once
    def daylight_date(self) -> date | None:
        """The date used to compute sunrise and sunset."""
        return self._given_date or self.dataset.first_date()

    def peaks(self) -> DataFrame:
        """Compute the peak solar power of each site."""
        circuits = self._circuits
        if needs_multiple_tasks(self._readings) or not fits_broadcast(circuits):
            circuits = materialise(select_solar_circuits(circuits), "solar-circuits")
        return compute_site_peak_power(
            compute_interval_power(
                self._readings, circuits, self.dataset.busy_circuits, keep_slices=True
            )
        )

    def sites(self) -> DataFrame:
        """Build the cleaned site table."""
        return clean_sites(self.corrected_sites, self.peaks())

    def profiles(self) -> DataFrame:
        """Compute each circuit's daytime energy, night-time energy and power range."""
        return build_energy_profiles(self._totals, self.sunlit_circuits)

    def power_ranges(self) -> DataFrame:
        """Return as-wired min/max power and reading count per circuit and `period`, reusing the profile totals."""
        return self._totals.select("c_id", "period", *power_range_aggregates())

    def tables(self) -> CleanedTables:
        """Build the cleaned site and circuit tables.

        Both passes over the readings run in one query plan, so Spark reuses a single shuffle by circuit. Map-side
        aggregation would not avoid that shuffle: the larger the fleet, the fewer readings per circuit each file
        contains.
        """
        totals, peaks, corrected = run_in_parallel(
            self.dataset.spark,
            partial(self._plan_totals, in_slices=True),
            self.peaks,
            lambda: self.corrected_sites,
        )
        unioned = materialise(
            totals.unionByName(peaks, allowMissingColumns=True), "totals-and-peaks"
        )
        self._known_totals = unioned.where("site_id IS NULL").select(*totals.columns)
        sites = materialise(
            clean_sites(
                corrected, unioned.where("site_id IS NOT NULL").select(*peaks.columns)
            ),
            "sites",
        )
        return CleanedTables(sites, clean_circuits(self.profiles(), sites))

    @computed_once
    def sunlit_circuits(self) -> DataFrame:
        """Circuits with sunrise and sunset times. These do not use durations, so can be computed before repair."""
        day = lit(self.daylight_date).cast("date")
        with_postcodes = join_circuit_postcodes(self._circuits, self._inverters)
        return materialise(
            with_circuit_daylight(with_postcodes, self.dataset.centres, day),
            "circuit-daylight",
        )

    @computed_once
    def corrected_sites(self) -> DataFrame:
        """One row per site, with only the corrections that do not depend on readings."""
        return materialise(
            rollup_corrected_sites(self._inverters, self.dataset.manufacturer_map),
            "corrected-sites",
        )

    @computed_once
    def _totals(self) -> DataFrame:
        return (
            materialise(self._plan_totals(), "circuit-totals")
            if self._known_totals is None
            else self._known_totals
        )

    def _plan_totals(self, *, in_slices: bool = False) -> DataFrame:
        hot_keys = self.dataset.busy_circuits
        return compute_circuit_totals(
            self._readings,
            self.sunlit_circuits,
            self._period,
            busy=hot_keys,
            in_slices=in_slices,
        )

    @computed_once
    def _readings(self) -> DataFrame:
        readings = (
            self.dataset.readings()
            if self._only_sites is None
            else self.dataset.histories(self._circuits)
        )
        # `c_id` is never null, but inner joins add this filter, and Spark only reuses a shuffle for identical plans.
        return readings.where("c_id IS NOT NULL")

    @computed_once
    def _circuits(self) -> DataFrame:
        return self._of_sites(self.dataset.circuits, "c_id")

    @computed_once
    def _inverters(self) -> DataFrame:
        return self._of_sites(self.dataset.inverters, ORDER_COLUMN)

    def _of_sites(self, df: DataFrame, spread_by: str) -> DataFrame:
        if self._only_sites is None:
            return df
        return join_lookup(
            df, self._only_sites, "site_id", "left_semi", spread_by=spread_by
        )
