"""The dataset interface used by analyses, backed by either a built store or a raw delivery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from heliotrip.functions.times import TimeRange, utc_date
from heliotrip.labels import Variant
from heliotrip.operators import metadata
from heliotrip.operators.keyed import HotKeys, join_lookup
from heliotrip.operators.readings import (
    FAST_DURATION,
    power_ranges,
    filter_circuits_with_pushdown,
)
from heliotrip.session import computed_once
from heliotrip.sources.scratch import materialise


class CleanedTables(NamedTuple):
    """Cleaned metadata tables, including original values and change flags."""

    sites: DataFrame
    circuits: DataFrame


class Dataset(ABC):
    """Meter readings with their circuit and site metadata."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def readings(self, spans: Sequence[TimeRange] | None = None) -> DataFrame:
        """Return deduplicated readings with repaired durations.

        If `spans` is given, only readings within them are guaranteed correct, and most others are pruned from the scan.
        """

    @abstractmethod
    def reading_times(self) -> DataFrame:
        """Return the `c_id` and `ts` of every reading, possibly with duplicates. Requires at most a scan."""

    @property
    @abstractmethod
    def circuits(self) -> DataFrame:
        """Raw circuit metadata, one row per circuit."""

    @property
    @abstractmethod
    def inverters(self) -> DataFrame:
        """Raw site metadata, one row per inverter."""

    @property
    @abstractmethod
    def postcodes(self) -> DataFrame:
        """Raw postcode centres."""

    @property
    @abstractmethod
    def manufacturer_map(self) -> DataFrame:
        """Lookup table from source manufacturer names to canonical registry names."""

    @property
    @abstractmethod
    def cleaned(self) -> CleanedTables:
        """The cleaned site and circuit tables."""

    @property
    def variants(self) -> tuple[str, ...]:
        """The metadata variants this dataset supports."""
        return Variant.ALL

    @property
    def version(self) -> str | None:
        """A unique identifier for this dataset snapshot, or None if changes are not tracked."""
        return None

    @computed_once
    def centres(self) -> DataFrame:
        """One valid centre per postcode."""
        return metadata.get_postcode_centres(self.postcodes)

    @computed_once
    def circuit_regions(self) -> DataFrame:
        """The circuit-to-region mapping used to select circuits for runs, regardless of metadata variant."""
        return materialise(
            metadata.circuit_regions(self.circuits, self.inverters), "circuit-regions"
        )

    @computed_once
    def busy_circuits(self) -> HotKeys:
        """Hot circuit keys that need salting in joins, counted lazily from the scan alone."""
        return HotKeys(self.reading_times(), ["c_id"], sift=True)

    def first_date(self) -> date | None:
        """Return the UTC date of the dataset's earliest reading."""
        return get_first_reading_date(self.reading_times())

    def histories(self, circuits: DataFrame) -> DataFrame:
        """Return all repaired readings for the given circuits."""
        return filter_circuits_with_pushdown(
            self.readings(), circuits, self.busy_circuits
        )

    def power_ranges(self, circuits: DataFrame) -> DataFrame:
        """Return as-wired min/max power over the whole dataset for at least the given circuits."""
        return materialise(power_ranges(self.histories(circuits)), "power-ranges")

    def prepare(self, variant: str) -> None:
        """Precompute results that several analysis steps for this variant would otherwise each recompute."""

    def described_circuits(self, variant: str) -> DataFrame:
        """Return circuits enriched with site columns from the given `variant`, excluding manufacturer and model."""
        enriched = (
            self._described_raw if variant == Variant.RAW else self._described_clean
        )
        return enriched.withColumn("variant", lit(variant))

    def with_names(self, circuits: DataFrame, variant: str) -> DataFrame:
        """Add the site's `manufacturer` and `model` to enriched circuits."""
        if variant == Variant.RAW:
            names = metadata.aggregate_site_names(self.inverters)
        else:
            names = self.cleaned.sites.select("site_id", *metadata.NAME_COLUMNS)
        return join_lookup(circuits, names, "site_id", spread_by="c_id")

    @computed_once
    def _described_raw(self) -> DataFrame:
        sites = metadata.aggregate_site_totals(self.inverters)
        return materialise(
            metadata.enrich_circuits(self.circuits, sites), "raw-circuits"
        )

    @computed_once
    def _described_clean(self) -> DataFrame:
        sites, circuits = self.cleaned
        return materialise(
            metadata.enrich_circuits(circuits, metadata.to_site_totals(sites)),
            "circuits",
        )


def get_first_reading_date(readings: DataFrame) -> date | None:
    """Return the UTC date of the earliest reading."""
    return readings.select(utc_date(F.min("ts"))).first()[0]


def add_repair_margin(spans: Sequence[TimeRange]) -> list[TimeRange]:
    """Extend the start of each span by the lookback that duration repair requires."""
    return [span.widened(FAST_DURATION, 0) for span in spans]
