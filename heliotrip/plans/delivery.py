"""A dataset read directly from delivered tables, for ad hoc analysis without building a store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heliotrip.functions.times import TimeRange, in_time_ranges
from heliotrip.labels import Variant
from heliotrip.operators.metadata import get_latest_circuits
from heliotrip.operators.readings import (
    dedupe_readings,
    power_ranges,
    select_reading_versions,
    filter_readings_by_spans,
    repair_by_day,
    filter_circuits_with_pushdown,
)
from heliotrip.plans.cleaning import CleaningPlan
from heliotrip.plans.dataset import CleanedTables, Dataset, add_repair_margin
from heliotrip.session import computed_once
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise


class Delivery(Dataset):
    """Dataset that deduplicates, repairs and cleans delivered tables on demand.

    Verdicts do not depend on meter voltage or frequency. `energy_only` drops those columns from the readings,
    because Spark cannot automatically prune them from intermediate tables.
    """

    def __init__(self, inputs: Inputs, *, energy_only: bool = False) -> None:
        super().__init__(inputs.spark)
        self.inputs = inputs
        self._unused = (ORDER_COLUMN, "v", "f") if energy_only else (ORDER_COLUMN,)
        self._repaired: DataFrame | None = None

    def prepare(self, variant: str) -> None:
        """Materialise the repaired readings for the clean variant, since cleaning makes several passes over them."""
        if variant == Variant.CLEAN and self._repaired is None:
            self._repaired = materialise(self.readings(), "readings")

    def readings(self, spans: Sequence[TimeRange] | None = None) -> DataFrame:
        if self._repaired is not None:
            return (
                self._repaired
                if spans is None
                else self._repaired.where(in_time_ranges(spans))
            )
        if spans is None:
            return self._latest_repaired(self.inputs["readings"])
        # Each circuit has few distinct readings within the spans, so all per-circuit steps can share one shuffle.
        span_readings = filter_readings_by_spans(
            self.inputs["readings"], add_repair_margin(spans)
        )
        return repair_by_day(self._latest(span_readings).repartition("c_id"))

    def histories(self, circuits: DataFrame) -> DataFrame:
        if self._repaired is not None:
            return super().histories(circuits)
        raw_readings = filter_circuits_with_pushdown(
            self.inputs["readings"], circuits, self.busy_circuits
        )
        return self._latest_repaired(raw_readings)

    def power_ranges(self, circuits: DataFrame) -> DataFrame:
        """Return power ranges, aggregating materialised readings during the scan so that only the ranges are joined."""
        if self._repaired is None:
            return super().power_ranges(circuits)
        return materialise(
            power_ranges(self._repaired).join(circuits, "c_id", "left_semi"),
            "power-ranges",
        )

    def reading_times(self) -> DataFrame:
        return (
            self.inputs["readings"]
            .select("c_id", "ts")
            .where("c_id IS NOT NULL AND ts IS NOT NULL")
        )

    @computed_once
    def circuits(self) -> DataFrame:
        return get_latest_circuits(self.inputs["circuits"])

    @property
    def inverters(self) -> DataFrame:
        return self.inputs["sites"]

    @property
    def postcodes(self) -> DataFrame:
        return self.inputs["postcodes"]

    @property
    def manufacturer_map(self) -> DataFrame:
        return self.inputs["manufacturer_map"]

    @computed_once
    def cleaned(self) -> CleanedTables:
        self.prepare(Variant.CLEAN)
        return CleaningPlan(self).tables()

    def _latest(self, raw_readings: DataFrame) -> DataFrame:
        return dedupe_readings(raw_readings).drop(*self._unused)

    def _latest_repaired(self, raw_readings: DataFrame) -> DataFrame:
        """Deduplicate and repair the full reading history with a single shuffle and sort."""
        return repair_by_day(select_reading_versions(raw_readings), ORDER_COLUMN).drop(
            "day", *self._unused
        )
