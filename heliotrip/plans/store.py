"""A dataset persisted as Parquet tables, so that it is deduplicated and cleaned once and reused across analyses."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from heliotrip.errors import StoreError
from heliotrip.functions.times import TimeRange, in_time_ranges
from heliotrip.labels import Variant
from heliotrip.operators import edits
from heliotrip.operators.circuit_cleaning import CLEANED_CIRCUIT_COLUMNS
from heliotrip.operators.keyed import (
    fits_broadcast,
    get_latest_per_key,
    split_by_candidate_keys,
)
from heliotrip.operators.metadata import CIRCUIT_COLUMNS
from heliotrip.operators.readings import (
    FAST_DURATION,
    READING_COLUMNS,
    READING_KEY,
    select_reading_versions,
    repair_durations,
    repair_in_time_ranges,
)
from heliotrip.operators.site_cleaning import CLEANED_SITE_COLUMNS
from heliotrip.plans.dataset import (
    CleanedTables,
    Dataset,
    get_first_reading_date,
    add_repair_margin,
)
from heliotrip.plans.power_ranges import StoredRanges
from heliotrip.sources.schemas import INPUT_SCHEMAS, ORDER_COLUMN
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import Snapshot
from heliotrip.sources.time_tables import TimePartitionedTable, get_covering_spans

READINGS = "readings"
RAW_CIRCUITS = edits.RAW_CIRCUITS.name
RAW_SITES = "sites_raw"
POSTCODES = "postcodes"
MANUFACTURER_MAP = "manufacturer_map"
CLEANED_SITES = edits.CLEANED_SITES.name
CLEANED_CIRCUITS = edits.CLEANED_CIRCUITS.name

_BUILT_TABLE_COLUMNS = {
    READINGS: (*READING_COLUMNS, ORDER_COLUMN),
    RAW_CIRCUITS: CIRCUIT_COLUMNS,
    RAW_SITES: tuple(INPUT_SCHEMAS["sites"]),
    POSTCODES: tuple(INPUT_SCHEMAS["postcodes"]),
    MANUFACTURER_MAP: tuple(INPUT_SCHEMAS["manufacturer_map"]),
}
_CLEANED_TABLE_COLUMNS = {
    CLEANED_SITES: CLEANED_SITE_COLUMNS,
    CLEANED_CIRCUITS: CLEANED_CIRCUIT_COLUMNS,
}
_DURATIONS_REPAIRED_KEY = "durations_repaired"


class StoredReadings:
    """A store's readings table. `d` equals `d_key` until `repair` is called, and is maintained on every later write.

    Writes require a draft snapshot. Upserts append only the changed rows, except for bulk corrections.
    """

    def __init__(self, snapshot: Snapshot, period_seconds: int | None = None) -> None:
        self.table = TimePartitionedTable(
            snapshot,
            READINGS,
            period_seconds,
            other_keys=("c_id", "d_key"),
            sought_by="c_id",
        )
        self.ranges = StoredRanges(self.table)

    @property
    def is_repaired(self) -> bool:
        """Whether the stored `d` column holds repaired durations."""
        return self.table.snapshot.notes.get(_DURATIONS_REPAIRED_KEY, False)

    def read(self, spans: Sequence[TimeRange] | None = None) -> DataFrame:
        """Return the readings, repairing durations on read if the repairs are not yet persisted."""
        if self.is_repaired:
            return self.table.read(spans)
        return repair_durations(
            self.table.read(None if spans is None else add_repair_margin(spans))
        )

    def repair(self) -> None:
        """Repair stored durations and enable repair on future writes. Only affected partitions are rewritten."""
        if self.is_repaired:
            return
        self.table.draft.notes[_DURATIONS_REPAIRED_KEY] = True
        if not self.table.exists():
            return
        key_columns = list(READING_KEY)
        repairs = materialise(
            repair_durations(self.table.read().select(*key_columns)).where(
                "d != d_key"
            ),
            "repairs",
        )
        periods = self.table.periods_of(repairs)
        if periods and fits_broadcast(repairs):
            joined = (
                self.table.snapshot.read(READINGS, periods)
                .drop("d")
                .join(broadcast(repairs), key_columns, "left")
            )
            repaired = _select_stored_columns(
                joined.withColumn("d", coalesce("d", "d_key"))
            )
            self.table.write(repaired, periods, as_stored=True)
        elif periods:
            self._rewrite(periods, get_distinct_circuit_ids(repairs))

    def add(self, batch: DataFrame, spans: Sequence[TimeRange] | None = None) -> None:
        """Upsert a batch, keeping the highest `src_order` per key. Pass `spans` if `get_covering_spans` was already run."""
        incoming = select_reading_versions(batch)
        if not self.table.exists():
            self.table.write(
                self._in_time_ranges(incoming, ORDER_COLUMN), as_stored=True
            )
            return
        affected_spans = _get_affected_spans(spans or get_covering_spans(incoming))
        existing = self._near(affected_spans, incoming.select("c_id").distinct())
        self._revise(
            affected_spans,
            existing,
            get_latest_per_key(incoming.unionByName(existing.drop("d")), READING_KEY),
        )

    def overrule(self, corrections: DataFrame) -> DataFrame:
        """Upsert corrections regardless of `src_order` and return the keys of the replaced readings.

        Appending changes too large to broadcast would force every later read to shuffle the affected partitions,
        so large batches of corrections are applied by rewriting those partitions instead.
        """
        key_columns = list(READING_KEY)
        affected_spans = _get_affected_spans(get_covering_spans(corrections))
        circuits = get_distinct_circuit_ids(corrections)
        existing = self._near(affected_spans, circuits)
        if fits_broadcast(corrections):
            unchanged = existing.drop("d").join(corrections, key_columns, "left_anti")
            self._revise(affected_spans, existing, unchanged.unionByName(corrections))
        else:
            affected_timestamps = array(
                "ts", timestamp_seconds(unix_seconds("ts") + FAST_DURATION)
            )
            periods = self.table.periods_of(
                corrections.select(explode(affected_timestamps).alias("ts"))
            )
            self._rewrite(periods, circuits, corrections)
        return existing.select(*key_columns).join(corrections, key_columns, "left_semi")

    def _near(
        self, affected_spans: Sequence[TimeRange], circuits: DataFrame
    ) -> DataFrame:
        """Return the circuits' stored readings within the spans, plus the margin needed for duration repair."""
        return self.table.read(add_repair_margin(affected_spans)).join(
            circuits, "c_id", "left_semi"
        )

    def _revise(
        self,
        affected_spans: Sequence[TimeRange],
        existing: DataFrame,
        merged: DataFrame,
    ) -> None:
        """Replace the `existing` readings with the `merged` readings within the affected spans."""
        old_rows, new_rows = (
            df.where(in_time_ranges(affected_spans))
            for df in (existing, self._timed(merged))
        )
        self.ranges.outdate(self.table.revise(old_rows, new_rows))

    def _rewrite(
        self,
        periods: Collection[int],
        circuits: DataFrame,
        corrections: DataFrame | None = None,
    ) -> None:
        """Rewrite partitions, correcting and repairing the given circuits. Other circuits bypass the shuffle."""
        # The extra second covers readings timestamped within a period's final second.
        spans = [
            self.table.span_of(period).widened(FAST_DURATION, 1) for period in periods
        ]
        affected_rows, unaffected_rows = split_by_candidate_keys(
            self.table.read(spans), circuits, "c_id"
        )
        versions = affected_rows.drop("d").withColumn("is_correction", lit(False))
        if corrections is not None:
            versions = versions.unionByName(
                corrections.withColumn("is_correction", lit(True))
            )
        merged = self._in_time_ranges(versions, "is_correction").unionByName(
            unaffected_rows
        )
        self.table.write(
            merged.where(self.table.period().isin(*periods)), periods, as_stored=True
        )
        self.ranges.outdate(periods)

    def _in_time_ranges(self, versions: DataFrame, order_column: str) -> DataFrame:
        """Return the latest version of each reading in the stored schema, using a single shuffle."""
        latest = repair_in_time_ranges(versions, order_column)
        return _select_stored_columns(
            latest if self.is_repaired else latest.withColumn("d", col("d_key"))
        )

    def _timed(self, readings: DataFrame) -> DataFrame:
        with_durations = (
            repair_durations(readings)
            if self.is_repaired
            else readings.withColumn("d", col("d_key"))
        )
        return _select_stored_columns(with_durations)


def get_distinct_circuit_ids(readings: DataFrame) -> DataFrame:
    """Return the distinct `c_id` values, materialised so that joins have accurate size statistics for broadcasting."""
    return materialise(readings.select("c_id").distinct(), "circuit-ids")


def _get_affected_spans(incoming_spans: Sequence[TimeRange]) -> list[TimeRange]:
    """Extend each span, since an incoming reading can affect the duration repair of one up to 5 s later."""
    return [span.widened(0, FAST_DURATION) for span in incoming_spans]


def _select_stored_columns(readings: DataFrame) -> DataFrame:
    return readings.select(*_BUILT_TABLE_COLUMNS[READINGS])


class Store(Dataset):
    """A point-in-time view of a built store. Required tables and columns are validated when it is opened."""

    def __init__(self, snapshot: Snapshot) -> None:
        super().__init__(snapshot.spark)
        self.snapshot = snapshot
        self.is_cleaned = CLEANED_SITES in snapshot or CLEANED_CIRCUITS in snapshot
        for name, columns in (
            _BUILT_TABLE_COLUMNS | (_CLEANED_TABLE_COLUMNS if self.is_cleaned else {})
        ).items():
            if missing := [
                column
                for column in columns
                if column not in snapshot.schema(name).names
            ]:
                raise StoreError(
                    f"table {name!r} in {snapshot.root.path} lacks the columns {missing}"
                )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Store:
        """Open the latest snapshot of the store that the build job created at `path`."""
        return cls(Snapshot(spark, path))

    def readings(self, spans: Sequence[TimeRange] | None = None) -> DataFrame:
        return StoredReadings(self.snapshot).read(spans)

    def reading_times(self) -> DataFrame:
        return self.snapshot.read(READINGS).select("c_id", "ts")

    def first_date(self) -> date | None:
        return get_first_reading_date(
            self.snapshot.read(
                READINGS, StoredReadings(self.snapshot).table.stored_periods()[:1]
            )
        )

    def power_ranges(self, circuits: DataFrame) -> DataFrame:
        """Return the power ranges persisted during cleaning, scanning only partitions that have changed since."""
        stored_ranges = StoredReadings(self.snapshot).ranges
        return (
            stored_ranges.read()
            if stored_ranges.exist()
            else super().power_ranges(circuits)
        )

    @property
    def circuits(self) -> DataFrame:
        return self.snapshot.read(RAW_CIRCUITS).select(*CIRCUIT_COLUMNS)

    @property
    def inverters(self) -> DataFrame:
        return self.snapshot.read(RAW_SITES)

    @property
    def postcodes(self) -> DataFrame:
        return self.snapshot.read(POSTCODES)

    @property
    def manufacturer_map(self) -> DataFrame:
        return self.snapshot.read(MANUFACTURER_MAP)

    @property
    def cleaned(self) -> CleanedTables:
        if not self.is_cleaned:
            raise StoreError(
                f"{self.snapshot.root.path} is not cleaned; clean it or study the raw variant"
            )
        return CleanedTables(
            self.snapshot.read(CLEANED_SITES), self.snapshot.read(CLEANED_CIRCUITS)
        )

    @property
    def variants(self) -> tuple[str, ...]:
        return Variant.ALL if self.is_cleaned else (Variant.RAW,)

    @property
    def version(self) -> str:
        return self.snapshot.version()
