"""Ingest late-arriving readings from CSV files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from heliotrip.errors import StoreError
from heliotrip.operators.keyed import get_latest_per_key, split_by_candidate_keys
from heliotrip.operators.readings import MEASURES, READING_KEY
from heliotrip.plans.store import READINGS, StoredReadings, get_distinct_circuit_ids
from heliotrip.sources.reading_files import ReadingFiles
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import Draft, Snapshot, commit

TYPED_READINGS = "typed_readings"
REJECTED_FILES = "refused_files"
BAD_LINES = "bad_lines"
LAST_MERGE = "last_merge"

# Late files are corrections, so their readings take precedence over any version from the regular feed.
_LATE_SRC_ORDER = 2**63 - 1


def ingest_files(reading_files: ReadingFiles, output: str) -> Snapshot:
    """Parse the files and write the typed readings, the rejected files with their headers, and the malformed lines."""
    spark = reading_files.files.sparkSession
    parsed = replace(
        reading_files, lines=materialise(reading_files.lines, "parsed-lines")
    )
    with commit(spark, output) as draft:
        draft.write_all(
            {
                TYPED_READINGS: parsed.readings(),
                REJECTED_FILES: parsed.refused_files(),
                BAD_LINES: parsed.bad_lines(),
            }
        )
    return Snapshot(spark, output)


def merge_files(store_path: str, typed_readings: DataFrame) -> Snapshot:
    """Upsert typed readings into a store, writing only the changed rows, or rewriting their periods if many changed.

    Duplicate readings resolve to the last line of the last file, which replaces the entire stored row.
    In a cleaned store, duration repair is rerun. The merge is idempotent.
    """
    spark = typed_readings.sparkSession
    late_readings = deduplicate_readings(typed_readings)
    with commit(spark, store_path) as draft:
        upsert_readings(draft, late_readings)
        StoredReadings(draft).ranges.refresh()
    return Snapshot(spark, store_path)


def deduplicate_readings(typed_readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading, ordered by file and then by line number."""
    versions = typed_readings.select(
        *READING_KEY, *MEASURES, struct("file_id", "line_no").alias(ORDER_COLUMN)
    )
    return materialise(
        get_latest_per_key(versions, READING_KEY).withColumn(
            ORDER_COLUMN, lit(_LATE_SRC_ORDER)
        ),
        "late-readings",
    )


def upsert_readings(draft: Draft, late_readings: DataFrame) -> None:
    """Upsert the output of `deduplicate_readings` within a commit, and record each key as inserted or updated."""
    if READINGS not in draft:
        raise StoreError(f"{draft.root.path} has no stored readings to merge into")
    join_keys = list(READING_KEY)
    updated = (
        StoredReadings(draft)
        .overrule(late_readings)
        .withColumn("origin", lit("updated"))
    )
    draft.write(
        LAST_MERGE,
        late_readings.select(*join_keys)
        .join(updated, join_keys, "left")
        .fillna("inserted"),
    )


def get_readings_with_origin(store: Snapshot) -> DataFrame:
    """Return the stored readings with their `origin` in the last merge: 'inserted', 'updated' or 'kept'."""
    origins = store.read(LAST_MERGE)
    candidates, unaffected = split_by_candidate_keys(
        StoredReadings(store).read(), get_distinct_circuit_ids(origins), "c_id"
    )
    with_origin = candidates.join(origins, list(READING_KEY), "left")
    return with_origin.unionByName(unaffected, allowMissingColumns=True).fillna("kept")
