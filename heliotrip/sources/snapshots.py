"""Snapshot-based table storage with atomic multi-table commits.

Spark's overwrite mode deletes the old files before the new ones are committed, cannot overwrite a table that
the job is reading, and handles one table at a time. Jobs therefore write to new folders and commit by
publishing a small manifest that lists the current folders of every table:

    <root>/manifests/00000002.json
    <root>/<table>/<manifest number>-<random>/[<partition>=<value>/]part-*.parquet

A failed job publishes nothing. Files are never deleted; `superseded` lists the folders eligible for cleanup.

Upserts are merge-on-read: each adds a folder of changed rows, which readers merge with the partition's base files.
Once a partition has too many change folders, the same commit runs size-tiered compaction: it merges the newest
folders of similar size into one, or rewrites the partition if the changes have outgrown its base files. This bounds
both the folder count and the write amplification of a continuously updated table.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from heliotrip.errors import ConflictError, StoreError
from heliotrip.session import bounded_tasks, run_in_parallel, use_microsecond_timestamps
from heliotrip.sources.csv_files import RESULT_CSV_OPTIONS, read_result_csv
from heliotrip.sources.files import Location

MAX_CHANGE_FOLDERS = 12
# Changes below this total size never trigger a partition rewrite, because merging them on read is cheap.
LEAST_BYTES_TO_REWRITE = 8 << 20

_MANIFESTS_DIR = "manifests"
_FILE_LAYOUTS = "file_layouts"
_REVISION, _REMOVED = "_revision", "_removed"
_WRITE_OPTIONS = {"parquet": {}, "csv": RESULT_CSV_OPTIONS, "json": {"timeZone": "UTC"}}


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table into `<name>=<value>` folders. The partition column `name` is not stored in the files.

    A write overwrites the partitions listed in `replaced`, even those it has no rows for, and preserves the
    others. If `replaced` is None, it overwrites the whole table.
    """

    name: str
    value: Column
    replaced: Collection[int] | None = None


class Snapshot:
    """A point-in-time view of the tables under a root folder, isolated from later commits."""

    def __init__(self, spark: SparkSession, path: str, at_least: int = 0) -> None:
        """Open the latest snapshot. Pass an existing manifest number as `at_least` to avoid listing all manifests."""
        self.spark = spark
        self.root = Location(spark, path)
        manifest_dir = self.root / _MANIFESTS_DIR
        while at_least and (manifest_dir / _manifest_name(at_least + 1)).exists():
            at_least += 1
        latest_file = (
            manifest_dir / _manifest_name(at_least)
            if at_least
            else manifest_dir.last_matching("[0-9]*.json")
        )
        manifest = json.loads(latest_file.read_text()) if latest_file else {}
        self.number: int = manifest.get("number", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def tables(self) -> list[str]:
        """Return the sorted table names."""
        return sorted(self._tables)

    def version(self) -> str:
        """Return a hash of the table metadata. Every write uses a new folder, so any data change alters the hash."""
        return hashlib.sha256(
            json.dumps(self._tables, sort_keys=True).encode()
        ).hexdigest()

    def schema(self, name: str) -> StructType:
        """Return the schema a table was written with."""
        return StructType.fromJson(self._entry(name)["schema"])

    def parts(self, name: str) -> list[str]:
        """Return a table's partition values."""
        entry = self._entry(name)
        return list(entry["folders"] | entry["changes"])

    def folders(self, name: str, parts: Collection[object] | None = None) -> list[str]:
        """Return a table's base and change folders, optionally limited to the given partitions."""
        entry = self._entry(name)
        partitions = self.parts(name) if parts is None else list(map(str, parts))
        base_folders = [
            entry["folders"][partition]
            for partition in partitions
            if partition in entry["folders"]
        ]
        change_folders = [
            folder
            for partition in partitions
            for folder in entry["changes"].get(partition, ())
        ]
        return [
            f"{self.root.path}/{folder}" for folder in base_folders + change_folders
        ]

    def read(
        self,
        name: str,
        parts: Collection[object] | None = None,
        key_filter: Column | None = None,
    ) -> DataFrame:
        """Read a table or the given partitions. `key_filter` also prunes changes, so it must use only key columns."""

        def read_folders(folders: Iterable[str], schema: StructType) -> DataFrame:
            df = self._load(
                [f"{self.root.path}/{folder}" for folder in folders],
                entry["format"],
                schema,
            )
            return df if key_filter is None else df.where(key_filter)

        def read_base(partitions: Collection[str]) -> DataFrame:
            return read_folders(
                (
                    entry["folders"][p]
                    for p in sorted(partitions & entry["folders"].keys())
                ),
                schema,
            )

        entry = self._entry(name)
        schema = self.schema(name)
        requested_partitions = set(
            self.parts(name) if parts is None else map(str, parts)
        )
        changed_partitions = requested_partitions & entry["changes"].keys()
        if not changed_partitions:
            return read_base(requested_partitions)
        changes = read_folders(
            (
                folder
                for p in sorted(changed_partitions)
                for folder in entry["changes"][p]
            ),
            _add_change_columns(schema),
        )
        join_condition = expr(
            " AND ".join(
                f"old.`{column}` <=> new.`{column}`" for column in entry["key"]
            )
        )
        unchanged_df = (
            read_base(changed_partitions)
            .alias("old")
            .join(changes.alias("new"), join_condition, "left_anti")
        )
        upserted_df = (
            _latest(changes, entry["key"]).where(~col(_REMOVED)).select(*schema.names)
        )
        return (
            read_base(requested_partitions - changed_partitions)
            .union(unchanged_df)
            .union(upserted_df)
        )

    def superseded(self) -> list[str]:
        """List the unreferenced folders of the current tables, left behind by earlier or failed jobs."""
        unreferenced = []
        for name in self.tables():
            referenced = set(self.folders(name))
            for folder_name in (self.root / name).names():
                folder = self.root / name / folder_name
                if (
                    folder.path not in referenced
                    and int(folder_name.partition("-")[0]) <= self.number
                ):
                    child_paths = {f"{folder.path}/{entry}" for entry in folder.names()}
                    unreferenced += (
                        sorted(child_paths - referenced)
                        if child_paths & referenced
                        else [folder.path]
                    )
        return unreferenced

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._tables:
            raise StoreError(
                f"{self.root.path} has no table {name!r}; it has {self.tables()}"
            )
        return {"parted_by": None, "changes": {}, "revision": 0} | self._tables[name]

    def _load(
        self, folders: list[str], file_format: str, schema: StructType
    ) -> DataFrame:
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        if file_format == "csv":
            return read_result_csv(self.spark, folders, schema)
        return self.spark.read.load(
            folders, file_format, schema, recursiveFileLookup=True
        )


class Draft(Snapshot):
    """An uncommitted snapshot. It reads its own writes, which are invisible to other readers until published."""

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        parts: PartitionSpec | None = None,
    ) -> None:
        """Overwrite a table, or some of its partitions, with `df`."""
        schema = StructType(
            [field for field in df.schema if not parts or field.name != parts.name]
        )
        retained = (
            self._without(name, parts.replaced)
            if parts and parts.replaced is not None and name in self
            else {}
        )
        if (retained.get("folders") or retained.get("changes")) and self.schema(
            name
        ).names != schema.names:
            raise StoreError(
                f"the other parts of {name!r} have columns {self.schema(name).names}, not {schema.names}"
            )
        folders = retained.get("folders", {}) | self._write_files(
            name, df, file_format, parts
        )
        metadata = {
            "format": file_format,
            "schema": schema.jsonValue(),
            "parted_by": parts and parts.name,
        }
        self._tables[name] = retained | metadata | {"folders": folders}

    def revise(
        self,
        name: str,
        old: DataFrame,
        new: DataFrame,
        key: Sequence[str],
        parts: PartitionSpec,
    ) -> list[str]:
        """Replace the `old` rows of a Parquet table with `new`, writing only the inserts, updates and deletes.

        Both inputs must be unique on `key`, and the key must determine the partition. Creates the table if needed.
        Returns the changed partitions.
        """
        if name not in self:
            self.write(name, new, parts=parts)
            return self.parts(name)
        entry = self._entry(name)
        value_columns = [column for column in new.columns if column not in key]
        join_sides = {"old": old, "new": new}
        before_df, after_df = (
            df.select(*key, struct(*new.columns).alias(side))
            for side, df in join_sides.items()
        )
        diff_df = before_df.join(after_df, list(key), "full").where(
            "old IS DISTINCT FROM new"
        )
        change_columns = (
            lit(entry["revision"] + 1).cast("long").alias(_REVISION),
            isnull("new").alias(_REMOVED),
        )
        changes = diff_df.select(
            *key, *(f"new.{column}" for column in value_columns), *change_columns
        )
        self._tables[name] = entry | {
            "key": list(key),
            "revision": entry["revision"] + 1,
        }
        changed_partitions = self._append_changes(name, changes, parts)
        self._fold(name, parts)
        return changed_partitions

    def compact(self, name: str, parts: Collection[str] | None = None) -> None:
        """Rewrite the given partitions (by default, all with changes) so that reads need no merge."""
        entry = self._entry(name)
        for partition in entry["changes"] if parts is None else parts:
            df = (
                self.read(name, [partition])
                .repartitionByRange(*entry["key"])
                .sortWithinPartitions(*entry["key"])
            )
            self.write(
                name,
                df,
                parts=PartitionSpec(
                    entry["parted_by"], lit(int(partition)), [int(partition)]
                ),
            )

    def lay_out(
        self, name: str, order: Sequence[str], options: Mapping[str, str]
    ) -> None:
        """Set the SQL sort keys and writer options for all future writes to a table, including those of other jobs."""
        self.notes.setdefault(_FILE_LAYOUTS, {})[name] = {
            "order": list(order),
            "options": dict(options),
        }

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        parts: PartitionSpec | None = None,
    ) -> None:
        """Write several tables in parallel."""
        run_in_parallel(
            self.spark,
            *(
                partial(self.write, *table, file_format, parts)
                for table in tables.items()
            ),
        )

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for this draft's version of `name`, relative to the root."""
        return f"{name}/{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def withdraw(self, name: str) -> None:
        """Drop a table from the next snapshot if it exists, without deleting its files."""
        self._tables.pop(name, None)

    def withdraw_parts(self, parts: PartitionSpec) -> None:
        """Drop the `replaced` partitions from every table partitioned by `parts.name`, without deleting their files."""
        for name in self.tables():
            if self._entry(name)["parted_by"] == parts.name:
                self._tables[name] = self._without(name, parts.replaced)

    def publish(self) -> None:
        """Commit the draft as the current snapshot. Raises `ConflictError` if another job committed first."""
        number = self.number + 1
        manifest = json.dumps(
            {"number": number, "notes": self.notes, "tables": self._tables}
        )
        try:
            (self.root / _MANIFESTS_DIR).publish(
                _manifest_name(number), manifest.encode()
            )
        except FileExistsError as error:
            raise ConflictError(
                f"another job changed {self.root.path} first; run this one again"
            ) from error
        self.number = number

    def _append_changes(
        self, name: str, changes: DataFrame, parts: PartitionSpec
    ) -> list[str]:
        """Append a change folder to each affected partition and return those partitions."""
        entry = self._entry(name)
        rebalanced_df = changes.withColumn(parts.name, parts.value).hint(
            "rebalance", parts.name
        )
        new_folders = self._write_files(
            name,
            rebalanced_df.sortWithinPartitions(parts.name, *entry["key"]),
            "parquet",
            parts,
        )
        change_folders = {
            p: [*entry["changes"].get(p, ()), folder]
            for p, folder in new_folders.items()
        }
        self._tables[name] = entry | {"changes": entry["changes"] | change_folders}
        return list(new_folders)

    def _fold(self, name: str, parts: PartitionSpec) -> None:
        """Compact partitions that exceed `MAX_CHANGE_FOLDERS`. Tombstones are kept until a full partition rewrite."""
        entry = self._entry(name)
        retained = {}
        folders_to_merge = []
        partitions_to_rewrite = []
        for partition, folders in entry["changes"].items():
            if len(folders) > MAX_CHANGE_FOLDERS:
                sizes = [(self.root / folder).size() for folder in folders]
                base_size = (
                    (self.root / entry["folders"][partition]).size()
                    if partition in entry["folders"]
                    else 0
                )
                if sum(sizes) >= max(base_size, LEAST_BYTES_TO_REWRITE):
                    partitions_to_rewrite.append(partition)
                else:
                    retained[partition] = folders[: count_tiers_to_keep(sizes)]
                    folders_to_merge += [
                        f"{self.root.path}/{folder}"
                        for folder in folders[len(retained[partition]) :]
                    ]
        if folders_to_merge:
            self._tables[name] = entry | {"changes": entry["changes"] | retained}
            changes = self._load(
                folders_to_merge, "parquet", _add_change_columns(self.schema(name))
            )
            self._append_changes(name, _latest(changes, entry["key"]), parts)
        self.compact(name, partitions_to_rewrite)

    def _write_files(
        self, name: str, df: DataFrame, file_format: str, parts: PartitionSpec | None
    ) -> dict[str, str]:
        """Write `df` to a new folder and return the relative path of each non-empty partition."""
        relative_path = self.new_folder(name)
        target = self.root / relative_path
        if parts and parts.name not in df.columns:
            df = df.withColumn(parts.name, parts.value)
        options = _WRITE_OPTIONS[file_format]
        if layout := self.notes.get(_FILE_LAYOUTS, {}).get(name):
            if layout["order"]:
                df = df.sortWithinPartitions(
                    *([parts.name] if parts else []), *map(expr, layout["order"])
                )
            options = options | layout["options"]
        with use_microsecond_timestamps(df.sparkSession), bounded_tasks(df):
            df.write.save(
                target.path, file_format, partitionBy=parts and parts.name, **options
            )
        if not parts:
            return {"": relative_path}
        return {
            unquote(entry.partition("=")[2]): f"{relative_path}/{entry}"
            for entry in target.names()
        }

    def _without(self, name: str, parts: Collection[object]) -> dict[str, Any]:
        entry = self._entry(name)
        excluded = set(map(str, parts))
        fields = ("folders", "changes")
        return entry | {
            field: {p: paths for p, paths in entry[field].items() if p not in excluded}
            for field in fields
        }


def count_tiers_to_keep(sizes: Sequence[int]) -> int:
    """Count the oldest change folders that compaction skips, each being larger than all newer ones combined."""
    limit = MAX_CHANGE_FOLDERS - 1
    return next(
        (i for i, size in enumerate(sizes[:limit]) if size <= sum(sizes[i + 1 :])),
        limit,
    )


def _add_change_columns(schema: StructType) -> StructType:
    return StructType(list(schema)).add(_REVISION, "long").add(_REMOVED, "boolean")


def _latest(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    latest_values = (
        max_by(column, _REVISION).alias(column)
        for column in changes.columns
        if column not in key
    )
    return changes.groupBy(*key).agg(*latest_values)


def _manifest_name(number: int) -> str:
    return f"{number:08d}.json"


@contextmanager
def commit(spark: SparkSession, path: str) -> Iterator[Draft]:
    """Yield a draft of the tables under `path` and commit it atomically if the block exits without error."""
    draft = Draft(spark, path)
    yield draft
    draft.publish()
