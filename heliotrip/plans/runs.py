"""Run definitions for an analysis. A run is one disturbance observed in one region at one sample duration."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from heliotrip.errors import SettingsError
from heliotrip.functions.times import SECONDS_PER_HOUR, TimeRange
from heliotrip.sources.schemas import INPUT_SCHEMAS
from heliotrip.sources.snapshots import PartitionSpec

# Spark config key for the maximum runs per analysis. Run times are collected to the driver for scan pruning.
MAX_RUNS_KEY = "spark.heliotrip.maxRuns"
_DEFAULT_MAX_RUNS = 100_000

# A single task processes all of a circuit's readings in a run, which scales to minutes or hours but not months.
_LONG_RANGE_SECONDS = 2 * SECONDS_PER_HOUR

log = logging.getLogger(__name__)


class Runs:
    """A table of runs, with their times collected to the driver so that scans can be pruned up front.

    Runs are configuration rather than data, and results do not depend on which runs are analysed together.
    Raises `SettingsError` if the number of runs exceeds the limit configured under `MAX_RUNS_KEY`.
    """

    def __init__(self, table: DataFrame) -> None:
        self.table = table
        time_exprs = (
            f"unix_seconds({name}) AS {name}"
            for name in ("load_start", "load_end", "t0")
        )
        max_runs = int(
            table.sparkSession.conf.get(MAX_RUNS_KEY, str(_DEFAULT_MAX_RUNS))
        )
        digest_expr = f"xxhash64({', '.join(name for name in INPUT_SCHEMAS['event_runs'] if name in table.columns)}) AS digest"
        self._rows = table.selectExpr(
            "run_id", "region", *time_exprs, digest_expr
        ).take(max_runs + 1)
        if len(self._rows) > max_runs:
            raise SettingsError(
                f"analyse at most {max_runs} runs at a time, or raise {MAX_RUNS_KEY}"
            )
        self.ids = [row.run_id for row in self._rows]
        if len(set(self.ids)) < len(self.ids) or any(
            None in tuple(row) for row in self._rows
        ):
            raise SettingsError(
                "every run needs an id of its own, a region, a time range and a t0"
            )
        self.regions = sorted({row.region for row in self._rows})
        if long_run_ids := [
            row.run_id
            for row in self._rows
            if row.load_end - row.load_start > _LONG_RANGE_SECONDS
        ]:
            log.warning(
                "runs %s load more than two hours, which is slow and rarely needed",
                long_run_ids,
            )

    @classmethod
    def single(
        cls,
        spark: SparkSession,
        region: str,
        t0: datetime,
        *,
        duration: int = 60,
        before: timedelta = timedelta(minutes=5),
        after: timedelta = timedelta(minutes=15),
        location: tuple[float, float] | None = None,
        run_id: int = 1,
    ) -> Runs:
        """Create a single run around `t0`, which must be timezone-aware. `location` is (latitude, longitude)."""
        if t0.tzinfo is None:
            raise SettingsError(f"t0 needs a time zone, as in {t0.isoformat()}+10:00")
        values = (
            run_id,
            t0.isoformat(),
            region,
            duration,
            t0 - before,
            t0 + after,
            t0,
            *(location or (None, None)),
        )
        columns = zip(INPUT_SCHEMAS["event_runs"].items(), values, strict=True)
        one_row = spark.range(1, numPartitions=1)
        return cls(
            one_row.select(
                *(
                    lit(value).cast(data_type).alias(name)
                    for (name, data_type), value in columns
                )
            )
        )

    def load_spans(self) -> list[TimeRange]:
        """Return the time range to load for each run."""
        return [TimeRange(row.load_start, row.load_end) for row in self._rows]

    def spans_around_t0(self, before: int, after: int) -> list[TimeRange]:
        """Return the time range from `t0 - before` to `t0 + after` for each run, in seconds."""
        return [TimeRange(row.t0 - before, row.t0 + after) for row in self._rows]

    def meeting(self, spans: Sequence[TimeRange], before: int, after: int) -> Runs:
        """Return the runs whose load range or t0 window (see `spans_around_t0`) overlaps any of `spans`."""
        run_spans = zip(
            self.ids, self.load_spans(), self.spans_around_t0(before, after)
        )
        return self.only(
            [
                run_id
                for run_id, load_span, t0_span in run_spans
                if any(load_span.meets(s) or t0_span.meets(s) for s in spans)
            ]
        )

    def only(self, run_ids: Collection[int]) -> Runs:
        """Return the runs with the given IDs."""
        return Runs(self.table.where(col("run_id").isin(sorted(run_ids))))

    def digests(self) -> dict[int, int]:
        """Return a mapping of run ID to a hash of all the run's settings."""
        return {row.run_id: row.digest for row in self._rows}

    def parts(self) -> PartitionSpec:
        """Return a spec that partitions results by run and overwrites only these runs' partitions."""
        return PartitionSpec("run", col("run_id"), self.ids)
