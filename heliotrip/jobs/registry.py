"""Forward-fill the installed-capacity registries into gap-free time series."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from heliotrip.operators.checks import check_registry, find_invalid_registry_rows
from heliotrip.operators.registry import forward_fill_daily, forward_fill_monthly
from heliotrip.session import run_in_parallel
from heliotrip.sources.snapshots import Snapshot, commit

DAILY_REGISTRY = "daily_registry"
MONTHLY_REGISTRY = "monthly_registry"
INVALID_REGISTRY_ROWS = "faulty_registry_rows"

log = logging.getLogger(__name__)


def write_daily_registry(registry_by_size: DataFrame, output: str) -> Snapshot:
    """Write the daily totals by state and size group, and the invalid input rows, as CSV."""
    spark = registry_by_size.sparkSession
    tables = {
        DAILY_REGISTRY: forward_fill_daily(registry_by_size),
        INVALID_REGISTRY_ROWS: find_invalid_registry_rows(registry_by_size),
    }
    with commit(spark, output) as draft:
        draft.write_all(tables, "csv")
    return Snapshot(spark, output)


def write_monthly_registry(
    registry_by_manufacturer: DataFrame, output: str
) -> Snapshot:
    """Write the totals by state and manufacturer on the first of each month as CSV."""
    spark = registry_by_manufacturer.sparkSession
    with commit(spark, output) as draft:
        draft.write(
            MONTHLY_REGISTRY, forward_fill_monthly(registry_by_manufacturer), "csv"
        )
    return Snapshot(spark, output)


def report_invalid_registry_rows(registry_by_size: DataFrame, output: str) -> Snapshot:
    """Write the rows with an invalid date, state, size group or capacity as CSV, and log each violated rule."""
    spark = registry_by_size.sparkSession
    with commit(spark, output) as draft:
        _, violated_rules = run_in_parallel(
            spark,
            partial(
                draft.write,
                INVALID_REGISTRY_ROWS,
                find_invalid_registry_rows(registry_by_size),
                "csv",
            ),
            check_registry(registry_by_size).where("violations > 0").collect,
        )
    for rule, violations in violated_rules:
        log.warning(
            "the registry by size has %d violations of its rule on %s; see %s",
            violations,
            rule,
            output,
        )
    return Snapshot(spark, output)
