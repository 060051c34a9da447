"""Compare circuit responses across variants, durations, disturbances and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, struct, when

from heliotrip.functions.nulls import or_missing
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.response import is_disconnected, is_usable
from heliotrip.operators.selection import TRACE_KEY

UNCHANGED = "same"

_ABSENT = "Absent"
_VERDICT_COLUMNS = (
    "response_category",
    "compliance_status",
    "reconnection_compliance_status",
)


def compare_raw_and_cleaned(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count circuits per run and pair of raw and cleaned categories. 'Absent' means not analysed in that variant."""
    category = or_missing("response_category")
    return (
        raw.select(*TRACE_KEY, category.alias("raw_category"))
        .join(
            cleaned.select(*TRACE_KEY, category.alias("clean_category")),
            TRACE_KEY,
            "full",
        )
        .fillna(_ABSENT)
        .groupBy("run_id", "raw_category", "clean_category")
        .agg(count("*").alias("circuits"))
    )


def compare_durations(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Count circuits per category pair across runs of the same disturbance at a finer and a coarser duration."""
    join_key = ["c_id", "event_name", "region", "t0"]
    run_settings = runs.select("run_id", "duration", "event_name", "region", "t0")
    run_responses = join_lookup(responses, run_settings, "run_id", spread_by="c_id")

    def select_with_prefix(prefix: str) -> DataFrame:
        return run_responses.select(
            *join_key,
            col("run_id").alias(f"{prefix}_run_id"),
            col("duration").alias(f"{prefix}_duration"),
            or_missing("response_category").alias(f"{prefix}_category"),
        )

    return (
        select_with_prefix("fine")
        .join(select_with_prefix("coarse"), join_key)
        .where("fine_duration < coarse_duration")
        .groupBy("fine_run_id", "coarse_run_id", "fine_category", "coarse_category")
        .agg(count("*").alias("circuits"))
    )


def summarise_circuit_trips(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return circuits that tripped at least once, with counts of the disturbances they were observed and tripped in."""
    usable_responses = join_lookup(
        responses.where(is_usable()),
        runs.select("run_id", "event_name", "t0"),
        "run_id",
        spread_by="c_id",
    )
    return (
        usable_responses.groupBy("c_id", "event_name")
        .agg(F.max(when(is_disconnected(), col("t0"))).alias("trip_t0"))
        .groupBy("c_id")
        .agg(
            count("*").alias("events_observed"),
            count("trip_t0").alias("events_tripped"),
            (count("trip_t0") > 1).alias("is_repeat"),
            F.max("trip_t0").alias("last_trip_t0"),
        )
        .where("events_tripped > 0")
    )


def diff_verdicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two circuit summaries, setting each row's `change` to 'added', 'removed', 'regraded' or `UNCHANGED`.

    A circuit is regraded if any of its three verdicts differs under null-safe comparison.
    """
    key = ["run_id", "variant", "c_id"]
    fields = ("max_power", *_VERDICT_COLUMNS)
    before = old.select(*key, struct(*fields).alias("old"))
    after = new.select(*key, struct(*fields).alias("new"))
    is_regraded = expr(
        " OR ".join(
            f"old.{name} IS DISTINCT FROM new.{name}" for name in _VERDICT_COLUMNS
        )
    )
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(is_regraded, "regraded")
    )
    values = (
        column
        for name in fields
        for column in (col(f"old.{name}").alias(f"old_{name}"), f"new.{name}")
    )
    return before.join(after, key, "full").select(
        *key, change.otherwise(UNCHANGED).alias("change"), *values
    )
