"""Helpers that build the deliveries, events, studies and stores used by queries from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from heliotrip.jobs.build import build_store
from heliotrip.jobs.clean import clean_store
from heliotrip.labels import Variant
from heliotrip.plans.delivery import Delivery
from heliotrip.plans.event import Event
from heliotrip.plans.runs import Runs
from heliotrip.plans.store import Store
from heliotrip.plans.study import Study
from heliotrip.sources.inputs import Inputs
from heliotrip.sources.scratch import new_scratch_path


def load_delivery(
    spark: SparkSession, folder: str, *, energy_only: bool = True
) -> Delivery:
    """Load the folder's input tables as a `Delivery` dataset."""
    return Delivery(Inputs(spark, folder), energy_only=energy_only)


def build_event(
    spark: SparkSession,
    folder: str,
    *,
    energy_only: bool = True,
    skip_failed: bool = False,
) -> Event:
    """Build an `Event` from all runs in the folder."""
    delivery = load_delivery(spark, folder, energy_only=energy_only)
    return Event(
        delivery,
        Runs(delivery.inputs["event_runs"]),
        delivery.inputs,
        skip_failed=skip_failed,
    )


def build_raw_study(
    spark: SparkSession, folder: str, *, energy_only: bool = True
) -> Study:
    """Build a `Study` of all runs, including invalid ones, using raw metadata."""
    return Study(build_event(spark, folder, energy_only=energy_only), Variant.RAW)


def build_clean_study(spark: SparkSession, folder: str) -> Study:
    """Build a `Study` of the runs that pass validation, using cleaned metadata."""
    return Study(build_event(spark, folder, skip_failed=True), Variant.CLEAN)


def build_cleaned_store(inputs: Inputs, *, repair_on_build: bool = True) -> Store:
    """Build and clean a store in scratch space, with no minimum ID overlap so that small inputs are accepted."""
    store_path = new_scratch_path(inputs.spark, "store")
    build_store(inputs, store_path, min_shared_ids=0, repair=repair_on_build)
    return clean_store(inputs.spark, store_path)
