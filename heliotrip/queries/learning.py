"""Queries that fit machine learning models to circuit responses, using raw metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliotrip.jobs import learn
from heliotrip.queries.folders import build_raw_study
from heliotrip.sources.scratch import new_scratch_path


def disconnection_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each circuit's predicted disconnection probability and its observed outcome."""
    return learn.train_risk_model(
        build_raw_study(spark, folder), new_scratch_path(spark, "risk")
    ).read(learn.RISKS)


def learn_droop_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each circuit's manual droop compliance label, and include the actual label where available."""
    study = build_raw_study(spark, folder)
    output_path = new_scratch_path(spark, "verdicts")
    return learn.train_verdict_model(
        study, study.event.lookups["analyst_edits"], output_path
    ).read(learn.SUGGESTED_VERDICTS)


def response_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest of six shape clusters for each circuit's first ten minutes, and the distance to it."""
    return learn.cluster_response_shapes(
        build_raw_study(spark, folder), new_scratch_path(spark, "shapes")
    ).read(learn.SHAPE_MEMBERS)
