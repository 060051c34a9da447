"""Predict analysts' droop verdicts with a classifier trained on manually reviewed circuits."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, coalesce, col, get, lit

from heliotrip.labels import DroopVerdict, ManualVerdict
from heliotrip.operators.metadata import MANUAL_DROOP
from heliotrip.operators.review import manual_verdicts
from heliotrip.operators.selection import TRACE_KEY

# Model features: the circuit's automatic verdict and the metrics it is based on.
_NUMERIC_FEATURES = (
    "worst_margin",
    "best_early_margin",
    "min_norm_power",
    "num_con_zeros",
)
FEATURE_COLUMNS = ("compliance_status", *_NUMERIC_FEATURES)

_STATUSES = (
    DroopVerdict.COMPLIANT,
    DroopVerdict.RESPONDING,
    DroopVerdict.NON_COMPLIANT,
    DroopVerdict.DISCONNECTED,
    DroopVerdict.DROPOUT,
    DroopVerdict.OFF_AT_T0,
    DroopVerdict.NOT_ENOUGH_DATA,
)

# Sentinel far outside every feature's range, so that a tree split can isolate missing values.
_MISSING_VALUE = -1000.0


def with_manual_label(circuits: DataFrame, edits: DataFrame) -> DataFrame:
    """Add the latest manual droop verdict for each run and circuit, or null if there is no valid one."""
    is_droop = (col("field") == MANUAL_DROOP) & col("manual_label").isin(
        *ManualVerdict.DROOP
    )
    return circuits.join(
        manual_verdicts(edits).where(is_droop).drop("field"), TRACE_KEY, "left"
    )


def predict_verdicts(
    circuits: DataFrame, examples: DataFrame, seed: int = 1
) -> DataFrame:
    """Add `predicted_label` to circuits using a random forest trained on the examples that have a `manual_label`.

    Both inputs must contain `FEATURE_COLUMNS`. If no examples are labelled, every prediction is 'Unsure'.
    """
    labelled = examples.where("manual_label IS NOT NULL")
    if labelled.isEmpty():
        return circuits.withColumn("predicted_label", lit(ManualVerdict.UNSURE))

    labels = lit(list(ManualVerdict.DROOP))
    # Manual labels are noisy, so require at least three examples per leaf.
    model = RandomForestClassifier(
        numTrees=20,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.7",
        seed=seed,
    ).fit(
        _with_features(labelled).withColumn(
            "label", array_position(labels, col("manual_label")) - 1
        )
    )
    predicted = get(labels, col("prediction").cast("int"))
    return model.transform(_with_features(circuits)).select(
        *circuits.columns, predicted.alias("predicted_label")
    )


def _with_features(circuits: DataFrame) -> DataFrame:
    one_hot_status = (
        col("compliance_status").eqNullSafe(status).cast("double")
        for status in _STATUSES
    )
    numeric_features = (
        coalesce(col(name).cast("double"), lit(_MISSING_VALUE))
        for name in _NUMERIC_FEATURES
    )
    return circuits.withColumn(
        "features", array_to_vector(array(*one_hot_status, *numeric_features))
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows whose prediction matches the manual label, or None if none are labelled."""
    is_correct = col("predicted_label") == col("manual_label")
    return predictions.agg(avg(is_correct.cast("double"))).first()[0]
