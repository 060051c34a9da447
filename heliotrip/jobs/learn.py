"""Train models on a study, evaluate them on held-out circuits, and write the results."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from heliotrip.labels import DroopVerdict
from heliotrip.models import risk, shapes, verdicts
from heliotrip.operators.response import is_disconnected, is_usable
from heliotrip.operators.selection import TRACE_KEY
from heliotrip.plans.study import Study
from heliotrip.sources.scratch import materialise
from heliotrip.sources.snapshots import Snapshot, commit

RISKS = "risks"
SUGGESTED_VERDICTS = "suggested_verdicts"
SHAPE_MEMBERS = "shape_members"
SHAPE_CLUSTERS = "shape_clusters"

_HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


def _is_holdout(id_column: str) -> Column:
    return col(id_column) % _HOLDOUT_MODULUS == 0


def train_risk_model(study: Study, output: str) -> Snapshot:
    """Train and save a disconnection risk model, and write each circuit's risk score.

    One fifth of the sites are held out. The snapshot notes record the `risk_model` path and `held_out_log_loss`.
    """
    spark = study.dataset.spark
    study_circuits = study.circuits("site_id", "response_category", *risk.PREDICTORS)
    usable = study_circuits.where(is_usable() & isnotnull("distance"))
    circuits = materialise(
        usable.withColumns(
            {"disconnected": is_disconnected(), "held_out": _is_holdout("site_id")}
        ),
        "risk-circuits",
    )
    model = risk.RiskModel.fit(circuits.where("NOT held_out"))
    with commit(spark, output) as draft:
        model_path = f"{draft.root.path}/{draft.new_folder('risk_model')}"
        model.save(model_path)
        draft.write(
            RISKS,
            model.score(circuits).select(
                *TRACE_KEY, "disconnected", "held_out", "risk"
            ),
        )
        loss = risk.log_loss(draft.read(RISKS).where("held_out"))
        draft.notes.update(risk_model=model_path, held_out_log_loss=loss)
    log.info("the risk model has a held-out log loss of %s", loss)
    return Snapshot(spark, output)


def train_verdict_model(study: Study, edits: DataFrame, output: str) -> Snapshot:
    """Predict and write a suggested manual droop verdict for each circuit in runs with over-frequency.

    One fifth of the circuits are held out. The snapshot notes record the `held_out_accuracy`.
    """
    spark = study.dataset.spark
    assessed = study.circuits(*verdicts.FEATURE_COLUMNS).where(
        ~col("compliance_status").eqNullSafe(DroopVerdict.UNDEFINED)
    )
    circuits = materialise(
        verdicts.with_manual_label(assessed, edits).withColumn(
            "held_out", _is_holdout("c_id")
        ),
        "verdict-circuits",
    )
    predictions = verdicts.predict_verdicts(
        circuits, examples=circuits.where("NOT held_out")
    )
    with commit(spark, output) as draft:
        draft.write(
            SUGGESTED_VERDICTS,
            predictions.select(
                *TRACE_KEY, "manual_label", "held_out", "predicted_label"
            ),
        )
        accuracy = verdicts.accuracy(draft.read(SUGGESTED_VERDICTS).where("held_out"))
        draft.notes["held_out_accuracy"] = accuracy
    log.info("the suggested verdicts have a held-out accuracy of %s", accuracy)
    return Snapshot(spark, output)


def cluster_response_shapes(study: Study, output: str, n_clusters: int = 6) -> Snapshot:
    """Cluster the circuit traces, and write the cluster assignments and each cluster's size and mean trace."""
    spark = study.dataset.spark
    clustering = shapes.cluster_traces(
        shapes.build_response_traces(study.normalised, study.settings.response),
        n_clusters,
    )
    with commit(spark, output) as draft:
        draft.write_all(
            {SHAPE_MEMBERS: clustering.members, SHAPE_CLUSTERS: clustering.clusters}
        )
    return Snapshot(spark, output)
