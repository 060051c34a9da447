"""Predict a circuit's disconnection probability from its equipment and distance to a disturbance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, greatest, least, lit, log, when

from heliotrip.sources.scratch import materialise

EQUIPMENT_COLUMNS = ("standard_version", "size_group", "manufacturer")
PREDICTORS = ("distance", *EQUIPMENT_COLUMNS)

# Disturbances attenuate with distance, so the model combines exponential decays at these length scales, in km.
_DECAY_LENGTHS = (100, 300, 1000)

# Feature hashing needs no vocabulary, so a manufacturer unseen in training simply has no effect.
_NUM_HASHED_FEATURES = 4096

# L2 regularisation strength, expressed as a number of observations.
_PRIOR_STRENGTH = 2.0
_MIN_RISK = 1e-6


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression over `PREDICTORS`."""

    regression: LogisticRegressionModel

    @classmethod
    def fit(cls, circuits: DataFrame) -> RiskModel:
        """Fit the model on circuits with the predictor columns and a `disconnected` flag.

        Identical examples are aggregated into one weighted row, so iteration cost does not depend on fleet size.
        """
        counts = circuits.groupBy(
            *PREDICTORS, col("disconnected").cast("double").alias("label")
        ).count()
        # A pseudocount of 0.5 per class keeps the fit finite when one class is absent.
        prior = circuits.sparkSession.range(2, numPartitions=1).selectExpr(
            "double(id) AS label", "0.5D AS count"
        )
        training_data = materialise(
            counts.unionByName(prior, allowMissingColumns=True), "risk-training"
        )
        total_weight = training_data.agg(F.sum("count")).first()[0]
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / total_weight,
            standardization=False,
            tol=1e-4,
        )
        return cls(regression.fit(_with_features(training_data)))

    @classmethod
    def load(cls, path: str) -> RiskModel:
        """Load a model written by `save`."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already exist."""
        self.regression.save(path)

    def score(self, circuits: DataFrame) -> DataFrame:
        """Add `risk`, strictly between 0 and 1, to circuits with the predictor columns."""
        probability = vector_to_array(col("probability"))[1]
        risk = greatest(lit(_MIN_RISK), least(lit(1 - _MIN_RISK), probability))
        return self.regression.transform(_with_features(circuits)).select(
            *circuits.columns, risk.alias("risk")
        )


def _with_features(circuits: DataFrame) -> DataFrame:
    decays = {
        f"within_{length}": exp(-col("distance") / length) for length in _DECAY_LENGTHS
    }
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=[*decays, *EQUIPMENT_COLUMNS],
        outputCol="features",
    )
    return hasher.transform(circuits.withColumns(decays))


def log_loss(predictions: DataFrame) -> float | None:
    """Return the mean log loss of `risk` against `disconnected`, or None for empty input."""
    likelihood = when(col("disconnected"), col("risk")).otherwise(1 - col("risk"))
    return predictions.agg(-avg(log(likelihood))).first()[0]
