"""Compare the fleet's required over-frequency power reduction with its actual curtailment and tripping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, isnotnull, when

from heliotrip.labels import Response
from heliotrip.operators.response import is_disconnected

_SERIES_KEY = ["run_id", "standard_version"]


def compute_droop_shortfall(
    readings: DataFrame, curves: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Compute required, curtailed, tripped and shortfall kW per run, standard and downsampled curve timestamp.

    `readings` must be normalised and include `response_category`. Only observed responses are included, all equally
    weighted. `fleet` provides each standard's `pre_event_kw`. Reductions are not clamped, so a circuit that raised
    its output offsets others, and the shortfall is negative when the fleet reduced output by more than required.
    """
    pre_event_kw = col("pre_event_kw")
    reduction = 1 - col("c_id_norm_power")

    def mean_reduction(condition: Column) -> Column:
        return avg(when(condition, reduction).otherwise(0.0))

    required, curtailed, tripped = (
        pre_event_kw * col(name) for name in ("required", "curtailed", "tripped")
    )
    return (
        readings.where(
            isnotnull("c_id_norm_power")
            & col("response_category").isin(*Response.OBSERVED)
        )
        .groupBy(*_SERIES_KEY, "ts")
        .agg(
            count("*").alias("circuits"),
            mean_reduction(~is_disconnected()).alias("curtailed"),
            mean_reduction(is_disconnected()).alias("tripped"),
        )
        .join(
            curves.selectExpr(
                "run_id", "time_group AS ts", "1 - norm_power AS required"
            ),
            ["run_id", "ts"],
        )
        .join(fleet.select(*_SERIES_KEY, "pre_event_kw"), _SERIES_KEY)
        .select(
            *_SERIES_KEY,
            "ts",
            "circuits",
            "pre_event_kw",
            required.alias("required_kw"),
            curtailed.alias("curtailed_kw"),
            tripped.alias("tripped_kw"),
            (required - curtailed - tripped).alias("shortfall_kw"),
        )
    )
