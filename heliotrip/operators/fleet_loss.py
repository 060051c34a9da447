"""Extrapolate disconnections in the monitored sample to kW lost across the installed fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, try_divide, when

from heliotrip.functions.nulls import null_safe_isin, agg_propagating_nulls
from heliotrip.operators.cohorts import count_disconnections, with_confidence_bounds
from heliotrip.operators.registry import OTHER_MANUFACTURERS
from heliotrip.operators.site_cleaning import MIXED_MANUFACTURERS
from heliotrip.settings import FleetRules

_MANUFACTURER_KEY = ["run_id", "standard_version", "manufacturer"]
_TOTAL_COLUMNS = ("sample_size", "disconnections", "registry_capacity")

# Names that do not identify a single manufacturer.
_AMBIGUOUS_MANUFACTURERS = (None, "Unknown", "Multiple", MIXED_MANUFACTURERS)


def match_registry(
    circuits: DataFrame, capacities: DataFrame, rules: FleetRules = FleetRules()
) -> DataFrame:
    """Combine sampled disconnections with registered capacity, per run, standard and manufacturer.

    `found_in` records whether a manufacturer is in the sample, the registry or both. A missing side's totals are null.
    """
    sample = count_disconnections(circuits, ["standard_version", "manufacturer"])
    combined = sample.unionByName(
        capacities.select(*_MANUFACTURER_KEY, "registry_capacity"),
        allowMissingColumns=True,
    )
    if rules.excluded_manufacturer is not None:
        combined = combined.where(
            ~null_safe_isin("manufacturer", [rules.excluded_manufacturer])
        )
    found_in = when(isnull("sample_size"), "registry").when(
        isnull("registry_capacity"), "sample"
    )
    totals = combined.groupBy(*_MANUFACTURER_KEY).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )
    return totals.withColumn("found_in", found_in.otherwise("both"))


def pool_small_samples(
    totals: DataFrame, rules: FleetRules = FleetRules()
) -> DataFrame:
    """Merge ambiguous or under-sampled manufacturers into 'Other', preserving each standard's totals."""
    is_pooled = (col("sample_size") < rules.min_sample) | null_safe_isin(
        "manufacturer", _AMBIGUOUS_MANUFACTURERS
    )
    return (
        totals.fillna(0, subset=_TOTAL_COLUMNS)
        .withColumn(
            "manufacturer",
            when(is_pooled, OTHER_MANUFACTURERS).otherwise(col("manufacturer")),
        )
        .groupBy(*_MANUFACTURER_KEY)
        .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
    )


def estimate_manufacturer_kw_loss(
    totals: DataFrame, rules: FleetRules = FleetRules()
) -> DataFrame:
    """Estimate each manufacturer's disconnection rate and kW loss after pooling, with confidence bounds."""
    loss_to_rate = {
        "predicted_kw_loss": "proportion",
        "lower_bound_kw_loss": "lower_bound",
        "upper_bound_kw_loss": "upper_bound",
    }
    return (
        pool_small_samples(totals, rules)
        .transform(
            with_confidence_bounds, "disconnections", "sample_size", rules.confidence
        )
        .withColumns(
            {
                loss: col(rate) * col("registry_capacity")
                for loss, rate in loss_to_rate.items()
            }
        )
    )


def estimate_fleet_kw_loss(manufacturer_losses: DataFrame) -> DataFrame:
    """Estimate the loss per run and standard, in kW and as a fraction of registered capacity.

    A manufacturer pool with no samples makes its standard's loss null, to avoid a silent undercount.
    """
    rate_to_loss = {
        "scaled_rate": "predicted_kw_loss",
        "lower_bound": "lower_bound_kw_loss",
        "upper_bound": "upper_bound_kw_loss",
    }
    return (
        manufacturer_losses.groupBy("run_id", "standard_version")
        .agg(
            F.sum("sample_size").alias("sample_size"),
            try_divide(F.sum("disconnections"), F.sum("sample_size")).alias(
                "unscaled_rate"
            ),
            *(
                agg_propagating_nulls(F.sum, name).alias(name)
                for name in ("registry_capacity", *rate_to_loss.values())
            ),
        )
        .withColumns(
            {
                rate: try_divide(loss, "registry_capacity")
                for rate, loss in rate_to_loss.items()
            }
        )
    )
