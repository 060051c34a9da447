"""Validate analysts' manual cell edits and apply them to their target tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, max_by, nvl2, struct, when

from heliotrip.functions.parsing import parse_decimal, parse_integer
from heliotrip.labels import ManualVerdict
from heliotrip.operators.keyed import join_lookup
from heliotrip.operators.metadata import MANUAL_DROOP, MANUAL_RECONNECTION

Parser = Callable[[Column], Column]


@dataclass(frozen=True)
class EditTarget:
    """An editable table. Each field's parser converts an edit's text to a typed value, or null if it is invalid."""

    name: str
    key: str
    fields: Mapping[str, Parser]

    def new_values(self) -> dict[str, Column]:
        """Map each field to an expression that parses `new_value` for that field."""
        text = col("new_value")
        return {field: parse(text) for field, parse in self.fields.items()}


def _parse_text(text: Column) -> Column:
    return text


def _make_enum_parser(*allowed: str, kind: str = "string") -> Parser:
    return lambda text: when(text.isin(*allowed), text.try_cast(kind))


_SITE_FIELD_PARSERS = {
    "s_postcode": parse_integer,
    "s_state": _parse_text,
    "ac": parse_decimal,
    "dc": parse_decimal,
    "manufacturer": _parse_text,
    "model": _parse_text,
    "pv_installation_year_month": _parse_text,
}
_CIRCUIT_FIELD_PARSERS = {
    "con_type": _parse_text,
    "polarity": _make_enum_parser("1", "-1", kind="int"),
    MANUAL_DROOP: _make_enum_parser(ManualVerdict.NOT_SET, *ManualVerdict.DROOP),
    MANUAL_RECONNECTION: _make_enum_parser(
        ManualVerdict.NOT_SET, *ManualVerdict.RECONNECTION
    ),
}

CLEANED_SITES = EditTarget("sites_cleaned", "site_id", _SITE_FIELD_PARSERS)
CLEANED_CIRCUITS = EditTarget("circuits_cleaned", "c_id", _CIRCUIT_FIELD_PARSERS)
RAW_CIRCUITS = EditTarget("circuits_raw", "c_id", _CIRCUIT_FIELD_PARSERS)
EDIT_TARGETS = (CLEANED_SITES, CLEANED_CIRCUITS, RAW_CIRCUITS)


def _is_valid_field_edit(field: str, value: Column) -> Column:
    """Return whether an edit sets `field` to a valid value or clears it."""
    return (col("field") == field) & (isnull("new_value") | value.isNotNull())


def apply_edits(table: DataFrame, edits: DataFrame, target: EditTarget) -> DataFrame:
    """Apply the latest valid edit to each cell and add a per-row `cells_edited` count."""
    edit_id = col("edit_id")
    # The struct distinguishes a cleared cell (a struct containing null) from an unedited one (a null struct).
    latest_edit_aggs = (
        max_by(
            struct(value.alias("value")),
            when(_is_valid_field_edit(field, value), edit_id),
        ).alias(f"_{field}")
        for field, value in target.new_values().items()
    )
    updates = (
        edits.where(col("target") == target.name)
        .groupBy(target.key)
        .agg(*latest_edit_aggs)
    )
    update_cols = {field: col(f"_{field}") for field in target.fields}
    return (
        table.join(updates, target.key, "left")
        .withColumns(
            {
                field: nvl2(update, update["value"], field)
                for field, update in update_cols.items()
            }
        )
        .withColumn(
            "cells_edited",
            sum(update.isNotNull().cast("int") for update in update_cols.values()),
        )
        .drop(*update_cols.values())
    )


def find_invalid_edits(
    table: DataFrame, edits: DataFrame, target: EditTarget
) -> DataFrame:
    """Return the edits to `target` that cannot be applied, each with a rejection `reason`."""
    known_ids = table.select(target.key, lit(True).alias("is_known"))
    is_valid = greatest(
        *(
            _is_valid_field_edit(field, value)
            for field, value in target.new_values().items()
        )
    )
    reason = (
        when(isnull("is_known"), "unknown id")
        .when(~col("field").isin(*target.fields), "unknown field")
        .when(~is_valid, "unfit value")
    )
    target_edits = edits.where(col("target") == target.name)
    joined = join_lookup(
        target_edits, known_ids, target.key, "left", spread_by="edit_id"
    )
    return joined.select(*edits.columns, reason.alias("reason")).where(
        "reason IS NOT NULL"
    )


def find_unmatched_edits(edits: DataFrame, targets: Iterable[EditTarget]) -> DataFrame:
    """Return the edits that match none of `targets`, with the same schema as `find_invalid_edits`."""
    is_unmatched = ~col("target").isin(*(target.name for target in targets))
    return edits.where(is_unmatched).withColumn("reason", lit("unknown target"))
