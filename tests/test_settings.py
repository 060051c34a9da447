"""Tests for settings validation on construction and JSON serialisation."""

from __future__ import annotations

import pytest

from heliotrip.errors import SettingsError
from heliotrip.settings import CohortFilter, DroopRules, LabelFilter, Settings


def test_json_round_trip():
    settings = Settings(
        variants=("raw", "clean"),
        cohort=CohortFilter(postcodes=(5000,)),
        labels=LabelFilter(zones=("1 Zone", None)),
    )
    assert Settings.from_json(settings.to_json()) == settings


def test_missing_json_fields_use_defaults():
    assert Settings.from_json('{"droop": {"threshold": 0.8}}') == Settings(
        droop=DroopRules(threshold=0.8)
    )


@pytest.mark.parametrize(
    "text",
    [
        '{"drop": {}}',
        '{"droop": {"treshold": 1}}',
        '{"droop": 1}',
        '{"droop": {"threshold": "high"}}',
        '{"cohort": {"manufacturers": "one name"}}',
        '{"variants": []}',
        '{"variants": ["raw", "raw"]}',
        '{"zone_radii_km": [3, 2, 1]}',
        '{"grouping": ["colour"]}',
        '{"proportion_label": "colour"}',
        '{"shedding": {"stability": 60}}',
        '{"response": {"window_seconds": 0}}',
        '{"reconnection": {"compliant_below": 0.9}}',
        '{"fleet": {"confidence": 95}}',
        "not JSON",
    ],
)
def test_rejects_invalid_settings(text):
    with pytest.raises(SettingsError):
        Settings.from_json(text)
