"""Analysis configuration: thresholds, windows and filters, with the defaults that analysts normally use."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, is_dataclass, replace
from typing import Any

from heliotrip.errors import SettingsError
from heliotrip.labels import Variant, Zone

# Circuit summary columns that can be used as grouping keys.
GROUPING_COLUMNS = (
    "standard_version",
    "s_postcode",
    "size_group",
    "manufacturer",
    "model",
    "response_category",
    "zone",
    "compliance_status",
    "reconnection_compliance_status",
    "site_id",
    "c_id",
)
DEFAULT_GROUPING = ("standard_version", "size_group")
DEFAULT_CONFIDENCE = 0.95

# Optional output tables, written only on request.
EXTRA_TABLES = ("upscaled_series", "site_compliance", "review_queue")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class ResponseRules:
    """Thresholds for categorising a circuit's output after t0. Levels are fractions of its power at t0."""

    window_seconds: int = 300
    off_below_kw: float = 0.1
    ride_through_level: float = 0.96
    zero_level: float = 0.05

    def __post_init__(self) -> None:
        _require(self.window_seconds > 0, "the response window must be positive")


@dataclass(frozen=True)
class SheddingRules:
    """Thresholds for detecting a meter dropout: time coverage above `stability` before t0 and none after."""

    pre_seconds: int = 300
    post_seconds: int = 300
    stability: float = 0.6

    def __post_init__(self) -> None:
        _require(
            min(self.pre_seconds, self.post_seconds) > 0,
            "load-shedding windows must be positive",
        )
        _require(0 <= self.stability <= 1, "stability must be a fraction from 0 to 1")


@dataclass(frozen=True)
class DroopRules:
    """Thresholds for assessing output reduction during over-frequency.

    A circuit must achieve at least `threshold` of the ideal reduction. The start and end buffers, in seconds,
    are excluded, and a circuit counts as responding if it achieves the reduction within `responding_buffer`.
    """

    threshold: float = 0.5
    start_buffer: int = 60
    end_buffer: int = 60
    responding_buffer: int = 120
    disconnected_level: float = 0.05


@dataclass(frozen=True)
class ReconnectionRules:
    """Thresholds for assessing the reconnection compliance of a disconnected circuit.

    Levels are fractions of the output at t0. Rates are fractions of the circuit's peak power per
    minute. The last two thresholds apply to the total increase in output at rates above `ramp_rate_limit`.
    """

    disconnected_level: float = 0.05
    reconnected_level: float = 0.95
    ramp_rate_limit: float = 0.333
    resource_limit_change: float = -0.1
    compliant_below: float = 0.125
    non_compliant_above: float = 0.25

    def __post_init__(self) -> None:
        _require(
            self.compliant_below <= self.non_compliant_above,
            "compliant_below must not exceed non_compliant_above",
        )


@dataclass(frozen=True)
class CohortFilter:
    """Metadata filters that select the circuits to analyse. An empty list matches all circuits."""

    max_site_kw: float = 100.0
    sizes: tuple[str, ...] = ()
    standards: tuple[str, ...] = ()
    postcodes: tuple[int, ...] = ()
    manufacturers: tuple[str, ...] = ()
    models: tuple[str, ...] = ()
    sites: tuple[int, ...] = ()
    circuits: tuple[int, ...] = ()


@dataclass(frozen=True)
class LabelFilter:
    """Final-label filters that select the circuits to report. An empty list matches all; None matches a null label."""

    responses: tuple[str | None, ...] = ()
    zones: tuple[str | None, ...] = ()
    compliance: tuple[str | None, ...] = ()
    reconnection: tuple[str | None, ...] = ()

    def by_column(self) -> dict[str, tuple[str | None, ...]]:
        """Return the non-empty filters, keyed by column name."""
        filters = {
            "response_category": self.responses,
            "zone": self.zones,
            "compliance_status": self.compliance,
            "reconnection_compliance_status": self.reconnection,
        }
        return {column: values for column, values in filters.items() if values}


@dataclass(frozen=True)
class FleetRules:
    """Parameters for extrapolating sampled disconnections to the installed fleet."""

    min_sample: int = 30
    confidence: float = DEFAULT_CONFIDENCE
    excluded_manufacturer: str | None = None

    def __post_init__(self) -> None:
        _require(0 < self.confidence < 1, "confidence must lie between 0 and 1")


@dataclass(frozen=True)
class RecoveryRules:
    """Search window for the drop in fleet output, and the fraction of power at t0 above which it has recovered."""

    window_seconds: int = 300
    recovered_level: float = 0.95

    def __post_init__(self) -> None:
        _require(self.window_seconds > 0, "the recovery window must be positive")
        _require(
            0 < self.recovered_level < 1, "recovered_level must lie between 0 and 1"
        )


@dataclass(frozen=True)
class DetectionRules:
    """Thresholds for detecting a disturbance in the readings.

    A circuit running above `off_below_kw` drops if its next sample is below `zero_level` of that power. A timestamp
    is flagged if at least `least_share` of the running circuits drop, across at least `least_sites` sites. Flagged
    timestamps at most `chain_seconds` apart are merged into one disturbance.
    """

    least_share: float = 0.05
    least_sites: int = 3
    chain_seconds: int = 300
    off_below_kw: float = ResponseRules.off_below_kw
    zero_level: float = ResponseRules.zero_level

    def __post_init__(self) -> None:
        _require(
            0 <= self.least_share <= 1, "least_share must be a fraction from 0 to 1"
        )
        _require(
            self.least_sites > 0 and self.off_below_kw >= 0,
            "a disturbance needs some sites that were running",
        )


@dataclass(frozen=True)
class Settings:
    """Complete configuration of an analysis, excluding its runs.

    `offsets` selects readings by their offset in seconds within the sampling period; empty means each run's most
    frequent offset. `proportion_label` names a label whose proportions are reported with confidence intervals.
    Sites with a suspect state or postcode are only reported, unless `refuse_faulty_sites` makes them an error.
    """

    variants: tuple[str, ...] = (Variant.CLEAN,)
    offsets: tuple[int, ...] = ()
    zone_radii_km: tuple[float, ...] = (200.0, 600.0, 1000.0)
    grouping: tuple[str, ...] = DEFAULT_GROUPING
    proportion_label: str | None = None
    extra_tables: tuple[str, ...] = ()
    mean_excludes_off_at_t0: bool = True
    refuse_faulty_sites: bool = False
    review_seed: int = 2
    cohort: CohortFilter = CohortFilter()
    labels: LabelFilter = LabelFilter()
    response: ResponseRules = ResponseRules()
    shedding: SheddingRules = SheddingRules()
    droop: DroopRules = DroopRules()
    reconnection: ReconnectionRules = ReconnectionRules()
    fleet: FleetRules = FleetRules()
    recovery: RecoveryRules = RecoveryRules()

    def __post_init__(self) -> None:
        variants = self.variants
        radii = list(self.zone_radii_km)
        _require(
            0 < len(variants) == len(set(variants) & set(Variant.ALL)),
            f"variants must be one or both of {Variant.ALL}, not {variants}",
        )
        _require(
            len(radii) == len(Zone.RINGS) and radii == sorted(radii),
            f"zone_radii_km must be {len(Zone.RINGS)} rising distances, not {radii}",
        )
        _require(
            len(self.grouping) == len(set(self.grouping) & set(GROUPING_COLUMNS)),
            f"grouping must be distinct columns among {GROUPING_COLUMNS}, not {self.grouping}",
        )
        _require(
            self.proportion_label in (None, *GROUPING_COLUMNS),
            f"proportion_label must be among {GROUPING_COLUMNS}, not {self.proportion_label!r}",
        )
        _require(
            set(self.extra_tables) <= set(EXTRA_TABLES),
            f"extra_tables must be among {EXTRA_TABLES}, not {self.extra_tables}",
        )

    def to_json(self) -> str:
        """Serialise the settings to a JSON object that `from_json` can parse."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object, using defaults for missing keys and rejecting unknown keys."""
        try:
            return _coerce_setting(cls(), json.loads(text), "settings")
        except json.JSONDecodeError as error:
            raise SettingsError(f"the settings are not JSON: {error}") from error


def _coerce_setting(default: Any, value: Any, name: str) -> Any:
    """Validate a JSON value against the type of the setting's default, converting to dataclasses and tuples."""
    if is_dataclass(default):
        _require(isinstance(value, dict), f"{name} must be an object")
        fields = vars(default)
        unknown_keys = sorted(set(value) - set(fields))
        _require(
            not unknown_keys, f"{name} has no {unknown_keys}; it has {list(fields)}"
        )
        return replace(
            default,
            **{
                key: _coerce_setting(fields[key], value[key], f"{name}.{key}")
                for key in value
            },
        )
    if isinstance(default, tuple):
        _require(isinstance(value, list), f"{name} must be a list")
        return tuple(value)
    allowed_types = (str, type(None)) if default is None else (int, type(default))
    _require(isinstance(value, allowed_types), f"{name} cannot be {value!r}")
    return value
