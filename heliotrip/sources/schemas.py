"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping

# A row's position in the source data. Deduplication keeps the version with the highest value.
ORDER_COLUMN = "src_order"

# Timestamps are UTC instants in whole seconds.
INPUT_SCHEMAS: dict[str, dict[str, str]] = {
    # Energy (J), voltage (V) and frequency (Hz) measured on a circuit over the `d` seconds ending at `ts`.
    "readings": {
        ORDER_COLUMN: "bigint",
        "ts": "timestamp",
        "c_id": "bigint",
        "d": "int",
        "e": "double",
        "v": "double",
        "f": "double",
    },
    # One CSV file of readings per row; `file_id` increases in arrival order.
    "reading_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    # Metered channels; `polarity` is the factor that makes solar output positive.
    "circuits": {
        ORDER_COLUMN: "bigint",
        "c_id": "bigint",
        "site_id": "bigint",
        "con_type": "string",
        "polarity": "int",
    },
    # One row per inverter; `ac` is the inverter capacity in kW and `dc` is the panel capacity in W.
    "sites": {
        ORDER_COLUMN: "bigint",
        "site_id": "bigint",
        "s_postcode": "int",
        "s_state": "string",
        "ac": "double",
        "dc": "double",
        "manufacturer": "string",
        "model": "string",
        "pv_installation_year_month": "string",
    },
    # One row per cell edited in a stored table; a higher `edit_id` is more recent.
    "analyst_edits": {
        "edit_id": "bigint",
        "target": "string",
        "site_id": "bigint",
        "c_id": "bigint",
        "run_id": "bigint",
        "field": "string",
        "new_value": "string",
    },
    # Frequency (Hz) per region, sampled every second; here `ts` is a local time string in UTC+10.
    "grid_frequency": {
        ORDER_COLUMN: "bigint",
        "ts": "string",
        "qld": "double",
        "nsw": "double",
        "vic": "double",
        "sa": "double",
        "tas": "double",
        "wa": "double",
    },
    # A run is a disturbance observed in one region at one sample duration; `t0` is the last pre-event sample.
    "event_runs": {
        "run_id": "bigint",
        "event_name": "string",
        "region": "string",
        "duration": "int",
        "load_start": "timestamp",
        "load_end": "timestamp",
        "t0": "timestamp",
        "event_lat": "double",
        "event_lon": "double",
    },
    "postcodes": {
        ORDER_COLUMN: "bigint",
        "postcode": "int",
        "lon": "double",
        "lat": "double",
    },
    "off_grid_postcodes": {"postcode": "int"},
    "manufacturer_map": {
        ORDER_COLUMN: "bigint",
        "source_name": "string",
        "canonical_name": "string",
    },
    # Cumulative installed system count and capacity (kW), recorded on the dates they changed.
    "registry_by_size": {
        ORDER_COLUMN: "bigint",
        "date": "string",
        "state": "string",
        "sizegroup": "string",
        "number": "bigint",
        "capacity": "double",
    },
    "registry_by_manufacturer": {
        ORDER_COLUMN: "bigint",
        "date": "string",
        "state": "string",
        "manufacturer": "string",
        "number": "bigint",
        "capacity": "double",
    },
}

# Maps meter vendors' header names to canonical column names. Columns mapped to None are dropped.
READING_HEADER_ALIASES: dict[str, str | None] = {
    "ts": "ts",
    "time_stamp": "ts",
    "utc_tstamp": "ts",
    "c_id": "c_id",
    "d": "d",
    "duration": "d",
    "e": "e",
    "energy": "e",
    "v": "v",
    "voltage": "v",
    "f": "f",
    "frequency": "f",
    "p": None,
    "power": None,
    "vmin": None,
    "vmax": None,
    "vmean": None,
}

# Circuit summary: one row per run, variant and circuit, with its metadata and all classification results.
CIRCUIT_SUMMARY: dict[str, str] = {
    "run_id": "bigint",
    "c_id": "bigint",
    "site_id": "bigint",
    "variant": "string",
    "con_type": "string",
    "polarity": "int",
    "manual_droop_compliance": "string",
    "manual_reconnect_compliance": "string",
    "s_state": "string",
    "s_postcode": "int",
    "install_date": "date",
    "standard_version": "string",
    "size_group": "string",
    "sum_ac": "double",
    "first_ac": "double",
    "manufacturer": "string",
    "model": "string",
    "lat": "double",
    "lon": "double",
    "distance": "double",
    "zone": "string",
    "max_power": "double",
    "ufls_status": "string",
    "pre_event_sampled_seconds": "bigint",
    "post_event_sampled_seconds": "bigint",
    "response_category": "string",
    "compliance_status": "string",
    "reconnection_compliance_status": "string",
    "reconnection_time": "double",
    "ramp_above_threshold": "double",
}

# Underlying data: every reading in the study, joined to its circuit summary row.
UNDERLYING_DATA: dict[str, str] = {
    "run_id": "bigint",
    "c_id": "bigint",
    "ts": "timestamp",
    "e": "double",
    "v": "double",
    "f": "double",
    "power_kw": "double",
    "c_id_norm_power": "double",
    "site_performance_factor": "double",
    "c_id_daily_norm_power": "double",
    **CIRCUIT_SUMMARY,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
