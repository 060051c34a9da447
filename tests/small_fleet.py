"""Synthetic test data for twelve circuits, each with an unambiguous response to a disturbance at `T0`."""

from __future__ import annotations

from tests.rows import format_timestamp

KW = 4.0
LOCAL_MIDNIGHT = 14 * 3600
RUN = (1, "test event", "SA", 60, -300, 900, 0, -34.0, 138.0)
EMPTY_RUN = (2, "test event", "QLD", 60, -300, 900, 0, -34.0, 138.0)

# Output per minute, starting one minute after t0, as a fraction of pre-event output.
# The last value is forward-filled; None means a missing reading.
BEHAVIOURS = {
    1: [1.0],
    2: [0.5],
    3: [0.5, 0.5, 1.0],
    4: [0.0, 1.0],
    5: [0.0, 0.0, 0.2, 0.4, 0.6, 0.8, 1.0],
    6: [0.0],
    7: [None],
    8: [1.0, None, 1.0],
    9: [1.0],
    10: [1.0],
    11: [0.0],
    12: [1.0],
}
REVERSED_POLARITY_ID = 9
CAPACITY_IN_WATTS_ID = 10
OFF_GRID_ID = 12


def readings() -> list[tuple]:
    rows = []
    for c_id, levels in BEHAVIOURS.items():
        sign = -1 if c_id == REVERSED_POLARITY_ID else 1
        rows.append((LOCAL_MIDNIGHT, c_id, 60, 0.0, 240.0, 50.0))
        for minute in range(-5, 16):
            level = 1.0 if minute <= 0 else levels[min(minute, len(levels)) - 1]
            if level is not None:
                rows.append(
                    (60 * minute, c_id, 60, sign * level * KW * 60_000, 240.0, 50.0)
                )
    # Add two 5-second readings, the second of which has a missing duration.
    return [
        *rows,
        (3600, 1, 5, KW * 5000, 240.0, 50.0),
        (3605, 1, None, KW * 5000, 240.0, 50.0),
    ]


def tables() -> dict[str, list[tuple]]:
    def make_site_row(c_id: int) -> tuple:
        postcode = 5999 if c_id == OFF_GRID_ID else 5000 if c_id <= 6 else 5700
        ac = 5000.0 if c_id == CAPACITY_IN_WATTS_ID else 5.0
        return (
            100 + c_id,
            postcode,
            "SA",
            ac,
            6000.0,
            "odd" if c_id % 2 else "even",
            "M1",
            "2018-03",
        )

    def make_frequency_row(second: int) -> tuple:
        return (
            format_timestamp(second, utc_offset_hours=10),
            50.0,
            50.0,
            50.0,
            51.0 if 0 < second <= 300 else 50.0,
        )

    return {
        "readings": readings(),
        "circuits": [(c_id, 100 + c_id, "pv_site_net", 1) for c_id in BEHAVIOURS],
        "sites": [make_site_row(c_id) for c_id in BEHAVIOURS],
        "postcodes": [(5000, 138.6, -34.9), (5700, 135.0, -30.0)],
        "off_grid_postcodes": [(5999,)],
        "manufacturer_map": [("odd", "Odd"), ("even", "Even")],
        "event_runs": [RUN, EMPTY_RUN],
        "grid_frequency": [make_frequency_row(second) for second in range(-300, 901)],
        "registry_by_size": [
            ("2015-01-01", "SA", "<30 kW", 1, 1000.0),
            ("2018-01-01", "SA", "<30 kW", 2, 3000.0),
            ("2022-02-01", "SA", "<30 kW", 3, 9000.0),
        ],
        "registry_by_manufacturer": [
            ("2018-01-01", "SA", "Odd", 1, 1000.0),
            ("2018-01-01", "SA", "Unsampled", 1, 500.0),
        ],
    }
