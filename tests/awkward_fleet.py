"""Generate a small random fleet with boundary values and other edge cases.

The disturbance spans midnight UTC. All names and all corrupt text and numbers are synthetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from heliotrip.sources.schemas import INPUT_SCHEMAS
from tests.rows import make_input_arrow_table, format_timestamp

# IDs and row positions start here to avoid collisions with the sample tables.
_FIRST_ID = 10**12
_SITE_IDS = range(_FIRST_ID, _FIRST_ID + 90)
_CIRCUIT_IDS = range(_FIRST_ID, _FIRST_ID + 160)
_POSTCODES = range(90_001, 90_031)
_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

_RUNS = [
    (901, "midnight", "SA", 60, -300, 900, 0, -34.0, 179.9),
    (902, "midnight", "SA", 5, -300, 900, 0, -34.0, 179.9),
    (903, "midnight", "SA", 30, -30, 300, 0, -34.0, 179.9),
    (904, "midnight", "VIC", 60, -600, 900, 0, 34.0, -0.1),
    (905, "a minute on", "VIC", 5, 3, 700, 60, -30.0, 175.0),
    (906, "reversed", "SA", 60, 900, -300, 0, -34.0, 138.0),
    (907, "cut short", "SA", 60, 0, 20, 0, -34.0, 138.0),
]


def write_with_edge_cases(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Copy the input tables from `source_dir` to `target_dir`, adding the edge-case fleet's rows."""
    edge_case_rows = EdgeCaseFleet(seed).tables()
    for name in INPUT_SCHEMAS:
        edge_cases = make_input_arrow_table(name, edge_case_rows[name], _FIRST_ID)
        original = pq.read_table(source_dir / f"{name}.parquet").cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, original]), target_dir / f"{name}.parquet"
        )


class EdgeCaseFleet:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        readings = [row for c_id in _CIRCUIT_IDS for row in self._readings(c_id)]
        self.random.shuffle(readings)
        return {
            "readings": readings,
            "reading_files": [
                self._file(file_id) for file_id in range(_FIRST_ID, _FIRST_ID + 30)
            ],
            "circuits": [
                self._circuit(c_id)
                for c_id in (*_CIRCUIT_IDS[:-3], *_CIRCUIT_IDS[:12], None)
            ],
            "sites": [
                self._inverter(site_id)
                for site_id in (*_SITE_IDS[:-2], *_SITE_IDS[:30], *_SITE_IDS[:8], None)
            ],
            "analyst_edits": [
                self._edit(edit_id) for edit_id in range(_FIRST_ID, _FIRST_ID + 400)
            ],
            "grid_frequency": list(self._frequency()),
            "event_runs": _RUNS,
            "postcodes": [
                self._postcode(postcode)
                for postcode in (*_POSTCODES[:-1], *_POSTCODES[:4])
            ],
            "off_grid_postcodes": [(_POSTCODES[5],), (_POSTCODES[5],), (None,)],
            "manufacturer_map": [
                ("a", "A"),
                ("b", "B"),
                ("b", "B "),
                ("c", None),
                (None, "A"),
                ("", "Other"),
            ],
            "registry_by_size": [
                self._total("<30 kW", "30-100kW", "big", None) for _ in range(40)
            ],
            "registry_by_manufacturer": [
                self._total("A", "B", "NA", "Other", "", None) for _ in range(80)
            ],
        }

    def _any(self, *values):
        return self.random.choice(values)

    def _mostly(self, default, *alternatives, chance: float = 0.1):
        return self._any(*alternatives) if self.random.random() < chance else default

    def _readings(self, c_id: int) -> Iterator[tuple]:
        kw = self._mostly(
            self._any(1.0, 2.0, 4.0, 8.0), 0.0, 0.1, 0.0625, -2.0, 64.0, chance=0.25
        )
        drop_level = self._any(1, 0.96, 0.5, 0.05, 0, 0, -1)
        drop_start = self._any(5, 60)
        drop_seconds = self._any(30, 200)
        ramp_seconds = self._any(1, 150, 400, 10**9)
        reporting_end = self._mostly(901, 1, 1, 120, -100, chance=0.2)
        for duration in self._any((60,), (60,), (5,), (30,), (5, 60), (30, 60)):
            offset = self._mostly(0, 1, duration - 1, chance=0.15)
            clock_skew_start = self._mostly(901, -1, -1, 200)
            for scheduled_second in range(-420 + offset, reporting_end, duration):
                second = (
                    scheduled_second + 2
                    if scheduled_second > clock_skew_start
                    else scheduled_second
                )
                recovery_fraction = min(
                    1, max(0, second - drop_start - drop_seconds) / ramp_seconds
                )
                level = (
                    1
                    if second < drop_start
                    else drop_level + (1 - drop_level) * recovery_fraction
                )
                for _ in range(self._mostly(1, 0, 2, 2, 3, chance=duration / 2000)):
                    d = self._mostly(
                        duration,
                        None,
                        0,
                        -5,
                        4,
                        5,
                        7,
                        400,
                        chance=0.04 if duration == 5 else 0.005,
                    )
                    joules = self._mostly(
                        round(kw * level * duration * 1000),
                        *_NON_FINITE_VALUES,
                        chance=0.002,
                    )
                    ts = self._mostly(second, second + 1, None, chance=0.002)
                    yield ts, c_id, d, joules, self._mostly(
                        240 + second % 7, 0, math.nan
                    ), self._mostly(50, None)
            if clock_skew_start < 0:
                yield 1, c_id, duration, kw * duration * 1000, 240, 50
        yield self._any(-86400, 50400, 50400), c_id, 60, self._mostly(
            0, 9e6, -3e5, chance=0.2
        ), 230, 50

    def _file(self, file_id: int) -> tuple:
        header = self._mostly(
            "ts,c_id,d,e,p,v,f",
            "ts,c_id,d,e,p,p,v,f",
            "ts,c_id,d,e,e,v,f",
            "ts,c_id,d,e, v,f",
            "ts,ts",
            "",
            chance=0.4,
        )
        lines = [header]
        for _ in range(self.random.randrange(30)):
            ts = format_timestamp(self.random.randrange(-8, 9))
            fields = (
                self._mostly(
                    ts,
                    f" {ts} ",
                    ts[:16],
                    "2022-02-30 00:00:00",
                    "2022-01-15 24:00:00",
                    chance=0.2,
                ),
                self._mostly(
                    str(self._any(*_CIRCUIT_IDS[:25])),
                    "+7",
                    " -7 ",
                    "7.0",
                    str(2**63),
                    "",
                    chance=0.2,
                ),
                self._any("5", "5", "60", "", "0", "5.0", " 4", str(2**31)),
                *(
                    self._any(
                        "1",
                        "-.5",
                        "2.",
                        " 1E3 ",
                        "1e999",
                        "NaN",
                        "inf",
                        "1d",
                        "0x10",
                        "",
                    )
                    for _ in range(4)
                ),
            )
            lines.append(
                self._mostly(
                    ",".join(fields),
                    header,
                    "",
                    " ",
                    ",".join(fields) + ",1",
                    chance=0.2,
                )
            )
        line_ending = self._any("\n", "\r\n")
        return (
            file_id,
            f"{file_id}.csv",
            line_ending.join(lines) + self._any("", line_ending),
        )

    def _circuit(self, c_id: int | None) -> tuple:
        pv_type = self._any("pv_site_net", "pv_site", "pv_inverter_net", "pv_inverter")
        site_id = self._mostly(self._any(*_SITE_IDS), None, chance=0.02)
        return (
            c_id,
            site_id,
            self._mostly(pv_type, "load", "PV_SITE", None),
            self._mostly(1, -1, -1, 0, 2, None),
        )

    def _inverter(self, site_id: int | None) -> tuple:
        boundary_dates = (
            "2015-09-30",
            "2015-10-01",
            "2016-10",
            "2016-11-01",
            "2020-09",
            "2020-10-01",
        )
        return (
            site_id,
            self._mostly(self._any(*_POSTCODES), None),
            self._mostly(self._any("SA", "SA", "VIC"), "sa", "NT", "", None),
            self._mostly(
                self._any(2.5, 5, 10),
                0,
                30,
                100,
                150,
                151,
                5000,
                -5,
                *_NON_FINITE_VALUES,
                chance=0.25,
            ),
            self._mostly(
                self._any(3000, 6500, 12000),
                0,
                6.5,
                1510,
                50000,
                *_NON_FINITE_VALUES,
                chance=0.2,
            ),
            self._any("a", "a", "a", "b", "c", "d", "", None),
            self._any(
                "M1",
                "",
                None,
                " padded ",
                'say "hi", twice\r\nplease',
                "back\\slash\\",
                "#1\rÜ",
                "NA",
            ),
            self._mostly(
                self._any(*boundary_dates),
                "",
                "NaT",
                "0/01/1900",
                None,
                "2019-02-30",
                " 2019-02",
                "2019-2-3",
            ),
        )

    def _edit(self, edit_id: int) -> tuple:
        field, values = self._any(
            ("ac", (" 7.5 ", "1e2", "101", "NaN", "")),
            ("dc", ("+8000", "8 kW")),
            (
                "s_postcode",
                (f" {_POSTCODES[5]}", str(_POSTCODES[9]), "5000.0", str(2**31)),
            ),
            ("s_state", ("SA", "NSW", "")),
            ("manufacturer", ("B", " b ")),
            ("model", ("",)),
            ("pv_installation_year_month", ("2021-01", "soon")),
            ("con_type", ("pv_site", "load")),
            ("polarity", ("1", "-1", " 1", "+1", "0")),
            ("manual_droop_compliance", ("Compliant", "Not set", "Too Fast")),
            ("manual_reconnect_compliance", ("Too Fast", "too fast")),
        )
        target_table = self._mostly(
            self._any("sites_cleaned", "circuits_cleaned", "circuits_raw"), "readings"
        )
        ids = (
            self._any(*_SITE_IDS[:50], None),
            self._any(*_CIRCUIT_IDS[:80], None),
            self._any(901, 902, None),
        )
        return edit_id, target_table, *ids, field, self._any(*values, None)

    def _frequency(self) -> Iterator[tuple]:
        sa_hz = 50.0
        for second in (*range(-700, 1000), *range(3500, 3700), *range(90_000, 90_100)):
            sa_hz = (
                self._mostly(
                    sa_hz, 50.0, 50.15, 50.2, 50.25, 50.53125, 51.125, chance=0.02
                )
                if second > 1
                else 50.0
            )
            vic_hz = 52.5 if -200 < second < 400 else 50.2 if second < 3600 else 50.0
            for _ in range(self._mostly(1, 0, 2, chance=0.03)):
                reported_sa_hz = self._mostly(
                    51.0 if second == 1 else sa_hz, *_NON_FINITE_VALUES, chance=0.02
                )
                yield format_timestamp(
                    second, utc_offset_hours=10
                ), 50.0, None, vic_hz, reported_sa_hz, 50.0, 50.0

    def _postcode(self, postcode: int) -> tuple:
        # Adjacent postcodes cross the antimeridian, with a few gaps, nulls and polar latitudes.
        lon = (179.0 + 0.09 * (postcode - _POSTCODES[0]) + 180) % 360 - 180
        return (
            postcode,
            self._mostly(lon, *_NON_FINITE_VALUES, chance=0.05),
            self._mostly(-34.0, 80.0, -34.07),
        )

    def _total(self, *groups: str | None) -> tuple:
        date = self._any(
            "2012-12-31",
            "2015-09-30",
            "2015-10-01",
            "2016-11-01",
            "2020-10-01",
            "2022-01-15",
            "2019-2-3",
        )
        capacity = self._mostly(self.random.randrange(5) * 1000, *_NON_FINITE_VALUES)
        return (
            date,
            self._any("SA", "SA", "VIC", "ACT", None),
            self._any(*groups),
            self._any(7, None),
            capacity,
        )
