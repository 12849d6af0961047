"""Test data for a small station network, covering as many edge cases as possible.

All names, readings, malformed lines and corrupted documents here are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from stationwise.schemas import TABLE_SCHEMAS
from tests.builders import make_arrow_table, make_feed_row

ONE_MICROSECOND = timedelta(microseconds=1)

DEPARTMENTS = [
    (1, "NORVALIA"),
    (2, "norvalia"),
    (3, "Sur"),
    (4, "Sur"),
    (5, ""),
    (-7, "x" * 101),
]
ZONES = [(1, "Río Tumbaí"), (2, "RÍO TUMBAÍ"), (3, "Río Tumbaí "), (9, "🌡" * 100)]
MUNICIPALITIES = [
    (1, "San José", 1, 1),
    (2, "SAN JOSÉ", 1, 1),
    (3, "San José", 1, 2),
    (4, "Peña", 2, 1),
    (5, "Sin zona", 3, 77),
    (6, "Otra sin zona", 3, 78),
    (7, "Sin departamento", 99, 3),
    (8, "Sin estaciones", 3, 9),
]
STATIONS = [
    ("042", 'Alta; "La Vieja", km 1', 1, 6.25, -75.5),
    ("42", 'Alta; "La Vieja", km 1', 1, 6.25, -75.5),
    (" 042", " two\r\nlines\rand\nmore ", 1, 0.0, 0.0),
    ("", "", 1, -0.0, 0.0),
    ("00000000007", "back\\slash\\", 3, 1.0, 2.0),
    ("Ñ", "#null", 4, 3.0, 4.0),
    ("lost-zone", "\\N", 5, 5.0, 6.0),
    ("lost-dept", '"\0', 7, 7.0, 8.0),
    ("orphan", "\ufeffOrphan\t", 404, 9.0, 10.0),
    ("silent", "Silent", 1, 11.0, 12.0),
    ("silent-2", "Silent", 2, 13.0, 14.0),
]
SENSORS = [
    ("0007", "AIR 2 m"),
    ("7", "AIR 2 m"),
    ("00150", 'AIR "10"; m'),
    ("idle", "Unused"),
]

# Period, refresh window and retention boundaries, a leap day, and both DST transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2022, 10, 31),
    datetime(2022, 11, 5, 12),
    datetime(2024, 2, 29, 12),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 5, 1),
    datetime(2025, 6, 1),
    datetime(2025, 9, 1),
    datetime(2025, 10, 2),
    datetime(2025, 10, 27),
    datetime(2025, 10, 30),
    datetime(2025, 11, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(2025, 11, 5),
    datetime(2026, 1, 1),
]
TIME_DELTAS = [
    *(timedelta(seconds=s) for s in (0, 0, 0.3, 29.999999, 30, 60, 60.000001, 90, 900)),
    *[timedelta(hours=1)] * 14,
    timedelta(hours=3),
    timedelta(hours=3) + ONE_MICROSECOND,
    timedelta(days=2),
]
FEED_TIMESTAMPS = [
    "2025 Jan 05 12:30:00 AM",
    "2025 JAN 5 12:30:00 am",
    "  2025 jan 05 12:30:00 PM ",
    "2025 Mar 9 2:30:00 AM",
    "2025 Mar 09 02:30:00 AM",
    "2025 Nov 01 12:00:00 AM",
    "2025 Dec 31 11:59:59 PM",
    "2024 Feb 29 12:00:00 PM",
    "1582 Oct 10 12:00:00 PM",
    "9999 Dec 31 11:59:59 PM",
]
INVALID_FEED_TIMESTAMPS = [
    "",
    "2025 Feb 29 01:00:00 AM",
    "2025 Jan 00 01:00:00 AM",
    "2025 Jan 05 00:30:00 AM",
    "2025 Jan 05 13:30:00 PM",
    "2025 Jan 05 01:30:60 PM",
    "2025 Jan 05 01:3:00 PM",
    "2025 Ago 05 01:30:00 PM",
    "2025 January 05 01:30:00 PM",
    "2025 Jan 05 01:30:00",
    "2025 Jan 05 01:30:00 PM +00",
    "2025 Jan 05 01:30:00 PM\n",
    "2025-01-05T01:30:00",
]


def build(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    return {
        "departments": DEPARTMENTS,
        "zones": ZONES,
        "municipalities": MUNICIPALITIES,
        "stations": STATIONS,
        "sensors": SENSORS,
        "observations": observations,
        "arrivals": _generate_arrivals(rng, observations),
        "raw_feed": _generate_raw_feed(rng),
        "feed_lines": _generate_feed_lines(rng),
        "import_docs": _generate_import_docs(rng),
        "store_docs": _generate_store_docs(rng),
        "export_files": _generate_export_files(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `output_dir` as Parquet; those missing from `tables` are empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_observations(rng: random.Random) -> list[tuple]:
    readings = [
        ("042", "0007", ts + n * ONE_MICROSECOND, 20.0, "°C")
        for ts in BOUNDARY_TIMESTAMPS
        for n in (-1, 0, 1)
    ]
    readings += [
        ("once", "7", BOUNDARY_TIMESTAMPS[6], 1e-7, ""),
        ("Ñ", "7", BOUNDARY_TIMESTAMPS[6], 0.1 + 0.2, " "),
    ]
    readings += [
        ("zeros", "7", BOUNDARY_TIMESTAMPS[6], zero, "°C") for zero in (0.0, -0.0)
    ]
    readings += [
        ("42", "00150", BOUNDARY_TIMESTAMPS[6] + timedelta(hours=n), 0.1, "°C")
        for n in range(30)
    ]
    for station in [row[0] for row in STATIONS[:9]] + ["ghost"]:
        for sensor in rng.sample(["0007", "7", "00150", "????"], 2):
            ts = rng.choice(BOUNDARY_TIMESTAMPS[4:-1]) - timedelta(days=3)
            baseline = value = rng.randrange(8, 33)
            for _ in range(rng.choice([3, 40, 250])):
                ts += rng.choice(TIME_DELTAS)
                new_value = round(rng.gauss(baseline, 2), rng.choice([1, 1, 2, 12]))
                edge_value = rng.choice([-99.9, 0.0, 5.0, 35.0, 40.0, 40.1, 999.9])
                value = rng.choices([new_value, value, edge_value], [14, 5, 1])[0]
                unit = rng.choices(["°C", "Celsius"], [9, 1])[0]
                readings.append((station, sensor, ts, float(value), unit))
    readings += rng.choices(readings, k=60)
    rng.shuffle(readings)
    return [(3 * index - 50, *reading) for index, reading in enumerate(readings)]


def _inject_nulls(rng: random.Random, row: tuple, null_rate: float) -> tuple:
    return tuple(None if rng.random() < null_rate else value for value in row)


def _generate_arrivals(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    delays = [
        -timedelta(hours=1),
        ONE_MICROSECOND,
        timedelta(hours=5),
        week,
        week + ONE_MICROSECOND,
        20 * week,
    ]
    messages = []
    for _, station, sensor, ts, value, unit in rng.choices(observations[:300], k=400):
        ts += rng.choice([timedelta(0), timedelta(0), timedelta(hours=3)])
        reading = (station, sensor, ts, rng.choice([value, value + 0.5]), unit)
        messages.append((ts + rng.choice(delays), *_inject_nulls(rng, reading, 0.02)))
    for ts in (
        boundary + n * ONE_MICROSECOND
        for boundary in BOUNDARY_TIMESTAMPS
        for n in (-1, 0)
    ):
        messages.append((ts, "042", "0007", ts, 30.0, "°C"))
    # Subtracting three months from May 31 clamps to the last day of February.
    for ts in (datetime(2025, 2, 28, 9), datetime(2025, 2, 28, 9) - ONE_MICROSECOND):
        messages.append((datetime(2025, 5, 31, 9), "newcomer", "7", ts, 50.0, "°C"))
    # Simulate clocks stuck at the minimum and maximum timestamps.
    for ts in (datetime.min, datetime.max):
        messages.append((BOUNDARY_TIMESTAMPS[-2], "stuck", "7", ts, 50.0, "°C"))
    arrivals = [(index, *message) for index, message in enumerate(messages)]
    arrivals += rng.choices(arrivals, k=120)
    rng.shuffle(arrivals)
    return arrivals


def _generate_raw_feed(rng: random.Random) -> list[tuple]:
    column_choices = [
        ["042", "042", "42", "", "new", "new "],
        ["0007", "0007", "7", "0008"],
        FEED_TIMESTAMPS * 6 + INVALID_FEED_TIMESTAMPS,
        [20.0, 20.0, 20.005, -3.25],
        ["Alta", "Alta", "ALTA"],
        ["NORVALIA", "Norvalia", "Nuevo", "NUEVO", "Nuevo "],
        ["Río Tumbaí", "RÍO TUMBAÍ", "Rio Tumbai", "Ri\u0301o Tumbai\u0301"],
        ["San José", "SAN JOSÉ", "Ñame", "ñame", ""],
        [6.25, 6.25, 0.0],
        [-75.5],
        ["AIR 2 m", "AIR 2 m", "air"],
        ["°C", "°C", "C"],
    ]
    rows = [
        _inject_nulls(rng, tuple(map(rng.choice, column_choices)), 0.01)
        for _ in range(500)
    ]
    return rows + rng.choices(rows, k=100) + [(None,) * 12] * 2


_TEXT_FIELDS = [
    "0042",
    " a b ",
    "",
    '""',
    '"a,b;c"',
    '"say ""hi"""',
    '""""',
    "a\\",
    '"\\"',
    "#é",
]
_TEXT_FIELDS += ['"\0"""', '"a\rb"']
_MALFORMED_FIELDS = ['a"b', '"a"b', '"open', ' "a"', "a,b;c"]
_INTEGERS = ["7", "-3", "+4", "007", '"12"', "", '""', "9223372036854775807"]
_DECIMALS = [*_INTEGERS, "-3.5", "1e-05", "2.5E+3", ".5", "5.", '"19.5"']
_MALFORMED_NUMBERS = [
    '"19,5"',
    "NaN",
    "1d",
    " 1",
    "0x1",
    "1e",
    "-",
    "1e999",
    "9" * 30,
    "1.5",
    "١",
]


def _generate_csv_line(rng: random.Random, field_types: str, separator: str) -> str:
    valid_values = {"t": _TEXT_FIELDS, "i": _INTEGERS, "d": _DECIMALS}
    fields = [rng.choice(valid_values[field_type]) for field_type in field_types]
    if rng.random() < 0.3:
        index = rng.randrange(len(field_types))
        fields[index] = rng.choice(
            _MALFORMED_FIELDS if field_types[index] == "t" else _MALFORMED_NUMBERS
        )
    return separator.join(
        rng.choices([fields, fields[:-1], [*fields, ""]], [18, 1, 1])[0]
    )


def _generate_feed_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(TABLE_SCHEMAS["raw_feed"].names)
    lines = [_generate_csv_line(rng, "tttdttttddtt", ",") for _ in range(300)]
    lines += [
        header,
        "\ufeff" + header,
        '"station_id","x"',
        "station_id",
        "station_id2" + "," * 11,
    ]
    lines += [
        "",
        "  ",
        "\ufeff42" + "," * 11,
        '"' + 'x""' * 30_000,
        "y" * 50_000 + "," * 11,
    ]
    for time, value in product(
        ("Jun 02 12:00:00 AM", "nov 3 1:30:00 pm", "Feb 30"), (20.5, -1.0)
    ):
        lines.append(
            ",".join(map(str, make_feed_row(ts_text=f"2025 {time}", value=value)))
        )
    lines += lines[:20]
    return [(index, f"feed_{index % 2}.csv", line) for index, line in enumerate(lines)]


def _make_object_id(number: int) -> dict:
    return {"$oid": f"{number:024x}"}


_EDGE_CASE_VALUES = [
    *(None, True, 5, 5.0, "5", "", "ab", "🌡🌡", "a  ", [1], {}, 10**25),
    *(-180, 180.0001, 90, -100, 200, 200.1, 1e2, 1e-9),
    *({"$oid": "A" * 24}, {"$oid": "a" * 23}, {"$oid": "a" * 24 + "\n"}, {"$oid": 5}),
    *({"$oid": "a" * 24, "more": 1}, {"$OID": "a" * 24}, '{"$oid":"' + "a" * 24 + '"}'),
    *(
        {"$date": "2025-05-01T00:00:00Z"},
        {"$date": "2025-02-30T00:00:00Z"},
        {"$date": 5},
    ),
    *({"$date": "2025-05-01T00:00:00"}, {"$date": "2025-05-01T24:00:00Z"}),
    *(
        "2025-02-30 00:00:00",
        "2025-05-01T25:00:00Z",
        "2025-05-01",
        "2025-05-01 00:00:00 ",
    ),
]
_NON_OBJECT_JSON = ["", "null", "[]", "5", '"{}"', "{} x", "{}{}", "{},{}", "{}]]"]
_NON_OBJECT_JSON += ["{'a':1}", '{"a":NaN}']


def _fuzz_document(rng: random.Random, document: dict) -> dict:
    """Return a copy with shuffled fields; half of the time, also add, overwrite or drop some."""
    fuzzed = dict(rng.sample(list(document.items()), len(document)))
    for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
        name = rng.choice(
            [*document, *document, "Name", "id", "_id", "station_name", "a.b", ""]
        )
        fuzzed[name] = rng.choice(_EDGE_CASE_VALUES)
        if rng.random() < 0.15:
            del fuzzed[name]
    return fuzzed


def _serialize_with_corruption(rng: random.Random, value: object) -> str:
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return rng.choices([text, text[:-3], rng.choice(_NON_OBJECT_JSON)], [38, 1, 1])[0]


def _generate_import_docs(rng: random.Random) -> list[tuple]:
    source_ids = ["007", "7", 7, "42", "8"]
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00.120Z",
        "2025-01-01T00:00:00+05:30",
        "2025-11-02 01:30:00.000-00:45",
    ]
    documents = []
    for source_id in source_ids[:4] * 3:
        numeric_id = rng.randrange(3)
        foreign_keys = {"department_id": rng.randrange(4), "zone_id": rng.randrange(4)}
        location = {
            "municipality_id": rng.randrange(4),
            "latitude": 1.5,
            "longitude": -2,
        }
        documents += [
            ("departments", {"id": numeric_id, "name": "Norte"}),
            ("zones", {"id": numeric_id, "name": "Río"}),
            ("municipalities", {"id": numeric_id, "name": "San José", **foreign_keys}),
            ("sensors", {"id": source_id, "name": f"AIR {len(documents)}"}),
            (
                "stations",
                {"id": source_id, "name": f'Peña "{len(documents)}"', **location},
            ),
            ("Stations", {"id": "8", "name": "Wrong collection"}),
        ]
    for numeric_id in range(400):
        series_key = {
            "station_id": rng.choice(source_ids),
            "sensor_id": rng.choice(source_ids),
        }
        reading = {
            "value": rng.choice([20, 20.1]),
            "unit": "°C",
            "ts": rng.choice(timestamps),
        }
        documents.append(("observations", {"id": numeric_id, **series_key, **reading}))
    rng.shuffle(documents)
    return [
        (
            _make_object_id(index)["$oid"],
            collection,
            _serialize_with_corruption(rng, _fuzz_document(rng, document)),
        )
        for index, (collection, document) in enumerate(documents)
    ]


def _generate_store_docs(rng: random.Random) -> list[tuple]:
    def make_reference(entity: str) -> dict:
        object_id = _make_object_id(rng.randrange(3))
        return {
            f"{entity}_id": rng.choice([object_id, object_id["$oid"], "plain"]),
            f"{entity}_name": rng.choice(["Ñame", "Zeta"]),
        }

    timestamps = [
        "04-30T23:59:59.999",
        "05-01T00:00:00",
        "05-31T23:59:59.999999",
        "06-01T00:00:00.0",
    ]
    rows = [("observations", body) for body in (None, *_NON_OBJECT_JSON)]
    for numeric_id in range(700):
        reading = {
            "ts": {"$date": f"2025-{rng.choice(timestamps)}Z"},
            "value": rng.choice([20, 20.125, 20.13]),
            "unit": "°C",
        }
        templates = {
            "observations": reading
            | make_reference("station")
            | make_reference("sensor"),
            "stations": {"name": "Alta", "latitude": -90, "longitude": 0.5}
            | make_reference("municipality"),
            "municipalities": {"name": "San José"}
            | make_reference("zone")
            | make_reference("department"),
            **dict.fromkeys(
                ["zones", "sensors", "departments", "zones "], {"name": "Río"}
            ),
        }
        [collection] = rng.choices(list(templates), [20, 4, 3, 1, 1, 1, 1])
        document = {"_id": _make_object_id(numeric_id), **templates[collection]}
        rows.append(
            (collection, _serialize_with_corruption(rng, _fuzz_document(rng, document)))
        )
    return [(index, *row) for index, row in enumerate(rows + rows[20:40])]


def _generate_export_files(rng: random.Random) -> list[tuple]:
    types_by_table = {
        "zones": "tt",
        "sensors": "tt",
        "municipalities": "ttii",
        "stations": "ttidd",
    }
    types_by_table["no such table"] = "tt"
    files = []
    for table, field_types in types_by_table.items():
        for newline in ("\n", "\r\n"):
            lines = [
                "\ufeffid;name",
                "",
                *(_generate_csv_line(rng, field_types, ";") for _ in range(40)),
            ]
            files.append(
                (table, "csv", newline.join(lines) + rng.choice(["", newline]))
            )
        record = {
            "_id": _make_object_id(1),
            "id": "007",
            "name": 'Ñ "x"\n',
            "zone_id": 3,
            "latitude": 1,
        }
        files.append(
            (
                table,
                "json",
                _serialize_with_corruption(
                    rng, [_fuzz_document(rng, record) for _ in range(60)]
                ),
            )
        )
    files += [
        ("zones", "csv", text) for text in ("", "id;name", "\n1;first line is empty")
    ]
    files += [
        ("zones", "json", text)
        for text in (*_NON_OBJECT_JSON, "[{}]", "[{},5]", "[{},null]")
    ]
    files += [
        ("zones", "json", "[{}] [{}]"),
        ("zones", "json", "[{},"),
        ("zones", "xml", "[{}]"),
    ]
    return [(f"file_{index}", *file) for index, file in enumerate(files)]
