"""Python reference implementations of the CSV and JSON queries, which are hard to write in SQL."""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import UTC, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq

CSV_FIELDS = {
    "departments": "tt",
    "zones": "tt",
    "sensors": "tt",
    "municipalities": "ttii",
    "stations": "ttidd",
}
LINKS = {
    "municipalities": {"department_id": "departments", "zone_id": "zones"},
    "stations": {"municipality_id": "municipalities"},
    "observations": {"station_id": "stations", "sensor_id": "sensors"},
}
REQUIRED = {
    "departments": "_id name",
    "zones": "_id name",
    "sensors": "_id name",
    "municipalities": "_id name zone_id zone_name department_id department_name",
    "stations": "_id name latitude longitude municipality_id municipality_name",
    "observations": "_id value unit ts station_id station_name sensor_id sensor_name",
}
RANGES = {"latitude": (-90, 90), "longitude": (-180, 180), "value": (-100, 200)}


def table(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def _split_csv_line(line: str, separator: str) -> list[str]:
    """Split on separators preceded by an even number of quotes, then unquote each field."""
    raw_fields, in_quotes = [[]], False
    for char in line:
        in_quotes ^= char == '"'
        if char == separator and not in_quotes:
            raw_fields.append([])
        else:
            raw_fields[-1].append(char)
    fields = []
    for field in map("".join, raw_fields):
        if '"' in field:
            inner = field[1:-1]
            if field != f'"{inner}"' or '"' in inner.replace('""', ""):
                raise ValueError(field)
            field = inner.replace('""', '"')
        fields.append(field)
    return fields


def _cast_field(text: str, kind: str) -> object:
    if text == "" or kind == "t":
        return text or None
    number = int(text) if kind == "i" else float(text)
    in_range = -(2**63) <= number < 2**63 if kind == "i" else math.isfinite(number)
    if not in_range or set(text) - set("0123456789+-.eE"):
        raise ValueError(text)
    return number


def _parse_record(line: str, field_types: str, separator: str) -> tuple | None:
    try:
        return tuple(
            _cast_field(*field)
            for field in zip(_split_csv_line(line, separator), field_types, strict=True)
        )
    except ValueError:
        return None


def _parse_feed_lines(data_dir: str) -> Iterator[tuple[str, str, tuple | None]]:
    for _, file_name, line in table(data_dir, "feed_lines"):
        without_bom = line.removeprefix("\ufeff")
        if not without_bom.strip() or without_bom.split(",")[0] in (
            "station_id",
            '"station_id"',
        ):
            yield file_name, "skipped", None
        else:
            record = _parse_record(line, "tttdttttddtt", ",")
            yield file_name, "good" if record else "malformed", record


def feed_csv_import(data_dir: str) -> Iterator[tuple]:
    return (record for _, _, record in _parse_feed_lines(data_dir) if record)


def feed_line_counts(data_dir: str) -> Iterator[tuple]:
    counts_by_file = defaultdict(Counter)
    for file_name, status, _ in _parse_feed_lines(data_dir):
        counts_by_file[file_name][status] += 1
    for file_name, counts in counts_by_file.items():
        yield file_name, counts.total(), counts["good"], counts["skipped"], counts[
            "malformed"
        ]


def dimension_csv_import(data_dir: str) -> Iterator[tuple]:
    for file_name, name, file_format, content in table(data_dir, "export_files"):
        if file_format == "csv" and name in CSV_FIELDS:
            for line in content.replace("\r\n", "\n").split("\n")[1:]:
                if record := _parse_record(line, CSV_FIELDS[name], ";"):
                    foreign_keys = (
                        record[2:] if name == "municipalities" else (None, None)
                    )
                    location = record[2:] if name == "stations" else (None, None, None)
                    yield file_name, name, *record[:2], *foreign_keys, *location


def _load(text: str | None) -> object:
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def _unwrap_extended_json(value: object, type_key: str) -> str | None:
    return (
        _as_string(value[type_key])
        if type(value) is dict and list(value) == [type_key]
        else None
    )


def _as_string(value: object) -> str | None:
    return value if type(value) is str else None


def _normalize_id(value: object) -> str | None:
    return (
        str(value)
        if type(value) in (str, int)
        else _unwrap_extended_json(value, "$oid")
    )


def _as_float(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


def _parse_timestamp(text: str | None, pattern: str) -> datetime | None:
    if not re.fullmatch(pattern, text or ""):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def _parse_json_date(value: object) -> datetime | None:
    return _parse_timestamp(
        _unwrap_extended_json(value, "$date"), r"[\d-]{10}T[\d:]{8}(\.\d+)?Z"
    )


def json_array_import(data_dir: str) -> Iterator[tuple]:
    for file_name, name, file_format, content in table(data_dir, "export_files"):
        items = _load(content) if file_format == "json" else None
        if type(items) is list and all(type(item) is dict for item in items):
            for get in (item.get for item in items):
                base_fields = (
                    _normalize_id(get("_id")),
                    _normalize_id(get("id")),
                    _as_string(get("name")),
                )
                foreign_keys = (
                    _normalize_id(get(f"{parent}_id"))
                    for parent in ("department", "zone", "municipality")
                )
                coordinates = (_as_float(get("latitude")), _as_float(get("longitude")))
                yield file_name, name, *base_fields, *foreign_keys, *coordinates


def _find_violated_rule(name: str, value: object) -> str | None:
    oid = _unwrap_extended_json(value, "$oid") or ""
    is_object_id = len(oid) == 24 and set(oid) <= set(string.hexdigits)
    if name.endswith("_id"):
        return (
            None if is_object_id or (name != "_id" and type(value) is str) else "type"
        )
    if name == "ts":
        return None if _parse_json_date(value) else "type"
    if name in RANGES:
        low, high = RANGES[name]
        return (
            "type"
            if _as_float(value) is None
            else None if low <= value <= high else "range"
        )
    min_length = 2 if name == "unit" else 3
    return (
        "type"
        if type(value) is not str
        else "length" if len(value) < min_length else None
    )


def _find_validation_errors(collection: str, document: object) -> dict[str, str]:
    if type(document) is not dict or collection not in REQUIRED:
        return {"": "unreadable"}
    errors = dict.fromkeys(document, "extra")
    for name in REQUIRED[collection].split():
        errors[name] = (
            _find_violated_rule(name, document[name]) if name in document else "missing"
        )
    return {name: rule for name, rule in errors.items() if rule}


def validate_documents(data_dir: str) -> Iterator[tuple]:
    for write_id, collection, body in table(data_dir, "store_docs"):
        for name, rule in _find_validation_errors(collection, _load(body)).items():
            yield write_id, name, collection, rule


def measurements_rebuild(data_dir: str) -> Iterator[tuple]:
    for _, collection, body in table(data_dir, "store_docs"):
        doc = _load(body)
        if collection == "observations" and not _find_validation_errors(
            collection, doc
        ):
            metadata_fields = ("station_id", "station_name", "sensor_id", "sensor_name")
            metadata = tuple(_normalize_id(doc[name]) for name in metadata_fields)
            yield _normalize_id(doc["_id"]), _parse_json_date(doc["ts"]), float(
                doc["value"]
            ), doc["unit"], metadata


def station_mean_in_range(data_dir: str) -> Iterator[tuple]:
    readings_by_station = defaultdict(list)
    for _, ts, value, _, (station, name, *_) in measurements_rebuild(data_dir):
        if (ts.year, ts.month) == (2025, 5):
            readings_by_station[station].append((name, value))
    for station, readings in readings_by_station.items():
        names, values = zip(*readings)
        decimal_mean = Decimal(f"{sum(values) / len(values):.9f}")
        rounded_mean = decimal_mean.quantize(Decimal("0.01"), ROUND_HALF_EVEN)
        yield station, min(names), len(values), float(rounded_mean)


def _load_import_docs(data_dir: str) -> list[tuple[str, str, dict]]:
    parsed_docs = (
        (doc_id, name, _load(body))
        for doc_id, name, body in table(data_dir, "import_docs")
    )
    return sorted(row for row in parsed_docs if type(row[2]) is dict)


def remap_document_references(data_dir: str) -> Iterator[tuple]:
    documents = _load_import_docs(data_dir)
    parent_lookup = {}
    for doc_id, collection, doc in documents:
        if type(doc.get("id")) in (str, int):
            parent_lookup.setdefault(
                (collection, doc["id"]), (doc_id, True, _as_string(doc.get("name")))
            )
    for doc_id, collection, doc in documents:
        for name, parent_collection in LINKS.get(collection, {}).items():
            if type(old_id := doc.get(name)) in (str, int):
                reference = parent_lookup.get(
                    (parent_collection, old_id), (str(old_id), False, None)
                )
                yield doc_id, name, collection, str(old_id), *reference


def document_migration(data_dir: str) -> Iterator[tuple]:
    valid_refs = {
        (doc_id, field): (parent_id, name)
        for doc_id, field, _, _, parent_id, _, name in remap_document_references(
            data_dir
        )
        if len(name or "") >= 3
    }
    for doc_id, collection, doc in _load_import_docs(data_dir):
        has_expected_fields = doc.keys() - {"id"} == {
            "station_id",
            "sensor_id",
            "value",
            "unit",
            "ts",
        }
        if collection == "observations" and has_expected_fields:
            ts = _parse_timestamp(
                _as_string(doc["ts"]),
                r"[\d-]{10}[ T][\d:]{8}(\.\d{3})?(Z|[+-]\d\d:\d\d)?",
            )
            station = valid_refs.get((doc_id, "station_id"))
            sensor = valid_refs.get((doc_id, "sensor_id"))
            is_valid_reading = not any(
                _find_violated_rule(name, doc[name]) for name in ("value", "unit")
            )
            if ts and station and sensor and is_valid_reading:
                yield doc_id, ts, float(doc["value"]), doc["unit"], *station, *sensor
