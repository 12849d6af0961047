"""Tests for the document migration. All documents, valid or invalid, are synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, concat, lit, repeat

from stationwise import Period
from stationwise.jobs import migration
from stationwise.jobs.comparison import compare_models
from stationwise.operators import documents, regular_documents
from stationwise.operators.validation import ValidationError
from stationwise.plans.scratch import materialize
from stationwise.sources import dimension_files
from stationwise.sources.inputs import read_input
from tests.builders import (
    make_hourly_readings,
    make_single_series_model,
    stopped_before_commit,
    read_stored_output,
    table,
)
from tests.compare import assert_same_rows, collect_sorted_rows

POSITION = {"latitude": 6, "longitude": 0}
READING = {"station_id": "042", "sensor_id": "7", "value": 20, "unit": "°C"}
IMPORTED_DOCS = [
    ("departments", {"id": 1, "name": "Norte"}),
    ("zones", {"id": 1, "name": "Río Claro"}),
    ("municipalities", {"id": 1, "name": "San José", "department_id": 1, "zone_id": 1}),
    ("stations", {"id": "042", "name": "Alta", "municipality_id": 1, **POSITION}),
    ("sensors", {"id": "7", "name": "AIR"}),
    ("observations", {"id": 1, **READING, "ts": "2025-05-01T19:00:00-05:00"}),
    ("municipalities", {"id": 2, "name": "Perdido", "department_id": 1, "zone_id": 99}),
]
DOC_IDS = [f"{index:024x}" for index in range(len(IMPORTED_DOCS))]


def test_migration_resolves_references_across_collections(spark, folder):
    rows = [
        (doc_id, name, json.dumps(body))
        for doc_id, (name, body) in zip(DOC_IDS, IMPORTED_DOCS)
    ]
    with stopped_before_commit("stations"):
        migration.migrate_documents(table(spark, "import_docs", rows), folder)
    outputs = migration.migrate_documents(table(spark, "import_docs", rows), folder)

    [quarantined] = outputs.pop("quarantine").collect()
    reading = (DOC_IDS[5], datetime(2025, 5, 2), 20, "°C")
    series = (DOC_IDS[3], "Alta", DOC_IDS[4], "AIR")
    assert {name: collect_sorted_rows(df) for name, df in outputs.items()} == {
        "departments": [(DOC_IDS[0], "Norte")],
        "zones": [(DOC_IDS[1], "Río Claro")],
        "municipalities": [
            (DOC_IDS[2], "San José", DOC_IDS[0], "Norte", DOC_IDS[1], "Río Claro")
        ],
        "stations": [(DOC_IDS[3], "Alta", 6, 0, DOC_IDS[2], "San José")],
        "sensors": [(DOC_IDS[4], "AIR")],
        "observations": [(*reading, *series)],
        "measurements": [(*reading, series)],
    }
    assert (quarantined.doc_id, quarantined.body) == (DOC_IDS[6], rows[6][2])
    assert (
        quarantined.fields["department_id"].text,
        quarantined.fields["zone_id"].text,
    ) == (DOC_IDS[0], "99")
    assert quarantined.faults == [("zone_id", "type"), ("zone_name", "missing")]


def test_every_document_is_migrated_or_quarantined(spark, awkward_dir, folder):
    imported_df = read_input(spark, awkward_dir, "import_docs")
    outputs = migration.migrate_documents(imported_df, folder)
    del outputs["measurements"]
    output_ids = [
        doc_id
        for df in outputs.values()
        for doc_id in collect_sorted_rows(df, "doc_id")
    ]
    assert sorted(output_ids) == collect_sorted_rows(imported_df, "doc_id")


def test_rebuild_overwrites_measurements(spark, awkward_dir, folder):
    docs_df = read_input(spark, awkward_dir, "store_docs")
    outputs = migration.rebuild_measurements(docs_df, folder)
    observations_df = docs_df.filter("collection_name = 'observations'")
    assert sum(df.count() for df in outputs.values()) == observations_df.count()
    migration.rebuild_measurements(docs_df.limit(0), folder)
    assert read_stored_output(spark, folder, "measurements").isEmpty()


def test_reconciliation_detects_mismatch_between_flat_and_nested_layouts(
    spark, awkward_dir, folder
):
    docs_df = read_input(spark, awkward_dir, "store_docs")
    outputs = migration.rebuild_measurements(docs_df, folder, keep_flat=True)
    modified_df = outputs["observations"].withColumn("value", col("value") + 1)
    with pytest.raises(ValueError, match="disagree"):
        migration.reconcile_station_means(
            modified_df, outputs["measurements"], Period()
        )


def test_strict_validation_raises_only_for_invalid_documents(spark):
    def make_zone_df(name):
        body = json.dumps({"_id": {"$oid": DOC_IDS[0]}, "name": name})
        return table(spark, "store_docs", [(1, "zones", body)])

    assert documents.validate(make_zone_df("Río"), strict=True).isEmpty()
    with pytest.raises(ValidationError, match="length"):
        documents.validate(make_zone_df("Rí"), strict=True)


def test_migration_accepts_arbitrary_doc_id_format(spark, folder):
    rows = [
        (f"doc-{n}", name, json.dumps(body))
        for n, (name, body) in enumerate(IMPORTED_DOCS)
    ]
    outputs = migration.migrate_documents(table(spark, "import_docs", rows), folder)
    assert collect_sorted_rows(
        outputs["measurements"], "doc_id", "metadata.station_id"
    ) == [("doc-5", "doc-3")]


@pytest.mark.parametrize(
    "extra",
    [
        '{"a": 1, "a": 2}',
        "[" * 1_100 + "]" * 1_100,
        f'"{"x" * 21_000_000}"',
        "9" * 5_000,
    ],
    ids=["repeated key", "deep", "long text", "long number"],
)
def test_valid_json_is_parsed_regardless_of_extra_field_content(spark, extra):
    body = f'{{"_id": {{"$oid": "{DOC_IDS[0]}"}}, "name": 1, "x": {extra}, "name": "R\\u00edo"}}'
    docs_df = table(spark, "store_docs", [(1, "zones", body), (2, "zones", body[:-1])])
    assert collect_sorted_rows(
        documents.validate(docs_df), "write_id", "field_name", "broken_rule"
    ) == [
        (1, "x", "extra"),
        (2, "", "unreadable"),
    ]
    content = f'[{body}, {{"id": -7, "latitude": 6.50}}]'
    files_df = table(spark, "export_files", [("zones.json", "zones", "json", content)])
    records_df = dimension_files.extract_json_records(
        dimension_files.parse_json_arrays(files_df)
    )
    records = collect_sorted_rows(
        records_df, "legacy_id", "latitude", "doc_id", "record_name"
    )
    assert records == [(None, None, DOC_IDS[0], "Río"), ("-7", 6.5, None, None)]


def test_extracts_all_records_from_140_mb_json_array(spark):
    item = concat(lit('{"id": 1, "note": "'), repeat(lit("x"), "id"), lit('"},'))
    content = concat(lit("["), repeat(item, 140), lit("{}]")).alias("content")
    metadata_cols = (
        lit("json").alias(name) for name in ("file_name", "table_name", "file_format")
    )
    files_df = spark.range(10**6, 10**6 + 1).select(*metadata_cols, content)
    assert (
        dimension_files.extract_json_records(
            dimension_files.parse_json_arrays(files_df)
        ).count()
        == 141
    )


def test_excessive_nesting_raises_error_with_file_name(spark):
    content = '[{"x": ' + "[" * 200_000 + "]" * 200_000 + "}]"
    files_df = table(spark, "export_files", [("deep.json", "zones", "json", content)])
    with pytest.raises(Exception, match="deep.json is nested too deeply"):
        dimension_files.parse_json_arrays(files_df).collect()


def test_comparison_avoids_large_intermediate_copies_of_valid_readings(
    spark, folder, monkeypatch
):
    original_migrate = documents.migrate
    observation_counts = []

    def spy_migrate(imported_df, parent_lookup):
        observation_counts.append(
            imported_df.filter("collection_name = 'observations'").count()
        )
        return original_migrate(imported_df, parent_lookup)

    monkeypatch.setattr(documents, "migrate", spy_migrate)
    comparison_df = compare_models(
        make_single_series_model(spark, make_hourly_readings([20, 21, 999])),
        folder,
        datetime.max,
    )
    assert collect_sorted_rows(comparison_df, "model_name", "readings")[0] == (
        "documents",
        2,
    )
    assert observation_counts == [1]
    files = spark.read.text(f"{folder}/json/observations").inputFiles()
    assert files and all(file.endswith(".json.gz") for file in files)


def test_typed_migration_matches_field_by_field_migration(spark):
    valid_doc = {
        "id": "1",
        "station_id": '"042"',
        "sensor_id": '"7"',
        "value": "20.5",
        "unit": '"°C"',
    }
    valid_doc["ts"] = '"2025-05-01 10:00:00.250"'
    edge_cases = {
        "id": ['"a"', "null", "1.5", "[]", "01"],
        "station_id": ['"42"', "42", '""', r'"\u003042"', "null", '{"$oid": "042"}'],
        "sensor_id": ["7", '"8"', '"short"'],
        "value": [
            "-0.0",
            "-0",
            "-0e0",
            "200",
            "200.000001",
            "-100",
            '"20"',
            "2e1",
            "NaN",
            "2.",
        ],
        "unit": [
            '"C"',
            r'"\u00b0C"',
            r'"\ud800C"',
            r'"\x"',
            '"a\tb"',
            r'"\"\\"',
            '"😀"',
            "12",
        ],
        "ts": [
            '"0001-01-01T00:00:00+01:00"',
            '"9999-12-31T23:30:00-01:00"',
            '"2025-02-30"',
            "5",
        ],
    }
    edge_cases["unit"].append('"' + r"a\n" * 50_000 + '"')
    fields = list(valid_doc.items())
    variants = [fields, fields[::-1], fields[1:], fields[:-1], [*fields, ("x", "1")]]
    variants += [[*fields[1:], ("value", "7")], [*fields[:-1], ("id", "2")]]
    variants += [
        (valid_doc | {name: text}).items()
        for name in valid_doc
        for text in edge_cases[name]
    ]
    bodies = [
        "{" + ",\n".join(f'"{k}" : {v}' for k, v in variant) + "}"
        for variant in variants
    ]
    bodies += [f"{bodies[0]} x", f"[{bodies[0]}]", f" {bodies[0]}\n"]
    parents = [*IMPORTED_DOCS, ("sensors", {"id": "short", "name": "ab"})]
    input_rows = [(name, json.dumps(body)) for name, body in parents]
    input_rows += [("observations", body) for body in bodies] + [("zones", bodies[0])]
    imported_df = table(
        spark, "import_docs", [(f"{n:024x}", *row) for n, row in enumerate(input_rows)]
    )

    parent_lookup = materialize(documents.build_parent_lookup(imported_df))
    valid_df, remaining_df = regular_documents.split_valid(imported_df, parent_lookup)
    expected_df = documents.valid_rows(
        documents.migrate(imported_df, parent_lookup), "observations"
    )
    assert valid_df.count() > 10
    assert repr(collect_sorted_rows(valid_df)) == repr(
        collect_sorted_rows(expected_df.join(remaining_df, "doc_id", "anti"))
    )
    assert_same_rows(remaining_df, imported_df.join(valid_df, "doc_id", "anti"))
