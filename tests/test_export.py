"""Tests for exporting tables that are too large to write uncompressed."""

from __future__ import annotations

import gzip
from pathlib import Path

from stationwise import Model
from stationwise.jobs import export
from stationwise.operators.catalog import with_parent_names
from tests.compare import assert_same_rows


def test_large_tables_are_compressed_without_loss(
    spark, awkward_dir, folder, monkeypatch
):
    model = Model.read(spark, awkward_dir)
    monkeypatch.setattr(export, "PLAIN_ROWS", model.observations.count() - 1)
    outputs = export.export_model(model, folder)
    for file_format in ("json", "csv"):
        assert_same_rows(
            outputs[file_format, "observations"], with_parent_names(model).observations
        )
        compressed_parts = [
            file.read_bytes()
            for file in Path(folder, file_format, "observations").glob("part-*")
        ]
        assert 3 * sum(map(len, compressed_parts)) < sum(
            len(gzip.decompress(part)) for part in compressed_parts
        )
        assert {
            file.suffix for file in Path(folder, file_format, "zones").glob("part-*")
        } == {f".{file_format}"}
