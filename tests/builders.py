"""Builders for small test inputs, and helpers for injecting job failures."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stationwise import Model
from stationwise.schemas import TABLE_SCHEMAS
from stationwise.sources import outputs
from stationwise.sources.tables import Table

START = datetime(2025, 6, 2)

_SINGLE_STATION_TABLES = {
    "departments": [(1, "Norte")],
    "zones": [(1, "Río Claro")],
    "municipalities": [(1, "San José", 1, 1)],
    "stations": [("042", "Peña Alta", 1, 6.25, -75.5)],
    "sensors": [("0007", "AIR 2 m")],
}


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = TABLE_SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_single_series_model(
    spark: SparkSession, readings: Iterable[tuple[datetime, float]]
) -> Model:
    """Build a valid model with one station and one sensor from `(ts, value)` readings."""
    rows = [
        (n, "042", "0007", ts, float(value), "°C")
        for n, (ts, value) in enumerate(readings)
    ]
    return Model(
        lambda name: table(spark, name, _SINGLE_STATION_TABLES.get(name, rows))
    )


def make_hourly_readings(values: Iterable[float]) -> list[tuple[datetime, float]]:
    return [(START + timedelta(hours=hour), value) for hour, value in enumerate(values)]


def make_feed_row(**overrides: object) -> tuple:
    """Build a valid feed row for the `make_single_series_model` station and apply `overrides`."""
    defaults = (
        "042",
        "0007",
        "2025 Jun 02 12:00:00 AM",
        20.0,
        "Peña Alta",
        "Norte",
        "San José",
    )
    defaults += ("Río Claro", 6.25, -75.5, "AIR 2 m", "°C")
    return tuple(
        (dict(zip(TABLE_SCHEMAS["raw_feed"].names, defaults)) | overrides).values()
    )


def read_stored_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    return outputs.open_output(spark, f"{output_dir}/{name}")


@contextmanager
def stopped_before_commit(name: str, after: int = 0) -> Iterator[None]:
    """Inject and expect a failure after files for table `name` are written but before commit.

    The first `after` commits to that table succeed.
    """
    commit = Table._commit
    publish = outputs._publish
    attempts = itertools.count()

    def maybe_fail(path: str) -> None:
        if path.endswith(name) and next(attempts) >= after:
            raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(
            Table, "_commit", lambda *args: maybe_fail(args[0].path) or commit(*args)
        )
        patch.setattr(
            outputs, "_publish", lambda *args: maybe_fail(args[-1]) or publish(*args)
        )
        yield


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting the rows Spark reads from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def corrupt_parquet_data(df: DataFrame) -> None:
    """Zero out the data in the Parquet files backing `df`, leaving only the footers readable."""
    for path in (Path(urlparse(uri).path) for uri in df.inputFiles()):
        content = path.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
