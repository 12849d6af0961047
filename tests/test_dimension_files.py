"""Tests for reading large dimension files. All records, valid or malformed, are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from stationwise.sources import dimension_files
from tests.builders import table


def count_nonempty_partitions(df):
    return len(set(df.select(spark_partition_id()).collect()))


def test_csv_read_in_splits_preserves_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    raw_lines = [
        "id;name",
        *(f"{n:05};Río {n}" for n in range(5_000)),
        "",
        "broken\rline",
        "7;last",
    ]
    (tmp_path / "zones.csv").write_bytes("\r\n".join(raw_lines).encode())
    lines_df = dimension_files.read_csv_lines(session, str(tmp_path))
    assert count_nonempty_partitions(lines_df) > 1
    assert sorted(lines_df.select("line_number", "line_text").collect()) == list(
        enumerate(raw_lines, 1)
    )
    assert dimension_files.parse_csv_records(lines_df, "zones").count() == 5_001


def test_records_of_single_json_array_are_extracted_in_parallel(spark):
    content = "[" + ",".join(f'{{"id": {n}}}' for n in range(100)) + "]"
    files_df = table(spark, "export_files", [("zones.json", "zones", "json", content)])
    records_df = dimension_files.extract_json_records(
        dimension_files.parse_json_arrays(files_df)
    )
    assert count_nonempty_partitions(records_df) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    assert sorted(int(row.legacy_id) for row in records_df.collect()) == list(
        range(100)
    )
