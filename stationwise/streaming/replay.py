"""Replay a stored table as a stream to backfill a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from stationwise.plans.scratch import create_scratch_folder
from stationwise.sources.folders import Folder


def replay_as_stream(df: DataFrame, batches: int = 3) -> DataFrame:
    """Return a stream that replays `df` unchanged in approximately `batches` micro-batches.

    A file source cannot split a file across batches, so the rows are first written, without a
    shuffle, to enough files.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    files_per_batch = math.ceil(len(Folder(spark, folder).names()) / batches)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)
