"""Write complete results to plain folders that any tool can read.

Spark writes to a staging folder next to the target, which is then renamed to the target. Previous
output is never deleted: it is retained as `_<name>.replaced-<id>` for its owner to clean up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationwise.plans.together import run_concurrently
from stationwise.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, NewFolder
from stationwise.sources.tables import Table


@dataclass(frozen=True)
class FileFormat:
    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


def save(rows: DataFrame, path: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Write `rows` to `path`, replacing any previous output, and read them back.

    Raises if `path` contains anything other than Spark part files.
    """
    spark = rows.sparkSession
    parent_path, separator, name = path.rstrip("/").rpartition("/")
    if not all(entry.startswith("part-") for entry in Folder(spark, path).names()):
        raise FileExistsError(f"{path} holds something other than an earlier result")
    staging_name = f"{name}.draft-{uuid.uuid4().hex}"
    staging_folder = NewFolder(spark, parent_path + separator + staging_name)
    try:
        options = NO_SUCCESS_MARKER_OPTIONS | dict(file_format.write_options)
        rows.write.save(
            parent_path + separator + staging_name, file_format.name, **options
        )
        _publish(Folder(spark, parent_path + separator or "."), staging_name, name)
    except Exception:
        staging_folder.discard()
        raise
    return spark.read.load(
        path, file_format.name, rows.schema, **file_format.read_options
    )


def _publish(parent: Folder, draft: str, name: str) -> None:
    if parent.has(name):
        parent.rename(name, f"_{name}.replaced-{uuid.uuid4().hex}")
    parent.rename(draft, name)


def save_all(folder: str, **results: DataFrame) -> dict[str, DataFrame]:
    """Write independent results concurrently, each to `<folder>/<name>`."""
    spark = next(iter(results.values())).sparkSession
    write_tasks = [
        partial(save, df, f"{folder}/{name}") for name, df in results.items()
    ]
    return dict(zip(results, run_concurrently(spark, *write_tasks)))


def open_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the job output at `path`, whether stored as a `Table` or as plain Parquet."""
    table = Table(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)
