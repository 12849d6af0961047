"""Scratch storage for intermediate tables that survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from stationwise.sources.folders import NO_SUCCESS_MARKER_OPTIONS, NewFolder

_scoped_folders: ContextVar[list[NewFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
# Maps each scratch root to the folder this process created under it.
_process_folders: dict[str, str] = {}


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under `spark.checkpoint.dir`, which lasts until the process ends.

    Where that is unset, a local session falls back to a temporary folder. A cluster must name a
    shared one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_temp_root()
    return f"{_get_process_folder(spark, root)}/{prefix}-{uuid.uuid4().hex}"


def _get_process_folder(spark: SparkSession, root: str) -> str:
    if root not in _process_folders:
        path = f"{root.rstrip('/')}/stationwise-{uuid.uuid4().hex}"
        NewFolder(spark, path).discard_at_exit()
        _process_folders.setdefault(root, path)
    return _process_folders[root]


@cache
def _get_temp_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="stationwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{Path(temp_dir).as_posix()}"


def materialize(
    df: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch table and read it back, with truncated lineage and a known size."""
    spark = df.sparkSession
    path = create_scratch_folder(spark, "step")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(NewFolder(spark, path))
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=partition_by, compression=compression
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables `materialize` created in this scope. Also works as a decorator.

    Write or collect results before exiting: a DataFrame that still depends on those tables cannot
    be read afterwards. Scratch tables created outside any scope are kept until process exit.
    """
    created_folders: list[NewFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def compute_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that downstream filters and projections reuse instead of recomputing.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not inline generator output.
    """
    return df.withColumn(name, explode(array(expression)))
