"""Versioned Parquet tables with atomic appends and partition overwrites.

Overwriting a plain folder deletes the old files before the new ones are in place, so a failure
mid-write loses data. Instead, Spark writes each change to a new folder, and the change is committed
by creating a small JSON manifest that lists the table's current folders:

    <table>/data/write=<id>/[<partition column>=<value>/]part-*
    <table>/versions/0000000007.json

A previously read DataFrame keeps its snapshot of the table until `reclaim` deletes the superseded
folders written by this process. Folders from other runs are never deleted; `unused_folders` lists
them for the storage owner to clean up. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from stationwise.plans.sizes import fits_in_one_split
from stationwise.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, NewFolder

# Folders written by this process, keyed by table data path and then by folder name.
_written_folders: defaultdict[str, dict[str, NewFolder]] = defaultdict(dict)


@dataclass(frozen=True)
class Part:
    """A folder of data files and, for partitioned tables, its partition value."""

    folder: str
    partition: str | None = None
    compacted: bool = False


@dataclass(frozen=True)
class _Version:
    number: int
    schema: StructType | None
    partition_by: str | None
    parts: Sequence[Part]

    def split(self, partitions: Iterable[object]) -> tuple[list[Part], list[Part]]:
        """Split the parts into those that belong to `partitions` and those that do not."""
        partition_values = set(map(str, partitions))
        return (
            [part for part in self.parts if part.partition in partition_values],
            [part for part in self.parts if part.partition not in partition_values],
        )


class Table:
    """A versioned table, optionally partitioned by a single date or integer column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        order_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._order_by = order_by
        self._data = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")

    def exists(self) -> bool:
        return self._has_version(1)

    def parts(self) -> Sequence[Part]:
        return self._existing().parts

    def folders(self) -> list[str]:
        """Return the current data folder paths, for tools that read the files directly."""
        return self._paths(self.parts())

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, pruning to `partitions` (if given) before listing files."""
        version = self._existing()
        parts = version.parts if partitions is None else version.split(partitions)[0]
        return self._load(parts, version.schema)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and read them back."""
        version = self._current()
        new_parts = self._write(self._arrange(rows))
        self._commit(version, rows.schema, new_parts)
        return self._load(new_parts, rows.schema)

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` and read them back."""
        return self._swap(self._current(), [], rows)

    def replace(self, partitions: Iterable[object], rows: DataFrame) -> None:
        """Atomically drop `partitions` and append `rows`."""
        self._swap(self._current(), partitions, rows)

    def rewrite(
        self,
        partitions: Collection[object],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace `partitions` with the result of applying `transform` to their rows.

        Raises on a concurrent write to prevent a lost update.
        """
        version = self._existing()
        selected_parts, _ = version.split(partitions)
        self._swap(
            version, partitions, transform(self._load(selected_parts, version.schema))
        )

    def drop(self, partitions: Iterable[object]) -> None:
        version = self._existing()
        self._commit(version, version.schema, version.split(partitions)[1])

    def compact(
        self, partitions: Iterable[object], sort_cols: Sequence[Column | str]
    ) -> None:
        """Rewrite `partitions` with zstd compression, sorted by `sort_cols` across files."""
        version = self._existing()
        selected_parts, other_parts = version.split(partitions)
        sorted_df = self._in_ranges(
            self._load(selected_parts, version.schema), sort_cols
        )
        self._commit(
            version,
            version.schema,
            other_parts + self._write(sorted_df, compacted=True),
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced, dropped or uncommitted writes.

        Call only while no job is writing.
        """
        referenced = {part.folder for part in self.parts()}
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        parts = []
        for write_dir in Folder(self.spark, self._data).names():
            parts += (
                self._partitions_in(write_dir)
                if write_dir in partitioned_writes
                else [Part(write_dir)]
            )
        return self._paths([part for part in parts if part.folder not in referenced])

    def reclaim(self) -> None:
        """Delete orphaned folders written by this process. Call only while no job is writing."""
        referenced = {part.folder for part in self._current().parts}
        partitioned_writes = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        owned_folders = _written_folders[self._data]
        for write_dir in owned_folders.keys() - referenced:
            if write_dir not in partitioned_writes:
                owned_folders.pop(write_dir).discard()
                continue
            for partition_dir in owned_folders[write_dir].names():
                if f"{write_dir}/{partition_dir}" not in referenced:
                    owned_folders[write_dir].discard(partition_dir)

    def read_files(self) -> DataFrame:
        """Read all data files, including those the current version does not reference."""
        all_parts = [
            Part(write_dir) for write_dir in Folder(self.spark, self._data).names()
        ]
        return self._load(all_parts, self._existing().schema)

    def file_bytes(self) -> int:
        """Return the total size in bytes of all data files, including unreferenced ones."""
        return Folder(self.spark, self._data).size()

    def _swap(
        self,
        version: _Version,
        partitions: Iterable[object],
        rows: DataFrame,
        arranged: bool = False,
    ) -> DataFrame:
        self._require_fit(version, rows)
        new_parts = self._write(rows if arranged else self._arrange(rows))
        self._commit(version, rows.schema, version.split(partitions)[1] + new_parts)
        return self._load(new_parts, rows.schema)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        if self._partition_by is None:
            return (
                rows.sortWithinPartitions(*self._order_by) if self._order_by else rows
            )
        if fits_in_one_split(rows):
            rebalanced_df = rows.hint("rebalance", self._partition_by)
            return rebalanced_df.sortWithinPartitions(
                self._partition_by, *self._order_by
            )
        return self._in_ranges(rows, self._order_by)

    def _in_ranges(
        self, rows: DataFrame, sort_cols: Sequence[Column | str]
    ) -> DataFrame:
        # Break ties with a row hash so that a skewed sort key can spread across several tasks.
        repartitioned_df = rows.repartitionByRange(
            self._partition_by, *sort_cols, xxhash64(*rows.columns)
        )
        return repartitioned_df.sortWithinPartitions(self._partition_by, *sort_cols)

    def _write(self, rows: DataFrame, compacted: bool = False) -> list[Part]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        _written_folders[self._data][write_dir] = NewFolder(
            self.spark, f"{self._data}/{write_dir}"
        )
        writer = rows.write.options(**NO_SUCCESS_MARKER_OPTIONS)
        if compacted:
            writer = writer.option("compression", "zstd")
        writer.parquet(f"{self._data}/{write_dir}", partitionBy=self._partition_by)
        return (
            self._partitions_in(write_dir, compacted)
            if self._partition_by
            else [Part(write_dir)]
        )

    def _partitions_in(self, write_dir: str, compacted: bool = False) -> list[Part]:
        names = Folder(self.spark, f"{self._data}/{write_dir}").names()
        return [
            Part(f"{write_dir}/{name}", name.partition("=")[2], compacted)
            for name in names
        ]

    def _load(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        if not parts:
            return no_rows(self.spark, schema)
        reader = (
            self.spark.read.format("parquet")
            .schema(schema)
            .option("basePath", self._data)
        )
        return reader.load(self._paths(parts)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def _paths(self, parts: Sequence[Part]) -> list[str]:
        return [f"{self._data}/{part.folder}" for part in parts]

    def _require_fit(self, version: _Version, rows: DataFrame) -> None:
        """Validate that the schema and partition column are compatible with `version`.

        Columns may be added (they read as null in older files), but not dropped or changed in type.
        """
        stored_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in version.schema or ()
        }
        if missing_cols := stored_dtypes - set(rows.dtypes):
            raise ValueError(
                f"Rows for {self.path} lack the stored columns {sorted(missing_cols)}"
            )
        if version.number and version.partition_by != self._partition_by:
            raise ValueError(f"{self.path} is partitioned by {version.partition_by}")

    def _has_version(self, number: int) -> bool:
        return self._versions.has(_version_file_name(number))

    def _existing(self) -> _Version:
        version = self._current()
        if version.number == 0:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return version

    def _current(self) -> _Version:
        # Versions are consecutive from 1, so an exponential search finds the latest without
        # listing the many manifests that a streaming job creates.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )
        if number == 0:
            return _Version(0, None, None, [])
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        parts = [Part(**part) for part in manifest["parts"]]
        schema = StructType.fromJson(manifest["schema"])
        return _Version(number, schema, manifest["partition_by"], parts)

    def _commit(
        self, base_version: _Version, schema: StructType, parts: Sequence[Part]
    ) -> None:
        if (schema, parts) == (base_version.schema, base_version.parts):
            return
        manifest = {
            "schema": schema.jsonValue(),
            "partition_by": self._partition_by,
            "parts": list(map(asdict, parts)),
        }
        self._versions.create_text(
            _version_file_name(base_version.number + 1), json.dumps(manifest)
        )


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)
