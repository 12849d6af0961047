"""Folder listing and small-file I/O through Spark's Hadoop FileSystem."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Skip the `_SUCCESS` marker for writes whose completion is signaled another way.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A folder accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._class("org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden files and commit markers."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return self._class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._new_path(self._path, temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises if `new_name` already exists."""
        target = self._new_path(self._path, new_name)
        if self.has(new_name) or not self._files.rename(
            self._new_path(self._path, name), target
        ):
            raise FileExistsError(target.toString())

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        exists = self._files.exists(self._path)
        return self._files.getContentSummary(self._path).getLength() if exists else 0

    def _class(self, class_name: str):
        return getattr(self._jvm, class_name)


class NewFolder(Folder):
    """A folder that must not already exist. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._files.exists(self._path):
            raise FileExistsError(path)

    def discard(self, entry: str | None = None) -> None:
        """Recursively delete the folder, or only `entry` if given."""
        self._files.delete(
            self._new_path(self._path, entry) if entry else self._path, True
        )

    def discard_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application process exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
