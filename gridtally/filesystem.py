"""File system utilities for operations not covered by Spark's readers and writers."""

import json
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Spark's readers ignore names with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


class FileSystemPath:
    """A path on any file system available to the session: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def listing(self) -> dict[str, int]:
        """Return the name and size of each non-hidden entry in the directory."""
        if not self.exists():
            return {}
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self._files.listStatus(self._path)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(_HIDDEN_PREFIXES)
        }

    def size(self) -> int:
        """Return the total bytes under this path, without loading a file listing into Python."""
        return self._files.getContentSummary(self._path).getLength()

    def any_data_file(self) -> str | None:
        """Return the path of any non-hidden file in the directory, or None if there is none."""
        for entry in self._files.listStatus(self._path) if self.exists() else ():
            if not (name := entry.getPath().getName()).startswith(_HIDDEN_PREFIXES):
                return f"{self.path}/{name}"
        return None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedDirectory(FileSystemPath):
    """A directory with a generated unique name. The library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.name = prefix + uuid4().hex
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


class JsonCheckpoint:
    """A crash-safe checkpoint for a small JSON value.

    Writes alternate between two files and include a sequence number. A partially written file
    fails to parse and reads fall back to the other, so no atomic rename is needed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._copies = [
            FileSystemPath(spark, f"{path}.{slot}.json") for slot in range(2)
        ]

    def read(self, default: Any = None) -> Any:
        latest = self._newest()
        return latest["value"] if latest else default

    def write(self, value: Any) -> None:
        latest = self._newest()
        serial = latest["serial"] + 1 if latest else 0
        self._copies[serial % 2].write_text(
            json.dumps({"serial": serial, "value": value})
        )

    def _newest(self) -> dict | None:
        valid_entries = filter(
            None,
            (_parse_checkpoint_file(path) for path in self._copies if path.exists()),
        )
        return max(valid_entries, key=lambda entry: entry["serial"], default=None)


def _parse_checkpoint_file(path: FileSystemPath) -> dict | None:
    """Parse a checkpoint file, returning None if it is truncated or corrupt."""
    try:
        return json.loads(path.read_text())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise
