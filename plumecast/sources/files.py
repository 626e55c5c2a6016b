"""Small-file I/O and directory listing on any Hadoop file system that Spark is configured to access."""

import copy
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    @property
    def path(self) -> str:
        """The fully qualified path without URI escaping, as Spark readers and writers expect it."""
        return self._system.makeQualified(self._path).toString()

    def child(self, name: str) -> "Location":
        """Return the location of ``name`` inside this directory."""
        return self._moved(self._path.suffix(f"/{name}"))

    def beside(self, suffix: str) -> "Location":
        """Return the sibling path ``_<name>.<suffix>``. Readers of the parent directory ignore such names."""
        qualified_path = self._system.makeQualified(self._path)
        return self._moved(
            self._jvm.org.apache.hadoop.fs.Path(
                qualified_path.getParent(), f"_{qualified_path.getName()}.{suffix}"
            )
        )

    def _moved(self, path: object) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def delete(self) -> None:
        """Recursively delete this file or directory. Use only on paths that the caller created."""
        self._system.delete(self._path, True)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raises ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read(self) -> bytes:
        """Return the contents of this file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a new file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.uri)
