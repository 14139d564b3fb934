"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Paths owned by this process. Only these may be deleted.
_claimed: set[str] = set()


class Folder:
    """A directory on one of the session's Hadoop file systems. It may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(self.location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of the named child."""
        return f"{self.location}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports input files."""
        return self._fs.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._root)

    def is_directory(self) -> bool:
        """Return whether the path is an existing directory rather than a file or glob."""
        return self._fs.isDirectory(self._root)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named child exists."""
        return self._fs.exists(self._path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of the direct children."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; see ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(self.child(f"_draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path(self.child(name))
        ):
            raise FileExistsError(f"another writer made {self.child(name)} first")

    def claim(self, prefix: str) -> str:
        """Return a unique child name to write to, and register it as owned by this process."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        _claimed.add(f"{self.qualified()}/{name}")
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete a child only if this process registered it with ``claim``."""
        location = f"{self.qualified()}/{name}"
        if location in _claimed:
            self._fs.delete(self._path(self.child(name)), True)
            _claimed.discard(location)

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        location = self.child(self.claim(prefix))
        self._fs.mkdirs(self._path(location))
        self._fs.deleteOnExit(self._path(location))
        return location
