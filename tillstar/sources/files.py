"""Basic file operations for any file system that Spark supports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark readers ignore names that start with an underscore.
RETIRED_DIR = "_retired"


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_matching(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [
            status.getPath().getName() for status in self._matches(directory, pattern)
        ]

    def last_name_matching(self, directory: str, pattern: str) -> str | None:
        """Return the last result of :meth:`names_matching`, if any, without fetching the others from the JVM."""
        statuses = self._matches(directory, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def retire(self, path: str) -> None:
        """Soft-delete a path by moving it into a sibling ``_retired`` directory, from which it can be restored."""
        if self.exists(path):
            parent, _, name = path.rpartition("/")
            self.make_folder(f"{parent}/{RETIRED_DIR}")
            self.move(
                path,
                f"{parent}/{RETIRED_DIR}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}",
            )

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a unique temporary directory and delete it on exit. No other operation permanently deletes files."""
        temp_dir = f"{parent}/scratch-{uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return self._system.globStatus(self._path(f"{directory}/{pattern}")) or []
