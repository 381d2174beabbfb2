"""Basic file operations for any file system that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified absolute path, including scheme and authority."""
        return self._fs.makeQualified(self._path(path)).toString()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` matching ``pattern``, or an empty list if the folder is missing."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        if not matches:
            return []
        # Join the paths in the JVM, since fetching them individually takes three Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        return sorted(
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def create_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def create_file(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_file(self, path: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file to ``target``, failing if that path already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits, and return its path."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.create_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Like :meth:`create_temporary_folder`, but delete the folder when the ``with`` block exits."""
        temp_dir = self.create_temporary_folder(parent, prefix)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
            self._fs.cancelDeleteOnExit(self._path(temp_dir))
