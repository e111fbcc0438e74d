"""File utilities for any Hadoop-compatible file system."""

import uuid
from functools import partial

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._java = partial(getattr, spark.sparkContext._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetching one string, '{dir/a,dir/b}', is much faster than a Py4J call per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.qualified(directory)}/")[1:])

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def new_folder(self, parent: str) -> str:
        """Create a uniquely named directory. Only these directories can be passed to `discard`."""
        directory = f"{parent}/{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        self._own_folders.add(directory)
        return directory

    def discard(self, directory: str, marker: str = "_SUCCESS") -> None:
        """Delete a directory created by `new_folder`, removing its completion marker first."""
        if directory not in self._own_folders:
            raise ValueError(f"{directory} was not made by this run.")
        self._system.delete(self._path(f"{directory}/{marker}"), False)
        self._system.delete(self._path(directory), True)
        self._own_folders.remove(directory)
