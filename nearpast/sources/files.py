"""Basic directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(path)
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = ".") -> bool:
        """Return whether an entry exists; defaults to the directory itself."""
        return self._files.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self.exists() and self._files.getFileStatus(self._entry(".")).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def create(self, name: str = ".") -> None:
        """Create a directory if it does not exist; defaults to this directory."""
        self._files.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged entry to its final name, which must not already exist."""
        if self.exists(name) or not self._files.rename(
            self._entry(staging_name), self._entry(name)
        ):
            raise OSError(
                f"could not create {self.child(name)}; is another job writing there?"
            )

    def remove(self, name: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._path_type(self.child(name))
