"""File listing and small text file I/O, using the same Hadoop file systems and credentials as Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, with its contents accessed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match the glob pattern."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString()
            for status in self._files.globStatus(self._resolve(pattern)) or ()
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, or ``None``, without fetching the other matches from the JVM."""
        matches = self._files.globStatus(self._resolve(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def exists(self, relative_path: str) -> bool:
        """Check whether a file or directory exists at the relative path."""
        return self._files.exists(self._resolve(relative_path))

    def size(self, relative_path: str = "") -> int:
        """Return the total size in bytes of all files under this directory or the given subdirectory."""
        return self._files.getContentSummary(self._resolve(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a UTF-8 text file."""
        stream = self._files.open(self._resolve(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if the path already exists."""
        temp_path = self._resolve(f"{relative_path}.{uuid.uuid4().hex}.pending")
        target_path = self._resolve(relative_path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def remove(self) -> None:
        """Delete the directory recursively. Only use on directories created by the current run."""
        self._files.delete(self._hadoop_path(self.path), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. Only use on directories created by the current run."""
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def _resolve(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
