"""Hadoop FileSystem wrapper for file operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


class FileSystem:
    """Client for the file system containing ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_posix(self) -> bool:
        return self._hadoop.getUri().getScheme() == "file"

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory doesn't exist."""
        statuses = self._hadoop.globStatus(self._path(f"{directory}/{pattern}"))
        return sorted(status.getPath().getName() for status in statuses or ())

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._hadoop.create(self._path(temp_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._hadoop.deleteOnExit(self._path(path))
