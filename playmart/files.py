"""Small-file I/O on any Spark-supported storage, using the session's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return `path` as a fully qualified URI, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in `directory`, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under `directory`."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def mean_file_size(self, directory: str) -> float:
        summary = self._system.getContentSummary(self._path(directory))
        return summary.getLength() / max(summary.getFileCount(), 1)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def remove(self, directory: str) -> None:
        self._system.delete(self._path(directory), True)
        self._system.cancelDeleteOnExit(self._path(directory))

    def make_temporary(self, directory: str) -> None:
        """Create a new directory that is deleted recursively when Spark exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))
