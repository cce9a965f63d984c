"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, for use by other libraries and hosts."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def read_text(self) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = SharedPath(
            self._spark, f"{self.location}.{uuid.uuid4().hex}.draft"
        )._path
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"another job has written {self.location}")


class TemporaryFolder(SharedPath):
    """A randomly named directory under `parent`, deleted on application exit if still present."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/sheetmart-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
