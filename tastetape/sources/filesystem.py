"""Directory helpers for any Hadoop-compatible file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.create(self.child(name)._location).close()


class TemporaryFolder(Folder):
    """A uniquely named directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        self._issued: dict[str, Folder] = {}

    def new_path(self) -> str:
        """Allocate a unique path inside the directory."""
        child = self.child(uuid.uuid4().hex)
        self._issued[child.path] = child
        return child.path

    def discard(self, path: str) -> None:
        """Recursively delete a path returned by ``new_path``."""
        self._files.delete(self._issued.pop(path)._location, True)

    def empty(self) -> None:
        self._files.delete(self._location, True)
        self._files.mkdirs(self._location)
