"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        # Concatenate in the JVM, since a long-running stream leaves too many entries for one Py4J call each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._at(name))
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(line.rpartition("/")[2] for line in listing.splitlines())

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._files.create(self._at(name), False).close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it exists."""
        with closing(self._files.create(self._at(name), False)) as file:
            file.write(bytearray(text.encode()))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a unique temporary subdirectory and return its path. It is deleted when the application exits."""
        name = self._create_subfolder(prefix)
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def subfolder_for_block(self, prefix: str) -> Iterator[str]:
        """Create a unique temporary subdirectory and yield its path. It is deleted when the context exits."""
        name = self._create_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)

    def _create_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._at(name))
        return name
