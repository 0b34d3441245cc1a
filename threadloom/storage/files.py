"""File operations that Spark's writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._location)

    def is_file(self) -> bool:
        return self._fs.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        # Fetch all paths from the JVM as one string; a Py4J call per entry would be slow for large listings.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._location)
        )
        listing = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._location).getLength()

    def write_text(self, filename: str, text: str = "") -> None:
        """Create a small text file. Raises if the file already exists."""
        stream = self._fs.create(self._hadoop_path(self._location, filename), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, filename: str) -> str | None:
        """Return the contents of a small text file, or None if it doesn't exist."""
        file_path = self._hadoop_path(self._location, filename)
        if not self._fs.exists(file_path):
            return None
        stream = self._fs.open(file_path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()


class NewFolder(Folder):
    """A folder that did not exist before this run. Only these folders can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
