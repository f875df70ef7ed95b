"""Small-file I/O and directory listings on any Spark-supported file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_array = spark.sparkContext._gateway.new_array
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _as_array_of(self, element_class, array):
        """Copy to a Java array of ``element_class``. Py4J requires an exact match with the declared array type."""
        typed_array = self._new_array(element_class, len(array))
        self._jvm.java.lang.System.arraycopy(array, 0, typed_array, 0, len(array))
        return typed_array

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file paths."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names`` without fetching the others from the JVM."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def write_listing(self, output_dir: "Folder", name: str, separator: str) -> None:
        """Write a recursive listing of file paths, including hidden files, to a file. The paths stay in the JVM."""
        hadoop = self._jvm.org.apache.hadoop
        statuses = hadoop.util.functional.RemoteIterators.toList(
            self._system.listFiles(self._child(""), True)
        )
        paths = hadoop.fs.FileUtil.stat2Paths(
            self._as_array_of(hadoop.fs.FileStatus, statuses.toArray())
        )
        lines = self._jvm.java.util.Arrays.asList(
            self._as_array_of(self._jvm.java.lang.Object, paths)
        )
        stream = output_dir._system.create(output_dir._child(name), False)
        try:
            self._jvm.org.apache.commons.io.IOUtils.writeLines(
                lines, separator, stream, "UTF-8"
            )
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
