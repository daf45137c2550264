"""Utilities for small files and directories on any file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system (HDFS, an object store, a mounted disk), opened with the session's settings."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes when the file is modified or directory entries are added or removed."""
        return f"{self.size()} bytes at {self._fs.getFileStatus(self._path).getModificationTime()}"

    def data_files(self) -> list[tuple[str, int]]:
        """List (path, size) for this file, or for each file in this directory that Spark would read."""
        entries = [
            (status.getPath().toString(), status)
            for status in self._fs.listStatus(self._path)
        ]
        visible = [
            (path, status)
            for path, status in entries
            if not path.rpartition("/")[2].startswith(("_", "."))
        ]
        if any(status.isDirectory() for _, status in visible):
            # Subdirectories may encode partition values, so the directory must be read and rewritten as a unit.
            return [(self.absolute(), self.size())]
        return [(path, status.getLen()) for path, status in visible]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create the file with ``content``. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.absolute())


class TemporaryFolder(SharedPath):
    """A new, uniquely named directory in ``parent_dir``, deleted by ``discard()`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/tillwright-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
