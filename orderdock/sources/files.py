"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Skip the _SUCCESS marker for directories that are read only after the writer signals completion.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A directory on HDFS, an object store or a local disk. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._at(pattern)))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Write a new file, raising an error if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename a file or directory. Return False if the destination already exists."""
        if not self.exists(new_name) and self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            return True
        if not self.exists(new_name):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")
        return False

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def remove_on_exit(self, name: str) -> None:
        self._fs.deleteOnExit(self._at(name))

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
