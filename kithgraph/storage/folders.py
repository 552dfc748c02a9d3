"""Folder operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._location).toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._location).isFile()

    def names(self) -> list[str]:
        """List the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def rename(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_note(self, name: str, text: str = "") -> None:
        """Write a small text file to the folder."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file to the folder."""
        stream = self._files.create((self / name)._location)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file from the folder, or return an empty string if it does not exist."""
        file_path = self / name
        if not file_path.exists():
            return ""
        stream = self._files.open(file_path._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Folder):
    """A folder created by the current run. Only owned folders are ever deleted."""

    def remove(self) -> None:
        self._files.delete(self._location, True)


class TemporaryFolder(OwnedFolder):
    """An owned folder whose name has a unique random suffix."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
