"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from functools import cached_property
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system, resolved from its path. Entry names are relative."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark

    @cached_property
    def _fs(self) -> JavaObject:
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self._locate("").getFileSystem(hadoop_conf)

    @cached_property
    def _path_class(self) -> JavaClass:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry, independent of the working directory."""
        return self._fs.makeQualified(self._locate(name)).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entry names in sorted order, skipping hidden ones as Spark does."""
        if not self.holds(subfolder):
            return []
        statuses = self._fs.listStatus(self._locate(subfolder))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._fs.getFileStatus(self._locate(name)).getLen()

    def read_text(self, name: str) -> str:
        """Return the full contents of a small UTF-8 file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. An existing file is never overwritten."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. An existing file is never overwritten."""
        if self.holds(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file, creating parent folders as needed. Do nothing if the target exists."""
        source = self._locate(name)
        target = self._locate(new_name)
        if not self._fs.exists(target):
            self._fs.mkdirs(target.getParent())
            if not (self._fs.rename(source, target) or self._fs.exists(target)):
                raise OSError(f"{self.path}/{name} could not be moved to {new_name}")

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._fs.createNewFile(self._locate(name))

    def delete_file(self, name: str) -> None:
        """Delete a single file. Use only for files written by the current run."""
        self._fs.delete(self._locate(name), False)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder that is deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._locate(""), True)
