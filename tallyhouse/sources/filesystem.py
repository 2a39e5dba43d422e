"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re
import uuid
from contextlib import closing
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


class Folder:
    """A folder on a file system accessible to Spark, such as HDFS or a local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_type(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def _child(self, name: str):
        return self._path_type(self._path, name)

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._path.depth()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Recursively find paths whose base name matches a glob pattern.

        If this location is a file, the pattern is matched against its own name.
        """
        if self._fs.getFileStatus(self._path).isFile():
            return [self.location] if fnmatchcase(self._path.getName(), pattern) else []
        matches, prefix = [], re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.location)
        while self._glob(f"{prefix}/*"):
            matches += [
                entry.getPath().toString()
                for entry in self._glob(f"{prefix}/{pattern}")
            ]
            prefix += "/*"
        return matches

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path_type(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def new_subfolder(self, label: str) -> str:
        """Create an empty, uniquely named subfolder and return its name."""
        name = f"{label}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        return name

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists.

        Concurrent calls are only safe where rename is atomic and never overwrites, as on HDFS.
        On a local disk or an object store, two calls with the same destination may both succeed.
        """
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self._path.toString()}/{new_name} exists already")

    def publish_text(self, name: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``publish``."""
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a hidden temporary file and rename it, so readers never see a partial file.

        Raises:
            FileExistsError: The destination already exists.
        """
        temp_name = f".{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(content))
        self.move(temp_name, name)


class TemporaryFolder(Folder):
    """A newly created, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
