"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import re
import uuid

from pyspark.sql import SparkSession

from sparkmart.session import get_checkpoint_dir


class Location:
    """A file or folder in the lake."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._hadoop = spark._jvm.org.apache.hadoop
        self._java = spark._jvm.java
        self._path = self._hadoop.fs.Path(uri)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def absolute_uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        return sorted(path.getName() for path in paths)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not exist yet."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def rename(self, uri: str) -> None:
        """Move this file or folder within the same file system. The target must not exist yet."""
        target = self._hadoop.fs.Path(uri)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise FileExistsError(uri)

    @classmethod
    def new_scratch_folder(cls, spark: SparkSession) -> "Location":
        """Create an empty folder under the checkpoint directory, deleted on application exit."""
        folder = cls(spark, f"{get_checkpoint_dir(spark)}/sparkmart-{uuid.uuid4().hex}")
        folder._files.mkdirs(folder._path)
        folder._files.deleteOnExit(folder._path)
        return folder


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
