"""Read and write small control files, such as commit records, on any file system Spark supports."""

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, size: int) -> bytes:
        """Read the first `size` bytes, decompressing if the file extension indicates a codec."""
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.spark._jsc.hadoopConfiguration()).getCodec(
            self._path
        )
        file = self._fs.open(self._path)
        with closing(codec.createInputStream(file) if codec else file) as stream:
            return bytes(stream.readNBytes(size))

    def create(self, text: str) -> None:
        """Atomically create a UTF-8 file, raising `FileExistsError` rather than overwriting."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_path = Location(
            self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
        )._path
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path} was written by someone else")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(Location):
    """A uniquely named temporary directory under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
