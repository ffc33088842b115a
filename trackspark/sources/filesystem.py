"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory path on local or shared storage (HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return this directory's entry names, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        entries = filesystem.listStatus(path) if filesystem.exists(path) else []
        return [entry.getPath().getName() for entry in entries]

    def numbers(self, prefix: str) -> list[int]:
        """Return the numbers from entries named ``<prefix>=<number>``, in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(
            int(value) for key, _, value in parts if key == prefix and value.isdigit()
        )

    def create_file(self) -> None:
        """Create an empty file at this path, failing if it already exists."""
        filesystem, path = self._resolve()
        filesystem.create(path, False).close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        filesystem, path = self._resolve()
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> None:
        """Write a small file via a temp file and rename, so readers never see a partial write."""
        filesystem, path = self._resolve()
        if filesystem.getUri().getScheme() == "file":
            # Skip the checksum file, which cannot be replaced atomically with the data file.
            filesystem = filesystem.getRawFileSystem()
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        with closing(filesystem.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not filesystem.rename(temp_path, path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                filesystem.getUri(), filesystem.getConf()
            )
            context.rename(temp_path, path, options)

    def move_to(self, target: Location) -> None:
        filesystem, path = self._resolve()
        if not filesystem.rename(path, target._resolve()[1]):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
