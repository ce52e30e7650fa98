"""Hadoop file system operations that Spark's reader and writer do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# A folder is read only after its write has returned, so it needs no _SUCCESS marker.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Folder:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write(
        self,
        rows: DataFrame,
        metrics: Mapping[str, str],
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] | None = None,
    ) -> dict:
        """Write ``rows`` as Parquet to this new folder, and return the values of the SQL aggregates in ``metrics``."""
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation,
                *[F.expr(f"{expr} AS {name}") for name, expr in metrics.items()],
            )
        rows.write.options(**_NO_SUCCESS_FILE_OPTIONS, **(options or {})).parquet(
            self.path, partitionBy=partition_by
        )
        return observation.get if metrics else {}

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified path, which resolves identically in every session and catalog."""
        fs, path = self._open()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def children(self, prefix: str) -> list[Folder]:
        """List the entries whose names start with ``prefix``."""
        fs, path = self._open()
        names = (
            [entry.getPath().getName() for entry in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )
        return [self / name for name in names if name.startswith(prefix)]

    def last_number(self, number: int, suffix: str) -> int:
        """Find the highest file number by exponential search from a known ``number``.

        This avoids a directory listing, but requires the files to be numbered consecutively.
        """
        step = 1
        while step:
            file_exists = (self / f"{number + step}{suffix}").exists()
            number, step = (
                (number + step, step * 2) if file_exists else (number, step // 2)
            )
        return number

    def make(self) -> Folder:
        fs, path = self._open()
        fs.mkdirs(path)
        return self

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the running job named and created."""
        fs, path = self._open()
        fs.delete(path, True)

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return ``False`` and change nothing if it already exists."""
        temp_file = self / f".draft-{uuid.uuid4().hex}"
        fs, temp_path = temp_file._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        context = self._java("FileContext").getFileContext(fs.getUri(), fs.getConf())
        no_overwrite_options = self.spark.sparkContext._gateway.new_array(
            self._java("Options$Rename"), 0
        )
        try:
            context.rename(temp_path, (self / name)._open()[1], no_overwrite_options)
        except Py4JJavaError:
            temp_file.remove()
            if (self / name).exists():
                return False
            raise
        return True

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _open(self):
        path = self._java("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
