"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_HDFS_SCHEMES = {"hdfs", "viewfs", "webhdfs"}


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed via the Hadoop FileSystem API so the cluster's schemes and credentials apply."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def modified_at(self) -> int:
        """Return the last modification time in milliseconds since the Unix epoch."""
        file_system, path = self._hadoop()
        return file_system.getFileStatus(path).getModificationTime()

    def children(self) -> list[Location]:
        """Return this directory's entries sorted by name, or an empty list if it does not exist."""
        file_system, path = self._hadoop()
        entries = file_system.listStatus(path) if file_system.exists(path) else []
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def make_temporary_folder(self) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self / f"shelfcast-{uuid.uuid4().hex}"
        file_system, path = folder._hadoop()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return folder

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths created by the running job."""
        file_system, path = self._hadoop()
        file_system.delete(path, True)

    def rename(self, name: str) -> None:
        """Rename this file within its parent directory."""
        file_system, path = self._hadoop()
        if not file_system.rename(
            path, self.spark._jvm.org.apache.hadoop.fs.Path(path.getParent(), name)
        ):
            raise OSError(f"{self.path} could not be renamed to {name}.")

    def read_table(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def write_table(
        self, rows: DataFrame, partition_by: str | None = None, **options: Any
    ) -> DataFrame:
        """Overwrite this path with ``rows`` as Parquet and return a DataFrame that reads them back."""
        rows.write.options(**options).parquet(
            self.path, mode="overwrite", partitionBy=partition_by
        )
        return self.read_table(rows.schema).select(*rows.columns)

    def write_json_lines(self, rows: DataFrame) -> DataFrame:
        """Overwrite this path with ``rows`` as JSON Lines and return a DataFrame that reads them back."""
        rows.write.json(self.path, mode="overwrite", ignoreNullFields=False)
        return self.spark.read.schema(rows.schema).json(self.path)

    def read_document(self) -> Any:
        """Read and parse a small JSON file."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            raise FileNotFoundError(f"There is no file {self.path}.")
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_document(self, document: Any) -> None:
        """Write a small JSON file, atomically replacing any existing one so readers never see a partial write."""
        (file_system, path), hadoop = (
            self._hadoop(),
            self.spark._jvm.org.apache.hadoop.fs,
        )
        temp_path = hadoop.Path(path.getParent(), f".{self.name}.{uuid.uuid4().hex}")
        stream = file_system.create(temp_path)
        try:
            stream.write(json.dumps(document, indent=1, default=str).encode())
        finally:
            stream.close()

        if file_system.rename(temp_path, path):
            return
        # FileSystem.rename does not overwrite. On HDFS, FileContext.rename can; on object stores, a copy is atomic.
        if file_system.getScheme() in _HDFS_SCHEMES:
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            rename_options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                file_system.getUri(), file_system.getConf()
            )
            context.rename(temp_path, path, rename_options)
        else:
            hadoop.FileUtil.copy(
                file_system,
                temp_path,
                file_system,
                path,
                True,
                True,
                file_system.getConf(),
            )

    def _hadoop(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
