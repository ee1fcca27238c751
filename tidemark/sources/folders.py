"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Files left by a completed or interrupted write: Spark output, a receipt or its temporary file, and checksums.
_RESULT_FILE_PATTERN = re.compile(
    r"\.?(part-\d+-.*|_SUCCESS|_temporary|spark-staging-.*|_receipt\.json|_draft-\w+)(\.crc)?"
)


class Folder:
    """A folder resolved through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI, for consumers unaware of the default file system."""
        file_system, path = self._locate()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def contains(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, without recursing."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        file_system, path = self._locate(name)
        return file_system.getContentSummary(path).getLength()

    def read_json(self, name: str) -> Any:
        file_system, path = self._locate(name)
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        self.create_file(name, json.dumps(content, indent=1, sort_keys=True).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def replaceable_path(self) -> str:
        """Return the path if it is safe to overwrite. Raise if it contains anything other than previous output."""
        for name in self.names():
            if "=" in name and self._is_folder(name):
                (self / name).replaceable_path()
            elif not _RESULT_FILE_PATTERN.fullmatch(name):
                raise FileExistsError(
                    f"{self} cannot be overwritten: {name} is no part of an earlier result"
                )
        return self.path

    def overwrite_parquet(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet, overwriting any previous output, and return it read back from this folder."""
        df.write.mode("overwrite").parquet(self.replaceable_path())
        return self.spark.read.schema(df.schema).parquet(self.path)

    def _is_folder(self, name: str) -> bool:
        file_system, path = self._locate(name)
        return file_system.getFileStatus(path).isDirectory()

    def _locate(self, name: str = "") -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(f"{self.path}/{name}")
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A randomly named folder created under ``parent``. This is the only kind of folder that is ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system, self._created = self._locate()
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
