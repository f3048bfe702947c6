"""Tables that are replaced as a whole: written beside the old one, then switched.

A reader finds either the old table or the new one, never half of one.  Every
table carries a small record of which build it is and which builds of its
inputs it was made from, so a later run can tell tables that are older than
their inputs.

The switch renames folders, which is immediate on HDFS and local disks.  On
object stores a rename copies the files; use their own table formats there.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources import files

#: File names that start with an underscore are no data to Spark.
RECORD = "_build.json"


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes whenever files below ``path`` are added, removed or rewritten.

    Lists names, sizes and times as a Spark job; no content is read.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    count, total, mixed = listed.agg(
        F.count(F.lit(1)), F.sum("length"),
        F.bit_xor(F.xxhash64("path", "length", F.col("modificationTime").cast("long")))).first()
    return f"{count}-{total}-{mixed}"


@dataclass(frozen=True)
class Build:
    """Which build of a table this is, and the builds or versions of its inputs."""

    build: str
    inputs: dict[str, str] = field(default_factory=dict)


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path class and the file system that holds ``path``."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    return make, make(path).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    make, file_system = _hadoop(spark, path)
    return file_system.exists(make(path))


def build_of(spark: SparkSession, path: str) -> Build | None:
    """The record of the table at ``path``; None for a table that is missing or was written without one."""
    make, file_system = _hadoop(spark, path)
    record = make(f"{path.rstrip('/')}/{RECORD}")
    if not file_system.exists(record):
        return None
    stream = file_system.open(record)
    try:
        return Build(**json.loads(bytes(stream.readAllBytes())))
    finally:
        stream.close()


class TableRun:
    """One run that replaces tables below ``target_root``.

    New tables are written to a hidden folder of the run.  A finished table
    takes the place of the old one, which moves into that folder.  Leaving the
    ``with`` block removes the folder.  A run that is killed leaves its folder behind, and
    at worst one table missing, which the next run then writes.
    """

    def __init__(self, spark: SparkSession, target_root: str):
        self.spark = spark
        self.folder = f"{target_root.rstrip('/')}/_run-{uuid.uuid4().hex[:12]}"
        self._path, self._files = _hadoop(spark, self.folder)

    def __enter__(self) -> TableRun:
        self._files.mkdirs(self._path(self.folder))
        return self

    def __exit__(self, *error) -> None:
        self._files.delete(self._path(self.folder), True)

    def _move(self, source: str, to: str) -> None:
        self._files.mkdirs(self._path(to).getParent())
        if not self._files.rename(self._path(source), self._path(to)):
            raise OSError(f"could not move {source} to {to}")

    def replace(self, df: DataFrame, path: str, inputs: dict[str, str] | None = None,
                partition_by: list[str] | None = None) -> None:
        """Write ``df`` in full, then put it at ``path`` in place of what is there."""
        place = uuid.uuid4().hex[:8]
        staged = f"{self.folder}/{place}/new"
        files.write_parquet(df, staged, partition_by=partition_by)
        out = self._files.create(self._path(f"{staged}/{RECORD}"))
        out.write(json.dumps({"build": uuid.uuid4().hex, "inputs": inputs or {}}).encode())
        out.close()
        if self._files.exists(self._path(path)):
            self._move(path, f"{self.folder}/{place}/old")
        self._move(staged, path)
