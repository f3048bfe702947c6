"""Shared plumbing for the streaming jobs: sources, runs, live-table writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paddock.session import new_work_dir
from paddock.sources import files


def feed_stream_path(raw_root: str, feed: str) -> str:
    """A file-stream path for a Parquet feed delivered as ``<feed>.parquet``.

    A stream source needs a folder or a glob; the one-character class in
    the last letter makes a glob that matches exactly that file or folder.
    """
    return f"{raw_root.rstrip('/')}/{feed[:-1]}[{feed[-1]}].parquet"


def read_stream(spark: SparkSession, path: str, schema: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema, optionally rate-limited by files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that replaces the live table with the batch."""
    def write(batch: DataFrame, _epoch: int) -> None:
        files.write_parquet(batch, path)
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def work_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    """(output table, checkpoint) paths for one run of a streaming job."""
    root = new_work_dir(spark, label)
    return f"{root}/table", f"{root}/checkpoint"
