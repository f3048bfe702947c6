"""Table maintenance: upsert a batch by key, reload only some partitions, keep earlier versions of rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.history import next_history
from paddock.sources import files
from paddock.sources.tables import TableRun, exists


def merge_by_key(spark: SparkSession, target_path: str, batch: DataFrame, key: str) -> DataFrame:
    """Upsert ``batch`` into the Parquet table at ``target_path`` by ``key``.

    Every target row whose key occurs in the batch is replaced by the batch
    rows of that key; batch rows with a new key are added; other target rows
    stay.  The merged table is written beside the target and then takes its
    place, so a stopped merge leaves the target as it was.  Rerunning the same
    batch changes nothing.  Returns the merged table read back.
    """
    target = files.read_parquet(spark, target_path)
    kept = target.join(batch.select(key).distinct(), key, "left_anti")
    with TableRun(spark, target_path.rstrip("/").rsplit("/", 1)[0]) as run:
        run.replace(kept.unionByName(batch.select(*target.columns)), target_path)
    return files.read_parquet(spark, target_path)


def reload_partitions(spark: SparkSession, table_path: str, batch: DataFrame,
                      partition_by: list[str]) -> DataFrame:
    """Replace only the partitions present in ``batch``; all others keep their
    files untouched (dynamic partition overwrite).  Returns the table read back."""
    files.overwrite_partitions(batch, table_path, partition_by)
    return files.read_parquet(spark, table_path)


def load_history(spark: SparkSession, history_path: str, delivery: DataFrame, key: str,
                 date: dt.date) -> DataFrame:
    """Load the full ``delivery`` of ``date`` into the history table at ``history_path``.

    The table is made if it does not exist yet; see ``next_history`` for what
    it holds.  Returns the table read back.
    """
    if exists(spark, history_path):
        history = files.read_parquet(spark, history_path)
    else:
        history = delivery.limit(0).withColumns({c: F.lit(None).cast("date") for c in ("valid_from", "valid_to")})
    with TableRun(spark, history_path.rstrip("/").rsplit("/", 1)[0]) as run:
        run.replace(next_history(history, delivery, key, date), history_path)
    return files.read_parquet(spark, history_path)
