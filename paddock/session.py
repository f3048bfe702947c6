"""Session helpers: a session builder, the shared scratch folder and stored intermediate tables.

Jobs that must write tables (ingests, the wide results table, resumable
runs, streaming sinks, iterative algorithms) write below the folder named by
the session's ``spark.checkpoint.dir`` setting.  On a cluster that setting
must name a shared file system; this module never falls back to a
machine-local folder there.  Only a ``local[...]`` session without the
setting gets a fresh temporary folder.  Scratch folders are removed when the
Spark application ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "paddock",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session with adaptive execution on, the web UI off and the
    RocksDB state store for streaming jobs.

    The master and the number of shuffle partitions stay as the launcher
    (``spark-submit``, ``spark-defaults.conf``) set them unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        # Streaming state (rows already seen, per-key aggregates) grows with the
        # data; RocksDB keeps it on local disk instead of the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  When unset on a local session, a
    fresh temporary folder is taken and registered as the checkpoint folder;
    on any other master an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="paddock-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Make a fresh, unique folder below the shared checkpoint root for one run.
    It is deleted when the Spark application ends."""
    path = f"{checkpoint_root(spark)}/paddock/{label}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then start from files that every executor can reach: nothing
    before them runs again, also when executors are lost.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
