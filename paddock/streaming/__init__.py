"""Structured Streaming jobs over arriving feed files.

Every job reads its feed as a file stream with the declared schema, keeps
its progress and state in a checkpoint folder below the shared checkpoint
root, and writes either an append-only Parquet table (exactly once through
the file sink's commit log) or a live table rewritten per micro-batch from
the complete aggregate state (idempotent, so a replayed batch after a
restart writes the same table).

Exact deduplication and per-key state grow with the distinct rows seen;
sessions running these jobs should use Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), as ``build_session``
does, so that state lives on local disk rather than on the heap.
"""
