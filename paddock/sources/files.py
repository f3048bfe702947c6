"""File readers and writers.

Every reader takes an explicit schema: raw feeds are never inferred, so a
malformed value becomes NULL (Spark's PERMISSIVE mode) instead of changing a
column's type from one delivery to the next.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str,
             header: bool) -> DataFrame:
    """CSV file or folder of CSV files; columns bind by position."""
    return spark.read.schema(schema).csv(path, header=header)


def read_json(spark: SparkSession, path: str, schema: StructType | str,
              multi_line: bool = False) -> DataFrame:
    """JSON file or folder, one object per line.  With ``multi_line``, arrays of
    objects laid out over any number of lines (see ``read_json_arrays``)."""
    if multi_line:
        return read_json_arrays(spark, path, schema)
    return spark.read.schema(schema).json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """One row per element of the JSON arrays in a file or folder of UTF-8 text.

    A large array is read by many tasks: the text is cut where an object, a
    comma and a line end follow each other.  JSON strings hold no line ends, so
    no value is ever cut.  Objects that share a line stay together.  Elements
    with objects inside them cannot be cut so; for these, each file is parsed whole.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if any(isinstance(f.dataType, (StructType, ArrayType, MapType)) for f in schema.fields):
        return spark.read.schema(schema).json(path, multiLine=True)
    inside = F.regexp_replace("value", r"^\s*\[|\]\s*\z", "")
    pieces = spark.read.text(path, lineSep="},\n").select(inside.alias("text")).where(F.col("text").rlike(r"\S"))
    whole = F.when(F.col("text").rlike(r"\}\s*\z"), F.col("text")).otherwise(F.concat("text", F.lit("}")))
    # Numbers in text columns are quoted first, so that 25.100 keeps its zeros.
    names = "|".join(re.escape(f.name) for f in schema.fields if isinstance(f.dataType, StringType))
    exact = F.regexp_replace(whole, rf'(?<!\\)("(?:{names})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', r'$1"$2"') if names else whole
    return pieces.select(F.inline_outer(F.from_json(F.concat(F.lit("["), exact, F.lit("]")), ArrayType(schema))))


def read_parquet(spark: SparkSession, path: str,
                 schema: StructType | str | None = None) -> DataFrame:
    """Parquet file or folder.  With a schema, only the declared columns are
    read (others are ignored); partition folders such as ``race_year=2020``
    are recovered as columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write a Parquet table.

    ``mode="overwrite"`` replaces the whole table; with ``partition_by`` the
    rows are first gathered by the partition columns and the overwrite is
    static, so partitions missing from ``df`` disappear.
    ``mode="errorifexists"`` refuses an existing target without writing.
    """
    if partition_by:
        # Gathers each partition value's rows, so that it gets few files, but
        # lets adaptive execution split a large one over several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "static")
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay as they are."""
    (df.write.mode("overwrite").partitionBy(*partition_by)
       .option("partitionOverwriteMode", "dynamic").parquet(path))
