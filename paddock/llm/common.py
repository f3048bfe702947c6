"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not use yet, whatever its extra columns are called."""
    taken = {name.lower() for name in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def columns_of(df: DataFrame) -> list[Column]:
    """The columns of ``df`` by name, also where a name holds dots or backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in df.columns]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def documents(spark, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(f"{root}/documents.parquet")
