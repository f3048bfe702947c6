"""Ranking operators.

``rank`` semantics throughout: 1 + the number of rows strictly ahead, so ties
share a rank and leave a gap (1, 1, 3).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: list[str], order: list[Column],
                name: str = "rank") -> DataFrame:
    """Competition rank of each row inside its partition.

    Callers aggregate first, so a partition holds one row per competitor of
    a season or circuit rather than raw fact rows.
    """
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(window))


def rank_by_value(df: DataFrame, value: str | list[str], descending: bool, name: str,
                  within: list[str] | None = None) -> DataFrame:
    """Competition rank by ``value``, one column or several in order of weight
    (optionally inside ``within`` groups), without sorting the raw rows.

    Rows are first counted per distinct value (a partial aggregation); only
    that histogram is ordered, and each row then takes
    1 + (rows with a strictly better value).  The ordered part is bounded by
    the number of distinct values of a group, not by its number of rows, so
    a group holding a third of the table still ranks cheaply.  Rows whose
    value is NULL get a NULL rank.  ``df`` is read twice, so sums of
    fractions must be stored before they are ranked.
    """
    within = within or []
    values = [value] if isinstance(value, str) else value
    keys = [*within, *values]
    counts = df.dropna(subset=values).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    order = [F.col(v).desc() if descending else F.col(v).asc() for v in values]
    ahead = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *keys, (F.coalesce(F.sum("_rows").over(ahead), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, keys, "left")
