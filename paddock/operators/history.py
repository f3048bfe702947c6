"""Tables that keep every version of a row with its dates of validity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = ["valid_from", "valid_to"]


def next_history(history: DataFrame, delivery: DataFrame, key: str, date: dt.date) -> DataFrame:
    """``history`` after the full ``delivery`` of ``date``.

    ``history`` has the delivery's columns, ``valid_from`` and ``valid_to``
    (null for current versions).  A key that is new, or whose row differs in
    any column (nulls equal nulls), gets a new version from ``date``.  The
    version that it replaces ends on that date, and so does that of a key
    missing from the delivery.  Unchanged keys keep their version, so loading
    a delivery twice changes nothing.  A version that began on ``date`` itself
    is replaced, not ended, so a delivery can be corrected on the same day.
    Keys must not be null; of several rows with one key the smallest counts.

    Only current versions meet the delivery, in one join by key.
    """
    columns = delivery.columns
    rest = [c for c in columns if c != key]
    day = F.lit(date)
    arrived = delivery.groupBy(key).agg(F.min(F.struct(*rest)).alias("new"))
    current = history.where(F.col("valid_to").isNull()).select(
        key, F.struct(*rest).alias("old"), F.col("valid_from").alias("since"))

    def version(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.cast("date").alias("valid_from"),
                        end.cast("date").alias("valid_to"))

    never = F.lit(None)
    kept = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    versions = F.when(kept, F.array(version("old", F.col("since"), never))).otherwise(F.filter(F.array(
        F.when(F.col("old").isNotNull() & (F.col("since") < day), version("old", F.col("since"), day)),
        F.when(F.col("new").isNotNull(), version("new", day, never))), lambda v: v.isNotNull()))
    compared = (current.join(arrived, key, "full").select(key, F.explode(versions).alias("v"))
                .select(key, "v.row.*", "v.valid_from", "v.valid_to"))
    ended = history.where(F.col("valid_to").isNotNull())
    return ended.select(*columns, *PERIOD).unionByName(compared.select(*columns, *PERIOD))
