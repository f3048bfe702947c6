"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feed's "no value" marker: the two-character text backslash, N.
NO_VALUE = "\\N"

# A race start time must be exactly HH:mm:ss with a valid clock reading.
START_TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"

# A lap or session time: minutes, two-digit seconds and three-digit milliseconds.
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"


def full_name(name: Column | str = "name") -> Column:
    """``forename + ' ' + surname`` exactly as given; NULL when the struct or
    either part is NULL (no trimming, no case change)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(name.getField("forename"), F.lit(" "), name.getField("surname"))


def race_start(date: Column | str = "date", time: Column | str = "time") -> Column:
    """The race start instant in UTC from a DATE and an ``HH:mm:ss`` text.

    NULL when either part is NULL, when the time is the no-value marker, or
    when it is not exactly ``HH:mm:ss`` (``14:00`` and ``6:00:00`` give NULL).
    A missing time never defaults to midnight.  The result does not depend on
    the session time zone.
    """
    date = F.col(date) if isinstance(date, str) else date
    time = F.col(time) if isinstance(time, str) else time
    valid = time.rlike(START_TIME_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(time, START_TIME_PATTERN, i).cast("int")

    stamp = F.make_timestamp(F.year(date), F.month(date), F.dayofmonth(date),
                             part(1), part(2), part(3), F.lit("UTC"))
    return F.when(valid & date.isNotNull(), stamp)


def lap_time_ms(text: Column | str) -> Column:
    """Milliseconds of an ``M:SS.mmm`` text as BIGINT; NULL for the no-value
    marker, empty, NULL or any other text, and for minutes beyond its range.

    One regular-expression test validates the shape; the parts are then cut
    with plain string functions (and ``try_cast``, so no cast can fail).
    """
    text = F.col(text) if isinstance(text, str) else text
    minutes = F.substring_index(text, ":", 1).try_cast("bigint")
    seconds = F.substring(F.substring_index(text, ":", -1), 1, 2).try_cast("int")
    millis = F.substring_index(text, ".", -1).try_cast("int")
    return F.when(text.rlike(LAP_TIME_PATTERN), F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + millis))


def audit_stamp(at: dt.datetime | None = None) -> Column:
    """The run instant: a fixed literal when given, else ``current_timestamp()``
    (one value for every row of a query)."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")
