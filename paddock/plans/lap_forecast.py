"""Lap times of a race predicted from earlier seasons alone.

A circuit's layout changes from race to race, but its pace per kilometre does
not, apart from a yearly improvement that all circuits share.  The model is
that line, fitted by least squares on the logarithm of race medians: one level
per circuit and one common slope.  Drivers and lap numbers add their usual
distance from a race's median.  Every season gets its own fit, from sums over
the seasons before it, so nothing from the predicted season can leak in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.running import best_laps_in_chunks, exact_median
from paddock.session import stored
from paddock.sources.feeds import RawFeeds


def _earlier(column: Column | str, *keys: str) -> Column:
    """The sum of ``column`` over the seasons before this row's; NULL without any."""
    return F.sum(column).over(Window.partitionBy(*keys or [F.lit(0)]).orderBy("season").rangeBetween(
        Window.unboundedPreceding, -1))


def circuit_paces(races: DataFrame) -> DataFrame:
    """(circuitId, season, log_pace, km) as expected from earlier seasons.

    ``races`` has circuitId, season, km and log_pace, the logarithm of a race's
    median lap time per kilometre; either may be NULL.  A circuit without
    history takes the mean of all circuits; without any earlier race the
    result is NULL.  The windows hold one row per season.
    """
    measured = F.when(F.col("log_pace").isNotNull(), 1)
    per = races.groupBy("circuitId", "season").agg(
        F.count(measured).alias("n"), F.sum("log_pace").alias("y"), F.count("km").alias("kms"), F.sum("km").alias("km"))
    per = per.withColumn("x", F.col("season") * F.col("n"))
    before = per.select(
        "*", *[_earlier(c, "circuitId").alias(f"{c}_before") for c in ("n", "x", "y", "km", "kms")])
    # How much each season adds to the squares and products around the circuits' means.
    weight = F.try_divide(F.col("n") * F.col("n_before"), F.col("n") + F.col("n_before"))
    dx = F.col("season") - F.try_divide("x_before", "n_before")
    dy = F.try_divide("y", "n") - F.try_divide("y_before", "n_before")
    seasons = before.groupBy("season").agg(
        F.sum(weight * dx * dx).alias("xx"), F.sum(weight * dx * dy).alias("xy"),
        *[F.sum(c).alias(c) for c in ("n", "x", "y", "km", "kms")])
    common = seasons.select(
        "season", F.coalesce(F.try_divide(_earlier("xy"), _earlier("xx")), F.lit(0.0)).alias("slope"),
        *[_earlier(c).alias(f"all_{c}") for c in ("n", "x", "y", "km", "kms")])

    def level(n: str, x: str, y: str) -> Column:
        return F.try_divide(y, n) + F.col("slope") * (F.col("season") - F.try_divide(x, n))

    return before.join(common, "season").select(
        "circuitId", "season",
        F.coalesce(level("n_before", "x_before", "y_before"), level("all_n", "all_x", "all_y")).alias("log_pace"),
        F.coalesce(F.try_divide("km_before", "kms_before"), F.try_divide("all_km", "all_kms")).alias("km"))


def usual_offset(laps: DataFrame, key: str, name: str, doubt: int = 100) -> DataFrame:
    """(key, season, name): the mean ``offset`` of ``key``'s laps in earlier seasons,
    drawn towards 0 as if ``doubt`` more laps had none."""
    per = laps.groupBy(key, "season").agg(F.sum("offset").alias("total"), F.count("offset").alias("n"))
    return per.select(key, "season", F.coalesce(
        _earlier("total", key) / (_earlier("n", key) + doubt), F.lit(0.0)).alias(name))


def lap_time_model_by_circuit(spark: SparkSession, raw_root: str, test_from: int = 2015,
                              default_ms: float = 90_000.0) -> DataFrame:
    """Predicted time of every lap of the seasons from ``test_from`` on.

    A race without a known length takes the mean length of its circuit's
    earlier races.  Without any earlier season the prediction is ``default_ms``.
    """
    raw = RawFeeds(spark, raw_root)
    laps = stored(best_laps_in_chunks(raw.lap_times).drop("_chunk", "_own"), "best-laps")
    lengths = raw.race_layouts.where(F.col("lengthKm") > 0).groupBy("raceId").agg(F.max("lengthKm").alias("km"))
    races = stored(
        raw.races.select("raceId", "circuitId", F.col("year").alias("season")).join(lengths, "raceId", "left")
        .join(exact_median(laps, ["raceId"], "milliseconds", "race_ms"), "raceId", "left"), "race-paces")

    paces = circuit_paces(races.withColumn("log_pace", F.ln(F.col("race_ms") / F.col("km"))))
    expected = (races.where(F.col("season") >= test_from).join(
        paces.withColumnRenamed("km", "usual_km"), ["circuitId", "season"])
        .select("raceId", (F.exp("log_pace") * F.coalesce("km", "usual_km")).alias("expected_ms")))

    # Pit stops and slow laps count as at most a fifth above the median.
    offset = F.ln(F.col("milliseconds") / F.col("race_ms"))
    placed = laps.join(races.select("raceId", "season", "race_ms"), "raceId").withColumn(
        "offset", F.greatest(F.lit(-0.2), F.least(F.lit(0.2), offset)))
    return (placed.where(F.col("season") >= test_from)
            .join(expected, "raceId")
            .join(usual_offset(placed, "driverId", "by_driver"), ["driverId", "season"])
            .join(usual_offset(placed, "lap", "by_lap"), ["lap", "season"])
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds",
                    F.coalesce(F.col("expected_ms") * F.exp(F.col("by_driver") + F.col("by_lap")),
                               F.lit(default_ms)).alias("predicted_ms")))
