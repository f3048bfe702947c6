"""Learned models with Spark MLlib: finishing position, retirement probability,
held-out lap times and driver career-style clusters.

Features use only what is known before the race: grid, qualifying and each
driver's and constructor's results in strictly earlier races (cumulative
window sums over one driver's or one constructor's races, never over the
whole table).  Training and scoring are distributed MLlib pipelines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.running import best_laps_in_chunks, overlapping_chunks
from paddock.plans.careers import known_results
from paddock.session import checkpoint_root, stored
from paddock.sources.feeds import RawFeeds


def _prior_form(rows: DataFrame, who: str, prefix: str) -> DataFrame:
    """Per (who, race): form over who's races on strictly earlier dates.  Races
    without a date are no part of any history and have none.

    Rows of one race are first folded into one line, so nothing from the
    race being predicted leaks into its own features.
    """
    per_race = rows.groupBy(who, "raceId", "date").agg(
        F.sum(F.when(F.col("position").isNotNull(), F.col("position"))).alias("pos_sum"),
        F.count("position").alias("pos_n"),
        F.count(F.when(F.col("position").isNull(), True)).alias("dnf"),
        F.count(F.lit(1)).alias("n"))
    day = F.datediff("date", F.lit("1900-01-01").cast("date"))
    before = Window.partitionBy(who).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)

    def earlier(column: str) -> Column:
        dated = F.sum(F.when(F.col("date").isNotNull(), F.col(column))).over(before)
        return F.when(F.col("date").isNotNull(), dated)

    return per_race.withColumn("one", F.lit(1)).select(
        who, "raceId", F.coalesce(earlier("one"), F.lit(0)).cast("double").alias(f"{prefix}_races"),
        F.try_divide(earlier("pos_sum"), earlier("pos_n")).alias(f"{prefix}_avg_pos"),
        F.try_divide(earlier("dnf"), earlier("n")).alias(f"{prefix}_dnf_rate"))


def _with_history(raw: RawFeeds) -> DataFrame:
    rows = known_results(raw)
    driver = _prior_form(rows, "driverId", "drv")
    team = _prior_form(rows, "constructorId", "team")
    return rows.join(driver, ["driverId", "raceId"]).join(team, ["constructorId", "raceId"])


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint a feature table in the shared checkpoint folder, so fitting
    and scoring read it instead of recomputing its joins and windows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _filled(c: str, default: float) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(default)).alias(c)


def finish_position_model(spark: SparkSession, raw_root: str, test_from: int = 2015) -> DataFrame:
    """Predicted finishing position for classified entries from ``test_from`` on,
    learned on earlier seasons from grid, qualifying and prior form."""
    raw = RawFeeds(spark, raw_root)
    quali = (raw.qualifying.groupBy("raceId", "driverId")
             .agg(F.min("position").alias("quali_position")))
    rows = (_with_history(raw).where(F.col("position").isNotNull() & (F.col("grid") >= 1))
            .join(quali, ["raceId", "driverId"], "left"))
    data = rows.select(
        "resultId", "raceId", "driverId", "race_year", F.col("position").cast("double").alias("label"),
        _filled("grid", 0.0), F.coalesce("quali_position", "grid").cast("double").alias("quali"),
        _filled("drv_races", 0.0), _filled("drv_avg_pos", -1.0), _filled("drv_dnf_rate", -1.0),
        _filled("team_races", 0.0), _filled("team_avg_pos", -1.0), _filled("team_dnf_rate", -1.0))
    data = _materialized(data)
    features = ["grid", "quali", "drv_races", "drv_avg_pos", "drv_dnf_rate", "team_races",
                "team_avg_pos", "team_dnf_rate"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40,
                     lossType="absolute", seed=5),
    ]).fit(data.where(F.col("race_year") < test_from))
    scored = model.transform(data.where(F.col("race_year") >= test_from))
    return scored.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                         F.col("driverId").alias("driver_id"),
                         F.col("label").cast("int").alias("position"),
                         F.col("prediction").alias("predicted_position"))


def retirement_model(spark: SparkSession, raw_root: str, test_from: int = 2018) -> DataFrame:
    """Probability that an entry is not classified, for entries from ``test_from``
    on, learned on earlier seasons from pre-race facts and prior reliability."""
    raw = RawFeeds(spark, raw_root)
    rows = _with_history(raw)
    data = rows.select(
        "resultId", "raceId", "race_year",
        F.col("position").isNull().alias("retired"),
        F.col("position").isNull().cast("double").alias("label"),
        F.col("race_year").cast("double").alias("season"), _filled("grid", 0.0),
        _filled("drv_races", 0.0), _filled("drv_avg_pos", -1.0), _filled("drv_dnf_rate", -1.0),
        _filled("team_races", 0.0), _filled("team_avg_pos", -1.0), _filled("team_dnf_rate", -1.0))
    data = _materialized(data)
    features = ["season", "grid", "drv_races", "drv_avg_pos", "drv_dnf_rate", "team_races",
                "team_avg_pos", "team_dnf_rate"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxDepth=4, maxIter=40, seed=5),
    ]).fit(data.where(F.col("race_year") < test_from))
    scored = model.transform(data.where(F.col("race_year") >= test_from))
    return scored.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                         "retired", vector_to_array("probability")[1].alias("p_retire"))


def lap_time_model(spark: SparkSession, raw_root: str, every: int = 10) -> DataFrame:
    """Predicted time of every ``every``-th lap from the rest of the race's laps.

    The held-out laps' times are never used: features are the driver's
    neighbouring known laps and their median in the race, all computed on
    training laps only; a linear model is fitted on the training laps.
    """
    laps = stored(best_laps_in_chunks(RawFeeds(spark, raw_root).lap_times), "best-laps").select(
        "raceId", "driverId", "lap", F.col("milliseconds").cast("double").alias("ms"))
    held_out = F.col("lap") % every == 0
    known = F.when(~held_out, F.col("ms"))
    near = overlapping_chunks(laps.withColumn("known", known), "lap", before=1, after=1)
    by_lap = Window.partitionBy("raceId", "driverId", "_chunk").orderBy("lap")
    rows = (near.withColumn("prev_ms", F.max("known").over(by_lap.rangeBetween(-1, -1)))
            .withColumn("next_ms", F.max("known").over(by_lap.rangeBetween(1, 1))).where("_own"))

    # A race without any training lap takes the median over all training laps.
    overall = laps.where(~held_out).agg(F.percentile_approx("ms", 0.5)).first()[0]
    medians = laps.groupBy("raceId", "driverId").agg(F.median(known).alias("drv_median"))
    race_medians = laps.groupBy("raceId").agg(F.median(known).alias("race_median"))
    bases = medians.join(race_medians, "raceId").select("raceId", "driverId", F.coalesce(
        "drv_median", "race_median", F.lit(overall).cast("double")).alias("drv_median"))
    # One line per chunk of laps, so that the laps stay where their neighbours were found.
    bases = near.select("raceId", "driverId", "_chunk").distinct().join(bases, ["raceId", "driverId"])
    data = stored(rows.join(bases, ["raceId", "driverId", "_chunk"]).select(
        "raceId", "driverId", "lap", "ms", held_out.alias("held_out"),
        F.coalesce("prev_ms", "drv_median").alias("prev_ms"),
        F.coalesce("next_ms", "drv_median").alias("next_ms"), "drv_median"), "lap-features")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["prev_ms", "next_ms", "drv_median"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="ms", loss="huber"),
    ]).fit(data.where(~F.col("held_out")))
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                         "lap", F.col("ms").cast("int").alias("milliseconds"),
                         F.col("prediction").alias("predicted_ms"))


STYLE_FEATURES = ["win_rate", "podium_rate", "retirement_rate", "avg_grid", "avg_gain"]


def driver_style_clusters(spark: SparkSession, raw_root: str, k: int = 4) -> DataFrame:
    """k-means clusters of drivers by career profile (standardized features)."""
    raw = RawFeeds(spark, raw_root)
    gain = F.when(F.col("position").isNotNull() & (F.col("grid") >= 1),
                  F.col("grid") - F.col("position"))
    profile = (known_results(raw).groupBy(F.col("driverId").alias("driver_id"))
               .agg((F.count(F.when(F.col("position") == 1, True)) / F.count(F.lit(1))).alias("win_rate"),
                    (F.count(F.when(F.col("position").between(1, 3), True)) / F.count(F.lit(1)))
                    .alias("podium_rate"),
                    (F.count(F.when(F.col("position").isNull(), True)) / F.count(F.lit(1)))
                    .alias("retirement_rate"),
                    F.avg(F.when(F.col("grid") >= 1, F.col("grid"))).alias("avg_grid"),
                    F.avg(gain).alias("avg_gain"),
                    F.count(F.lit(1)).alias("entries"))
               .fillna(0.0, subset=["avg_grid", "avg_gain"]))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=5),
    ]).fit(profile)
    return model.transform(profile).select("driver_id", "cluster", *STYLE_FEATURES, "entries")
