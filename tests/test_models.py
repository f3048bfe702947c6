"""Model jobs meet their held-out targets on the small tables."""

from __future__ import annotations

import shutil

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paddock.plans import lap_forecast, models


def test_finish_model_beats_grid_order(spark, data_dir):
    raw_root = f"{data_dir}/sf0.01"
    out = models.finish_position_model(spark, raw_root)
    grid = (spark.read.parquet(f"{raw_root}/results.parquet").distinct()
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                    F.col("driverId").alias("driver_id"), "grid", "position"))
    joined = out.join(grid, ["result_id", "race_id", "driver_id", "position"])
    model_mae, grid_mae = joined.select(
        F.avg(F.abs(F.col("predicted_position") - F.col("position"))),
        F.avg(F.abs(F.col("grid") - F.col("position")))).first()
    assert out.count() > 0 and model_mae < grid_mae


def test_retirement_model_ranks_better_than_chance(spark, data_dir):
    out = models.retirement_model(spark, f"{data_dir}/sf0.01")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_retire", labelCol="label").evaluate(
        out.withColumn("label", F.col("retired").cast("double")))
    assert out.where((F.col("p_retire") < 0) | (F.col("p_retire") > 1)).count() == 0
    assert auc >= 0.60


def test_style_clusters_cover_every_driver_with_results(spark, data_dir):
    out = models.driver_style_clusters(spark, f"{data_dir}/sf0.001")
    assert out.select("driver_id").distinct().count() == out.count() > 0
    assert out.select("cluster").distinct().count() <= 4


def circuit_model_error(spark, raw_root, out):
    """Median relative error over the laps of races with a known length at circuits
    that had a race with laps and a known length in an earlier season."""
    read = lambda name: spark.read.parquet(f"{raw_root}/{name}.parquet")
    races = (read("races").join(read("race_layouts").where("lengthKm > 0"), "raceId")
             .join(read("lap_times").select("raceId").distinct(), "raceId"))
    first = races.groupBy("circuitId").agg(F.min("year").alias("first"))
    known = races.join(first, "circuitId").where("year > first").select(F.col("raceId").alias("race_id"))
    return out.join(known, "race_id").select(
        F.median(F.abs(F.col("predicted_ms") - F.col("milliseconds")) / F.col("milliseconds"))).first()[0]


def test_circuit_model_predicts_unseen_seasons(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        out = lap_forecast.lap_time_model_by_circuit(spark, f"{data_dir}/{scale}")
        assert out.where("predicted_ms IS NULL OR predicted_ms <= 0").count() == 0
        assert circuit_model_error(spark, f"{data_dir}/{scale}", out) <= 0.03


def test_circuit_model_never_looks_at_the_predicted_season(spark, data_dir, tmp_path):
    def predictions(root):
        out = lap_forecast.lap_time_model_by_circuit(spark, root)
        return {(r.race_id, r.driver_id, r.lap): r.predicted_ms for r in out.collect()}

    source = f"{data_dir}/sf0.001"
    late = spark.read.parquet(f"{source}/races.parquet").where("year >= 2016").select("raceId")
    laps = spark.read.parquet(f"{source}/lap_times.parquet")
    slower = laps.join(late.withColumn("late", F.lit(True)), "raceId", "left").withColumn(
        "milliseconds", F.when(F.col("late"), F.col("milliseconds") * 2).otherwise(F.col("milliseconds")).cast("int"))
    slower.drop("late").write.parquet(f"{tmp_path}/lap_times.parquet")
    for name in ("races", "race_layouts"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path)
    first = {r.race_id for r in late.join(spark.read.parquet(f"{source}/races.parquet"), "raceId").where(
        "year = 2016").select(F.col("raceId").alias("race_id")).collect()}
    before, after = predictions(source), predictions(str(tmp_path))
    assert before.keys() == after.keys()
    seen = [k for k in before if k[0] in first]
    assert seen and all(before[k] == pytest.approx(after[k]) for k in seen)
