"""Invariants of the standings and the ingests, and properties of the plans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from paddock.plans import ingest, relations, results, standings
from paddock.plans.ingest import INGESTS, processed_frames
from paddock.sources.feeds import RawFeeds


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def raw_root(data_dir):
    return f"{data_dir}/odd"


def test_driver_rollup_by_team_gives_constructor_standings(spark, raw_root):
    drivers = standings.driver_standings(spark, raw_root)
    teams = standings.constructor_standings(spark, raw_root)
    rolled = drivers.groupBy("race_year", "team").agg(
        F.sum("total_points").alias("total_points"), F.sum("wins").alias("wins"))
    assert rows_of(rolled) == rows_of(teams.select("race_year", "team", "total_points", "wins"))


def test_every_season_has_a_leader(spark, raw_root):
    table = standings.driver_standings(spark, raw_root)
    seasons = table.select("race_year").distinct().count()
    leaders = table.where(F.col("rank") == 1).select("race_year").distinct().count()
    assert seasons == leaders > 0


def test_ingest_keeps_every_row(spark, raw_root):
    raw = RawFeeds(spark, raw_root)
    shaped = processed_frames(raw)
    for job in INGESTS:
        assert shaped[job.table].count() == raw.read(job.feed).count(), job.feed


def test_results_split_into_wide_rows_and_orphans(spark, raw_root):
    wide = results.race_results(spark, raw_root).count()
    orphans = results.orphan_results(spark, raw_root).count()
    assert wide + orphans == RawFeeds(spark, raw_root).results.count()


def test_with_and_without_results_partition_races(spark, raw_root):
    with_ = relations.races_with_results(spark, raw_root).count()
    without = relations.races_without_results(spark, raw_root).count()
    assert with_ + without == RawFeeds(spark, raw_root).races.count()


def test_unpartitioned_ingests_do_not_shuffle(spark, raw_root):
    raw = RawFeeds(spark, raw_root)
    for job in INGESTS:
        if job.partition_by:
            continue
        assert "Exchange" not in plan_text(job.shape(raw.read(job.feed))), job.feed


@pytest.mark.parametrize("job", [
    results.race_results_keep_orphans, standings.championship_progression,
    relations.season_circuit_grid,
    standings.top_winners_all_time])
def test_plans_have_no_product_and_no_python(spark, raw_root, job):
    text = plan_text(job(spark, raw_root))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in text


def test_season_slice_prunes_partitions(spark, raw_root):
    text = plan_text(results.season_results_slice(spark, raw_root))
    assert "PartitionFilters: [isnotnull(race_year" in text and "= 2024" in text


def test_ingest_read_back_has_declared_columns(spark, raw_root):
    df = ingest.ingest_races(spark, raw_root)
    assert df.columns == ["race_id", "race_year", "round", "circuit_id", "name", "ingestion_dt",
                          "race_timestamp"]
