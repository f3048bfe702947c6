"""Streaming jobs: the final table equals the batch statement of the same
result, and a restart part-way through the files neither loses nor
repeats rows."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, rows_of
from paddock.plans.standings import DRIVER_STANDINGS_BY_ID_SQL
from paddock.streaming import laps, results
from paddock.streaming.common import run_to_end

CASES = [
    (laps.stream_distinct_laps, laps.STREAM_DISTINCT_LAPS_SQL),
    (laps.stream_live_positions, laps.STREAM_LIVE_POSITIONS_SQL),
    (laps.stream_rolling_pace, laps.STREAM_ROLLING_PACE_SQL),
    (results.stream_season_standings, DRIVER_STANDINGS_BY_ID_SQL),
    (results.stream_pit_stop_counts, results.STREAM_PIT_STOP_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_batch(spark, data_dir, job, sql):
    raw_root = f"{data_dir}/odd"
    assert_same_rows(job(spark, raw_root), sql, raw_root)


def test_ingest_stream_keeps_every_row(spark, data_dir):
    raw_root = f"{data_dir}/sf0.001"
    out = laps.stream_lap_times_ingest(spark, raw_root)
    assert out.count() == spark.read.parquet(f"{raw_root}/lap_times.parquet").count()
    assert out.select("ingestion_dt").where("ingestion_dt IS NULL").count() == 0


@pytest.fixture()
def arriving_laps(spark, data_dir, tmp_path):
    """The odd lap table split into six files that arrive in two deliveries."""
    src = spark.read.parquet(f"{data_dir}/odd/lap_times.parquet")
    parts = src.randomSplit([1.0] * 6, seed=11)
    landing = tmp_path / "landing"
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
    return src, parts, landing, tmp_path


def _deliver(tmp_path, landing, indexes):
    landing.mkdir(exist_ok=True)
    for i in indexes:
        for f in (tmp_path / f"part{i}").glob("*.parquet"):
            (landing / f"part{i}-{f.name}").write_bytes(f.read_bytes())


@pytest.mark.parametrize("start,sql", [
    (laps.start_distinct_laps, laps.STREAM_DISTINCT_LAPS_SQL),
    (laps.start_live_positions, laps.STREAM_LIVE_POSITIONS_SQL),
    (laps.start_rolling_pace, laps.STREAM_ROLLING_PACE_SQL),
], ids=["distinct", "live_positions", "rolling_pace"])
def test_restart_resumes_exactly_once(spark, data_dir, arriving_laps, start, sql):
    src, _, landing, tmp = arriving_laps
    table, checkpoint = str(tmp / "out"), str(tmp / "ckpt")
    _deliver(tmp, landing, [0, 1, 2])
    run_to_end(start(spark, str(landing), table, checkpoint, max_files_per_trigger=1))
    _deliver(tmp, landing, [3, 4, 5])
    run_to_end(start(spark, str(landing), table, checkpoint, max_files_per_trigger=2))
    got = spark.read.parquet(table)
    if start is laps.start_distinct_laps:
        got = got.select(*src.columns)
    assert_same_rows(got, sql, f"{data_dir}/odd")


def test_ingest_restart_appends_once(spark, arriving_laps):
    src, _, landing, tmp = arriving_laps
    table, checkpoint = str(tmp / "ingest"), str(tmp / "ckpt-ingest")
    _deliver(tmp, landing, [0, 1])
    run_to_end(laps.start_lap_times_ingest(spark, str(landing), table, checkpoint))
    _deliver(tmp, landing, [2, 3, 4, 5])
    run_to_end(laps.start_lap_times_ingest(spark, str(landing), table, checkpoint))
    run_to_end(laps.start_lap_times_ingest(spark, str(landing), table, checkpoint))
    got = rows_of(spark.read.parquet(table).drop("ingestion_dt"))
    want = rows_of(src)
    assert got == want


def _split_feed(spark, data_dir, tmp_path, feed, parts=4):
    src = spark.read.parquet(f"{data_dir}/odd/{feed}.parquet")
    for i, part in enumerate(src.randomSplit([1.0] * parts, seed=17)):
        part.coalesce(1).write.parquet(str(tmp_path / f"{feed}{i}"))
    return src


@pytest.mark.parametrize("feed", ["results", "pit_stops"])
def test_result_streams_resume_exactly_once(spark, data_dir, tmp_path, feed):
    from paddock.sources.feeds import RawFeeds

    _split_feed(spark, data_dir, tmp_path, feed)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    races = RawFeeds(spark, f"{data_dir}/odd").races

    def start():
        if feed == "results":
            return results.start_season_standings(spark, str(landing), races, table, checkpoint,
                                                  max_files_per_trigger=1)
        return results.start_pit_stop_counts(spark, str(landing), table, checkpoint,
                                             max_files_per_trigger=1)

    for delivery in ([0, 1], [2, 3]):
        for i in delivery:
            for f in (tmp_path / f"{feed}{i}").glob("*.parquet"):
                (landing / f"{feed}{i}-{f.name}").write_bytes(f.read_bytes())
        run_to_end(start())
    sql = DRIVER_STANDINGS_BY_ID_SQL if feed == "results" else results.STREAM_PIT_STOP_COUNTS_SQL
    assert_same_rows(spark.read.parquet(table), sql, f"{data_dir}/odd")


@pytest.mark.parametrize("start", [laps.start_distinct_laps, laps.start_rolling_pace], ids=["distinct", "rolling_pace"])
def test_lap_streams_hold_no_state_in_memory(spark, arriving_laps, start):
    _, _, landing, tmp = arriving_laps
    _deliver(tmp, landing, [0, 1])
    query = start(spark, str(landing), str(tmp / "out"), str(tmp / "ckpt"))
    run_to_end(query)
    assert [p["stateOperators"] for p in query.recentProgress if p["stateOperators"]] == []
