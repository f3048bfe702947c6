"""End-to-end run over small hand-written CSV and JSON feeds.

The feeds are made up for the test: a quoted comma and non-ASCII text in
circuits, an unusable start time and an unknown circuit in races, a bad car
number and a missing surname in drivers, an undeclared field, a quoted
number, a change of team and orphan rows in results, JSON numbers in
string columns of pit stops, and feeds split over several files.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import AnalysisException

from paddock.plans import jobs
from paddock.plans.ingest import run_ingest

CIRCUITS_CSV = """circuitId,circuitRef,name,location,country,lat,lng,alt,url
1,harbor,Harbor Ring,Port Alba,Arland,-37.5,144.25,10,http://example.test/c1
2,ridge,"Ridge Park, North",São Brio,Borland,2.75,101.5,\\N,http://example.test/c2
3,dune,Dune Loop,Qasr,Corland,26.0,50.5,7,http://example.test/c3
"""

RACES_CSV = """raceId,year,round,circuitId,name,date,time,url
10,2020,1,1,Harbor GP,2020-03-15,06:00:00,http://example.test/r10
11,2020,2,2,Ridge GP,2020-04-05,\\N,http://example.test/r11
12,2021,1,1,Harbor GP,2021-03-21,05:10:00,http://example.test/r12
13,2021,2,99,Lost GP,2021-04-11,12:00:00,http://example.test/r13
"""

CONSTRUCTORS = [
    {"constructorId": 1, "constructorRef": "apex", "name": "Apex", "nationality": "Corish"},
    {"constructorId": 2, "constructorRef": "bolt", "name": "Bolt", "nationality": "Arish"},
    {"constructorId": 3, "constructorRef": "comet", "name": "Comet", "nationality": "Borish"},
]

DRIVERS = [
    {"driverId": 1, "driverRef": "stone", "number": 44, "code": "STO",
     "name": {"forename": "Ada", "surname": "Stone"}, "dob": "1990-01-07", "nationality": "Arish"},
    {"driverId": 2, "driverRef": "reed", "number": 33, "code": "REE",
     "name": {"forename": "Ben", "surname": "Reed"}, "dob": "1992-09-30", "nationality": "Borish"},
    {"driverId": 3, "driverRef": "vale", "number": "\\N", "code": "\\N",
     "name": {"forename": "Cy", "surname": "Vale"}, "dob": "1988-05-12", "nationality": "Corish"},
    {"driverId": 4, "driverRef": "dee", "number": 7, "code": "DEE", "name": {"forename": "Dee"},
     "dob": "1999-11-13", "nationality": "Dorish"},
    {"driverId": 5, "driverRef": "stone2", "number": 45, "code": "ST2",
     "name": {"forename": "Ada", "surname": "Stone"}, "dob": "2001-02-03", "nationality": "Arish"},
]

RESULTS = [
    {"resultId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 1, "grid": 2,
     "position": 1, "positionText": "1", "positionOrder": 1, "points": 25, "laps": 58,
     "time": "1:30:00.000", "milliseconds": 5400000, "fastestLap": 39, "rank": 2,
     "fastestLapTime": "1:27.500", "fastestLapSpeed": 218.5, "statusId": 1},
    {"resultId": 2, "raceId": 10, "driverId": 2, "constructorId": 2, "grid": 1, "position": 2,
     "points": 18, "time": "+5.250", "fastestLap": 41, "fastestLapSpeed": "217.5", "statusId": 1},
    {"resultId": 3, "raceId": 10, "driverId": 3, "constructorId": 3, "grid": 3, "position": 3,
     "points": 15},
    {"resultId": 4, "raceId": 10, "driverId": 4, "constructorId": 3, "grid": 4, "position": "\\N",
     "positionText": "R", "time": "\\N"},
    {"resultId": 5, "raceId": 11, "driverId": 2, "constructorId": 2, "grid": 1, "position": 1, "points": 25},
    {"resultId": 6, "raceId": 11, "driverId": 1, "constructorId": 1, "grid": 2, "position": 2, "points": 18},
    {"resultId": 7, "raceId": 11, "driverId": 3, "constructorId": 1, "grid": 3, "position": 3, "points": 7.5},
    {"resultId": 8, "raceId": 12, "driverId": 2, "constructorId": 2, "grid": 1, "position": 1, "points": 10},
    {"resultId": 9, "raceId": 12, "driverId": 1, "constructorId": 1, "grid": 2, "position": 2, "points": 6},
    {"resultId": 10, "raceId": 12, "driverId": 5, "constructorId": 1, "grid": 3, "position": 3, "points": 4},
    {"resultId": 11, "raceId": 13, "driverId": 1, "constructorId": 1, "grid": 1, "position": 1, "points": 25},
    {"resultId": 12, "raceId": 12, "driverId": 99, "constructorId": 1, "grid": 4, "position": 4, "points": 3},
    {"resultId": 13, "raceId": 12, "driverId": 3, "constructorId": 99, "grid": 5, "position": 5, "points": 2},
    {"resultId": 14, "driverId": 1, "constructorId": 1, "grid": 1, "position": 1, "points": 25},
]

PIT_STOPS_JSON = """[
  {"raceId":10,"driverId":1,"stop":1,"lap":14,"time":"06:21:05","duration":25.100,"milliseconds":25100},
  {"raceId":10,"driverId":1,"stop":2,"lap":37,"time":"06:58:40","duration":"1:02.500","milliseconds":62500}
]"""

QUALIFYING_PARTS = {
    "part1.json": """[
  {"qualifyId":1,"raceId":10,"driverId":2,"constructorId":2,"number":33,"position":1,"q1":"1:26.500","q2":"1:25.100","q3":"1:24.700"},
  {"qualifyId":2,"raceId":10,"driverId":4,"constructorId":3,"number":7,"position":4,"q1":"1:29.000","q2":"\\\\N"}
]""",
    "part2.json": """[
  {"qualifyId":3,"raceId":11,"driverId":1,"constructorId":1,"number":44,"position":2,"q1":"1:35.000","q2":"1:34.250","q3":"1:33.900"}
]""",
}

LAP_PARTS = {"part1.csv": "10,1,1,2,1:38.100,98100\n10,1,2,1,1:33.000,93000\n",
             "part2.csv": "11,2,1,1,1:41.250,101250\n"}


def _lines(rows):
    return "".join(json.dumps(r) + "\n" for r in rows)


@pytest.fixture(scope="module")
def raw_root(tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    (root / "circuits.csv").write_text(CIRCUITS_CSV, encoding="utf-8")
    (root / "races.csv").write_text(RACES_CSV)
    (root / "constructors.json").write_text(_lines(CONSTRUCTORS))
    (root / "drivers.json").write_text(_lines(DRIVERS))
    (root / "results.json").write_text(_lines(RESULTS))
    (root / "pit_stops.json").write_text(PIT_STOPS_JSON)
    for folder, parts in (("lap_times", LAP_PARTS), ("qualifying", QUALIFYING_PARTS)):
        (root / folder).mkdir()
        for name, text in parts.items():
            (root / folder / name).write_text(text)
    return str(root)


AT = dt.datetime(2024, 5, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def run(spark, raw_root, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("target"))
    counts = jobs.run_into(spark, raw_root, target, layout="text", at=AT)
    return target, {r.table_name: r.row_count for r in counts.collect()}


def read(spark, target, table):
    return jobs._read_table(spark, target, table)


def test_row_counts(run):
    _, counts = run
    assert counts == {"circuits": 3, "races": 4, "constructor": 3, "drivers": 5, "results": 14,
                      "pitstops": 2, "lap_times": 3, "qualifying": 3, "final_results": 10,
                      "driver_standings": 7, "constructor_standings": 5}


def test_ingested_values(spark, run):
    target, _ = run
    circuits = {r.circuit_id: r for r in read(spark, target, "circuits").collect()}
    assert circuits[2].name == "Ridge Park, North" and circuits[2].alt is None
    assert circuits[2].location == "São Brio"
    assert {r.data for r in circuits.values()} == {"Sample"}
    races = {r.race_id: r for r in read(spark, target, "races").collect()}
    assert races[11].race_timestamp is None
    assert races[10].race_timestamp == dt.datetime(2020, 3, 15, 6, 0, 0)
    assert sorted(p for p in os.listdir(f"{target}/processed/races")
                  if p.startswith("race_year")) == ["race_year=2020", "race_year=2021"]
    drivers = {r.driver_id: r for r in read(spark, target, "drivers").collect()}
    assert drivers[3].number is None and drivers[3].code == "\\N"
    assert drivers[4].name is None and drivers[1].name == "Ada Stone"
    results = read(spark, target, "results")
    assert "position_order" not in results.columns and "statusId" in results.columns
    rows = {r.result_id: r for r in results.collect()}
    assert rows[1].statusId == "1" and rows[2].fastest_lap_speed is None
    stops = sorted((r.stop, r.duration) for r in read(spark, target, "pitstops").collect())
    assert stops == [("1", "25.100"), ("2", "1:02.500")]
    quali = {r.qualify_id: r for r in read(spark, target, "qualifying").collect()}
    assert quali[2].q2 == "\\N" and quali[2].q3 is None
    stamps = read(spark, target, "lap_times").select("ingestion_dt").distinct().collect()
    assert [r.ingestion_dt for r in stamps] == [AT]


def test_standings_rows(spark, run):
    target, _ = run
    drivers = sorted((tuple(r) for r in read(spark, target, "driver_standings")
                      .select("race_year", "driver_name", "driver_nationality", "team",
                              "total_points", "wins", "rank").collect()),
                     key=lambda t: tuple((v is None, v) for v in t))
    assert drivers == sorted([
        (2020, "Ada Stone", "Arish", "Apex", 43.0, 1, 1),
        (2020, "Ben Reed", "Borish", "Bolt", 43.0, 1, 1),
        (2020, "Cy Vale", "Corish", "Comet", 15.0, 0, 3),
        (2020, "Cy Vale", "Corish", "Apex", 7.5, 0, 4),
        (2020, None, "Dorish", "Comet", None, 0, 5),
        (2021, "Ben Reed", "Borish", "Bolt", 10.0, 1, 1),
        (2021, "Ada Stone", "Arish", "Apex", 10.0, 0, 2),
    ], key=lambda t: tuple((v is None, v) for v in t))
    teams = sorted(tuple(r) for r in read(spark, target, "constructor_standings").collect())
    assert teams == [(2020, "Apex", 50.5, 1, 1), (2020, "Bolt", 43.0, 1, 2),
                     (2020, "Comet", 15.0, 0, 3), (2021, "Apex", 10.0, 0, 2),
                     (2021, "Bolt", 10.0, 1, 1)]


def test_second_run_refuses_qualifying(spark, raw_root, run):
    target, _ = run
    with pytest.raises(AnalysisException):
        run_ingest(spark, raw_root, "qualifying", f"{target}/processed", layout="text")
    run_ingest(spark, raw_root, "qualifying", f"{target}/processed", layout="text",
               mode="overwrite")


def test_resume_rebuilds_partial_tables(spark, raw_root, tmp_path):
    target = str(tmp_path / "stopped")
    run_ingest(spark, raw_root, "circuits", f"{target}/processed", layout="text")
    # A results table left half-written by the stopped run: stray rows, no build record.
    (spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(jobs.table_path(target, "results")))
    counts = jobs.run_into(spark, raw_root, target, layout="text", resume=True)
    got = {r.table_name: r.row_count for r in counts.collect()}
    assert got["results"] == 14 and got["final_results"] == 10 and got["qualifying"] == 3
    again = jobs.run_into(spark, raw_root, target, layout="text", resume=True)
    assert {r.table_name: r.row_count for r in again.collect()} == got


def test_races_reload_drops_missing_seasons(spark, raw_root, tmp_path):
    target = str(tmp_path / "t")
    run_ingest(spark, raw_root, "races", target, layout="text")
    only_2021 = tmp_path / "raw2"
    only_2021.mkdir()
    lines = RACES_CSV.splitlines()
    (only_2021 / "races.csv").write_text("\n".join([lines[0], *lines[3:]]) + "\n")
    run_ingest(spark, str(only_2021), "races", target, layout="text")
    assert sorted(p for p in os.listdir(f"{target}/races") if p.startswith("race_year")) == [
        "race_year=2021"]


def test_second_full_run_stops_with_the_qualifying_error(spark, raw_root, run):
    target, _ = run
    marker = f"{jobs.table_path(target, 'circuits')}/_SUCCESS"
    written = os.stat(marker).st_mtime_ns
    with pytest.raises(AnalysisException):
        jobs.run_into(spark, raw_root, target, layout="text", at=AT)
    assert os.stat(marker).st_mtime_ns == written


def test_command_line_runs_jobs_one_by_one(spark, raw_root, tmp_path):
    from paddock.__main__ import main

    target = str(tmp_path / "cli")
    for feed in ("circuits", "races", "constructors", "drivers", "results"):
        assert main(["ingest", feed, "--raw", raw_root, "--target", target, "--layout", "text"],
                    spark=spark) == 0
    main(["race-results", "--raw", raw_root, "--target", target], spark=spark)
    main(["driver-standings", "--target", target], spark=spark)
    main(["constructor-standings", "--target", target], spark=spark)
    assert spark.read.parquet(jobs.table_path(target, "final_results")).count() == 10
    assert spark.read.parquet(jobs.table_path(target, "driver_standings")).count() == 7
    assert spark.read.parquet(jobs.table_path(target, "constructor_standings")).count() == 5


def test_command_line_full_run_and_resume(spark, raw_root, tmp_path, capsys):
    from paddock.__main__ import main

    target = str(tmp_path / "cli-all")
    assert main(["all", "--raw", raw_root, "--target", target, "--layout", "text"], spark=spark) == 0
    first = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert first["final_results"] == "10" and len(first) == 11
    for rerun in (["resume"], ["all", "--overwrite"]):
        assert main([*rerun, "--raw", raw_root, "--target", target, "--layout", "text"], spark=spark) == 0
        again = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
        assert again == first
