"""Readers with declared schemas keep malformed rows and NULL the bad fields.

All inputs are made up for the test.
"""

from __future__ import annotations

import json

from paddock.sources import feeds, files


def test_csv_bad_numbers_short_and_long_rows(spark, tmp_path):
    path = tmp_path / "laps.csv"
    path.write_text("10,1,x,2,1:38.100,98100\n"      # non-numeric lap
                    "10,1,3,\\N,1:33.000,93000\n"    # marker in a numeric field
                    "10,2\n"                          # too few fields
                    "11,2,1,1,1:41.250,101250,extra\n")  # too many fields
    rows = files.read_csv(spark, str(path), feeds.LAP_TIMES, header=False).collect()
    assert len(rows) == 4
    assert rows[0].lap is None and rows[0].milliseconds == 98100
    assert rows[1].position is None and rows[1].time == "1:33.000"
    assert rows[2].driverId == 2 and rows[2].lap is None and rows[2].milliseconds is None
    assert rows[3].milliseconds == 101250


def test_csv_header_binds_by_position(spark, tmp_path):
    path = tmp_path / "c.csv"
    path.write_text("a,b,c,d,e,f,g,h,i\n7,r,N,L,C,1.5,2.5,\\N,u\n")
    row = files.read_csv(spark, str(path), feeds.CIRCUITS, header=True).first()
    assert (row.circuitId, row.circuitRef, row.alt, row.url) == (7, "r", None, "u")


def test_json_quoted_numbers_and_broken_lines(spark, tmp_path):
    path = tmp_path / "r.json"
    path.write_text('{"resultId": 1, "raceId": "10", "points": 25, "statusId": 1, "x": 5}\n'
                    '{"resultId": 2, "raceId": 10, \n'
                    '{"resultId": 3, "RaceId": 11, "points": "7.5"}\n')
    rows = {r.resultId: r for r in files.read_json(spark, str(path), feeds.RESULTS).collect()}
    assert rows[1].raceId is None and rows[1].points == 25.0 and rows[1].statusId == "1"
    assert rows[3].raceId is None and rows[3].points is None
    assert len(files.read_json(spark, str(path), feeds.RESULTS).collect()) == 3


def test_multiline_json_folder_reads_every_document(spark, tmp_path):
    folder = tmp_path / "q"
    folder.mkdir()
    (folder / "a.json").write_text('[{"qualifyId": 1, "raceId": 1, "driverId": 1, '
                                   '"constructorId": 1, "q1": "1:30.000"},\n'
                                   ' {"qualifyId": 2, "raceId": 1, "driverId": 2, '
                                   '"constructorId": 1, "q2": ""}]')
    (folder / "b.json").write_text('[{"qualifyId": 3, "raceId": 2, "driverId": 1, '
                                   '"constructorId": 2}]')
    rows = files.read_json(spark, str(folder), feeds.QUALIFYING, multi_line=True).collect()
    assert sorted(r.qualifyId for r in rows) == [1, 2, 3]
    assert [r.q2 for r in rows if r.qualifyId == 2] == [""]


def test_one_large_json_array_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "stops.json"
    stops = [{"raceId": i, "driverId": 1, "stop": 1, "lap": "x" if i == 7 else i, "time": 'a "},{" ] }',
              "duration": 25.5} for i in range(3000)]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        for indent in (None, 2):
            lines = ",\n".join(json.dumps(stop, indent=indent) for stop in stops)
            path.write_text(f"[\n{lines}\n]\n".replace("25.5", "25.500"))
            read = files.read_json(spark, str(path), feeds.PIT_STOPS, multi_line=True)
            assert read.rdd.getNumPartitions() > 3
            whole = spark.read.schema(feeds.PIT_STOPS).json(str(path), multiLine=True)
            assert sorted(map(str, read.collect())) == sorted(map(str, whole.collect()))
            assert read.where("lap = raceId and time like '%] }' and duration = '25.500'").count() == 2999
        path.write_text("[]")
        assert files.read_json(spark, str(path), feeds.PIT_STOPS, multi_line=True).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
