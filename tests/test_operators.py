"""Chunked running sums, histogram medians and value ranks against direct computations."""

from __future__ import annotations

import random
import statistics

import pytest

from paddock.operators.dedup import best_lap_times
from paddock.operators.ranking import rank_by_value


def test_rank_by_value_matches_competition_rank(spark):
    rows = [(1, 5), (1, 3), (1, 5), (1, 9), (2, 1), (2, None), (3, 4)]
    df = spark.createDataFrame(rows, "g INT, v INT")
    got = sorted(((r.g, r.v, r.rk) for r in
                  rank_by_value(df, "v", descending=True, name="rk", within=["g"]).collect()),
                 key=str)
    assert got == sorted([(1, 5, 2), (1, 3, 4), (1, 5, 2), (1, 9, 1), (2, 1, 1), (2, None, None),
                          (3, 4, 1)], key=str)


def test_best_lap_times_are_found_after_the_laps_moved(spark):
    """Nearly every lap is distinct, so no task may gather its laps in a hash table before the shuffle."""
    rows = [(1, 1, 1, 900), (1, 1, 1, 800), (1, 1, 1, 800), (1, 1, 1, None), (1, 1, 2, None), (1, None, 3, 70),
            (1, None, 3, 60), (2, 1, 1, 5)]
    best = best_lap_times(spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, lap INT, milliseconds INT"))
    assert sorted(map(tuple, best.collect()), key=str) == sorted([(1, 1, 1, 800), (1, None, 3, 60), (2, 1, 1, 5)], key=str)
    plan = best._jdf.queryExecution().sparkPlan().toString()
    assert "Aggregate" not in plan
