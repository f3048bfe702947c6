"""Rating jobs against direct NumPy computations on small made-up races."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import assert_same_rows
from paddock.operators.graph import min_label_components, pagerank_over_places, plackett_luce
from paddock.plans import ratings

# Made-up race orderings: (race, driver, place); race 4 has a tie, race 5 one entrant.
ENTRIES = [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 11, 1), (2, 10, 2), (2, 13, 3),
           (3, 12, 1), (3, 13, 2), (4, 10, 1), (4, 11, 1), (4, 12, 2), (5, 14, 1),
           (6, 13, 1), (6, 12, 4), (6, 10, 9)]


def brute_pagerank(entries, damping=0.85, tol=1e-12):
    weight = {}
    for race, a, pa in entries:
        for race_b, b, pb in entries:
            if race == race_b and pa > pb:
                weight[(a, b)] = weight.get((a, b), 0) + 1
    nodes = sorted({n for pair in weight for n in pair})
    idx = {n: i for i, n in enumerate(nodes)}
    out = np.zeros(len(nodes))
    for (a, _), w in weight.items():
        out[idx[a]] += w
    score = np.full(len(nodes), 1 / len(nodes))
    while True:
        new = np.full(len(nodes), (1 - damping) / len(nodes))
        new += damping * score[out == 0].sum() / len(nodes)
        for (a, b), w in weight.items():
            new[idx[b]] += damping * score[idx[a]] * w / out[idx[a]]
        if np.abs(new - score).sum() < tol:
            return dict(zip(nodes, new))
        score = new


def brute_plackett_luce(entries, iterations=3000, prior=1.0):
    races = {}
    for race, node, place in entries:
        races.setdefault(race, []).append((place, node))
    nodes = sorted({e[1] for e in entries})
    gamma = {n: 1.0 for n in nodes}
    wins = {n: 0 for n in nodes}
    for rows in races.values():
        last = max(p for p, _ in rows)
        for p, n in rows:
            wins[n] += p != last
    for _ in range(iterations):
        acc = {n: 0.0 for n in nodes}
        for rows in races.values():
            last = max(p for p, _ in rows)
            for p, n in rows:
                for q in sorted({x for x, _ in rows}):
                    if q <= p and q != last:
                        acc[n] += 1 / sum(gamma[m] for x, m in rows if x >= q)
        gamma = {n: (prior + wins[n]) / (prior + acc[n]) for n in nodes}
    return gamma


def test_pagerank_matches_direct_power_iteration(spark):
    df = spark.createDataFrame(ENTRIES, "race INT, node BIGINT, place INT")
    got = {r.node: r.score for r in pagerank_over_places(df).collect()}
    want = brute_pagerank(ENTRIES)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, abs=1e-8)


def test_plackett_luce_matches_direct_mm(spark):
    df = spark.createDataFrame(ENTRIES, "race INT, node BIGINT, place INT")
    got = {r.node: r.strength for r in plackett_luce(df, tol=1e-11).collect()}
    want = brute_plackett_luce(ENTRIES)
    for node, strength in want.items():
        assert got[node] == pytest.approx(strength, rel=1e-9)


def test_plackett_luce_reports_an_unfinished_fit_and_takes_no_entries(spark):
    df = spark.createDataFrame(ENTRIES, "race INT, node BIGINT, place INT")
    with pytest.raises(RuntimeError, match="did not settle"):
        plackett_luce(df, max_iter=5)
    assert plackett_luce(df.limit(0)).collect() == []


def test_components_on_a_chain(spark):
    # Made-up groups linking 1-2, 2-3 ... 7-8 (a long chain), plus 20-21 and a loner 30.
    rows = [(i, g) for g in range(1, 8) for i in (g, g + 1)] + [(20, 100), (21, 100), (30, 200)]
    df = spark.createDataFrame(rows, "node BIGINT, group INT")
    got = {r.node: r.component for r in min_label_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 9)}, 20: 20, 21: 20, 30: 30}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_teammate_components_match_sql(spark, data_dir, scale):
    raw_root = f"{data_dir}/{scale}"
    assert_same_rows(ratings.teammate_components(spark, raw_root),
                     ratings.TEAMMATE_COMPONENTS_SQL, raw_root)


def test_pagerank_job_sums_to_one(spark, data_dir):
    scores = ratings.driver_pagerank(spark, f"{data_dir}/sf0.001")
    total = scores.agg({"score": "sum"}).first()[0]
    assert total == pytest.approx(1.0, abs=1e-6)


# Made-up races in which 13 drivers only meet their neighbours, so that plain updates settle slowly.
CHAIN = [(2 * i + k, i + (j + k) % 2, j + 1) for i in range(12) for k in range(2 - i % 2) for j in range(2)]


def test_strengths_settle_in_few_passes_over_the_races(spark):
    df = spark.createDataFrame(CHAIN, "race INT, node BIGINT, place INT")
    assert plackett_luce(df, tol=1e-10, max_iter=40).count() == 13


def test_pagerank_settles_in_few_passes_over_the_races(spark):
    df = spark.createDataFrame(CHAIN, "race INT, node BIGINT, place INT")
    assert pagerank_over_places(df, max_iter=40).count() == 13
