"""Personal data scan against plain patterns and held-out samples.

All addresses, numbers and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from paddock.llm import personal_data as scan

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    """The known formats by one plain pattern each, checked afterwards."""
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
            if (kind == 0 or (kind == 1 and all(int(p) < 256 for p in m[0].split(".")))
                    or (kind == 2 and 14 <= len(digits) <= 19 and total % 10 == 0)
                    or (kind == 3 and 10 <= len(digits) <= 15)):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_known_formats_equal_plain_patterns():
    rng = random.Random(2)
    pieces = ["a", "é", "@", "@", ".", ".", "-", "_", " ", "+", "(", ")", "1", "25", "255", "256", "0", "x.y", "\n",
              "4111111111111111", "378282246310005", "+1 (051) 555-0588", "10.0.0.1", "me@host.org"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert scan.known_formats(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000, "1" * 1_000_000, "@" * 1_000_000, "+1" * 300_000, "1.1.1." * 200_000):
        scan.known_formats(text)
        assert sum(1 for _ in scan.candidates(text)) <= len(text)


@pytest.fixture(scope="module")
def docs(spark):
    """Prose with single values in known formats, and odd rows with repeated ids and an extra column."""
    rng = random.Random(5)
    words = ["kapel", "lodor", "mivin", "nesta", "tuquo", "at", "dot", "12", "2021-03-04", "3.5"]
    texts = [" ".join(rng.choices(words, k=60)) + rng.choice(["", " 10.1.2.3", " me@host.example", " +1 (051) 555-0588"])
             for _ in range(300)]
    texts += [None, "", "Call 051 123 4567 or (051) 123-4567.", "Mail: jane(at)host(dot)org"]
    rows = [(i // 2, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, base string").repartition(4)


@pytest.fixture(scope="module")
def samples(docs):
    return scan.labelled_samples(docs)


@pytest.fixture(scope="module")
def model(samples):
    return scan.fit_trees(samples)


def test_report(docs, model):
    got = scan.personal_data_report(scan.find_personal_data(docs, model)).collect()
    want = []
    for row in docs.collect():
        spans = plain_spans(row["text"] or "")
        written = ",".join(f"{scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        want.append((row["doc_id"], *[sum(k == n for _, k, _ in spans) for n in range(4)],
                     hashlib.sha256(written.encode()).hexdigest()))
    assert sorted(tuple(r)[:6] for r in got) == sorted(want)


def test_trees_find_unusual_formats_and_little_else(samples, model):
    rows = samples.where("held_out").collect()
    reported = [(r["label"], model.score(scan.np.array([r["features"]]))[0] >= model.thresholds[int(r["features"][0])])
                for r in rows]
    found = [label for label, hit in reported if hit]
    assert sum(found) / len(found) > 0.98
    assert sum(found) / sum(label for label, _ in reported) > 0.6
    assert scan._reported("write to jane.doe(at)host(dot)org today", [], model) == [(9, 0, 33)]
    assert scan._reported("on 2021-03-04 at 12:30:45 we sold 120 of 3.5", [], model) == []


def test_printed_trees_score_as_spark_does(spark, samples):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array
    data = samples.select("features", array_to_vector("features").alias("v"), "label").limit(500)
    fitted = GBTClassifier(featuresCol="v", maxIter=4, maxDepth=3, seed=1).fit(data)
    ours = scan.BoostedTrees(scan.read_trees(fitted.toDebugString), list(fitted.treeWeights), [])
    for row in fitted.transform(data).select("features", vector_to_array("probability")[1].alias("p")).collect():
        assert ours.score(scan.np.array([row["features"]]))[0] == pytest.approx(row["p"])


def test_without_samples_only_known_formats_are_reported(spark, docs):
    empty = docs.limit(0)
    model = scan.fit_trees(scan.labelled_samples(empty))
    assert scan.find_personal_data(empty, model).count() == 0
    found = scan.find_personal_data(docs.select(F.col("doc_id").cast("string"), "text"), model)
    assert found.where(F.size("extra") > 0).count() == 0
