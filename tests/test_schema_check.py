"""The schema check reports undeclared columns and stops ingests of drifted feeds."""

from __future__ import annotations

import pytest

from paddock.plans import quality
from paddock.sources import feeds


def test_given_feeds_match_their_declarations(spark, data_dir):
    report = quality.feed_schema_check(spark, f"{data_dir}/sf0.001").collect()
    odd = [(r.feed, r.column, r.status) for r in report if r.status != "ok"]
    assert odd == [("results", "positionOrder", "undeclared")]
    assert len(report) == sum(len(feeds.declared_schema(f)) for f in feeds.FEED_NAMES) + 1


def test_drifted_feed_stops_the_ingest(spark, tmp_path):
    root = str(tmp_path)
    # A made-up circuits feed whose altitude arrives as text and whose url is missing.
    spark.createDataFrame([(1, "a", "A", "x", "y", 1.0, 2.0, "10")],
                          "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
                          "country STRING, lat DOUBLE, lng DOUBLE, alt STRING") \
        .write.parquet(f"{root}/circuits.parquet")
    rows = feeds.schema_report(feeds.declared_schema("circuits"),
                                 spark.read.parquet(f"{root}/circuits.parquet").schema, "circuits")
    status = {r[1]: r[4] for r in rows}
    assert status["alt"] == "type_mismatch" and status["url"] == "missing"
    with pytest.raises(ValueError):
        feeds.require_declared_columns(spark, root, "circuits")
