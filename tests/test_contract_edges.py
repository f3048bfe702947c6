"""Inputs at the edge of what the jobs promise; all times and rows here are made up."""

from __future__ import annotations

from collections import Counter

from paddock.plans import quality, qualifying
from paddock.sources import feeds


def write_feed(spark, root, feed, rows, schema=None):
    spark.createDataFrame(rows, schema or feeds.DECLARED[feed]).write.parquet(f"{root}/{feed}.parquet")


def test_validation_reports_rows_per_reason(spark, data_dir, tmp_path):
    report = quality.validate_results_job(spark, f"{data_dir}/odd", str(tmp_path))
    want = Counter(r.reason for r in quality.result_verdicts(feeds.RawFeeds(spark, f"{data_dir}/odd")).collect())
    assert {r.reason: r.rows for r in report.collect()} == want
    assert spark.read.parquet(f"{tmp_path}/quarantine/results_report").count() == len(want)
