"""Physical plan shape: one shuffle per merge, commit filters at the scan, no Python in merges."""

from __future__ import annotations

from tidemark.operators.changes import distinct_changes
from tidemark.plans import accounts


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_last_row_merge_shuffles_once(spark, sf001):
    plan = _plan(accounts.merge_last_row(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_time_travel_filter_reaches_scan(spark, sf001):
    plan = _plan(accounts.version_as_of(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "LessThanOrEqual(_commit,4320)" in scan


def test_incremental_range_reaches_scan(spark, sf001):
    plan = _plan(accounts.incremental_between_commits(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThan(_commit,4032)" in scan and "LessThanOrEqual(_commit,4320)" in scan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(accounts.live_income_by_dept(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "note" not in scan.split("ReadSchema:")[1]


def test_audit_and_replay_filter_before_copies_are_collapsed(spark, sf001):
    assert "Not(EqualTo(rowkind,+I))" in _plan(accounts.audit_non_inserts(spark, sf001))
    replayed = distinct_changes(accounts.changes_since(accounts.changes(spark, sf001), accounts.REPLAY_FROM))
    assert "GreaterThanOrEqual(_commit,4000)" in _plan(replayed)
