"""Dataset scans, alignment and differences on small made-up tables, and the scalar helpers."""

from __future__ import annotations

from datetime import datetime

import pytest

from tidemark.functions import scalars
from tidemark.operators import compare
from tidemark.plans import accounts
from tidemark.session import run_folder
from tidemark.sources import cdc
from tidemark.sources.tables import scan_csv, scan_many


def test_alignment_reports_columns_of_the_data(spark):
    base = spark.createDataFrame([(1, "a", "b")], "k long, status string, code string")
    other = spark.createDataFrame([(1, "b", 2)], "k long, code string, added int")
    found = {(r.kind, r.item) for r in compare.alignment(spark, base, {"other": other}, "k").collect()}
    assert found == {("missing_column", "status"), ("extra_column", "added")}
    with pytest.raises(ValueError):
        compare.diff(base, other, "k")


def test_scan_reports_missing_and_corrupt_paths(spark):
    at = run_folder(spark, "test_scan")
    spark.range(3).write.parquet(f"{at}/good.parquet")
    spark.createDataFrame([("no parquet",)], "value string").write.text(f"{at}/bad.parquet")
    df, unreadable = scan_many(spark, {n: f"{at}/{n}.parquet" for n in ("good", "bad", "absent")})
    assert df.count() == 3 and unreadable == ["bad", "absent"]


def test_text_after_an_event_is_unparseable(spark):
    event = '{"before":null,"after":{"id":1},"source":{"db":"d","table":"t","file":"f","pos":1,"row":0},"op":"c","ts_ms":1}'
    raw = spark.createDataFrame([(1, "t", event), (2, "t", event + " more")], "log_offset long, topic string, payload string")
    problems = {r.log_offset: r.problem for r in cdc.parse(raw, cdc.PRODUCT).collect()}
    assert problems == {1: None, 2: "unparseable payload"}


def test_compacted_commits_stay_long(spark, odd):
    assert dict(accounts.compact_history(spark, odd).dtypes)["_commit"] == "bigint"


def test_scalars(spark):
    at = datetime(2026, 10, 5, 7, 30)
    row = spark.createDataFrame([(at, "2026-10-05T07:30:00", 3)], "ts timestamp_ntz, text string, n int").select(
        scalars.partition_date("ts").alias("day"),
        scalars.timestamp_shift("ts", "5 MINUTES").alias("later"),
        scalars.parse_timestamp("text").alias("parsed"),
        scalars.format_message("n=%d", "n").alias("message"),
        scalars.choose("n", ["a"]).alias("only"),
    ).first()
    assert tuple(row) == ("20261005", datetime(2026, 10, 5, 7, 35), at, "n=3", "a")


def test_csv_keeps_declared_types(spark):
    path, schema = f"{run_folder(spark, 'test_csv')}/rows", "a bigint, b string, c double"
    rows = [(1, "x,y", 0.5), (None, 'say "so"', None), (3, None, -1.0)]
    spark.createDataFrame(rows, schema).write.csv(path)
    assert {tuple(r) for r in scan_csv(spark, path, schema).collect()} == set(rows)
