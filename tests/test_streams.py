"""Stateful streaming jobs: each drained stream equals its batch meaning."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.conftest import assert_same_rows, duck, rows_of, spark_rows
from tidemark.operators import merge
from tidemark.operators.changes import valid_changes
from tidemark.plans import account_loads, accounts, persons, streams
from tidemark.plans import payments as payment_jobs
from tidemark.schemas import ACCOUNT_CHANGES
from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs
from tidemark.streaming.counts import count_live, read_live_counts
from tidemark.streaming.runner import drain, read_sink, to_files
from tidemark.streaming.tables import copy_stream, read_loads


def test_remember_last_upper_city(spark, odd):
    cols, got = spark_rows(streams.remember_last_upper_city(spark, odd))
    rows = pq.read_table(os.path.join(odd, "person_feed.parquet")).to_pylist()
    want = [tuple(r[c] if c != "city" else (r[c].upper() if r[c] is not None else None) for c in cols) for r in rows]
    assert got == rows_of(want)


def test_remember_last_keeps_latest_upper_record_per_city(spark):
    # Made-up records: two cities, one written in two cases, and one without a city.
    data = [
        (1, 11, "mira", 44, "Oslo", None, "20261001"),
        (2, 12, "tomas", 31, "Bergen", None, "20261001"),
        (3, 13, "ines", 27, "oslo", None, "20261001"),
        (4, 14, "pavel", 52, "Oslo", None, "20261001"),
        (5, 15, "noor", 36, None, None, "20261001"),
    ]
    df = spark.createDataFrame(data, jobs.PERSON)
    out = run_folder(spark, "test_remember_last")
    folder = f"{out}/in"
    df.write.parquet(folder)
    people = spark.readStream.schema(jobs.PERSON).parquet(folder)
    result = jobs.upper_city(people)
    drain(to_files(result, f"{out}/data", f"{out}/cp"))
    got = read_sink(spark, f"{out}/data", result.schema).orderBy("feed_id").collect()
    assert [r["city"] for r in got] == ["OSLO", "BERGEN", "OSLO", "OSLO", None]
    streams.keep_last_upper_city(people, out)
    # Made-up later records: one of them older by number, one without an age.
    more = [(0, 16, "late", 20, "Bergen", None, "20261002"), (6, 17, "ada", None, "oslo", None, "20261002")]
    spark.createDataFrame(more, jobs.PERSON).write.mode("append").parquet(folder)
    streams.keep_last_upper_city(people, out)
    last = {r.orig_city: tuple(r.person)[:5] for r in streams.read_last_upper_city(spark, out).collect()}
    assert last == {
        "Oslo": (4, 14, "pavel", 52, "OSLO"), "Bergen": (2, 12, "tomas", 31, "BERGEN"), "oslo": (6, 17, "ada", None, "OSLO"),
    }


def test_prefix_values_with_timers(spark, odd):
    out = streams.prefix_values_with_timers(spark, odd)
    lines = pq.read_table(os.path.join(odd, "counter_lines.parquet"), columns=["device", "message"]).to_pylist()
    values = [(r["device"], "value", "vx=>" + r["message"]) for r in lines if r["message"] is not None]
    got = spark_rows(out.where("kind = 'value'"))[1]
    assert got == rows_of(values)
    timers = out.where("kind = 'timer'").collect()
    assert {r["device"] for r in timers} == {d for d, _, _ in values}
    assert {r["output"] for r in timers} == {jobs.TIMER_MESSAGE % 50}


def test_group_count_avg_stream_equals_batch(spark, odd):
    assert_same_rows(streams.group_count_avg_stream(spark, odd), duck(odd, persons.GROUP_COUNT_AVG_BY_ID_SQL))


def test_running_sum_stream_equals_batch(spark, odd):
    feed = jobs.running_sum_feed(stream_table(spark, odd, "payments"))
    out = run_folder(spark, "test_running_sum_stream")
    drain(to_files(feed, f"{out}/data", f"{out}/cp"))
    assert_same_rows(read_sink(spark, f"{out}/data", feed.schema), duck(odd, payment_jobs.FEED_RUNNING_SUM_SQL))


def _in_parts(spark, root, name, parts):
    """The table as a folder of files in mixed order."""
    at = run_folder(spark, "test_parts")
    table = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    table.repartition(parts).write.parquet(f"{at}/{name}.parquet")
    return at


def test_streams_read_tables_of_several_files(spark, odd):
    at = _in_parts(spark, odd, "counter_lines", 12)
    assert_same_rows(streams.even_and_square_stream(spark, at), duck(odd, streams.EVEN_AND_SQUARE_STREAM_SQL))


def test_no_payment_is_too_late_for_the_running_sum(spark, odd):
    at = _in_parts(spark, odd, "payments", 4)
    feed = jobs.running_sum_feed(stream_table(spark, at, "payments", max_files_per_trigger=1))
    out = run_folder(spark, "test_late_payments")
    drain(to_files(feed, f"{out}/data", f"{out}/cp"))
    counted = read_sink(spark, f"{out}/data", feed.schema).where("rowkind <> '-U'").select("payment_id")
    want = duck(odd, "SELECT DISTINCT payment_id FROM payments WHERE uid IS NOT NULL AND amount IS NOT NULL")
    assert_same_rows(counted, want)


def test_copy_keeps_every_change_in_any_order(spark, odd):
    at = _in_parts(spark, odd, "account_changes", 5)
    changes = stream_table(spark, at, "account_changes", max_files_per_trigger=1)
    copy_stream(spark, valid_changes(changes, "account_id"), f"{at}/copy", f"{at}/cp")
    assert_same_rows(read_loads(spark, f"{at}/copy", ACCOUNT_CHANGES).drop("load_commit"), duck(odd, accounts.CHANGELOG_INGEST_SQL))


def test_replay_is_whole_for_files_in_any_order(spark, odd):
    assert_same_rows(accounts.replay_from_commit(spark, _in_parts(spark, odd, "account_changes", 3)), duck(odd, accounts.REPLAY_FROM_COMMIT_SQL))


def test_live_counts_after_a_stop_and_in_any_order(spark, odd):
    at = run_folder(spark, "test_live_counts")
    table = spark.read.parquet(os.path.join(odd, "account_changes.parquet"))
    for part in table.randomSplit([0.4, 0.6], seed=3):
        part.repartition(2).write.mode("append").parquet(f"{at}/account_changes.parquet")
        # Each round goes on from the checkpoint of the one before.
        changes = valid_changes(stream_table(spark, at, "account_changes", max_files_per_trigger=1), "account_id")
        count_live(changes, f"{at}/commits", f"{at}/cp_commits", "account_id")
        count_live(changes, f"{at}/days", f"{at}/cp_days", "account_id", account_loads.COMMITS_PER_DAY)
    per_commit = read_live_counts(spark, f"{at}/commits").withColumnRenamed("period", "_commit")
    assert_same_rows(per_commit, duck(odd, accounts.LIVE_COUNT_PER_COMMIT_SQL))
    per_day = read_live_counts(spark, f"{at}/days").withColumnRenamed("period", "batch")
    assert_same_rows(per_day, duck(odd, account_loads.COUNT_LIVE_ACCOUNTS_STREAM_SQL))


def test_refreshed_table_is_the_current_state_and_stays_so(spark, odd):
    at, changes = run_folder(spark, "test_refresh"), accounts.changes(spark, odd)
    last = account_loads.refresh_daily(changes, at)[-1]
    table = spark.read.parquet(f"{at}/load={last}")
    again = merge.refresh(table, changes.where(f"_commit > {(last - 1) * account_loads.COMMITS_PER_DAY}"), "account_id", accounts.PAYLOAD)
    want = duck(odd, accounts.MERGE_LAST_ROW_SQL)
    assert_same_rows(table.drop("change"), want)
    assert_same_rows(again.drop("change"), want)


def test_stored_record_keeps_its_age_beside_a_missing_one(spark):
    # Made-up records of one city.
    rows = [(1, 5, "a", None, "x", None, "20261001"), (2, 6, "b", 20, "x", None, "20261001")]
    (stored,) = jobs.last_upper_city(spark.createDataFrame(rows, jobs.PERSON)).collect()
    assert stored.person[:5] == (2, 6, "b", 20, "X") and isinstance(stored.person.age, int)
