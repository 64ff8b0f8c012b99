"""Jobs that follow a table load by load: stopped, restarted and repeated, they give what one run gives."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tidemark.operators import history, merge
from tidemark.plans import account_loads, accounts, cdc, payments
from tidemark.session import run_folder
from tidemark.streaming.loads import KeyedRows, land


def in_two_runs(spark, odd, job, start=0):
    """``job`` after the first half of the loads and again after the second, from one checkpoint."""
    out = run_folder(spark, "test_loads")
    changes = accounts.changes(spark, odd)
    for part in ("_commit <= 4608", "_commit > 4608"):
        accounts.land_changes(changes.where(part), f"{out}/landed", start)
        result = job(spark, f"{out}/landed", out)
    return out, result


def test_followed_table_after_a_restart(spark, odd):
    _, images = in_two_runs(spark, odd, lambda *a: accounts.follow_table(*a, accounts.REPLAY_FROM), accounts.REPLAY_FROM)
    assert_same_rows(images, duck(odd, accounts.FOLLOW_TABLE_STREAM_SQL))


def test_live_count_after_a_restart(spark, odd):
    _, counts = in_two_runs(spark, odd, account_loads.follow_live_count)
    assert_same_rows(counts, duck(odd, account_loads.COUNT_LIVE_ACCOUNTS_STREAM_SQL))


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_table_by_day_keeps_untouched_days_and_stands_repeats(spark, odd):
    out, report = in_two_runs(spark, odd, account_loads.follow_by_day)
    assert_same_rows(report, duck(odd, account_loads.REFRESH_ACCOUNTS_BY_DAY_SQL))
    table, want = account_loads.account_table(spark, f"{out}/table"), duck(odd, accounts.MERGE_LAST_ROW_SQL)
    batches = len(os.listdir(f"{out}/table/days"))
    before = table.days(batches)
    assert_same_rows(table.rows(before).select(want[0]), want)
    # A load of one account touches its old and its new day alone; repeating it changes nothing.
    row = table.rows(before).where(f"dt = '{min(before)}'").first()
    moved = table.rows(before).where(f"account_id = {row.account_id}")
    moved = moved.withColumns({"rowkind": F.lit("+U"), "dt": F.lit(max(before)), "_commit": F.lit(9999)})
    stored = files(f"{out}/table/rows")
    for _ in range(2):
        table.upsert(moved, batches, 99)
        after = table.days(batches + 1)
        assert {d for d in before.keys() | after.keys() if before.get(d) != after.get(d)} == {min(before), max(before)}
        assert stored.items() <= files(f"{out}/table/rows").items()
        assert [r.dt for r in table.rows(after).where(f"account_id = {row.account_id}").collect()] == [max(before)]
        assert table.rows(after).count() == len(want[1]) == sum(n for _, n in after.values())


@pytest.mark.parametrize("fold", [2, 16])
def test_kept_rows_fold(spark, fold):
    merged = {"most": F.max("most"), "total": F.sum("total")}
    kept = KeyedRows(spark, run_folder(spark, "test_kept"), ["k"], merged, "k string, most int, total bigint", fold)
    rows = [[("a", 1, 1), (None, 5, 5)], [], [("a", 3, 3)], [(None, 2, 2), ("b", 7, 7)], [("a", 2, 2)]]
    for n, own in enumerate(rows):
        for _ in range(2):  # a repeated batch replaces what it wrote
            kept.keep(n, spark.createDataFrame(own, kept.schema))
    assert {tuple(r) for r in kept.before(5).collect()} == {("a", 3, 6), (None, 5, 7), ("b", 7, 7)}
    keys = spark.createDataFrame([(None,), ("b",)], "k string")
    assert {tuple(r) for r in kept.before(4, of=keys).collect()} == {(None, 5, 7), ("b", 7, 7)}
    assert kept.before(0).count() == 0


def test_running_sum_load_by_load_equals_the_batch_feed(spark, odd):
    out, pay = run_folder(spark, "test_sums"), spark.read.parquet(f"{odd}/payments.parquet")
    for part in ("ingest_ts < '2026-10-12'", "ingest_ts >= '2026-10-12'"):
        payments.land_payments(pay.where(part).repartition(3), f"{out}/landed")
        feed = payments.follow_running_sum(spark, f"{out}/landed", out)
    assert_same_rows(feed, duck(odd, payments.FEED_RUNNING_SUM_SQL))


def test_products_in_any_order_of_landing(spark, odd):
    raw = spark.read.parquet(f"{odd}/cdc_raw.parquet").where("topic like '%products'")
    last = {}
    for r in cdc.cdc_products_changelog(spark, odd).collect():
        at = (r.file, r.pos, r.row, r.image == "after")
        if r.id not in last or last[r.id][0] < at:
            last[r.id] = (at, r)
    want = {(i, r.rowkind in ("-U", "-D"), r.name, r.description, r.weight, *at[:3]) for i, (at, r) in last.items()}
    assert {tuple(r) for r in cdc.cdc_products_with_deleted(spark, odd).collect()} == want
    live = {tuple(r) for r in cdc.cdc_products_mirror(spark, odd).collect()}
    assert {(i, *rest[:3]) for i, deleted, *rest in want if not deleted} == live
    # Events land in mixed order, some of them twice, and the job is stopped in between.
    out = run_folder(spark, "test_products")
    for n, part in enumerate([*raw.randomSplit([1.0, 1.0, 1.0], seed=7), raw.sample(0.2, seed=7)]):
        land(part, F.lit(n), f"{out}/landed")
        if n != 1:
            found = cdc.follow_products(spark, f"{out}/landed", out)
    assert {tuple(r) for r in found.collect()} == want


def test_stock_changes_see_the_product_of_their_moment(spark, odd):
    states = sorted(
        ((r.file, r.pos, r.row, r.image == "after"), r.id, r) for r in cdc.cdc_products_changelog(spark, odd).collect() if r.id is not None
    )
    events = {}
    for r in spark.read.parquet(f"{odd}/cdc_raw.parquet").where("topic like '%stock_levels' and payload is not null").collect():
        try:
            e = json.loads(r.payload)
        except ValueError:
            continue
        if isinstance(e, dict) and e.get("op") in ("c", "r", "u"):
            events[e["source"]["file"], e["source"]["pos"], e["source"]["row"]] = e["after"]
    want = set()
    for at, s in events.items():
        before = [r for place, i, r in states if i == s["product_id"] and place[:3] <= at]
        known = bool(before) and before[-1].rowkind in ("+I", "+U")
        product = (before[-1].name, before[-1].weight) if known else (None, None)
        want.add((*at, s["id"], s["product_id"], s["warehouse"], s["qty"], known, *product))
    got = cdc.stock_changes_with_product(spark, odd).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len({w[7] for w in want}) == 2


def test_undone_table_is_that_of_the_version(spark, odd):
    chg = accounts.changes(spark, odd)
    for n in (0, accounts.VERSION):
        undone = chg.unionByName(history.undo_changes(chg, "account_id", accounts.PAYLOAD, n), allowMissingColumns=True)
        now, then = (
            {(r.account_id, *r[3:]) for r in table.collect()}
            for table in (merge.last_row(undone, "account_id", accounts.PAYLOAD), merge.last_row(chg.where(f"_commit <= {n}"), "account_id", accounts.PAYLOAD))
        )
        assert now == then
        assert undone.groupBy("_seq").agg(F.countDistinct("account_id").alias("n")).where("n > 1").isEmpty()
