"""Stored merges, versions read from them, and history folded step by step, against whole merges and plain Python."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of
from tests.test_loads import files
from tidemark.operators import history, merge
from tidemark.plans import account_versions, accounts
from tidemark.session import run_folder
from tidemark.streaming import versions
from tidemark.streaming.loads import land


@pytest.fixture(scope="module")
def log(spark, odd):
    """All valid changes once, in the order of the log."""
    rows = {r._seq: r for r in accounts.changes(spark, odd).collect()}
    return sorted(rows.values(), key=lambda r: (r._commit, r._seq))


def rules():
    """Rules by the merge that they restate, with its SQL."""
    last = [versions.last_value(c) for c in accounts.PARTIAL_COLS]
    others = [versions.last_value(c) for c in ("gender", "dept", "city", "income", "sum_cnt")]
    groups = [versions.by_version("sg_1", "holder"), versions.by_version("sg_2", "salary"), *others]
    sums = [versions.greatest("salary"), versions.total("sum_cnt"), *map(versions.last_value, ("holder", "dept", "city", "income"))]
    nets = [versions.net("income", "income_sum"), versions.net(F.lit(1), "change_cnt")]
    return [
        ([versions.last_row(*accounts.PAYLOAD)], accounts.MERGE_LAST_ROW_SQL),
        (last, accounts.MERGE_PARTIAL_UPDATE_SQL),
        (groups, accounts.MERGE_SEQUENCE_GROUPS_SQL),
        (sums, accounts.MERGE_AGGREGATE_MAX_SUM_SQL),
        (nets, accounts.MERGE_RETRACTING_SUM_SQL),
    ]


@pytest.mark.parametrize("which", range(5))
def test_stored_merges_equal_whole_ones_at_every_version(spark, odd, which):
    own, sql = rules()[which]
    out, chg = run_folder(spark, "test_merged"), accounts.changes(spark, odd)
    # Loads end within days; the third brings the second once more.
    for n, (a, b) in enumerate([(0, 3000), (3000, 5001), (3000, 5001), (5001, 9000)]):
        land(chg.where(F.col("_commit").between(a + 1, b)), F.lit(n), f"{out}/landed")
        if n != 1:
            table = versions.MergedTable(spark, f"{out}/landed", out, accounts.KEY, own, account_versions.CHANGES, fold=2).refresh()
    assert_same_rows(table.at(), duck(odd, sql))
    top = chg.agg(F.max("_commit")).first()[0]
    for n in (1, 2999, 4320, top):
        upto = sql.replace("account_id IS NOT NULL AND", f"account_id IS NOT NULL AND _commit <= {n} AND", 1)
        assert_same_rows(table.at(n), duck(odd, upto))
    # Only stored rows and the version's own load are read.
    assert not any("load=0" in f or "load=3" in f for f in table.at(4320).inputFiles())
    for n in (0, top + 1):
        with pytest.raises(ValueError):
            table.at(n)


def kept_commits(log):
    """Kept versions, worked out from the commit times one after another."""
    times = {r._commit: r._commit_time for r in log}
    order = sorted(times, reverse=True)
    kept = {c for n, c in enumerate(order, 1) if n <= 3 or (n <= 5 and times[order[0]] - times[c] <= timedelta(seconds=300))}
    tags = {}
    for c in sorted(times):
        tags.setdefault((times[c] - timedelta(minutes=10)).replace(minute=0, second=0, microsecond=0), c)
    return sorted(kept | set(sorted(tags.values())[-90:]))


def test_folded_history_by_one_run_and_by_several(spark, odd, log):
    kept, want = kept_commits(log), {}
    for r in log:
        end = next(k for k in kept if k >= r._commit)
        values = [r[c] for c in accounts.FEED_COLS]
        want[r.account_id, end] = (r.account_id, end, r._seq, "+U" if r.rowkind in ("+I", "+U") else "-D", *values)
    assert rows_of(accounts.compact_history(spark, odd).collect()) == rows_of(want.values())
    assert rows_of(account_versions.compact_history_weekly(spark, odd).collect()) == rows_of(want.values())


def test_folding_leaves_kept_spans_alone(spark, odd):
    out, chg = run_folder(spark, "test_folded"), accounts.changes(spark, odd)
    top = chg.agg(F.max("_commit")).first()[0]
    folded = account_versions.folded_accounts(spark, out)
    for n, part in enumerate([F.col("_commit") <= top - 24, F.col("_commit") > top - 24, F.col("_commit") > top - 24]):
        land(chg.where(part), F.lit(n), f"{out}/landed")
        before, stored = folded.places(n), files(f"{out}/rows")
        rows = folded.refresh(f"{out}/landed")
        after = folded.places(n + 1)
        assert stored.items() <= files(f"{out}/rows").items()
        assert n != 1 or sum(after.get(end) == at for end, at in before.items()) > 50
        assert n != 2 or after == before
        # A kept version reads as before.
        for version in list(after)[:: len(after) // 3]:
            then = merge.last_row(chg.where(F.col("_commit") <= version), "account_id", accounts.FEED_COLS).drop("_commit")
            read = merge.last_row(rows.where(F.col("_commit") <= version), "account_id", accounts.FEED_COLS).drop("_commit")
            assert rows_of(read.collect()) == rows_of(then.collect())


def test_tagged_versions(spark, odd, log):
    commits, tags = {r._commit: r._commit_time for r in log}, {}
    for c in sorted(commits):
        tags.setdefault((commits[c] - timedelta(minutes=10)).replace(minute=0, second=0, microsecond=0), c)
    a, b = (sorted(tags.values())[n - 1] for n in accounts.TAG_POSITIONS)
    named = next(h for h, c in tags.items() if c == a) - timedelta(hours=1)
    assert history.tag_commit(accounts.tags(spark, odd), f"{named:%Y-%m-%d %H}") == a
    for job, after, upto in ((accounts.version_as_of_tag, 0, a), (accounts.incremental_between_tags, a, b)):
        last = {r.account_id: r for r in log if after < r._commit <= upto}
        live = [r for r in last.values() if r.rowkind in ("+I", "+U")]
        want = [(r.account_id, r._commit, r._seq, *[r[c] for c in accounts.PAYLOAD]) for r in live]
        assert want and rows_of(job(spark, odd).collect()) == rows_of(want)
