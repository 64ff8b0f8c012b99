"""Jobs over the keyed account change table (``account_changes``).

Every job reads the landed change rows with their declared schema, keeps the valid
ones (a key and an exact change kind) and answers one question about the keyed
table they describe: its current state under a merge policy, its change feeds, its
history, tags and retention, and its compaction. Each ``*_SQL`` constant states the
same result in plain SQL over a view named ``account_changes``; the tests run it
with DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import feeds, history, merge
from tidemark.operators.changes import distinct_changes, is_add, quarantine, valid_changes
from tidemark.session import run_folder
from tidemark.sources.tables import read_table, stream_table
from tidemark.streaming.loads import KeyedRows, follow, land, outcome
from tidemark.streaming.tables import copy_stream, read_loads, read_refined, refine_stream

KEY = "account_id"
# Every payload column of the account table, in table order.
PAYLOAD = ["holder", "gender", "dept", "city", "income", "salary", "sum_cnt", "sg_1", "sg_2", "dt", "op_ts", "note"]
# The payload columns carried by feeds and the audit log.
FEED_COLS = ["holder", "dept", "city", "income", "salary", "sum_cnt"]
FEED_TYPES = "holder string, dept string, city string, income double, salary bigint, sum_cnt int"

VERSION = 4320
REPLAY_FROM = 4000
INCREMENTAL_RANGE = (4032, 4320)
TAG_DELAY_SECONDS = 600
TAGS_KEPT = 90
TAG_POSITIONS = (100, 106)
SNAPSHOTS_MIN, SNAPSHOTS_MAX, SNAPSHOT_AGE_SECONDS = 3, 5, 300
COMPACTION_EVERY = 3

# Shared by the result SQL: the distinct valid change rows.
VALID_ROWS_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM account_changes
  WHERE account_id IS NOT NULL AND rowkind IN ('+I', '-U', '+U', '-D')
)
"""
_LAST_SQL = """
, last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _commit DESC, _seq DESC) AS rn FROM v
  ) t WHERE rn = 1 AND rowkind IN ('+I', '+U')
)
"""


def changes(spark: SparkSession, root: str) -> DataFrame:
    """Valid account change rows (copies not yet collapsed)."""
    return valid_changes(read_table(spark, root, "account_changes"), KEY)


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    return distinct_changes(changes(spark, root))


# ---------------------------------------------------------------- current state


def merge_last_row(spark: SparkSession, root: str) -> DataFrame:
    """Current state: the last change per account wins; a final retraction removes it."""
    return merge.last_row(changes(spark, root), KEY, PAYLOAD)


MERGE_LAST_ROW_SQL = VALID_ROWS_SQL + _LAST_SQL + f"SELECT account_id, _commit, _seq, {', '.join(PAYLOAD)} FROM last"


def merge_first_row(spark: SparkSession, root: str) -> DataFrame:
    """First-row table: the first add per account, later changes ignored."""
    return merge.first_row(changes(spark, root), KEY, PAYLOAD)


MERGE_FIRST_ROW_SQL = VALID_ROWS_SQL + f"""
SELECT account_id, _commit, _seq, {', '.join(PAYLOAD)} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _commit, _seq) AS rn
  FROM v WHERE rowkind IN ('+I', '+U')
) t WHERE rn = 1
"""

PARTIAL_COLS = ["holder", "gender", "dept", "city", "income", "salary", "sum_cnt", "note"]


def merge_partial_update(spark: SparkSession, root: str) -> DataFrame:
    """Partial-update table: each column keeps its latest non-null value over adds."""
    return merge.partial_update(changes(spark, root), KEY, PARTIAL_COLS)


MERGE_PARTIAL_UPDATE_SQL = VALID_ROWS_SQL + "SELECT account_id, " + ", ".join(
    f"arg_max({c}, (_commit, _seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in PARTIAL_COLS
) + " FROM v WHERE rowkind IN ('+I', '+U') GROUP BY account_id"


def merge_sequence_groups(spark: SparkSession, root: str) -> DataFrame:
    """Partial update with column groups: sg_1 governs holder, sg_2 governs salary."""
    return merge.sequence_groups(
        changes(spark, root), KEY, {"sg_1": ["holder"], "sg_2": ["salary"]}, ["gender", "dept", "city", "income", "sum_cnt"]
    )


MERGE_SEQUENCE_GROUPS_SQL = VALID_ROWS_SQL + """
, a AS (SELECT * FROM v WHERE rowkind IN ('+I', '+U'))
, g1 AS (SELECT account_id, holder, sg_1 FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY sg_1 DESC, _commit DESC, _seq DESC) rn
    FROM a WHERE sg_1 IS NOT NULL) t WHERE rn = 1)
, g2 AS (SELECT account_id, salary, sg_2 FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY sg_2 DESC, _commit DESC, _seq DESC) rn
    FROM a WHERE sg_2 IS NOT NULL) t WHERE rn = 1)
, o AS (SELECT account_id,
    arg_max(gender, (_commit, _seq)) FILTER (WHERE gender IS NOT NULL) AS gender,
    arg_max(dept, (_commit, _seq)) FILTER (WHERE dept IS NOT NULL) AS dept,
    arg_max(city, (_commit, _seq)) FILTER (WHERE city IS NOT NULL) AS city,
    arg_max(income, (_commit, _seq)) FILTER (WHERE income IS NOT NULL) AS income,
    arg_max(sum_cnt, (_commit, _seq)) FILTER (WHERE sum_cnt IS NOT NULL) AS sum_cnt
  FROM a GROUP BY account_id)
SELECT o.account_id, g1.holder, g1.sg_1, g2.salary, g2.sg_2, o.gender, o.dept, o.city, o.income, o.sum_cnt
FROM o LEFT JOIN g1 USING (account_id) LEFT JOIN g2 USING (account_id)
"""


def merge_aggregate_max_sum(spark: SparkSession, root: str) -> DataFrame:
    """Aggregating table: maximum salary, summed counter, other columns latest non-null."""
    return merge.aggregate(
        changes(spark, root), KEY, max_cols=["salary"], sum_cols=["sum_cnt"], latest_cols=["holder", "dept", "city", "income"]
    )


MERGE_AGGREGATE_MAX_SUM_SQL = VALID_ROWS_SQL + """
SELECT account_id, max(salary) AS salary, CAST(sum(sum_cnt) AS BIGINT) AS sum_cnt,
  arg_max(holder, (_commit, _seq)) FILTER (WHERE holder IS NOT NULL) AS holder,
  arg_max(dept, (_commit, _seq)) FILTER (WHERE dept IS NOT NULL) AS dept,
  arg_max(city, (_commit, _seq)) FILTER (WHERE city IS NOT NULL) AS city,
  arg_max(income, (_commit, _seq)) FILTER (WHERE income IS NOT NULL) AS income
FROM v WHERE rowkind IN ('+I', '+U') GROUP BY account_id
"""


def merge_retracting_sum(spark: SparkSession, root: str) -> DataFrame:
    """Aggregating table over the full stream: income and row count, retractions subtracted."""
    return merge.retracting_sum(changes(spark, root), KEY, "income")


MERGE_RETRACTING_SUM_SQL = VALID_ROWS_SQL + """
SELECT account_id,
  coalesce(sum(CASE WHEN rowkind IN ('+I', '+U') THEN income ELSE -income END), 0.0) AS income_sum,
  CAST(sum(CASE WHEN rowkind IN ('+I', '+U') THEN 1 ELSE -1 END) AS BIGINT) AS change_cnt
FROM v GROUP BY account_id
"""


def count_live_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the current last-row table."""
    return merge.last_row(changes(spark, root), KEY, []).agg(F.count(F.lit(1)).alias("live_accounts"))


COUNT_LIVE_ACCOUNTS_SQL = VALID_ROWS_SQL + _LAST_SQL + "SELECT CAST(count(*) AS BIGINT) AS live_accounts FROM last"


def live_income_by_dept(spark: SparkSession, root: str) -> DataFrame:
    """What the live accounts are worth per department: count and total income."""
    live = merge.last_row(changes(spark, root), KEY, ["dept", "income"])
    return live.groupBy("dept").agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("income").alias("income_sum"))


LIVE_INCOME_BY_DEPT_SQL = VALID_ROWS_SQL + _LAST_SQL + """
SELECT dept, CAST(count(*) AS BIGINT) AS n_accounts, sum(income) AS income_sum FROM last GROUP BY dept
"""


def live_count_per_commit(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts after each commit, from signed transitions of the net change feed."""
    net = feeds.net_changes(changes(spark, root), KEY, [])
    present = is_add()
    before = F.coalesce(F.lag(present).over(Window.partitionBy(KEY).orderBy("_commit")), F.lit(False))
    delta = F.when(present & ~before, 1).when(~present & before, -1).otherwise(0)
    per_commit = net.select("_commit", delta.alias("d")).groupBy("_commit").agg(F.sum("d").alias("d"))
    run = Window.orderBy("_commit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_commit.select("_commit", F.sum("d").over(run).cast("bigint").alias("live_accounts"))


LIVE_COUNT_PER_COMMIT_SQL = VALID_ROWS_SQL + """
, c AS (SELECT DISTINCT _commit FROM v)
, lastc AS (
  SELECT account_id, _commit, rowkind FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, _commit ORDER BY _seq DESC) rn FROM v) t WHERE rn = 1)
SELECT c._commit, CAST(count(DISTINCT CASE WHEN l.rowkind IN ('+I', '+U') THEN l.account_id END) AS BIGINT) AS live_accounts
FROM c LEFT JOIN (
  SELECT c2._commit AS at, x.account_id, x.rowkind
  FROM c c2 JOIN lastc x ON x._commit <= c2._commit
  QUALIFY row_number() OVER (PARTITION BY c2._commit, x.account_id ORDER BY x._commit DESC) = 1
) l ON l.at = c._commit
GROUP BY c._commit
"""


# ---------------------------------------------------------------- audit log


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Every retained change row once, with its change kind."""
    return _distinct(spark, root).select("rowkind", KEY, "_commit", "_seq", *FEED_COLS)


AUDIT_LOG_SQL = VALID_ROWS_SQL + f"SELECT rowkind, account_id, _commit, _seq, {', '.join(FEED_COLS)} FROM v"


def audit_non_inserts(spark: SparkSession, root: str) -> DataFrame:
    """The audit log without plain inserts: updates and deletes."""
    # Copies of a change agree in every column, so the filter can go before they are collapsed.
    rows = distinct_changes(changes(spark, root).where(F.col("rowkind") != "+I"))
    return rows.select("rowkind", KEY, "_commit", "_seq", *FEED_COLS)


AUDIT_NON_INSERTS_SQL = AUDIT_LOG_SQL + " WHERE rowkind <> '+I'"


def audit_count_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows per account, most changed first."""
    return (
        _distinct(spark, root)
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col(KEY).asc())
    )


AUDIT_COUNT_BY_KEY_SQL = VALID_ROWS_SQL + """
SELECT account_id, CAST(count(*) AS BIGINT) AS cnt FROM v GROUP BY account_id ORDER BY cnt DESC, account_id
"""


# ---------------------------------------------------------------- change feeds


def feed_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Net upsert or delete of each account in each commit, without before-images."""
    return feeds.net_changes(changes(spark, root), KEY, FEED_COLS)


FEED_NET_CHANGES_SQL = VALID_ROWS_SQL + f"""
SELECT account_id, _commit, _seq, CASE WHEN rowkind IN ('+I', '+U') THEN '+U' ELSE '-D' END AS rowkind,
  {', '.join(FEED_COLS)}
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, _commit ORDER BY _seq DESC) rn FROM v) t WHERE rn = 1
"""


def feed_input_passthrough(spark: SparkSession, root: str) -> DataFrame:
    """The input changes, unmerged; the same for every merge policy."""
    return feeds.input_passthrough(changes(spark, root), [KEY, *FEED_COLS])


FEED_INPUT_PASSTHROUGH_SQL = VALID_ROWS_SQL + f"SELECT _seq, _commit, rowkind, account_id, {', '.join(FEED_COLS)} FROM v"


def feed_lookup_last_row(spark: SparkSession, root: str) -> DataFrame:
    """Before and after images of the last-row table at every commit."""
    return feeds.lookup_last_row(changes(spark, root), KEY, FEED_COLS)


_COLS = ", ".join(FEED_COLS)
_PREV = ", ".join(f"p_{c}" for c in FEED_COLS)
FEED_LOOKUP_LAST_ROW_SQL = VALID_ROWS_SQL + f"""
, lc AS (
  SELECT account_id, _commit, rowkind IN ('+I', '+U') AS present, {_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, _commit ORDER BY _seq DESC) rn FROM v) t WHERE rn = 1)
, t AS (
  SELECT *, lag(present) OVER w AS p_present,
    {', '.join(f'lag({c}) OVER w AS p_{c}' for c in FEED_COLS)}
  FROM lc WINDOW w AS (PARTITION BY account_id ORDER BY _commit))
SELECT account_id, _commit, '+I' AS rowkind, {_COLS} FROM t WHERE present AND NOT coalesce(p_present, false)
UNION ALL SELECT account_id, _commit, '-U', {_PREV} FROM t WHERE present AND p_present
UNION ALL SELECT account_id, _commit, '+U', {_COLS} FROM t WHERE present AND p_present
UNION ALL SELECT account_id, _commit, '-D', {_PREV} FROM t WHERE NOT present AND p_present
"""


def feed_lookup_first_row(spark: SparkSession, root: str) -> DataFrame:
    """Feed of the first-row table: one insert per account at its first add."""
    return feeds.lookup_first_row(changes(spark, root), KEY, FEED_COLS)


FEED_LOOKUP_FIRST_ROW_SQL = VALID_ROWS_SQL + f"""
SELECT account_id, _commit, '+I' AS rowkind, {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _commit, _seq) rn
  FROM v WHERE rowkind IN ('+I', '+U')) t WHERE rn = 1
"""


def feed_lookup_partial_update(spark: SparkSession, root: str) -> DataFrame:
    """Before and after images of the partial-update table at every commit with adds."""
    return feeds.lookup_partial_update(changes(spark, root), KEY, FEED_COLS)


_PARTIAL_STATE = ", ".join(
    f"(SELECT arg_max(x.{c}, (x._commit, x._seq)) FROM a x WHERE x.account_id = k.account_id AND x._commit <= k._commit AND x.{c} IS NOT NULL) AS {c}"
    for c in FEED_COLS
)
FEED_LOOKUP_PARTIAL_UPDATE_SQL = VALID_ROWS_SQL + f"""
, a AS (SELECT * FROM v WHERE rowkind IN ('+I', '+U'))
, k AS (SELECT DISTINCT account_id, _commit FROM a)
, s AS (SELECT k.account_id, k._commit, {_PARTIAL_STATE} FROM k)
, t AS (SELECT *, row_number() OVER w AS n, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in FEED_COLS)}
  FROM s WINDOW w AS (PARTITION BY account_id ORDER BY _commit))
SELECT account_id, _commit, '+I' AS rowkind, {_COLS} FROM t WHERE n = 1
UNION ALL SELECT account_id, _commit, '-U', {_PREV} FROM t WHERE n > 1
UNION ALL SELECT account_id, _commit, '+U', {_COLS} FROM t WHERE n > 1
"""


AGG_COLS = ["salary", "sum_cnt", "holder", "dept", "city", "income"]


def feed_lookup_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Before and after images of the aggregating table (max salary, summed counter)."""
    return feeds.lookup_aggregate(
        changes(spark, root), KEY, max_cols=["salary"], sum_cols=["sum_cnt"], latest_cols=["holder", "dept", "city", "income"]
    )


_AGG_STATE = ", ".join(
    [
        "(SELECT max(x.salary) FROM a x WHERE x.account_id = k.account_id AND x._commit <= k._commit) AS salary",
        "(SELECT CAST(sum(x.sum_cnt) AS BIGINT) FROM a x WHERE x.account_id = k.account_id AND x._commit <= k._commit) AS sum_cnt",
    ]
    + [
        f"(SELECT arg_max(x.{c}, (x._commit, x._seq)) FROM a x WHERE x.account_id = k.account_id AND x._commit <= k._commit AND x.{c} IS NOT NULL) AS {c}"
        for c in ["holder", "dept", "city", "income"]
    ]
)
_ACOLS = ", ".join(AGG_COLS)
_APREV = ", ".join(f"p_{c}" for c in AGG_COLS)
FEED_LOOKUP_AGGREGATE_SQL = VALID_ROWS_SQL + f"""
, a AS (SELECT * FROM v WHERE rowkind IN ('+I', '+U'))
, k AS (SELECT DISTINCT account_id, _commit FROM a)
, s AS (SELECT k.account_id, k._commit, {_AGG_STATE} FROM k)
, t AS (SELECT *, row_number() OVER w AS n, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in AGG_COLS)}
  FROM s WINDOW w AS (PARTITION BY account_id ORDER BY _commit))
SELECT account_id, _commit, '+I' AS rowkind, {_ACOLS} FROM t WHERE n = 1
UNION ALL SELECT account_id, _commit, '-U', {_APREV} FROM t WHERE n > 1
UNION ALL SELECT account_id, _commit, '+U', {_ACOLS} FROM t WHERE n > 1
"""


def feed_full_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Retracting-sum feed emitted only at full compactions, every three commits."""
    chg = changes(spark, root)
    last = chg.agg(F.max("_commit")).first()[0] or 0
    return feeds.full_compaction(chg, KEY, int(last), COMPACTION_EVERY, "income")


FEED_FULL_COMPACTION_SQL = VALID_ROWS_SQL + """
, w AS (
  SELECT account_id, CAST(ceil(_commit / 3.0) AS BIGINT) AS compaction_window,
    coalesce(sum(CASE WHEN rowkind IN ('+I', '+U') THEN income ELSE -income END), 0.0) AS s,
    sum(CASE WHEN rowkind IN ('+I', '+U') THEN 1 ELSE -1 END) AS c
  FROM v GROUP BY 1, 2)
, r AS (
  SELECT account_id, compaction_window,
    sum(s) OVER x AS income_sum, CAST(sum(c) OVER x AS BIGINT) AS change_cnt
  FROM w WHERE compaction_window <= (SELECT max(_commit) FROM v) // 3
  WINDOW x AS (PARTITION BY account_id ORDER BY compaction_window ROWS UNBOUNDED PRECEDING))
, t AS (SELECT *, lag(income_sum) OVER y AS p_s, lag(change_cnt) OVER y AS p_c, row_number() OVER y AS n
  FROM r WINDOW y AS (PARTITION BY account_id ORDER BY compaction_window))
SELECT account_id, compaction_window, '+I' AS rowkind, income_sum, change_cnt FROM t WHERE n = 1
UNION ALL SELECT account_id, compaction_window, '-U', p_s, p_c FROM t WHERE n > 1
UNION ALL SELECT account_id, compaction_window, '+U', income_sum, change_cnt FROM t WHERE n > 1
"""


# ---------------------------------------------------------------- history and time travel


def version_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The last-row table as it stood at commit 4320."""
    chg = changes(spark, root)
    history.check_version(chg, VERSION)
    return history.version_as_of(chg, KEY, PAYLOAD, VERSION)


VERSION_AS_OF_SQL = MERGE_LAST_ROW_SQL.replace(
    "rowkind IN ('+I', '-U', '+U', '-D')", f"rowkind IN ('+I', '-U', '+U', '-D') AND _commit <= {VERSION}"
)


def undo_to_version(spark: SparkSession, root: str) -> DataFrame:
    """Take the account table back to commit 4320 by one more commit, appended to a copy of its history."""
    path, chg = f"{run_folder(spark, 'undo_to_version')}/history", changes(spark, root)
    chg.write.parquet(path)
    history.undo_changes(chg, KEY, PAYLOAD, VERSION).write.mode("append").parquet(path)
    table = spark.read.schema(chg.schema).parquet(path)
    return table.where(F.col("_commit") > (chg.agg(F.max("_commit")).first()[0] or 0)).select("_commit", KEY, "rowkind", *PAYLOAD)


UNDO_TO_VERSION_SQL = VALID_ROWS_SQL + f"""
, s AS (
  SELECT account_id, {{p}} AS p, arg_max(rowkind, (_commit, _seq)) FILTER (WHERE _commit <= {VERSION}) IN ('+I', '+U') AS was,
    arg_max(rowkind, (_commit, _seq)) IN ('+I', '+U') AS live,
    arg_max(p, (_commit, _seq)) FILTER (WHERE _commit <= {VERSION}) AS old, arg_max(p, (_commit, _seq)) AS now
  FROM (SELECT *, {{p}} AS p FROM v) GROUP BY account_id)
, r AS (
  SELECT account_id, '+I' AS rowkind, old AS x FROM s WHERE coalesce(was, false) AND NOT live
  UNION ALL SELECT account_id, '-D', now FROM s WHERE NOT coalesce(was, false) AND live
  UNION ALL SELECT account_id, '-U', now FROM s WHERE was AND live AND old IS DISTINCT FROM now
  UNION ALL SELECT account_id, '+U', old FROM s WHERE was AND live AND old IS DISTINCT FROM now)
SELECT (SELECT max(_commit) + 1 FROM v) AS _commit, account_id, rowkind, {', '.join(f'x.{c} AS {c}' for c in PAYLOAD)} FROM r
""".replace("{p} AS p, arg", "arg").replace("{p}", "struct_pack(" + ", ".join(f"{c} := {c}" for c in PAYLOAD) + ")")


def incremental_between_commits(spark: SparkSession, root: str) -> DataFrame:
    """Accounts changed in commits (4032, 4320], merged over that range; deletes hidden."""
    a, b = INCREMENTAL_RANGE
    return history.incremental(changes(spark, root), KEY, PAYLOAD, a, b)


INCREMENTAL_BETWEEN_COMMITS_SQL = MERGE_LAST_ROW_SQL.replace(
    "rowkind IN ('+I', '-U', '+U', '-D')",
    f"rowkind IN ('+I', '-U', '+U', '-D') AND _commit > {INCREMENTAL_RANGE[0]} AND _commit <= {INCREMENTAL_RANGE[1]}",
)


def tags(spark: SparkSession, root: str) -> DataFrame:
    return history.auto_tags(history.commit_list(changes(spark, root)), TAG_DELAY_SECONDS)


def hourly_auto_tags(spark: SparkSession, root: str) -> DataFrame:
    """One tag per hour of processing time, after a ten-minute delay, on the hour's first commit."""
    return tags(spark, root)


_TAGS_SQL = """
, cl AS (SELECT _commit, max(_commit_time) AS _commit_time FROM v GROUP BY _commit)
, th AS (SELECT *, date_trunc('hour', timezone('UTC', _commit_time) - INTERVAL 10 MINUTE) - INTERVAL 1 HOUR AS h FROM cl)
, tags AS (
  SELECT strftime(h, '%Y-%m-%d %H') AS tag_name, _commit, _commit_time FROM (
    SELECT *, row_number() OVER (PARTITION BY h ORDER BY _commit) rn FROM th) t WHERE rn = 1)
"""
HOURLY_AUTO_TAGS_SQL = VALID_ROWS_SQL + _TAGS_SQL + "SELECT tag_name, _commit, _commit_time FROM tags"


def tag_list(spark: SparkSession, root: str) -> DataFrame:
    """Tags with their commit, commit time and the table's row total at that commit."""
    snaps = history.snapshot_list(_distinct(spark, root)).select("_commit", "total_rows")
    return tags(spark, root).join(snaps, "_commit").select("tag_name", "_commit", "_commit_time", "total_rows").orderBy("_commit_time")


TAG_LIST_SQL = VALID_ROWS_SQL + _TAGS_SQL + """
SELECT tag_name, _commit, _commit_time, (SELECT CAST(count(*) AS BIGINT) FROM v WHERE v._commit <= tags._commit) AS total_rows
FROM tags ORDER BY _commit_time
"""


def tag_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each hourly tag holds all changes of its hour, and from which tag on they are all in."""
    return history.tag_completeness(tags(spark, root), _distinct(spark, root))


TAG_COMPLETENESS_SQL = VALID_ROWS_SQL + _TAGS_SQL + """
, c AS (
  SELECT tag_name, t._commit, count(v._seq) FILTER (WHERE v._commit <= t._commit) AS in_time,
    count(v._seq) FILTER (WHERE v._commit > t._commit) AS late, greatest(max(v._commit), t._commit) AS needed
  FROM tags t LEFT JOIN v ON strftime(timezone('UTC', v.op_ts), '%Y-%m-%d %H') = tag_name GROUP BY tag_name, t._commit)
SELECT tag_name, _commit, in_time, late, (SELECT min(tag_name) FROM tags n WHERE n._commit >= c.needed) AS complete_from FROM c
"""


def tag_retention(spark: SparkSession, root: str) -> DataFrame:
    """The 90 newest tags."""
    return history.tag_retention(tags(spark, root), TAGS_KEPT)


TAG_RETENTION_SQL = VALID_ROWS_SQL + _TAGS_SQL + f"SELECT tag_name, _commit, _commit_time FROM tags ORDER BY _commit DESC LIMIT {TAGS_KEPT}"


def version_as_of_tag(spark: SparkSession, root: str) -> DataFrame:
    """The last-row table as it stood at the 100th hourly tag."""
    chg = changes(spark, root)
    _, commit = history.nth_tag(history.auto_tags(history.commit_list(chg), TAG_DELAY_SECONDS), TAG_POSITIONS[0])
    return history.version_as_of(chg, KEY, PAYLOAD, commit)


def incremental_between_tags(spark: SparkSession, root: str) -> DataFrame:
    """Accounts changed between the 100th and the 106th hourly tag; deletes hidden."""
    chg = changes(spark, root)
    tag_df = history.auto_tags(history.commit_list(chg), TAG_DELAY_SECONDS)
    _, a = history.nth_tag(tag_df, TAG_POSITIONS[0])
    _, b = history.nth_tag(tag_df, TAG_POSITIONS[1])
    return history.incremental(chg, KEY, PAYLOAD, a, b)


def snapshot_list(spark: SparkSession, root: str) -> DataFrame:
    """One row per version with its time, row counts and running total."""
    return history.snapshot_list(_distinct(spark, root))


SNAPSHOT_LIST_SQL = VALID_ROWS_SQL + """
SELECT _commit, max(_commit_time) AS _commit_time, CAST(count(*) AS BIGINT) AS delta_rows,
  CAST(count(*) FILTER (WHERE rowkind IN ('+I', '+U')) AS BIGINT) AS adds,
  CAST(count(*) FILTER (WHERE rowkind IN ('-U', '-D')) AS BIGINT) AS retractions,
  CAST(sum(count(*)) OVER (ORDER BY _commit) AS BIGINT) AS total_rows
FROM v GROUP BY _commit
"""


def snapshot_retention(spark: SparkSession, root: str) -> DataFrame:
    """Which versions to keep: newest 3, and up to 5 no older than 300 seconds."""
    commits = history.commit_list(changes(spark, root))
    return history.snapshot_retention(commits, SNAPSHOTS_MIN, SNAPSHOTS_MAX, SNAPSHOT_AGE_SECONDS)


SNAPSHOT_RETENTION_SQL = VALID_ROWS_SQL + """
, cl AS (SELECT _commit, max(_commit_time) AS _commit_time FROM v GROUP BY _commit)
, r AS (SELECT *, CAST(row_number() OVER (ORDER BY _commit DESC) AS BIGINT) AS newest_rank FROM cl)
SELECT _commit, _commit_time, newest_rank,
  newest_rank <= 3 OR (newest_rank <= 5 AND (SELECT max(_commit_time) FROM cl) - _commit_time <= INTERVAL 300 SECOND) AS keep
FROM r
"""


def kept_versions(commits: DataFrame) -> DataFrame:
    """``_commit`` of the versions that stay readable: the newest ones and those of the newest tags."""
    newest = history.snapshot_retention(commits, SNAPSHOTS_MIN, SNAPSHOTS_MAX, SNAPSHOT_AGE_SECONDS).where("keep")
    tagged = history.tag_retention(history.auto_tags(commits, TAG_DELAY_SECONDS), TAGS_KEPT)
    return newest.select("_commit").union(tagged.select("_commit")).distinct()


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Fold away expired versions; kept versions (retained snapshots and tags) read the same.

    The compacted change table is written to a new location and read back.
    """
    chg = changes(spark, root)
    commits = history.commit_list(chg)
    marked = commits.join(kept_versions(commits).withColumn("keep", F.lit(True)), "_commit", "left")
    spans = history.span_ends(marked, F.coalesce(F.col("keep"), F.lit(False)))
    folded = history.fold_spans(chg, KEY, FEED_COLS, spans)
    out = run_folder(spark, "compact_history")
    # Rebalanced on the span end: one writer per span, and adaptive execution splits
    # the oldest span, which holds most accounts, over several tasks.
    folded.hint("rebalance", "_commit").write.mode("overwrite").partitionBy("_commit").parquet(out)
    schema = f"account_id bigint, _seq bigint, rowkind string, {FEED_TYPES}, _commit bigint"
    return spark.read.schema(schema).parquet(out).select(KEY, "_commit", "_seq", "rowkind", *FEED_COLS)


def hourly_incremental_export(spark: SparkSession, root: str) -> DataFrame:
    """For every pair of consecutive hourly tags, the accounts changed between them, deletes included.

    Written as one folder per tag for downstream hourly loads, then read back.
    """
    chg = changes(spark, root)
    commits = history.commit_list(chg)
    tag_df = history.auto_tags(commits, TAG_DELAY_SECONDS)
    marked = commits.join(tag_df.select("_commit", F.lit(True).alias("keep")), "_commit", "left")
    spans = history.span_ends(marked, F.coalesce(F.col("keep"), F.lit(False)))
    folded = history.fold_spans(chg, KEY, FEED_COLS, spans)
    named = folded.join(tag_df.select(F.col("_commit"), "tag_name"), "_commit")
    out = run_folder(spark, "hourly_incremental_export")
    named.drop("_commit", "_seq").hint("rebalance", "tag_name").write.mode("overwrite").partitionBy("tag_name").parquet(out)
    schema = f"account_id bigint, rowkind string, {FEED_TYPES}, tag_name string"
    return spark.read.schema(schema).parquet(out).select("tag_name", KEY, "rowkind", *FEED_COLS)


HOURLY_INCREMENTAL_EXPORT_SQL = VALID_ROWS_SQL + _TAGS_SQL + f"""
, sp AS (SELECT tag_name, _commit AS ct, coalesce(lag(_commit) OVER (ORDER BY _commit), 0) AS cp FROM tags)
SELECT tag_name, account_id, CASE WHEN rowkind IN ('+I', '+U') THEN '+U' ELSE '-D' END AS rowkind, {_COLS} FROM (
  SELECT sp.tag_name, v.*, row_number() OVER (PARTITION BY sp.tag_name, v.account_id ORDER BY v._commit DESC, v._seq DESC) rn
  FROM v JOIN sp ON v._commit > sp.cp AND v._commit <= sp.ct) t WHERE rn = 1
"""


def account_validity_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each account, with the commits from and until which it was valid.

    Changes are reduced to the last one per account and commit before the accounts are
    ordered, so a busy account brings at most one row per commit there.
    """
    last = changes(spark, root).groupBy(KEY, "_commit").agg(F.max(F.struct("_seq", "rowkind", *FEED_COLS)).alias("w"))
    following = F.lead("_commit").over(Window.partitionBy(KEY).orderBy("_commit"))
    states = last.withColumn("valid_to", following).where(is_add("w.rowkind"))
    return states.select(KEY, F.col("_commit").alias("valid_from"), "valid_to", *[f"w.{c}" for c in FEED_COLS])


ACCOUNT_VALIDITY_PERIODS_SQL = VALID_ROWS_SQL + f"""
, d AS (SELECT *, row_number() OVER (PARTITION BY account_id, _commit ORDER BY _seq DESC) AS rn FROM v)
, s AS (SELECT *, lead(_commit) OVER (PARTITION BY account_id ORDER BY _commit) AS valid_to FROM d WHERE rn = 1)
SELECT account_id, _commit AS valid_from, valid_to, {', '.join(FEED_COLS)} FROM s WHERE rowkind IN ('+I', '+U')
"""


# ---------------------------------------------------------------- ingest and replay


def ingest(spark: SparkSession, raw: DataFrame, target: str, quarantine_target: str) -> DataFrame:
    """Validate landed change rows, set aside invalid ones with a reason, collapse copies,
    and write the change table partitioned by commit. Rewriting the same input leaves
    the same rows, each once.

    Rows are range-partitioned by (_commit, _seq) before the write, so each task
    writes a contiguous run of commits and a commit holding many rows is split
    across tasks instead of landing in one.
    """
    good = distinct_changes(valid_changes(raw, KEY))
    good.repartitionByRange("_commit", "_seq").write.mode("overwrite").partitionBy("_commit").parquet(target)
    quarantine(raw, KEY).dropDuplicates().write.mode("overwrite").parquet(quarantine_target)
    return spark.read.schema(raw.schema).parquet(target).select(*raw.columns)


def changelog_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed account changes into a change table partitioned by commit."""
    out = run_folder(spark, "changelog_ingest")
    return ingest(spark, read_table(spark, root, "account_changes"), f"{out}/table", f"{out}/quarantine")


CHANGELOG_INGEST_SQL = "SELECT DISTINCT * FROM account_changes WHERE account_id IS NOT NULL AND rowkind IN ('+I', '-U', '+U', '-D')"


#: Five-minute commits of one day.
COMMITS_PER_DAY = 288


def follow_table(spark: SparkSession, landed: str, out: str, start: int) -> DataFrame:
    """Images of the account table from commit ``start`` on, for all loads landed so far.

    Loads up to ``start`` come first and only tell the state then, which is emitted as inserts. Of
    every account the last change is kept, so that a later load is read alone. Calling it again
    goes on with the loads that landed since.
    """
    fields = f"_seq: bigint, rowkind: string, {FEED_TYPES.replace(' ', ': ').replace(',:', ',')}"
    kept = f"{KEY} bigint, last struct<_commit: bigint, r: struct<{fields}>>"
    state = KeyedRows(spark, f"{out}/accounts", [KEY], {"last": F.max("last")}, kept)

    def apply(rows: DataFrame, batch: int, load: int) -> None:
        last = feeds.last_per_commit(rows, KEY, FEED_COLS).groupBy(KEY).agg(F.max(F.struct("_commit", "r")).alias("last"))
        state.keep(batch, last)
        known = state.before(batch, of=rows).select(KEY, "last.*")
        images = feeds.lookup_last_row(rows.where(F.col("_commit") > start), KEY, FEED_COLS, known)
        then = history.version_as_of(rows.where(F.col("_commit") <= start), KEY, FEED_COLS, start)
        then = then.select(KEY, F.lit(start).cast("bigint").alias("_commit"), F.lit("+I").alias("rowkind"), *FEED_COLS)
        images.unionByName(then).write.mode("overwrite").parquet(f"{out}/images/batch={batch}")

    follow(spark, landed, f"_seq bigint, _commit bigint, rowkind string, {KEY} bigint, {FEED_TYPES}", f"{out}/checkpoint", apply)
    return outcome(spark, f"{out}/images", f"{KEY} bigint, _commit bigint, rowkind string, {FEED_TYPES}")


def land_changes(chg: DataFrame, path: str, start: int = 0) -> list[int]:
    """Land account changes as one load per day of commits, all up to commit ``start`` as the first."""
    day = F.ceil(F.col("_commit") / COMMITS_PER_DAY)
    return land(chg, F.when(F.col("_commit") <= start, 0).otherwise(day), path)


def follow_table_stream(spark: SparkSession, root: str) -> DataFrame:
    """Follow the table from commit 4000: its state then as inserts, then every later merged change, day by day."""
    out = run_folder(spark, "follow_table_stream")
    land_changes(changes(spark, root).select("_seq", "_commit", "rowkind", KEY, *FEED_COLS), f"{out}/landed", REPLAY_FROM)
    return follow_table(spark, f"{out}/landed", out, REPLAY_FROM)


FOLLOW_TABLE_STREAM_SQL = (
    FEED_LOOKUP_LAST_ROW_SQL.replace("SELECT account_id, _commit, '+I' AS rowkind", "SELECT * FROM (SELECT account_id, _commit, '+I' AS rowkind", 1)
    + f") z WHERE _commit > {REPLAY_FROM}"
    + f"""
UNION ALL
SELECT account_id, CAST({REPLAY_FROM} AS BIGINT), '+I', {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _commit DESC, _seq DESC) rn FROM v WHERE _commit <= {REPLAY_FROM}
) t WHERE rn = 1 AND rowkind IN ('+I', '+U')
"""
)


def changes_since(chg: DataFrame, commit: int) -> DataFrame:
    """Changes from ``commit`` on, inclusive, with the columns that consumers replay; batch or stream."""
    return chg.where(F.col("_commit") >= commit).select("_seq", "_commit", "rowkind", KEY, *FEED_COLS)


def replay_from_commit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct valid change from commit 4000 on, inclusive, copied from a stream of the table."""
    out = run_folder(spark, "replay_from_commit")
    later = changes_since(valid_changes(stream_table(spark, root, "account_changes"), KEY), REPLAY_FROM)
    copy_stream(spark, later, f"{out}/copy", f"{out}/checkpoint")
    return read_loads(spark, f"{out}/copy", later.schema).select(later.columns)


REPLAY_FROM_COMMIT_SQL = VALID_ROWS_SQL + f"SELECT _seq, _commit, rowkind, account_id, {_COLS} FROM v WHERE _commit >= {REPLAY_FROM}"


DWD_COLUMNS = ["account_id", "rowkind", "_commit", "_seq", "holder", "dept", "income", "sum_cnt"]


def ods_to_dwd_stream(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw (ODS) change table, then stream it into the refined (DWD) change table.

    The DWD rows keep change kinds and (_commit, _seq); ``sum_cnt`` is widened to bigint.
    Reading DWD collapses rows repeated by a retried batch on (account_id, _commit, _seq).
    """
    from pyspark.sql import types as T

    from tidemark.schemas import ACCOUNT_CHANGES

    out = run_folder(spark, "ods_to_dwd_stream")
    ingest(spark, read_table(spark, root, "account_changes"), f"{out}/ods", f"{out}/ods_quarantine")
    ods = spark.readStream.schema(ACCOUNT_CHANGES).parquet(f"{out}/ods")
    refine_stream(ods, f"{out}/dwd", f"{out}/checkpoint", DWD_COLUMNS, {"sum_cnt": "bigint"})
    types = {f.name: f.dataType for f in ACCOUNT_CHANGES.fields} | {"sum_cnt": T.LongType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in DWD_COLUMNS])
    return read_refined(spark, f"{out}/dwd", schema, ["account_id", "_commit", "_seq"])


ODS_TO_DWD_STREAM_SQL = VALID_ROWS_SQL + "SELECT account_id, rowkind, _commit, _seq, holder, dept, income, CAST(sum_cnt AS BIGINT) AS sum_cnt FROM v"
