"""Jobs that follow the keyed account table from load to load and check its change log.

Each ``*_SQL`` constant states the same result in plain SQL over a view named ``account_changes``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import feeds, merge
from tidemark.operators.changes import distinct_changes, fault, is_add
from tidemark.plans.accounts import (
    COMMITS_PER_DAY,
    COMPACTION_EVERY,
    FEED_COLS,
    INCREMENTAL_RANGE,
    KEY,
    PAYLOAD,
    VALID_ROWS_SQL,
    changes,
    land_changes,
)
from tidemark.schemas import ACCOUNT_CHANGES
from tidemark.session import run_folder
from tidemark.streaming.loads import KeyedRows, follow, outcome

def aggregate_between_versions(spark: SparkSession, root: str) -> DataFrame:
    """Aggregates of every account changed between two versions: before, in between and after."""
    a, b = INCREMENTAL_RANGE
    early, late = F.col("_commit") <= a, F.col("_commit") > a
    adds = distinct_changes(changes(spark, root).where(is_add() & (F.col("_commit") <= b)))

    def holder(upto) -> F.Column:
        return merge.latest("holder", where=F.col("holder").isNotNull() & upto)["holder"]

    def salary(part) -> F.Column:
        return F.max(F.when(part, F.col("salary")))

    def sum_cnt(part) -> F.Column:
        return F.sum(F.when(part, F.col("sum_cnt").cast("bigint")))

    every = F.lit(True)
    grouped = adds.groupBy(KEY).agg(
        holder(early).alias("holder_before"),
        salary(early).alias("salary_before"),
        sum_cnt(early).alias("sum_cnt_before"),
        salary(late).alias("salary_between"),
        sum_cnt(late).alias("sum_cnt_between"),
        holder(every).alias("holder_after"),
        salary(every).alias("salary_after"),
        sum_cnt(every).alias("sum_cnt_after"),
        F.max("_commit").alias("last"),
    )
    return grouped.where(F.col("last") > a).drop("last")


AGGREGATE_BETWEEN_VERSIONS_SQL = VALID_ROWS_SQL + f"""
, a AS (SELECT *, _commit <= {INCREMENTAL_RANGE[0]} AS early FROM v
  WHERE rowkind IN ('+I', '+U') AND _commit <= {INCREMENTAL_RANGE[1]})
SELECT account_id,
  arg_max(holder, (_commit, _seq)) FILTER (WHERE early AND holder IS NOT NULL) AS holder_before,
  max(salary) FILTER (WHERE early) AS salary_before,
  CAST(sum(sum_cnt) FILTER (WHERE early) AS BIGINT) AS sum_cnt_before,
  max(salary) FILTER (WHERE NOT early) AS salary_between,
  CAST(sum(sum_cnt) FILTER (WHERE NOT early) AS BIGINT) AS sum_cnt_between,
  arg_max(holder, (_commit, _seq)) FILTER (WHERE holder IS NOT NULL) AS holder_after,
  max(salary) AS salary_after, CAST(sum(sum_cnt) AS BIGINT) AS sum_cnt_after
FROM a GROUP BY account_id HAVING NOT bool_and(early)
"""


def audit_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Changes that contradict the one before them on the same account, with the kind of fault."""
    rows = feeds.with_previous(distinct_changes(changes(spark, root)), KEY, ["rowkind", *FEED_COLS])
    faults = rows.withColumn("fault", fault(FEED_COLS))
    return faults.where(F.col("fault").isNotNull()).select("_seq", "_commit", KEY, "rowkind", "fault")


AUDIT_CHANGE_LOG_SQL = VALID_ROWS_SQL + f"""
, p AS (SELECT *, lag(rowkind) OVER w AS p_kind, {', '.join(f'lag({c}) OVER w AS p_{c}' for c in FEED_COLS)}
  FROM v WINDOW w AS (PARTITION BY account_id ORDER BY _commit, _seq))
, f AS (SELECT _seq, _commit, account_id, rowkind, CASE
    WHEN rowkind = '+I' AND p_kind IN ('+I', '+U') THEN 'repeated_insert'
    WHEN rowkind IN ('-U', '-D') AND coalesce(p_kind, '-D') IN ('-U', '-D') THEN 'nothing_to_retract'
    WHEN rowkind IN ('-U', '-D') AND ({' OR '.join(f'{c} IS DISTINCT FROM p_{c}' for c in FEED_COLS)}) THEN 'stale_image'
    WHEN rowkind = '+U' AND p_kind IS DISTINCT FROM '-U' THEN 'update_without_before' END AS fault
  FROM p)
SELECT * FROM f WHERE fault IS NOT NULL
"""


def feed_compaction_max_sum(spark: SparkSession, root: str) -> DataFrame:
    """Feed of the aggregating table (greatest salary, summed counter) at every third commit only."""
    chg = changes(spark, root)
    complete = (chg.agg(F.max("_commit")).first()[0] or 0) // COMPACTION_EVERY * COMPACTION_EVERY
    done = chg.where(F.col("_commit") <= complete)
    feed = feeds.lookup_aggregate(done, KEY, ["salary"], ["sum_cnt"], ["holder"], every=COMPACTION_EVERY)
    return feed.select(KEY, F.col("_commit").alias("compaction_window"), "rowkind", "holder", "salary", "sum_cnt")


FEED_COMPACTION_MAX_SUM_SQL = VALID_ROWS_SQL + """
, w AS (
  SELECT account_id, CAST(ceil(_commit / 3.0) AS BIGINT) AS compaction_window, max(salary) AS salary,
    sum(sum_cnt) AS sum_cnt, arg_max(holder, (_commit, _seq)) FILTER (WHERE holder IS NOT NULL) AS holder
  FROM v WHERE rowkind IN ('+I', '+U') AND _commit <= (SELECT max(_commit) FROM v) // 3 * 3 GROUP BY 1, 2)
, r AS (
  SELECT account_id, compaction_window, last_value(holder IGNORE NULLS) OVER x AS holder,
    max(salary) OVER x AS salary, CAST(sum(sum_cnt) OVER x AS BIGINT) AS sum_cnt
  FROM w WINDOW x AS (PARTITION BY account_id ORDER BY compaction_window ROWS UNBOUNDED PRECEDING))
, t AS (
  SELECT *, lag(holder) OVER y AS p_h, lag(salary) OVER y AS p_s, lag(sum_cnt) OVER y AS p_c, row_number() OVER y AS n
  FROM r WINDOW y AS (PARTITION BY account_id ORDER BY compaction_window))
SELECT account_id, compaction_window, '+I' AS rowkind, holder, salary, sum_cnt FROM t WHERE n = 1
UNION ALL SELECT account_id, compaction_window, '-U', p_h, p_s, p_c FROM t WHERE n > 1
UNION ALL SELECT account_id, compaction_window, '+U', holder, salary, sum_cnt FROM t WHERE n > 1
"""


def follow_live_count(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Live accounts after each load landed so far, counted from its own changes alone.

    Every account's last change is kept, and each load adds what it changed to the count before.
    Calling it again goes on with the loads that landed since.
    """
    kept = f"{KEY} bigint, last struct<_commit: bigint, _seq: bigint, rowkind: string>"
    state = KeyedRows(spark, f"{out}/accounts", [KEY], {"last": F.max("last")}, kept)
    counted = "batch bigint, live_accounts bigint"

    def apply(rows: DataFrame, batch: int, load: int) -> None:
        last = rows.groupBy(KEY).agg(F.max(F.struct("_commit", "_seq", "rowkind")).alias("last"))
        state.keep(batch, last)
        was = state.before(batch, of=last).select(KEY, is_add("last.rowkind").cast("bigint").alias("was"))
        change = is_add("last.rowkind").cast("bigint") - F.coalesce("was", F.lit(0))
        counts = last.join(was, KEY, "left").select(change.alias("live_accounts"))
        if batch:
            counts = counts.unionByName(spark.read.schema(counted).parquet(f"{out}/counts/batch={batch - 1}").select("live_accounts"))
        counts = counts.agg(F.sum("live_accounts").alias("live_accounts"))
        counts.select(F.lit(load).alias("batch"), "live_accounts").write.mode("overwrite").parquet(f"{out}/counts/batch={batch}")

    follow(spark, landed, f"_seq bigint, _commit bigint, rowkind string, {KEY} bigint", f"{out}/checkpoint", apply)
    return outcome(spark, f"{out}/counts", counted)


def count_live_accounts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts after each day of commits, counted while the change table streams in, one day per batch."""
    out = run_folder(spark, "count_live_accounts_stream")
    land_changes(changes(spark, root).select("_seq", "_commit", "rowkind", KEY), f"{out}/landed")
    return follow_live_count(spark, f"{out}/landed", out)


_PER_DAY = f"""
, d AS (
  SELECT account_id, CAST(ceil(_commit / {COMMITS_PER_DAY}.0) AS BIGINT) AS day, rowkind IN ('+I', '+U') AS live FROM v
  QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY _commit DESC, _seq DESC) = 1)
, t AS (SELECT *, coalesce(lag(live) OVER (PARTITION BY account_id ORDER BY day), false) AS was FROM d)
, c AS (
  SELECT day, count(*) FILTER (WHERE live AND NOT was) AS inserted, count(*) FILTER (WHERE live AND was) AS updated,
    count(*) FILTER (WHERE was AND NOT live) AS deleted
  FROM t GROUP BY day)
, r AS (SELECT *, CAST(sum(inserted - deleted) OVER (ORDER BY day) AS BIGINT) AS live_accounts FROM c)
"""
COUNT_LIVE_ACCOUNTS_STREAM_SQL = VALID_ROWS_SQL + _PER_DAY + "SELECT day AS batch, live_accounts FROM r"


def refresh_daily(chg: DataFrame, target: str) -> list[int]:
    """Apply the changes day by day to a stored table of live accounts; the days that have changes.

    Every day's table is a folder ``load=N`` of its own, made from the one before and that day's
    changes alone, so a day that failed or is repeated starts from a whole table.
    """
    spark = chg.sparkSession
    day = F.ceil(F.col("_commit") / COMMITS_PER_DAY).cast("bigint")
    days = sorted(r[0] for r in chg.select(day).distinct().collect())
    table = merge.last_row(chg.where(F.lit(False)), KEY, PAYLOAD).withColumn("change", F.lit(None).cast("string"))
    for n in [0, *days]:
        if n:
            since = F.col("_commit") > (n - 1) * COMMITS_PER_DAY
            table = merge.refresh(table, chg.where(since & (F.col("_commit") <= n * COMMITS_PER_DAY)), KEY, PAYLOAD)
        table.write.parquet(f"{target}/load={n}")
        table = spark.read.parquet(f"{target}/load={n}")
    return days


def refresh_accounts_daily(spark: SparkSession, root: str) -> DataFrame:
    """What each day's load inserted, updated and deleted in the stored table of live accounts."""
    target = run_folder(spark, "refresh_accounts_daily")
    days = refresh_daily(changes(spark, root), target)
    found = spark.read.parquet(target).groupBy(F.col("load").cast("bigint").alias("load"))
    found = found.agg(
        F.count_if(F.col("change") == "inserted").alias("inserted"),
        F.count_if(F.col("change") == "updated").alias("updated"),
        F.count("*").alias("live_accounts"),
    )
    # One row per day, also where a day leaves no account.
    each = spark.createDataFrame([(n,) for n in days], "load bigint").join(found, "load", "left").fillna(0)
    before = F.lag("live_accounts", 1, 0).over(Window.orderBy("load"))
    deleted = (before + F.col("inserted") - F.col("live_accounts")).alias("deleted")
    return each.select("load", "inserted", "updated", deleted, "live_accounts")


REFRESH_ACCOUNTS_DAILY_SQL = (
    VALID_ROWS_SQL + _PER_DAY + "SELECT day AS load, inserted, updated, deleted, live_accounts FROM r"
)


class DailyTable:
    """A keyed table partitioned by day, of which a load rewrites only the days that it touches.

    A batch writes the new content of those days under its own number and then lists them with their
    row counts. The newest listing of a day says where it lies now, so a batch that failed half-way
    or is repeated starts from the same table, and files of other days are never touched.
    """

    LISTED = "load bigint, {day} string, arrived bigint, departed bigint, replaced bigint, row_count bigint, batch int"

    def __init__(self, spark: SparkSession, path: str, key: str, day: str, schema: str):
        self.spark, self.path, self.key, self.day, self.schema = spark, path, key, day, schema
        self.listed = self.LISTED.format(day=day)
        self.columns = [c.split(" ")[0] for c in schema.split(", ")]

    def listings(self, batches: int) -> DataFrame:
        """What each of the first ``batches`` did to every day that it touched."""
        return self.spark.read.schema(self.listed).parquet(*[f"{self.path}/days/batch={n}" for n in range(batches)])

    def days(self, batches: int) -> dict[str, tuple[int, int]]:
        """Batch and row count of every day that has rows after so many batches."""
        if not batches:
            return {}
        now = self.listings(batches).groupBy(self.day).agg(F.max(F.struct("batch", "row_count")).alias("now"))
        return {r[0]: tuple(r.now) for r in now.where("now.row_count > 0").collect()}  # one row per day

    def rows(self, days: dict[str, tuple[int, int]]) -> DataFrame:
        """The table's rows of ``days``, as ``days()`` lists them."""
        if not days:
            return self.spark.createDataFrame([], self.schema)
        places = [f"{self.path}/rows/batch={batch}/{self.day}={day}" for day, (batch, _) in days.items()]
        return self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows").parquet(*places)

    def upsert(self, chg: DataFrame, batch: int, load: int) -> None:
        """Apply the last change of each key: an add stores its row under its day, wherever the key was before."""
        key, day, days = self.key, self.day, self.days(batch)
        last = chg.groupBy(key).agg(F.max(F.struct("_commit", "_seq", "rowkind", *self.columns[3:])).alias("w")).select(key, "w.*")
        last.write.mode("overwrite").parquet(f"{self.path}/changed/batch={batch}")
        last = self.spark.read.schema(last.schema).parquet(f"{self.path}/changed/batch={batch}")
        # Where the changed keys were: read from two narrow columns.
        old = self.rows(days).select(key, F.col(day).alias("old")).join(last.select(key), key, "left_semi")
        moves = last.select(key, F.when(is_add(), F.col(day)).alias("new")).join(old, key, "left")
        moves = moves.select("new", "old", F.explode(F.array_distinct(F.array("new", "old"))).alias(day)).where(F.col(day).isNotNull())
        is_new, is_old = (F.coalesce(F.col(c) == F.col(day), F.lit(False)) for c in ("new", "old"))
        counts = [F.count_if(is_new & ~is_old), F.count_if(is_old & ~is_new), F.count_if(is_new & is_old)]
        touched = {r[0]: list(r[1:]) for r in moves.groupBy(day).agg(*counts).collect()}  # one row per day
        stay = self.rows({d: at for d, at in days.items() if d in touched}).join(last.select(key), key, "left_anti")
        now = stay.select(self.columns).unionByName(last.where(is_add()).select(self.columns)).hint("rebalance", day)
        now.write.mode("overwrite").partitionBy(day).parquet(f"{self.path}/rows/batch={batch}")
        listed = [(load, d, *n, days.get(d, (0, 0))[1] + n[0] - n[1], batch) for d, n in touched.items()]
        self.spark.createDataFrame(listed, self.listed).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/days/batch={batch}")


def account_table(spark: SparkSession, path: str) -> DailyTable:
    kinds = {f.name: f.dataType.simpleString() for f in ACCOUNT_CHANGES.fields}
    return DailyTable(spark, path, KEY, "dt", ", ".join(f"{c} {kinds[c]}" for c in [KEY, "_commit", "_seq", *PAYLOAD]))


def follow_by_day(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Bring the stored account table up to date with all loads landed since the last call; what each load did to each day."""
    table = account_table(spark, f"{out}/table")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ACCOUNT_CHANGES.fields)
    follow(spark, landed, kinds, f"{out}/checkpoint", table.upsert)
    return outcome(spark, f"{out}/table/days", table.listed).drop("batch")


def refresh_accounts_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What each day's load changed in every day of the stored account table."""
    out = run_folder(spark, "refresh_accounts_by_day")
    land_changes(changes(spark, root), f"{out}/landed")
    return follow_by_day(spark, f"{out}/landed", out)


# An account's place after each load that touched it, then what that adds to and takes from each day.
REFRESH_ACCOUNTS_BY_DAY_SQL = VALID_ROWS_SQL + f"""
, l AS (
  SELECT account_id, CAST(ceil(_commit / {COMMITS_PER_DAY}.0) AS BIGINT) AS load, CASE WHEN rowkind IN ('+I', '+U') THEN dt END AS new
  FROM v QUALIFY row_number() OVER (PARTITION BY account_id, load ORDER BY _commit DESC, _seq DESC) = 1)
, m AS (SELECT *, lag(new) OVER (PARTITION BY account_id ORDER BY load) AS old FROM l)
, d AS (
  SELECT load, new AS dt, new IS DISTINCT FROM old AS arrived, false AS departed, new IS NOT DISTINCT FROM old AS replaced FROM m WHERE new IS NOT NULL
  UNION ALL SELECT load, old, false, true, false FROM m WHERE old IS NOT NULL AND new IS DISTINCT FROM old)
, s AS (
  SELECT load, dt, count_if(arrived) AS arrived, count_if(departed) AS departed, count_if(replaced) AS replaced FROM d GROUP BY load, dt)
SELECT *, CAST(sum(arrived - departed) OVER (PARTITION BY dt ORDER BY load) AS BIGINT) AS row_count FROM s
"""
