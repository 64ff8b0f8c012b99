"""Table history over a change table: versions, tags, retention, time travel and compaction.

Versions are commits. Everything here is a query over the change table; the commit
and tag lists are small (one row per load or per hour), and only those lists are
ever ordered without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import is_add
from tidemark.operators.merge import last_row, latest

HOUR = 3600


def commit_list(chg: DataFrame) -> DataFrame:
    """One row per commit with its commit time."""
    return chg.groupBy("_commit").agg(F.max("_commit_time").alias("_commit_time"))


def snapshot_list(distinct_chg: DataFrame) -> DataFrame:
    """Per commit: time, rows in the commit, adds, retractions and the running row total."""
    per = distinct_chg.groupBy("_commit").agg(
        F.max("_commit_time").alias("_commit_time"),
        F.count(F.lit(1)).alias("delta_rows"),
        F.count(F.when(is_add(), 1)).alias("adds"),
        F.count(F.when(~is_add(), 1)).alias("retractions"),
    )
    w = Window.orderBy("_commit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("total_rows", F.sum("delta_rows").over(w))


def hour_index(ts: Column, delay_seconds: int = 0) -> Column:
    """Whole UTC hours since the epoch of ``ts - delay``, independent of the session zone."""
    return F.floor((F.unix_seconds(ts) - F.lit(delay_seconds)) / F.lit(HOUR)).cast("bigint")


def hour_name(index: Column) -> Column:
    """Name an hour index as 'yyyy-MM-dd HH' in UTC."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(index / 24).cast("int"))
    return F.format_string("%s %02d", F.date_format(day, "yyyy-MM-dd"), F.pmod(index, F.lit(24)))


def auto_tags(commits: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """One tag per processing-time hour, created after a delay, on that hour's earliest commit.

    A commit's tag hour is the hour of ``_commit_time - delay``, truncated, minus one
    hour. Hours without commits get no tag.
    """
    tagged = commits.withColumn("__h", hour_index(F.col("_commit_time"), delay_seconds) - 1)
    first = tagged.groupBy("__h").agg(F.min(F.struct("_commit", "_commit_time")).alias("c"))
    return first.select(hour_name(F.col("__h")).alias("tag_name"), F.col("c._commit").alias("_commit"), F.col("c._commit_time").alias("_commit_time"))


def tag_retention(tags: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` tags with the greatest commit."""
    w = Window.orderBy(F.col("_commit").desc())
    return tags.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= keep).drop("__r")


def snapshot_retention(
    commits: DataFrame, min_keep: int, max_keep: int, max_age_seconds: int, now: Column | None = None
) -> DataFrame:
    """Which versions to keep: the newest ``min_keep``, and up to ``max_keep`` no older than the age limit.

    ``now`` defaults to the newest commit time.
    """
    w = Window.orderBy(F.col("_commit").desc())
    ranked = commits.withColumn("newest_rank", F.row_number().over(w).cast("bigint"))
    if now is None:
        now = F.max("_commit_time").over(Window.partitionBy(F.lit(0)))
    age = F.unix_micros(now) - F.unix_micros(F.col("_commit_time"))
    keep = (F.col("newest_rank") <= min_keep) | (
        (F.col("newest_rank") <= max_keep) & (age <= F.lit(max_age_seconds * 1_000_000))
    )
    return ranked.select("_commit", "_commit_time", "newest_rank", keep.alias("keep"))


def tag_commit(tags: DataFrame, name: str) -> int:
    """Resolve a tag name to its commit; an unknown tag is an error."""
    rows = tags.where(F.col("tag_name") == name).select("_commit").take(2)
    if not rows:
        raise ValueError(f"unknown tag: {name!r}")
    return int(rows[0][0])


def nth_tag(tags: DataFrame, n: int) -> tuple[str, int]:
    """The ``n``-th tag (1-based) in commit order, as (name, commit)."""
    if n < 1:
        raise ValueError("tag positions start at 1")
    w = Window.orderBy("_commit")
    row = tags.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == n).select("tag_name", "_commit").take(1)
    if not row:
        raise ValueError(f"there is no tag number {n}")
    return str(row[0][0]), int(row[0][1])


def check_version(chg: DataFrame, n: int) -> None:
    """A version must lie between 1 and the highest commit."""
    if n < 1:
        raise ValueError(f"version {n} is below 1")
    top = chg.agg(F.max("_commit")).first()[0]
    if top is None or n > top:
        raise ValueError(f"version {n} is above the highest commit {top}")


def version_as_of(chg: DataFrame, key: str, cols: Sequence[str], n: int) -> DataFrame:
    """The last-row table as it stood at commit ``n``, inclusive. The commit filter reaches the scan."""
    return last_row(chg.where(F.col("_commit") <= F.lit(n)), key, cols)


def incremental(chg: DataFrame, key: str, cols: Sequence[str], a: int, b: int) -> DataFrame:
    """Keys changed in commits ``(a, b]``, merged over that range only; deletes are hidden."""
    if a > b:
        raise ValueError(f"incremental range start {a} is after its end {b}")
    rng = chg.where((F.col("_commit") > F.lit(a)) & (F.col("_commit") <= F.lit(b)))
    return last_row(rng, key, cols)


def span_ends(commits: DataFrame, kept: Column) -> DataFrame:
    """Map each commit to the first kept commit at or after it (null past the last kept one)."""
    w = Window.orderBy("_commit").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return commits.select("_commit", F.min(F.when(kept, F.col("_commit"))).over(w).alias("span_end"))


def fold_spans(chg: DataFrame, key: str, cols: Sequence[str], spans: DataFrame) -> DataFrame:
    """Per key and span, the span's last change, stamped with the span's end commit.

    Adds become '+U' and retractions '-D', so a span that ends in a delete keeps it.
    ``spans`` maps ``_commit`` to ``span_end``; it has one row per commit and is
    joined by equality on the commit.
    """
    joined = chg.join(spans.where(F.col("span_end").isNotNull()), "_commit")
    return (
        joined.groupBy(key, "span_end")
        .agg(latest("rowkind", *cols).alias("r"))
        .select(
            key,
            F.col("span_end").alias("_commit"),
            F.col("r.__o1").alias("_seq"),
            F.when(is_add("r.rowkind"), "+U").otherwise("-D").alias("rowkind"),
            *[F.col(f"r.{c}").alias(c) for c in cols],
        )
    )


def undo_changes(chg: DataFrame, key: str, cols: Sequence[str], n: int) -> DataFrame:
    """The changes that take the last-row table back to version ``n``, as the commit after the last one.

    They have ``_seq`` numbers after all others, so appended to ``chg`` they give the table of version
    ``n`` and leave every version so far as it was.
    """
    fields = ["_commit", "_seq", "rowkind", *cols]
    states = chg.groupBy(key).agg(
        F.max(F.when(F.col("_commit") <= n, F.struct(*fields))).alias("then"), F.max(F.struct(*fields)).alias("now")
    )

    def image(kind: str, state: str) -> Column:
        return F.struct(F.lit(kind).alias("rowkind"), *[F.col(f"{state}.{c}").alias(c) for c in cols])

    was, is_now = (F.coalesce(F.col(f"{s}.rowkind").isin("+I", "+U"), F.lit(False)) for s in ("then", "now"))
    same = F.struct(*[f"then.{c}" for c in cols]).eqNullSafe(F.struct(*[f"now.{c}" for c in cols]))
    rows = (
        F.when(was & ~is_now, F.array(image("+I", "then")))
        .when(~was & is_now, F.array(image("-D", "now")))
        .when(was & is_now & ~same, F.array(image("-U", "now"), image("+U", "then")))
    )
    last = chg.agg(F.max("_commit"), F.max("_seq")).first()
    commit, seq = (last[0] or 0) + 1, (last[1] or 0) + 1
    rows = states.select(key, F.inline(rows))
    return rows.select(F.lit(commit).cast("bigint").alias("_commit"), (F.monotonically_increasing_id() + seq).alias("_seq"), key, "rowkind", *cols)


def tag_completeness(tags: DataFrame, chg: DataFrame, ts: str = "op_ts") -> DataFrame:
    """How many changes of each tag's hour its commit holds, how many came later, and the first tag that holds them all.

    ``chg`` has each change once. An hour's changes are counted per commit before they meet the tags.
    """
    counts = chg.groupBy(hour_name(hour_index(F.col(ts), 0)).alias("tag_name"), F.col("_commit").alias("at")).count()
    in_time = F.col("at") <= F.col("_commit")
    per_tag = tags.select("tag_name", "_commit").join(counts, "tag_name", "left").groupBy("tag_name", "_commit").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("count"))), F.lit(0)).alias("in_time"),
        F.coalesce(F.sum(F.when(~in_time, F.col("count"))), F.lit(0)).alias("late"),
        F.greatest(F.max("at"), F.col("_commit")).alias("needed"),
    )
    # One row per hour: each tag looks for the next one at or after the commit that it needs.
    marks = tags.select(F.col("_commit").alias("needed"), F.lit(1).alias("mark"), F.col("tag_name").alias("found"))
    ahead = Window.orderBy("needed", "mark").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = per_tag.withColumn("mark", F.lit(0)).unionByName(marks, allowMissingColumns=True)
    rows = rows.withColumn("complete_from", F.first("found", ignorenulls=True).over(ahead)).where("mark = 0")
    return rows.select("tag_name", "_commit", "in_time", "late", "complete_from")
