"""Change feeds: change table in, change table out.

Each feed first reduces a key's rows to one row per ``(key, _commit)`` with a
partial aggregation, and only then orders a key's commits with a window. A hot key
therefore reaches the window stage as at most one row per commit, never as all of
its raw changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import distinct_changes, is_add
from tidemark.operators.merge import latest, latest_non_null, signed

_UNBOUNDED = Window.unboundedPreceding


def _image(kind: str, row: Column, cols: Sequence[str]) -> Column:
    return F.struct(F.lit(kind).alias("rowkind"), *[row.getField(c).alias(c) for c in cols])


def net_changes(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Feed without before-images: per key and commit, the change with the greatest ``_seq``.

    Emitted as '+U' for an add and '-D' for a retraction.
    """
    return (
        chg.groupBy(key, "_commit")
        .agg(latest("rowkind", *cols, order=("_seq",)).alias("r"))
        .select(
            key,
            "_commit",
            F.col("r.__o0").alias("_seq"),
            F.when(is_add("r.rowkind"), "+U").otherwise("-D").alias("rowkind"),
            *[F.col(f"r.{c}").alias(c) for c in cols],
        )
    )


def with_previous(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Distinct changes with the ``cols`` of the key's change just before as struct ``previous``.

    Rows are ordered within their commit only; the first one of a commit takes the last of the
    commit before, so a busy key's changes are never sorted in one task.
    """
    ends = chg.groupBy(key, "_commit").agg(latest(*cols, order=("_seq",)).alias("end"))
    ends = ends.withColumn("end", F.struct(*[F.col(f"end.{c}").alias(c) for c in cols]))
    ends = ends.select(key, "_commit", F.lag("end").over(Window.partitionBy(key).orderBy("_commit")).alias("before"))
    inside = F.lag(F.struct(*cols)).over(Window.partitionBy(key, "_commit").orderBy("_seq"))
    rows = chg.withColumn("inside", inside).join(ends, [key, "_commit"])
    return rows.withColumn("previous", F.coalesce("inside", "before")).drop("inside", "before")


def input_passthrough(chg: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Feed that passes every change on unmerged; the same for any merge policy."""
    return distinct_changes(chg).select("_seq", "_commit", "rowkind", *cols)


def _transitions(per_commit: DataFrame, key: str, cols: Sequence[str], present: Column, prev_present: Column) -> DataFrame:
    """Expand (state before, state after) per key and commit into feed rows.

    ``per_commit`` holds the after-state in ``r`` and the before-state in ``prev``.
    Absent to present gives '+I'; present to present '-U' then '+U', even if equal;
    present to absent '-D' with the old row; absent to absent nothing.
    """
    cur, prev = F.col("r"), F.col("prev")
    rows = (
        F.when(~prev_present & present, F.array(_image("+I", cur, cols)))
        .when(prev_present & present, F.array(_image("-U", prev, cols), _image("+U", cur, cols)))
        .when(prev_present & ~present, F.array(_image("-D", prev, cols)))
    )
    return per_commit.select(key, "_commit", F.inline(rows))


def last_per_commit(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Per key and commit, its last change as struct ``r`` of ``_seq``, ``rowkind`` and ``cols``."""
    fields = ["_seq", "rowkind", *cols]
    return chg.groupBy(key, "_commit").agg(F.max(F.struct(*fields)).alias("r"))


def lookup_last_row(chg: DataFrame, key: str, cols: Sequence[str], known: DataFrame | None = None) -> DataFrame:
    """Before and after images of the last-row table at every commit touching a key.

    ``known`` holds each key's last change before those of ``chg``, as ``last_per_commit`` gives it.
    """
    per_commit = last_per_commit(chg, key, cols).withColumn("new", F.lit(True))
    if known is not None:
        per_commit = per_commit.unionByName(known.withColumn("new", F.lit(False)))
    w = Window.partitionBy(key).orderBy("_commit")
    per_commit = per_commit.withColumn("prev", F.lag("r").over(w)).where("new")
    present = is_add("r.rowkind")
    prev_present = F.col("prev").isNotNull() & is_add("prev.rowkind")
    return _transitions(per_commit, key, cols, present, prev_present)


def lookup_first_row(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Feed of a first-row table: one '+I' per key, at the commit of its first add."""
    from tidemark.operators.merge import first_row

    return first_row(chg, key, cols).select(key, "_commit", F.lit("+I").alias("rowkind"), *cols)


def _running_state(per_commit: DataFrame, key: str, running: dict[str, Column], cols: Sequence[str]) -> DataFrame:
    """Add the running state after each commit (``r``) and the state before it (``prev``)."""
    w_run = Window.partitionBy(key).orderBy("_commit").rowsBetween(_UNBOUNDED, Window.currentRow)
    w = Window.partitionBy(key).orderBy("_commit")
    state = per_commit.select(key, "_commit", *[expr.over(w_run).alias(c) for c, expr in running.items()])
    state = state.select(key, "_commit", F.struct(*cols).alias("r"))
    return state.withColumn("prev", F.lag("r").over(w))


def lookup_partial_update(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Before and after images of the partial-update table at every commit with adds.

    Retractions are ignored; each column's state is its latest non-null value.
    """
    per_commit = (
        chg.where(is_add())
        .groupBy(key, "_commit")
        .agg(*[latest_non_null(c, order=("_seq",)).alias(c) for c in cols])
    )
    running = {c: F.last(c, ignorenulls=True) for c in cols}
    state = _running_state(per_commit, key, running, cols)
    return _transitions(state, key, cols, F.lit(True), F.col("prev").isNotNull())


def lookup_aggregate(
    chg: DataFrame,
    key: str,
    max_cols: Sequence[str],
    sum_cols: Sequence[str],
    latest_cols: Sequence[str],
    every: int = 1,
) -> DataFrame:
    """Before and after images of an aggregating table at every commit with adds.

    With ``every`` above one, images are made once for so many commits, and ``_commit`` numbers
    these windows from 1.
    """
    per_commit = (
        distinct_changes(chg.where(is_add()))
        .withColumn("_window", F.ceil(F.col("_commit") / every).cast("bigint"))
        .groupBy(key, "_window")
        .agg(
            *[F.max(c).alias(c) for c in max_cols],
            *[F.sum(F.col(c).cast("bigint")).alias(c) for c in sum_cols],
            *[latest_non_null(c).alias(c) for c in latest_cols],
        )
        .withColumnRenamed("_window", "_commit")
    )
    running = {c: F.max(c) for c in max_cols}
    running |= {c: F.sum(c) for c in sum_cols}
    running |= {c: F.last(c, ignorenulls=True) for c in latest_cols}
    cols = [*max_cols, *sum_cols, *latest_cols]
    state = _running_state(per_commit, key, running, cols)
    return _transitions(state, key, cols, F.lit(True), F.col("prev").isNotNull())


def full_compaction(chg: DataFrame, key: str, last_commit: int, every: int = 3, value: str = "income") -> DataFrame:
    """Feed of a retracting-sum table emitted only at full compactions, every ``every`` commits.

    Window ``w`` covers commits ``every*(w-1)+1 .. every*w``; a last window that is not
    complete at ``last_commit`` is withheld.
    """
    complete = last_commit // every
    per_window = (
        distinct_changes(chg)
        .withColumn("compaction_window", F.ceil(F.col("_commit") / F.lit(every)).cast("bigint"))
        .where(F.col("compaction_window") <= F.lit(complete))
        .groupBy(key, "compaction_window")
        .agg(
            F.coalesce(F.sum(signed(value)), F.lit(0.0)).alias(f"{value}_sum"),
            F.sum(signed(F.lit(1))).cast("bigint").alias("change_cnt"),
        )
    )
    cols = [f"{value}_sum", "change_cnt"]
    w_run = Window.partitionBy(key).orderBy("compaction_window").rowsBetween(_UNBOUNDED, Window.currentRow)
    w = Window.partitionBy(key).orderBy("compaction_window")
    state = per_window.select(key, "compaction_window", F.struct(*[F.sum(c).over(w_run).alias(c) for c in cols]).alias("r"))
    state = state.withColumn("prev", F.lag("r").over(w))
    prev_present = F.col("prev").isNotNull()
    cur = F.col("r")
    rows = F.when(~prev_present, F.array(_image("+I", cur, cols))).otherwise(
        F.array(_image("-U", F.col("prev"), cols), _image("+U", cur, cols))
    )
    return state.select(key, "compaction_window", F.inline(rows))


def running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    chunk: Column,
    out: str = "amount_sum",
) -> DataFrame:
    """Grouped running sum per row, with ``prev`` (the sum before the row) and ``first``.

    A key's rows are cut into chunks that follow the order (``chunk`` must be
    monotone in it, e.g. the hour of the ordering timestamp). Chunk totals are
    aggregated map-side, prefix-summed per key, and joined back on ``(key, chunk)``;
    the per-row window then runs per chunk. A key holding a large share of the rows
    is thereby spread over many tasks instead of one.
    """
    base = df.withColumn("__chunk", chunk)
    totals = base.groupBy(key, "__chunk").agg(F.sum(value).alias("__tot"))
    w_prior = Window.partitionBy(key).orderBy("__chunk").rowsBetween(_UNBOUNDED, -1)
    offsets = totals.select(key, "__chunk", F.sum("__tot").over(w_prior).alias("__off"))
    w_in = Window.partitionBy(key, "__chunk").orderBy(*order)
    w_in_run = w_in.rowsBetween(_UNBOUNDED, Window.currentRow)
    joined = base.join(offsets, [key, "__chunk"])
    return (
        joined.withColumn(out, F.coalesce(F.col("__off"), F.lit(0)) + F.sum(value).over(w_in_run))
        .withColumn("prev", F.col(out) - F.col(value))
        .withColumn("first", F.col("__off").isNull() & (F.row_number().over(w_in) == 1))
        .drop("__chunk", "__off")
    )


def running_sum_feed(df: DataFrame, key: str, id_col: str, order: Sequence[str], value: str, chunk: Column, out: str = "amount_sum") -> DataFrame:
    """Grouped running sum as a change feed: '+I' for a key's first row, else '-U' old, '+U' new."""
    run = running_sum(df, key, order, value, chunk, out)
    rows = F.when(
        F.col("first"),
        F.array(F.struct(F.lit("+I").alias("rowkind"), F.col(out).alias(out))),
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("rowkind"), F.col("prev").alias(out)),
            F.struct(F.lit("+U").alias("rowkind"), F.col(out).alias(out)),
        )
    )
    return run.select(key, id_col, F.inline(rows))
