"""Keyed merges: a change table folded to one row per key with one ``groupBy(key).agg``.

Each merge is an aggregation whose partial step runs before the shuffle, so a key
that holds a large share of all rows is reduced to one row per input partition
before it moves. Order inside a key is ``(_commit, _seq)``; ties between equal
orders only occur between redelivered copies, which are identical.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import distinct_changes, is_add


def latest(*cols: str, where: Column | None = None, order: Sequence[str] = ("_commit", "_seq")) -> Column:
    """Aggregate: the struct of ``cols`` from the row with the greatest order.

    ``where`` restricts the candidate rows (null when it fails, and max skips nulls).
    """
    packed = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    if where is not None:
        packed = F.when(where, packed)
    return F.max(packed)


def earliest(*cols: str, where: Column | None = None, order: Sequence[str] = ("_commit", "_seq")) -> Column:
    packed = F.struct(*[F.col(o).alias(f"__o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    if where is not None:
        packed = F.when(where, packed)
    return F.min(packed)


def latest_non_null(col: str, order: Sequence[str] = ("_commit", "_seq")) -> Column:
    """Aggregate: the last non-null value of ``col`` by order."""
    return latest(col, where=F.col(col).isNotNull(), order=order).getField(col)


def last_row(chg: DataFrame, key: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Deduplicate merge: the last change per key wins; a final retraction removes the key.

    Output: key, ``_commit``, ``_seq`` of the winning row, then ``cols``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    win = latest("rowkind", *cols).alias("w")
    return (
        chg.groupBy(*keys)
        .agg(win)
        .where(is_add("w.rowkind"))
        .select(*keys, F.col("w.__o0").alias("_commit"), F.col("w.__o1").alias("_seq"), *[F.col(f"w.{c}").alias(c) for c in cols])
    )


def refresh(table: DataFrame, chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """A stored last-row table brought up to date with later changes.

    ``table`` and the result have the columns of ``last_row`` and ``change``: 'inserted' or
    'updated' for keys that ``chg`` touched, else null. Applying the same changes again leaves
    the same rows.
    """
    names = ["_commit", "_seq", *cols]
    old = table.select(key, F.struct(*names).alias("old"))
    new = chg.groupBy(key).agg(latest("rowkind", *cols).alias("new"))
    touched = F.col("new").isNotNull()
    values = dict(zip(names, ["__o0", "__o1", *cols], strict=True))
    return (
        old.join(new, key, "full_outer")
        .where(~touched | is_add("new.rowkind"))
        .select(
            key,
            *[F.when(touched, F.col(f"new.{v}")).otherwise(F.col(f"old.{c}")).alias(c) for c, v in values.items()],
            F.when(touched, F.when(F.col("old").isNull(), "inserted").otherwise("updated")).alias("change"),
        )
    )


def first_row(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """First-row merge: the earliest add per key wins and later changes are ignored."""
    win = earliest(*cols).alias("w")
    return (
        chg.where(is_add())
        .groupBy(key)
        .agg(win)
        .select(key, F.col("w.__o0").alias("_commit"), F.col("w.__o1").alias("_seq"), *[F.col(f"w.{c}").alias(c) for c in cols])
    )


def partial_update(chg: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Partial-update merge over adds: each column keeps its latest non-null value."""
    return chg.where(is_add()).groupBy(key).agg(*[latest_non_null(c).alias(c) for c in cols])


def sequence_groups(
    chg: DataFrame,
    key: str,
    groups: Mapping[str, Sequence[str]],
    others: Sequence[str],
) -> DataFrame:
    """Partial update where column groups follow their own version column.

    For each ``version -> columns`` group, among adds with a non-null version the
    greatest version wins, ties going to the later ``(_commit, _seq)``; the winner
    sets the whole group, nulls included. Ungrouped ``others`` keep their latest
    non-null value.
    """
    aggs: list[Column] = []
    for version, cols in groups.items():
        w = latest(version, *cols, where=F.col(version).isNotNull(), order=(version, "_commit", "_seq"))
        aggs.append(w.alias(f"__g_{version}"))
    aggs += [latest_non_null(c).alias(c) for c in others]
    out = chg.where(is_add()).groupBy(key).agg(*aggs)
    select: list[Column] = [F.col(key)]
    for version, cols in groups.items():
        select += [F.col(f"__g_{version}.{c}").alias(c) for c in (*cols, version)]
    select += [F.col(c) for c in others]
    return out.select(*select)


def aggregate(
    chg: DataFrame,
    key: str,
    max_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    latest_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregating merge over adds: maxima, bigint sums and latest non-null values.

    Sums count each change once, so redelivered copies are collapsed first.
    """
    src = chg.where(is_add())
    if sum_cols:
        src = distinct_changes(src)
    aggs = [F.max(c).alias(c) for c in max_cols]
    aggs += [F.sum(F.col(c).cast("bigint")).alias(c) for c in sum_cols]
    aggs += [latest_non_null(c).alias(c) for c in latest_cols]
    return src.groupBy(key).agg(*aggs)


def signed(col: str | Column) -> Column:
    """The value as an add contributes it: positive for adds, negated for retractions."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_add(), c).otherwise(-c)


def retracting_sum(chg: DataFrame, key: str, value: str = "income") -> DataFrame:
    """Sum over a full change stream, retractions subtracted, with a net row count.

    ``income_sum`` skips null values (0.0 when all are null) and ``change_cnt`` is
    adds minus retractions; keys that net to zero stay.
    """
    return (
        distinct_changes(chg)
        .groupBy(key)
        .agg(
            F.coalesce(F.sum(signed(value)), F.lit(0.0)).alias(f"{value}_sum"),
            F.sum(signed(F.lit(1))).cast("bigint").alias("change_cnt"),
        )
    )
