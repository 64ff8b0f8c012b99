"""Dataset comparison and browsing: alignment, per-row differences, value filters,
distinct values and ordered listings, all as distributed jobs keyed on a row key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def column_issues(base: DataFrame, other: DataFrame) -> list[tuple[str, str]]:
    """(kind, column) for columns missing from or added to ``other``; names compare exactly."""
    b, o = base.columns, other.columns
    return [("missing_column", c) for c in b if c not in o] + [("extra_column", c) for c in o if c not in b]


def row_issues(base: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """(kind, item) for row keys present on one side only, the key as decimal text."""
    bk, ok = base.select(key).distinct(), other.select(key).distinct()
    missing = bk.join(ok, key, "left_anti").select(F.lit("missing_row").alias("kind"), F.col(key).cast("string").alias("item"))
    extra = ok.join(bk, key, "left_anti").select(F.lit("extra_row").alias("kind"), F.col(key).cast("string").alias("item"))
    return missing.unionByName(extra)


def alignment(spark: SparkSession, base: DataFrame, others: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Issues that block (column sets) or only qualify (row sets) a comparison, per dataset."""
    frames = []
    for name, other in others.items():
        cols = column_issues(base, other)
        if cols:
            frames.append(spark.createDataFrame([(name, k, c) for k, c in cols], "dataset string, kind string, item string"))
        frames.append(row_issues(base, other, key).select(F.lit(name).alias("dataset"), "kind", "item"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def diff(base: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Base rows that differ from ``other`` on the same key, with the differing columns.

    Equality is null-safe: two nulls are equal, NaN equals NaN, and arrays are equal
    only with the same elements in the same order. ``differences`` lists the column
    names in base column order, joined by ','. Only keys present on both sides count.
    """
    blocked = column_issues(base, other)
    if blocked:
        raise ValueError(f"datasets do not have the same columns: {blocked}")
    cols = [c for c in base.columns if c != key]
    b = base.select(key, *[F.col(c).alias(f"b_{c}") for c in cols])
    o = other.select(key, *[F.col(c).alias(f"o_{c}") for c in cols])
    joined = b.join(o, key)
    flags = [F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in cols]
    return joined.select(key, F.concat_ws(",", *flags).alias("differences")).where(F.col("differences") != "")


def positioned(df: DataFrame) -> DataFrame:
    """Rows read from Parquet with their ``position``, from 0, in the order of the files and of the rows in them."""
    rows = df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    files = rows.groupBy("__file").agg(F.count("*").alias("__n"))
    # One row per file.
    before = F.coalesce(F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.join(files.select("__file", before.alias("__before")), "__file")
    return rows.select((F.col("__before") + F.col("__at")).alias("position"), *df.columns)


def diff_by_position(first: DataFrame, second: DataFrame) -> DataFrame:
    """Where two datasets without a key differ, row by row: ``(position, found_in, differences)``.

    ``found_in`` tells whether both, only the first or only the second has a row there. Equality and
    ``differences`` are those of ``diff``.
    """
    blocked = column_issues(first, second)
    if blocked:
        raise ValueError(f"datasets do not have the same columns: {blocked}")
    sides = [positioned(df).select("position", F.struct(*first.columns).alias(n)) for df, n in ((first, "a"), (second, "b"))]
    found = F.when(F.col("b").isNull(), "first").when(F.col("a").isNull(), "second").otherwise("both")
    flags = [F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in first.columns]
    rows = sides[0].join(sides[1], "position", "full_outer").select("position", found.alias("found_in"), F.concat_ws(",", *flags).alias("names"))
    differences = F.when(F.col("found_in") == "both", F.col("names")).alias("differences")
    return rows.where("found_in <> 'both' or names <> ''").select("position", "found_in", differences)


def merge_edits(base: DataFrame, one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """``base`` with the edits of two copies, and the columns in which they conflict.

    A copy edits a column where its value differs from the base; a row or column that it lacks is no
    edit. Equal edits count once. Of two different ones neither is taken, and ``conflicts`` names the
    column. Keys are unique in each dataset.
    """
    cols = [c for c in base.columns if c != key]
    sides = [df.select(key, F.struct(*[c for c in df.columns if c != key]).alias(n)) for df, n in ((base, "base"), (one, "one"), (other, "other"))]
    rows = sides[0].join(sides[1], key, "full_outer").join(sides[2], key, "full_outer")

    def edited(side: str, df: DataFrame, c: str) -> Column:
        if c not in df.columns:
            return F.lit(False)
        return F.col(side).isNotNull() & ~F.col(side)[c].eqNullSafe(F.col("base")[c])

    values, conflicts = [], []
    for c in cols:
        by_one, by_other = edited("one", one, c), edited("other", other, c)
        of_one, of_other = (F.col(n)[c] if c in df.columns else F.lit(None) for n, df in (("one", one), ("other", other)))
        conflict = by_one & by_other & ~of_one.eqNullSafe(of_other)
        values.append(F.when(conflict, F.col("base")[c]).when(by_one, of_one).when(by_other, of_other).otherwise(F.col("base")[c]).alias(c))
        conflicts.append(F.when(conflict, F.lit(c)))
    return rows.select(key, *values, F.nullif(F.concat_ws(",", *conflicts), F.lit("")).alias("conflicts"))


def changes_between(earlier: DataFrame, later: DataFrame, key: str) -> DataFrame:
    """The change rows that turn ``earlier`` into ``later``, one or two per differing key.

    Equality is that of ``diff``. Keys are unique in each dataset.
    """
    cols = [c for c in earlier.columns if c != key]
    if blocked := column_issues(earlier, later):
        raise ValueError(f"datasets do not have the same columns: {blocked}")
    a = earlier.select(key, F.struct(*cols).alias("old"))
    b = later.select(key, F.struct(*cols).alias("new"))
    both = a.join(b, key, "full").where(~F.col("old").eqNullSafe(F.col("new")))

    def image(kind: str, row: str) -> Column:
        return F.struct(F.lit(kind).alias("rowkind"), *[F.col(row).getField(c).alias(c) for c in cols])

    rows = (
        F.when(F.col("old").isNull(), F.array(image("+I", "new")))
        .when(F.col("new").isNull(), F.array(image("-D", "old")))
        .otherwise(F.array(image("-U", "old"), image("+U", "new")))
    )
    return both.select(key, F.inline(rows))


def filter_in(df: DataFrame, selections: Mapping[str, Sequence[object]]) -> DataFrame:
    """Rows whose value is one of the listed values in every non-empty selection (AND).

    An empty selection filters nothing; null never matches. The lists reach the scan.
    """
    out = df
    for col, values in selections.items():
        if len(values):
            out = out.where(F.col(col).isin(list(values)))
    return out


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) for every distinct non-null value of each column, as text."""
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = text.unpivot([], list(cols), "column_name", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def missing_last_desc(col: str) -> list[Column]:
    """Sort keys for descending order with null and NaN both treated as missing and put last."""
    c = F.col(col)
    missing = c.isNull() | F.isnan(c)
    return [missing.asc(), F.when(~missing, c).desc()]


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Globally sort ``df`` and number the rows 1..n, without a single-partition window.

    The sorted data is checkpointed so both passes see the same partitions; per
    partition row counts (one row per partition) are prefix-summed and added to
    each row's index inside its partition.
    """
    sorted_df = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", "__first", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    # One row per partition of the sorted data: a size bound fixed by the partition count.
    return (
        sorted_df.join(F.broadcast(offsets), "__pid")
        .withColumn(name, (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("bigint"))
        .drop("__pid", "__mid", "__first", "__off")
    )
