"""Live keys of a change stream, counted per period of commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import is_add
from tidemark.streaming.runner import drain


def _changes(last: DataFrame, key: str) -> DataFrame:
    """How much each key adds to the number of live keys in each period."""
    live = is_add("last.rowkind").cast("bigint")
    before = F.coalesce(F.lag(live).over(Window.partitionBy(key).orderBy("period")), F.lit(0))
    return last.select("period", (live - before).alias("change"))


def count_live(source: DataFrame, target: str, checkpoint: str, key: str, every: int = 1) -> None:
    """Keep the count of live keys per ``every`` commits in ``target`` until the stream is drained.

    Each batch stores the last change of its keys per period, and by how much that changes the
    counts. Only keys of the batch are looked up in earlier ones. Rows may come in any order and
    more than once, and a batch that is repeated after a stop replaces what it wrote.
    """
    spark = source.sparkSession
    kind = source.schema[key].dataType.simpleString()
    stored = f"{key} {kind}, period bigint, last struct<_commit: bigint, _seq: bigint, rowkind: string>, batch bigint"
    period = F.ceil(F.col("_commit") / every).cast("bigint").alias("period")

    def add(batch: DataFrame, number: int) -> None:
        last = batch.groupBy(key, period).agg(F.max(F.struct("_commit", "_seq", "rowkind")).alias("last"))
        last.write.mode("overwrite").parquet(f"{target}/last/batch={number}")
        known = spark.read.schema(stored).parquet(f"{target}/last")
        own = known.where(F.col("batch") == number).select(key).distinct()
        known = known.where(F.col("batch") <= number).join(own, key, "left_semi")
        before, after = (
            rows.groupBy(key, "period").agg(F.max("last").alias("last"))
            for rows in (known.where(F.col("batch") < number), known)
        )
        changed = _changes(after, key).unionByName(_changes(before, key).withColumn("change", -F.col("change")))
        changed = changed.groupBy("period").agg(F.sum("change").alias("change"))
        changed.write.mode("overwrite").parquet(f"{target}/changes/batch={number}")

    drain(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))


def read_live_counts(spark: SparkSession, target: str) -> DataFrame:
    """``(period, live_accounts)`` for every period that had changes so far."""
    changes = spark.read.schema("period bigint, change bigint, batch bigint").parquet(f"{target}/changes")
    changes = changes.groupBy("period").agg(F.sum("change").alias("change"))
    # One row per period.
    upto = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("period", F.sum("change").over(upto).alias("live_accounts"))
