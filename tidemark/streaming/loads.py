"""Tables followed load by load, and rows by key that such jobs keep between loads.

``land`` stores rows by load and then announces the loads one after another, each in a small file.
``follow`` streams the announcements, one per batch, and hands each load's rows to a function. So a
load may have any number of files, is always applied as a whole, and a restarted job goes on after
the last one it finished. What a load does is stored under its batch number; a load that is
repeated after a failure replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.streaming.runner import drain


def land(rows: DataFrame, load: Column, path: str) -> list[int]:
    """Add ``rows`` to the landed loads of ``path``; ``load`` numbers them. The new loads in order.

    Loads are announced in ascending order, and later calls bring later loads. Rows of one load
    come in one call.
    """
    spark = rows.sparkSession
    numbered = rows.withColumn("load", load.cast("bigint"))
    numbered.hint("rebalance", "load").write.mode("append").partitionBy("load").parquet(f"{path}/rows")
    found = sorted(r[0] for r in numbered.select("load").distinct().collect())
    for n in found:  # one small file each
        spark.range(n, n + 1, numPartitions=1).toDF("load").write.mode("append").parquet(f"{path}/announced")
    return found


def follow(spark: SparkSession, path: str, schema: str, checkpoint: str, apply: Callable[[DataFrame, int, int], None]) -> None:
    """Call ``apply(rows, batch, load)`` for each load of ``path`` that ``checkpoint`` has not seen finished.

    ``rows`` have the columns of ``schema``. Batches are numbered from 0 without gaps.
    """
    announced = spark.readStream.schema("load bigint").option("maxFilesPerTrigger", 1).parquet(f"{path}/announced")

    def each(batch: DataFrame, number: int) -> None:
        ((load,),) = batch.collect()  # one file holds one announcement
        apply(spark.read.schema(schema).parquet(f"{path}/rows/load={load}"), number, load)

    drain(announced.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each))


class KeyedRows:
    """What is known of every key, kept as one part per batch.

    A batch adds rows for the keys that it touched. ``merged`` says how rows of one key become one:
    an aggregate for each column, such as a maximum or a sum, that gives the same for any split into
    batches. Every ``fold`` batches all parts are merged into one, so no batch reads more than
    ``fold`` others.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], merged: Mapping[str, Column], schema: str | StructType, fold: int = 16):
        self.spark, self.path, self.key, self.merged, self.schema, self.fold = spark, path, list(key), merged, schema, fold

    def before(self, batch: int, of: DataFrame | None = None, plus: DataFrame | None = None) -> DataFrame:
        """One row per key with all that batches before ``batch`` brought, merged with the rows of ``plus``, if given.

        With ``of``, only its keys are looked up.
        """
        base = max(batch - 1, 0) // self.fold * self.fold
        paths = [f"{self.path}/upto={base}"] * bool(base) + [f"{self.path}/batch={n}" for n in range(base, batch)]
        if paths:
            rows = self.spark.read.schema(self.schema).parquet(*paths)
        else:
            rows = self.spark.createDataFrame([], self.schema)
        if of is not None:
            # Keys may be null, which equals null here.
            same = [F.col(f"rows.{k}").eqNullSafe(F.col(f"keys.{k}")) for k in self.key]
            rows = rows.alias("rows").join(of.select(self.key).distinct().alias("keys"), same, "left_semi")
        return self._merge(rows if plus is None else rows.unionByName(plus))

    def now(self) -> DataFrame:
        """One row per key with all that was kept so far."""
        return self._merge(self.spark.read.schema(self.schema).parquet(f"{self.path}/batch=*"))

    def _merge(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[how.alias(c) for c, how in self.merged.items()])

    def keep(self, batch: int, rows: DataFrame) -> None:
        """Store what ``batch`` brought, one row per key at most."""
        columns = [*self.key, *self.merged]
        rows.select(columns).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")
        if (batch + 1) % self.fold == 0:
            self.before(batch + 1).select(columns).write.mode("overwrite").parquet(f"{self.path}/upto={batch + 1}")


def outcome(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What all batches wrote to ``path``, each under ``batch=<number>``."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
