"""Checkpointed stream writes into tables: load numbering, restart, idempotent retries,
and a raw-to-refined (ODS to DWD) layer stream.

A stream's micro-batch numbers restart at 0 with each new checkpoint, so a target's
load numbers are ``base + batch_id + 1``, where ``base`` is the target's highest load
number when the stream first started; it is recorded beside the checkpoint and read
back on every restart. Each batch writes its own ``load_commit=N`` folder in
overwrite mode, so a retried batch replaces its load instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.streaming.runner import drain


def _read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_base(spark: SparkSession, target: str, checkpoint: str) -> int:
    """The target's load number before this stream's first batch, recorded once per checkpoint."""
    marker = f"{checkpoint}-base"
    recorded = _read_or_none(spark, marker, "base bigint")
    if recorded is not None:
        rows = recorded.take(1)
        if rows:
            return int(rows[0][0])
    existing = _read_or_none(spark, target)
    base = 0
    if existing is not None and "load_commit" in existing.columns:
        base = int(existing.agg(F.max("load_commit")).first()[0] or 0)
    spark.createDataFrame([(base,)], "base bigint").coalesce(1).write.mode("overwrite").parquet(marker)
    return base


def copy_stream(
    spark: SparkSession, source: DataFrame, target: str, checkpoint: str, ident: str = "_seq", order: str = "_commit"
) -> None:
    """Insert a stream into ``target`` until the available input is drained, stamping load numbers.

    Copies share ``ident`` and ``order``. Those of a batch collapse to one, and rows that an
    earlier load holds are left out, however long ago it came; only the range of ``order``
    that the batch covers is looked up.
    """
    base = load_base(spark, target, checkpoint)

    def write_load(batch: DataFrame, batch_id: int) -> None:
        load = base + batch_id + 1
        batch = batch.dropDuplicates([ident])
        if load > 1 and (loaded := _read_or_none(spark, target)) is not None:
            low, high = batch.agg(F.min(order), F.max(order)).first()
            known = loaded.where((F.col("load_commit") < load) & F.col(order).between(low, high)).select(ident)
            batch = batch.join(known, ident, "left_anti").select(batch.columns)
        batch.write.mode("overwrite").parquet(f"{target}/load_commit={load}")

    drain(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_load))


def read_loads(spark: SparkSession, target: str, schema) -> DataFrame:
    """A load-numbered target with its ``load_commit`` column."""
    from pyspark.sql import types as T

    full = T.StructType([*schema.fields, T.StructField("load_commit", T.LongType())])
    return spark.read.schema(full).parquet(target)


def refine_stream(ods: DataFrame, dwd: str, checkpoint: str, columns: Sequence[str], widen: dict[str, str]) -> None:
    """Stream raw layer change rows into the refined layer: a projection with widened
    types, change kinds and order columns unchanged, one folder per micro-batch."""
    refined = ods.select(*[F.col(c).cast(widen[c]).alias(c) if c in widen else F.col(c) for c in columns])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{dwd}/batch={batch_id}")

    drain(refined.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch))


def read_refined(spark: SparkSession, dwd: str, schema, ident: Sequence[str]) -> DataFrame:
    """The refined table, one row per change identity even if a batch was retried."""
    return spark.read.schema(schema).parquet(dwd).dropDuplicates(list(ident)).select(*schema.fieldNames())
