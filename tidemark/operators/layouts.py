"""Table writes and layouts: partitioned and bucketed appends, keyed upserts.

Writers always target a folder that only this run writes, so a retried or repeated
job replaces its own output instead of adding to someone else's. Bucketed layouts
use Spark's own bucketing (``bucketBy``), registered under a unique table name.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import AVRO


def append_partitioned(df: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Append every row, repeats included, into ``path`` partitioned by ``parts``.

    Rows are clustered by the partition columns first, so each task writes few
    partition folders and small files stay rare.
    """
    df.hint("rebalance", *parts).write.mode("append").partitionBy(*parts).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with an explicit schema, so a partition value such
    as '20261005' stays a string."""
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def unique_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def append_bucketed(df: DataFrame, table: str, path: str, buckets: int, key: str, sort: str | None = None) -> None:
    """Append into a keyless table hashed into ``buckets`` buckets on ``key``.

    All rows of one key share a bucket; ``sort`` orders rows inside each bucket file.
    """
    w = df.write.mode("append").format("parquet").option("path", path).bucketBy(buckets, key)
    if sort:
        w = w.sortBy(sort)
    w.saveAsTable(table)


def latest_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Upsert semantics: per key the row with the greatest ``order`` value wins.

    One partial aggregation before the shuffle; exact repeats are indifferent.
    """
    cols = [c for c in df.columns if c not in key]
    packed = F.max(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in cols])).alias("w")
    return df.groupBy(*key).agg(packed).select(*[F.col(f"w.{c}").alias(c) if c not in key else F.col(c) for c in df.columns])


def upsert_fixed_buckets(df: DataFrame, table: str, path: str, key: Sequence[str], parts: Sequence[str], buckets: int, bucket_key: str, order: str) -> None:
    """Upsert into a table partitioned by ``parts`` with ``buckets`` fixed buckets on ``bucket_key``."""
    # Tasks hold whole buckets of a day, so each bucket is one file.
    bucket = F.pmod(F.hash(bucket_key), F.lit(buckets))
    merged = latest_per_key(df, key, order).repartition(*parts, bucket)
    (
        merged.write.mode("overwrite")
        .format("parquet")
        .option("path", path)
        .partitionBy(*parts)
        .bucketBy(buckets, bucket_key)
        .sortBy(*[k for k in key if k not in parts] or [bucket_key])
        .saveAsTable(table)
    )


def dynamic_bucket_count(rows: int, initial: int, rows_per_bucket: int) -> int:
    """Bucket count for ``rows`` rows: ``initial`` buckets, more once they fill up."""
    return max(initial, math.ceil(rows / rows_per_bucket))


def upsert_dynamic_buckets(
    df: DataFrame, table: str, path: str, key: Sequence[str], order: str, initial: int = 4, rows_per_bucket: int = 2_000_000
) -> int:
    """Upsert into a table whose bucket count grows with its size; returns the count used.

    All rows of one key sit in one bucket; the keys alone are counted before the write
    to size the buckets.
    """
    n = dynamic_bucket_count(df.select(*key).distinct().count(), initial, rows_per_bucket)
    merged = latest_per_key(df, key, order).repartition(n, *key)
    merged.write.mode("overwrite").format("parquet").option("path", path).bucketBy(n, *key).saveAsTable(table)
    return n


def upsert_moving_partition(df: DataFrame, path: str, key: Sequence[str], parts: Sequence[str], order: str) -> None:
    """Upsert keyed on ``key`` alone into a table partitioned by ``parts``.

    An update may move a row to another partition; the merged table is written to
    a new location, so the partition it left holds no copy of it.
    """
    latest_per_key(df, key, order).hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts).parquet(path)


def write_avro(df: DataFrame, path: str, parts: Sequence[str] = ()) -> None:
    """Write table data as Avro, optionally partitioned."""
    w = df.write.mode("overwrite").format(AVRO)
    if parts:
        df = df.hint("rebalance", *parts)
        w = df.write.mode("overwrite").format(AVRO).partitionBy(*parts)
    w.save(path)
