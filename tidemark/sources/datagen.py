"""Generated person records: a seeded stand-in source with ranged ids, ten-letter names and ages.

The batch form numbers rows with ``spark.range`` (generated in parallel on the
executors); the streaming form is driven by Spark's ``rate`` source at a fixed number
of rows per second. Both derive every column from the row number alone, so row i is
the same in either form.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import seeded_letters, uniform_int

START = datetime(2026, 10, 1, tzinfo=timezone.utc)


def person_columns(i: Column, start: datetime = START, seed: int = 42, id_range: tuple[int, int] = (1, 1000), age_range: tuple[int, int] = (18, 60)) -> list[Column]:
    start_s = int(start.timestamp())
    return [
        F.timestamp_seconds(F.lit(start_s) + i).alias("create_time"),
        uniform_int(i, *id_range, seed=seed).alias("id"),
        seeded_letters(i, 10, seed=seed + 1).alias("name"),
        uniform_int(i, *age_range, seed=seed + 2).alias("age"),
    ]


def persons(spark: SparkSession, n: int, **kw) -> DataFrame:
    """``n`` person records, one per second of ``create_time`` from ``start``."""
    return spark.range(n).select(*person_columns(F.col("id"), **kw))


def person_stream(spark: SparkSession, rows_per_second: int = 1, **kw) -> DataFrame:
    """An endless, rate-limited stream of the same records."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(*person_columns(F.col("value"), **kw))
