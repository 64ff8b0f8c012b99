"""Streaming jobs run over the landed tables until the available input is drained.

Each job reads its inputs with ``readStream`` (file source, declared schema), writes
to an exactly-once file sink with a checkpoint in the shared folder, and returns the
committed output as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import run_folder
from tidemark.sources.tables import stream_table
from tidemark.streaming import jobs
from tidemark.streaming.runner import drain, drain_with_timers, read_sink, rocksdb_state, to_files


def _run(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    out = run_folder(spark, job)
    drain(to_files(df, f"{out}/data", f"{out}/checkpoint").queryName(job))
    return read_sink(spark, f"{out}/data", df.schema)


def interval_join_visits_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments made within five minutes after a visit by the same user (watermarked stream join)."""
    joined = jobs.interval_join(stream_table(spark, root, "visits"), stream_table(spark, root, "payments"))
    return _run(spark, joined, "interval_join_visits_payments")


INTERVAL_JOIN_VISITS_PAYMENTS_SQL = """
SELECT DISTINCT v.visit_id, p.payment_id, v.uid, v.name, p.amount, v.ts AS visit_ts, p.ts AS payment_ts
FROM visits v JOIN payments p ON v.uid = p.uid AND p.ts >= v.ts AND p.ts <= v.ts + INTERVAL 5 MINUTE
"""


def first_buyers_after_visit(spark: SparkSession, root: str) -> DataFrame:
    """Names of users who paid within five minutes of a visit, each once."""
    joined = jobs.interval_join(stream_table(spark, root, "visits"), stream_table(spark, root, "payments"))
    return _run(spark, jobs.first_seen(joined, "name"), "first_buyers_after_visit")


FIRST_BUYERS_AFTER_VISIT_SQL = "SELECT DISTINCT name FROM (" + INTERVAL_JOIN_VISITS_PAYMENTS_SQL + ") j WHERE name IS NOT NULL"


def even_and_square_stream(spark: SparkSession, root: str) -> DataFrame:
    """Even device readings and their squares, keeping each input's event time."""
    return _run(spark, jobs.even_and_square(stream_table(spark, root, "counter_lines")), "even_and_square_stream")


EVEN_AND_SQUARE_STREAM_SQL = """
SELECT line_id, 0 AS pos, reading AS value, ts_ms FROM counter_lines WHERE reading % 2 = 0
UNION ALL SELECT line_id, 1, reading * reading, ts_ms FROM counter_lines WHERE reading % 2 = 0
"""


def keep_last_upper_city(people: DataFrame, out: str) -> None:
    """Write the latest record of each city that a micro-batch updated, under the batch's number."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    latest = jobs.last_upper_city(people).writeStream.outputMode("update")
    drain(latest.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write_batch))


def read_last_upper_city(spark: SparkSession, out: str) -> DataFrame:
    """``(orig_city, person)``: the latest record of each city from its newest update."""
    updates = spark.read.parquet(f"{out}/updates")
    return updates.groupBy("orig_city").agg(F.max_by("person", "batch").alias("person"))


def remember_last_upper_city(spark: SparkSession, root: str) -> DataFrame:
    """Every person record with its city upper-cased, keeping the latest record per original city."""
    people = stream_table(spark, root, "person_feed")
    keep_last_upper_city(people, run_folder(spark, "last_upper_city"))
    return _run(spark, jobs.upper_city(people), "remember_last_upper_city")


def prefix_values_with_timers(spark: SparkSession, root: str) -> DataFrame:
    """Per device, each message prefixed with 'vx=>', and a timer message once the
    absolute processing-time timer fires."""
    lines = stream_table(spark, root, "counter_lines").where(F.col("message").isNotNull())
    out = run_folder(spark, "prefix_values_with_timers")
    with rocksdb_state(spark):
        df = jobs.prefix_with_timers(lines, "device", "message")
        drain_with_timers(to_files(df, f"{out}/data", f"{out}/checkpoint"))
    return read_sink(spark, f"{out}/data", df.schema)


def group_count_avg_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streaming form of the per-id count and average age, in update mode.

    Each micro-batch's updated groups are written under their batch number; the
    current value of a group is its row from the newest batch that updated it.
    """
    out = run_folder(spark, "group_count_avg_stream")
    agg = (
        stream_table(spark, root, "person_feed")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("age").alias("avg_age"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    drain(agg.writeStream.outputMode("update").option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write_batch))
    schema = T.StructType([*agg.schema.fields, T.StructField("batch", T.LongType())])
    updates = spark.read.schema(schema).parquet(f"{out}/updates")
    newest = updates.groupBy("id").agg(F.max(F.struct("batch", "cnt", "avg_age")).alias("w"))
    return newest.select("id", "w.cnt", "w.avg_age")
