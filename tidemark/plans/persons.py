"""Jobs over the generated person feed (``person_feed``): layouts, upserts, Avro and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import layouts
from tidemark.schemas import PERSON_FEED
from tidemark.session import run_folder
from tidemark.sources import datagen
from tidemark.sources.tables import AVRO, read_table

COLS = PERSON_FEED.fieldNames()


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_feed")


def _stored(spark: SparkSession, table: str, path: str) -> DataFrame:
    """The rows of a run's bucketed table. The table leaves the catalog; its files stay."""
    spark.sql(f"DROP TABLE {table}")
    return layouts.read_partitioned(spark, path, PERSON_FEED)


def append_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Append all records, repeats included, to a keyless table partitioned by day string."""
    path = run_folder(spark, "append_by_day")
    layouts.append_partitioned(_feed(spark, root), path, ["dt"])
    return layouts.read_partitioned(spark, path, PERSON_FEED)


ALL_PERSONS_SQL = "SELECT * FROM person_feed"
APPEND_BY_DAY_SQL = ALL_PERSONS_SQL


def append_bucketed_queue(spark: SparkSession, root: str) -> DataFrame:
    """Append all records into a keyless queue table of five buckets on id."""
    path = run_folder(spark, "append_bucketed_queue")
    table = layouts.unique_table("person_queue")
    layouts.append_bucketed(_feed(spark, root), table, path, 5, "id", sort="feed_id")
    return _stored(spark, table, path)


APPEND_BUCKETED_QUEUE_SQL = ALL_PERSONS_SQL


def export_avro_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write all records as Avro partitioned by day and read them back."""
    path = run_folder(spark, "export_avro_partitioned")
    layouts.write_avro(_feed(spark, root), path, ["dt"])
    return layouts.read_partitioned(spark, path, PERSON_FEED, fmt=AVRO)


EXPORT_AVRO_PARTITIONED_SQL = ALL_PERSONS_SQL


def upsert_fixed_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Upsert keyed on (id, dt), partitioned by day, two fixed buckets on id."""
    path = run_folder(spark, "upsert_fixed_buckets")
    table = layouts.unique_table("person_fixed")
    layouts.upsert_fixed_buckets(_feed(spark, root), table, path, ["id", "dt"], ["dt"], 2, "id", "feed_id")
    return _stored(spark, table, path)


_LATEST_SQL = """
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY feed_id DESC) rn FROM person_feed
) t WHERE rn = 1
"""
UPSERT_FIXED_BUCKETS_SQL = _LATEST_SQL.format(cols=", ".join(COLS), key="id, dt")


def upsert_dynamic_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Upsert keyed on (id, dt) into a table whose bucket count starts at four and grows with size."""
    path = run_folder(spark, "upsert_dynamic_buckets")
    table = layouts.unique_table("person_dynamic")
    layouts.upsert_dynamic_buckets(_feed(spark, root), table, path, ["id", "dt"], "feed_id", initial=4)
    return _stored(spark, table, path)


UPSERT_DYNAMIC_BUCKETS_SQL = UPSERT_FIXED_BUCKETS_SQL


def upsert_moving_partition(spark: SparkSession, root: str) -> DataFrame:
    """Upsert keyed on id alone into a day-partitioned table; updates move rows between days."""
    path = run_folder(spark, "upsert_moving_partition")
    layouts.upsert_moving_partition(_feed(spark, root), path, ["id"], ["dt"], "feed_id")
    return layouts.read_partitioned(spark, path, PERSON_FEED)


UPSERT_MOVING_PARTITION_SQL = _LATEST_SQL.format(cols=", ".join(COLS), key="id")


def group_count_avg_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Count and average age per declared id."""
    return _feed(spark, root).groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("age").alias("avg_age"))


GROUP_COUNT_AVG_BY_ID_SQL = "SELECT id, CAST(count(*) AS BIGINT) AS cnt, avg(age) AS avg_age FROM person_feed GROUP BY id"


def datagen_person_source(spark: SparkSession, root: str) -> DataFrame:
    """As many generated person records as the feed holds, one per second from 2026-10-01."""
    n = _feed(spark, root).select("feed_id").count()
    return datagen.persons(spark, n)
