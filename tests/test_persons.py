"""Generated source and layout properties of the person jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.operators import layouts
from tidemark.plans import persons
from tidemark.session import run_folder


def test_datagen_person_source(spark, sf001):
    df = persons.datagen_person_source(spark, sf001)
    n = spark.read.parquet(os.path.join(sf001, "person_feed.parquet")).count()
    assert df.columns == ["create_time", "id", "name", "age"]
    s = df.agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("create_time").alias("t"),
        F.min("id"), F.max("id"), F.min("age"), F.max("age"),
        F.min(F.length("name")), F.max(F.length("name")),
    ).first()
    assert s[0] == n and s[1] == n
    assert 1 <= s[2] and s[3] <= 1000 and 18 <= s[4] and s[5] <= 60 and s[6] == s[7] == 10
    assert str(df.orderBy("create_time").first()["create_time"]) == "2026-10-01 00:00:00"


def test_moving_partition_keeps_one_partition_per_id(spark, odd):
    df = persons.upsert_moving_partition(spark, odd)
    assert df.groupBy("id").count().where("count > 1").count() == 0


def test_dt_stays_text(spark, odd):
    assert dict(persons.append_by_day(spark, odd).dtypes)["dt"] == "string"
    assert dict(persons.export_avro_partitioned(spark, odd).dtypes)["dt"] == "string"


def buckets(spark, path):
    """Ids with the number of the bucket file that holds them."""
    file = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})\.", 1).cast("int")
    return spark.read.parquet(path).select("id", "feed_id", file.alias("bucket"), "_metadata.file_name")


def test_rows_lie_in_the_bucket_of_their_id(spark, odd):
    feed, out = spark.read.parquet(f"{odd}/person_feed.parquet"), run_folder(spark, "test_buckets")
    tables = [layouts.unique_table("test_buckets") for _ in range(4)]
    layouts.append_bucketed(feed, tables[0], f"{out}/0", 5, "id", sort="feed_id")
    layouts.upsert_fixed_buckets(feed, tables[1], f"{out}/1", ["id", "dt"], ["dt"], 2, "id", "feed_id")
    for n, count in ((0, 5), (1, 2)):
        found = buckets(spark, f"{out}/{n}")
        assert found.where(F.col("bucket") != F.pmod(F.hash("id"), F.lit(count))).isEmpty()
        assert found.select("bucket").distinct().count() == count
    keys = feed.select("id", "dt").distinct().count()
    few = layouts.upsert_dynamic_buckets(feed, tables[2], f"{out}/2", ["id", "dt"], "feed_id", rows_per_bucket=keys)
    many = layouts.upsert_dynamic_buckets(feed, tables[3], f"{out}/3", ["id", "dt"], "feed_id", rows_per_bucket=keys // 6)
    assert few == 4 and many in (6, 7)
    assert buckets(spark, f"{out}/3").select("bucket").distinct().count() == many
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
