"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows are numbered by id. A keyed Feistel network permutes the numbers; since its domain is a
square of at least that many numbers, a result outside is permuted again until it falls inside
(cycle walking), which keeps the mapping one to one. The permuted number gives shard and slot by
division, so either can be computed for any row from its number alone, without a shuffle of texts.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder

SHARDS = 16
ROUNDS = 6
#: Walks outside the domain end within so many steps: each continues with odds under 2 / side.
STEPS = 64


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """The place of row ``number`` (0 to ``n - 1``) in the shuffled order, again 0 to ``n - 1``."""
    side = max(isqrt(max(n - 1, 0)) + 1, 1)

    def feistel(x: Column) -> Column:
        start = F.struct(F.floor(x / side).cast("long").alias("l"), (x % side).cast("long").alias("r"))

        def mix(s: Column, k: Column) -> Column:
            keyed = F.pmod(F.xxhash64(s["r"], k, F.lit(seed).cast("long")), F.lit(side))
            return F.struct(s["r"].alias("l"), ((s["l"] + keyed) % side).cast("long").alias("r"))

        keys = F.array(*[F.lit(k).cast("long") for k in range(ROUNDS)])
        return F.aggregate(keys, start, mix, lambda s: s["l"] * side + s["r"])

    steps = min(side * side - n, STEPS)
    walk = F.array_repeat(F.lit(0), max(steps, 1))
    place = F.aggregate(walk, feistel(number), lambda x, _: F.when(x < n, x).otherwise(feistel(x)))
    return F.transform(
        F.array(place), lambda x: F.when(x < n, x).otherwise(F.raise_error(F.lit("cycle walk did not end")).cast("long"))
    )[0]


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``row_number`` from 0 in the given order, and their count.

    Only rows that are equal in all of ``order`` may swap numbers between runs.
    """
    spark, at = rows.sparkSession, run_folder(rows.sparkSession, "row_numbers")
    # The last key spreads rows that are equal in all others over several tasks.
    spread = rows.withColumn("_at", F.monotonically_increasing_id())
    ranged = spread.repartitionByRange(*order, "_at").sortWithinPartitions(*order, "_at").drop("_at")
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(at)
    placed = spark.read.parquet(at).withColumn("_part", F.shiftright("_place", 33))
    # One row per partition.
    parts = placed.groupBy("_part").agg(F.count("*").alias("n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    out = placed.join(F.broadcast(parts), "_part").withColumn("row_number", number)
    return out.drop("_part", "_before", "_place"), placed.count()


def shard_rows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Shard and slot of every row; shard sizes in rows differ by one at most.

    The shuffle depends on ids, texts, ``shards`` and ``seed``, not on how the rows were stored.
    A null text has no bytes and the checksum of an empty one. Null and repeated ids are numbered
    like others. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    rows, n = numbered(narrow, ["doc_id", "text_crc32", "size"])
    return rows.withColumn("place", permuted(F.col("row_number"), n, seed)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
