"""Benchmark decontamination: short test items found inside long documents.

An item counts as contained in a document when at least ``threshold`` of its word shingles occur
there; an item shorter than a shingle is one shingle itself. Items are partitioned by size. Each keeps a MinHash sketch, the smallest hashes of its
shingles, whose length follows from the upper size of its partition: one more than the shingles
an item of that size may lack. A document that contains an item therefore holds at least one
hash of its sketch, however long the document is, so the search misses nothing; what it finds is
verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so that case, punctuation and line breaks don't matter."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(words: Column, size: int, body) -> Column:
    """``body`` of every ``size`` neighbouring words, without repeats; none for fewer words."""
    each = F.transform(words, lambda w, i: body(w, *[F.get(words, i + k) for k in range(1, size)]))
    return F.array_distinct(F.slice(each, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))))


def _shingles(words: Column, sizes: list[int], body) -> Column:
    """Shingles of all ``sizes``; the longest is for texts of any length, shorter ones for texts of just that length."""
    longest = max(sizes)
    each = [F.when(F.size(words) == n, _windows(words, n, body)) for n in sizes if n < longest]
    return F.coalesce(*each, _windows(words, longest, body))


def _spelled(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, containment, n_shingles)``: one row per document and item it contains.

    Null and empty texts contain nothing and are contained in nothing. An item of fewer than
    ``shingle_words`` words is contained where all its words follow each other. Repeated rows count
    once; for an id with several texts the highest containment is reported. Rows with a null id are
    searched like others.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "decontamination")
    # Shingles shorter than ``shingle_words`` are for items shorter than that.
    every = list(range(1, shingle_words + 1))
    sized = (
        items.select(F.col(item_id_col).alias("item_id"), plain_words(F.col(item_text_col)).alias("words"))
        .select("item_id", _shingles(F.col("words"), every, F.xxhash64).alias("hashes"), "words")
        .where(F.size("hashes") > 0)
        .distinct()
        .withColumn("length", F.least(F.size("words"), F.lit(shingle_words)))
        .withColumn("upper", F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes")))))
        .withColumn("item", F.xxhash64("item_id", F.array_join("words", " ")))
    )
    sized.write.parquet(f"{at}/items")
    sized = spark.read.parquet(f"{at}/items")
    lengths = [r[0] for r in sized.select("length").distinct().collect()] or [shingle_words]
    kept = F.floor(F.col("upper") * (1 - threshold) + 1e-9).cast("int") + 1
    # Written, so that its size is known: Spark broadcasts a small sketch and shuffles a large one.
    sized.select("item", F.explode(F.slice(F.sort_array("hashes"), F.lit(1), kept)).alias("hash")).write.parquet(
        f"{at}/sketches"
    )
    sketches = spark.read.parquet(f"{at}/sketches")

    # Rows are told apart by id and text, as ids may repeat.
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    own = own.withColumn("copy", F.xxhash64("doc_id", "text"))


    def shingles(texts: DataFrame, body) -> DataFrame:
        words = texts.select("copy", plain_words(F.col("text")).alias("words"))
        each = [_windows(F.col("words"), n, body) for n in lengths]
        return words.select("copy", F.explode(F.concat(*each)).alias("shingle"))

    seen = shingles(own, F.xxhash64).withColumnRenamed("shingle", "hash")
    seen.join(sketches, "hash").select("copy", "item").distinct().write.parquet(f"{at}/candidates")
    candidates = spark.read.parquet(f"{at}/candidates")

    # Each shingle of a candidate item is looked up in its document on its own, so that a document
    # with very many items costs as much as as many documents with one.
    texts = own.join(candidates.select("copy").distinct(), "copy", "left_semi").dropDuplicates(["copy"])
    wanted = sized.select("item", _shingles(F.col("words"), every, _spelled).alias("of"))
    wanted = candidates.join(wanted, "item").select("copy", "item", F.explode("of").alias("shingle"))
    shared = wanted.join(shingles(texts, _spelled), ["copy", "shingle"]).groupBy("copy", "item").count()
    shared = shared.join(texts.select("copy", "doc_id"), "copy").join(sized.select("item", "item_id", "hashes"), "item")
    shared = shared.select(
        "doc_id",
        "item_id",
        (F.col("count") / F.size("hashes")).alias("containment"),
        F.size("hashes").cast("long").alias("n_shingles"),
    )
    return (
        shared.where(F.col("containment") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"), F.max("n_shingles").alias("n_shingles"))
    )
