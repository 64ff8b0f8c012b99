"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes what its predecessor kept: documents that pass the quality rules, one of each
group of near-duplicates, those without benchmark items, with their secrets masked, packed.

Verdicts belong to an id together with its text. So rows without an id are judged like others,
and of two different texts under one id each has its own verdict. An empty table passes through
all stages, and columns beside those of ``documents`` are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import contained_items
from tidemark.llm.packing import best_fit_packing
from tidemark.llm.quality import quality_rules
from tidemark.llm.secrets import masked
from tidemark.llm.simhash import simhash_duplicates
from tidemark.session import run_folder
from tidemark.sources.tables import scan_parquet, table_path


def _keyed(docs: DataFrame) -> DataFrame:
    """``(key, row)``: each document as one struct, under a hash of its id and text."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))


def _judged(docs: DataFrame) -> DataFrame:
    """What the operators read, with the key of each row as its ``doc_id``."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text", "lang")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep. Repeated rows stay or go together."""
    kept = quality_rules(_judged(docs)).where("kept").select(F.col("doc_id").alias("key"))
    return _keyed(docs).join(kept, "key", "left_semi").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id.

    A document without an id stays only where its whole group has none.
    """
    groups = simhash_duplicates(_judged(docs)).select(F.col("doc_id").alias("key"), "component_id")
    ids = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id")
    # Nulls sort last here, and the key decides between texts of one id.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.distinct().join(ids, "key").groupBy("component_id").agg(F.min(order)["key"].alias("key"))
    return _keyed(docs).join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = scan_parquet(spark, table_path(sf_dir, "benchmark"))
    leaks = contained_items(_judged(docs), items).select(F.col("doc_id").alias("key")).distinct()
    return _keyed(docs).join(leaks, "key", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    return masked(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: the token ids of each document or piece of one, and their place."""
    return best_fit_packing(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = scan_parquet(spark, table_path(sf_dir, "documents"))
    at = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{at}/{number}")
        docs = spark.read.parquet(f"{at}/{number}")
    return docs
