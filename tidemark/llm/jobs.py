"""Ready jobs ``job(spark, root)`` that apply each text operator to a folder of tables."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import chats
from tidemark.llm.alignment import align_tokenizers
from tidemark.llm.decontamination import contained_items
from tidemark.llm.expressions import total
from tidemark.llm.lexical_search import ranked_search
from tidemark.llm.packing import best_fit_packing
from tidemark.llm.quality import quality_rules
from tidemark.llm.repeated_spans import remove_repeats
from tidemark.llm.secrets import KINDS, secret_scan
from tidemark.llm.sharding import shard_rows
from tidemark.llm.simhash import simhash_duplicates
from tidemark.llm.token_counts import token_counts
from tidemark.llm.token_files import token_file_index
from tidemark.llm.toxicity import toxicity_scores
from tidemark.sources.tables import scan_parquet, table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, name))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth keeping, with the counts and distances behind each verdict."""
    return quality_rules(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that say nearly the same, by fingerprint."""
    return simhash_duplicates(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in the shuffled, sharded training set."""
    return shard_rows(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known form, all spans, and a digest of the known ones."""

    def text(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secret_scan(_table(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    known = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:3]]
    base = text(F.filter("spans", lambda s: s["kind"] != KINDS[3]))
    return found.select("doc_id", *known, F.sha2(base, 256).alias("base_sha256"), text("spans").alias("spans"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(_table(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as a token file and list what it holds."""
    return token_file_index(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and offset of every document or piece of one."""
    return best_fit_packing(_table(spark, root, "documents"))


def chat_contents(turns: DataFrame) -> DataFrame:
    """Format conversations, read the training texts back and digest what they hold."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for formatted, learned in zip(b.column(1).to_pylist(), b.column(2).to_pylist(), strict=True):
                read = chats.read_chat(formatted)
                said = "".join(f"{role}\n{text}\n" for role, text in read)
                loss = "".join(chats.unescape(formatted[s["start"] : s["end"]]) for s in learned)
                hashes = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (said, loss)]
                rows.append((len(read), hashes[0], len(loss), hashes[1], len(formatted)))
            columns = [pa.array([r[k] for r in rows], pa.string() if k in (1, 3) else pa.int64()) for k in range(5)]
            yield pa.RecordBatch.from_arrays([b.column(0), *columns], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    formatted = chats.format_chats(turns).select(F.col("conv_id").cast("long"), "formatted", "learned")
    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Where two vocabularies end tokens at the same bytes of each document, and how usual these links are."""
    return align_tokenizers(_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The documents that come closest to each benchmark item by the terms they share."""
    return ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that were said before, as counts and a digest."""
    kept = remove_repeats(_table(spark, root, "documents"))
    removed = total(F.transform("removed", lambda s: s["end"] - s["start"]))
    return kept.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
