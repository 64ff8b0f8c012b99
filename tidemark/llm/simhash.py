"""SimHash near-duplicates: 64-bit fingerprints linked within a few differing bits.

Links are found with covering hash tables. Every bit of the fingerprint gets a nonzero label of
``radius + 1`` bits; every nonzero vector of that length is a table, which keeps the bits whose
label has an odd overlap with the vector. Any ``radius`` labels leave some vector orthogonal to
all of them, so two fingerprints within the radius agree on every bit some table keeps: no link
can be missed, and only fingerprints of one bucket need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import smallest_reachable
from tidemark.session import run_folder

SHINGLE_WORDS = 3
MAX_BITS = 3
BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: A bucket with more fingerprints is split by further bits before it is compared.
BUCKET = 4096


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the hashes of all word shingles; 0 for a text without words.

    Letters A to Z count as lower case. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII rules
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` per row; ``fp`` holds the 64 bits as a signed long."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in b.column(1)), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(each, "doc_id long, fp long")


def covering_masks(max_bits: int = MAX_BITS, bits: int = BITS) -> list[int]:
    """Bit masks such that any two values within ``max_bits`` agree on all bits of at least one."""
    vectors = range(1, 2 ** (max_bits + 1))
    labels = [1 + i % len(vectors) for i in range(bits)]
    return [sum(1 << i for i, m in enumerate(labels) if (m & v).bit_count() % 2) for v in vectors]


def narrower_masks(mask: int, max_bits: int = MAX_BITS, bits: int = BITS) -> list[int]:
    """Masks that keep more bits than ``mask`` and split its buckets without losing a link.

    The bits left out are dealt into ``max_bits + 1`` parts; values that differ in no more than
    ``max_bits`` of them agree on at least one part.
    """
    free = [i for i in range(bits) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[k :: max_bits + 1]) for k in range(max_bits + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _linked(fps: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all of a bucket's fingerprints that are connected within it.

    Each round compares what was reached last with what is still unreached, so a dense group
    costs about its size and not its square.
    """
    rest = fps
    while len(rest) > 1:
        reached, rest = rest[:1], rest[1:]
        start = int(reached[0])
        while len(reached) and len(rest):
            near = np.zeros(len(rest), bool)
            for f in reached:
                near |= np.bitwise_count(rest ^ f) <= max_bits
            reached, rest = rest[near], rest[~near]
            yield from ((int(f), start) for f in reached)


def links(fps: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """``(fp, other)`` edges between distinct fingerprints that connect all within ``max_bits``.

    ``fps`` holds each fingerprint once. Buckets over ``bucket`` fingerprints are split by
    further bits, again and again, until 2 ** (bits left) is no more than ``bucket``.
    """
    spark, at = fps.sparkSession, run_folder(fps.sparkSession, "simhash_buckets")
    masks = covering_masks(max_bits)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [p for x in b.column(0) for p in _linked(np.array(x.as_py(), np.int64).view(np.uint64), max_bits)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["fp", "other"])

    keyed = fps.select("fp", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    edges, level = [], 0
    while True:
        keyed = keyed.withColumn("kept", F.col("fp").bitwiseAND(F.col("mask")))
        crowded = keyed.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1")
        crowded.write.parquet(f"{at}/{level}")
        crowded = spark.read.parquet(f"{at}/{level}")
        members = keyed.join(crowded, ["mask", "kept"])
        lists = members.where(F.col("n") <= bucket).groupBy("mask", "kept").agg(F.collect_list("fp").alias("fps"))
        edges.append(lists.select("fps").mapInArrow(compare, "fp long, other long"))
        if crowded.where(F.col("n") > bucket).isEmpty():
            break
        narrower = [(_signed(m), _signed(n)) for m in masks for n in narrower_masks(m, max_bits)]
        masks = sorted({n % (1 << BITS) for _, n in narrower})
        steps = spark.createDataFrame(narrower, "mask long, narrower long")
        keyed = members.where(F.col("n") > bucket).join(steps, "mask").select("fp", F.col("narrower").alias("mask"))
        keyed, level = keyed.distinct(), level + 1
    out = edges[0]
    for more in edges[1:]:
        out = out.unionByName(more)
    return out


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the smallest id among all documents that
    can be reached over links of at most ``max_bits`` differing bits, the document itself
    included. Null and blank texts have fingerprint zero and are linked like any others. Repeated
    rows each get a row. Rows with a null id take part in linking; a component without any id has
    a null ``component_id``.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "simhash_fingerprints")
    fingerprints(docs, id_col, text_col, shingle_words).write.parquet(at)
    each = spark.read.parquet(at)
    distinct = each.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    joined = smallest_reachable(links(distinct.select("fp"), max_bits))
    rooted = distinct.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", F.coalesce("least", "fp").alias("root"), "first_id"
    )
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = rooted.select("fp", "root").join(first, "root").select("fp", "component_id")
    return each.join(known, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
