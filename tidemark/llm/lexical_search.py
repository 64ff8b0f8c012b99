"""Ranked lexical search: the best documents for each query text, by terms they share.

Documents are indexed in blocks, each with a posting list per query term: the documents that hold
it and its impact on their scores. A sparse table over the lists answers for any interval of
documents which impact is the greatest. The sum of these answers bounds every score inside, so the
search takes the interval with the highest bound first, scores the document of greatest impact in
it and goes on with the intervals on both sides, until no bound reaches the worst result kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import run_folder

TOP = 50
#: Documents and query terms after which an index block ends with the document it holds then.
BLOCK_DOCS, BLOCK_TERMS = 1 << 13, 1 << 22
#: Queries that are searched in one pass over the index.
QUERIES = 4096
#: Intervals that are split side by side.
AHEAD = 128

#: Terms consist of digits, letters and everything beyond ASCII; of letters, only A to Z change case.
_KEPT = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_KEPT).split()


class Postings:
    """Posting lists of one block, ordered by term and document, with a sparse table of their maxima."""

    def __init__(self, keys: np.ndarray, impacts: np.ndarray, size: int):
        """``keys`` are ``term * size + document``, ascending; documents count from 0 to ``size``."""
        self.keys, self.impacts, self.size = np.append(keys, np.iinfo(np.int64).max), np.append(impacts, 0), size
        best, longest = np.arange(len(keys), dtype=np.int32), np.diff(np.flatnonzero(np.diff(keys // size, prepend=-1, append=-1)))
        self.table, step = [best], 1
        while 2 * step <= longest.max(initial=0):
            left, right = best[:-step], best[step:]
            best = np.where(impacts[right] > impacts[left], right, left)
            self.table.append(np.concatenate([best, np.zeros(len(keys) - len(best), np.int32)]))
            step *= 2
        self.table = np.array(self.table)

    def greatest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ranges, the sum of their greatest impacts, and the document with the greatest."""
        length = np.maximum(end - start, 1)
        level = np.frexp(length)[1] - 1
        last = len(self.keys) - 2
        left, right = self.table[level, np.minimum(start, last)], self.table[level, np.clip(end - (1 << level), 0, last)]
        place = np.where(self.impacts[right] > self.impacts[left], right, left)
        found = np.where(end > start, self.impacts[place], 0)
        most = found.argmax(axis=1)[:, None]
        return found.sum(axis=1), self.keys[np.take_along_axis(place, most, 1)[:, 0]] % self.size


def best_documents(
    postings: Postings, query: np.ndarray, ids: np.ndarray, known: tuple[np.ndarray, np.ndarray], top: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``top`` documents among those of the block and those ``known`` before.

    ``query`` holds term numbers and ``ids`` the ascending document ids of the block.
    """
    size, base = postings.size, query * postings.size
    scores, found = known
    low, high = np.array([0]), np.array([size])
    start, end = (np.searchsorted(postings.keys, base + x)[None, :] for x in (0, size))
    bound, split = postings.greatest(start, end)
    while True:
        # An interval counts if it can hold a higher score than the worst kept, or an equal one with a smaller id.
        worst, worst_id = (scores[-1], found[-1]) if len(scores) == top else (0, np.iinfo(np.int64).min)
        alive = (bound > worst) | ((bound == worst) & (ids[np.minimum(low, size - 1)] < worst_id))
        if not alive.any():
            return scores, found
        low, high, start, end, bound, split = (x[alive] for x in (low, high, start, end, bound, split))
        order = np.lexsort((low, -bound))
        first, rest = order[:AHEAD], order[AHEAD:]
        doc = split[first]
        at = np.searchsorted(postings.keys, base + doc[:, None])
        holds = postings.keys[at] == base + doc[:, None]
        scored = np.where(holds, postings.impacts[at], 0).sum(axis=1)
        scores, found = np.concatenate([scores, scored]), np.concatenate([found, ids[doc]])
        kept = np.lexsort((found, -scores))[:top]
        scores, found = scores[kept], found[kept]
        halves = (low[first], doc, start[first], at), (doc + 1, high[first], at + holds, end[first])
        new = [np.concatenate(x) for x in zip(*halves, strict=True)]
        bounds = postings.greatest(new[2], new[3])
        low, high, start, end, bound, split = (
            np.concatenate([x[rest], y]) for x, y in zip((low, high, start, end, bound, split), (*new, *bounds), strict=True)
        )


def _index(docs: DataFrame, path: str, numbers: dict[bytes, int]) -> None:
    """Write the documents' query terms in blocks, and for each task what it counted."""
    longs = pa.list_(pa.int64())
    out = pa.schema([("doc_ids", longs), ("lengths", longs), ("keys", longs), ("times", longs), ("counted", longs)])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, held = [], [], []
        documents = words = size = 0
        holding, get = np.zeros(len(numbers), np.int64), numbers.get

        def row(*values) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], longs) for v in values], schema=out)

        def block() -> pa.RecordBatch:
            nonlocal holding
            order = np.argsort(np.array(ids), kind="stable")
            place = np.argsort(order)  # documents of a block are numbered by id
            docs_of = np.repeat(place, [len(h) for h in held])
            keys, times = np.unique(np.concatenate(held) * len(ids) + docs_of, return_counts=True)
            holding += np.bincount(keys // len(ids), minlength=len(holding))
            return row(np.array(ids)[order], np.array(lengths)[order], keys, times, None)

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                found = terms(text.as_py())
                documents, words = documents + bool(found), words + len(found)
                own = np.array([k for w in found if (k := get(w)) is not None], np.int64)
                if len(own):
                    ids.append(NO_ID if doc_id is None else doc_id), lengths.append(len(found)), held.append(own)
                    size += len(own)
                if len(ids) >= BLOCK_DOCS or size >= BLOCK_TERMS:
                    yield block()
                    ids, lengths, held, size = [], [], [], 0
        if ids:
            yield block()
        yield row(None, None, None, None, [documents, words, *holding])

    each_doc = docs.mapInArrow(each, "doc_ids array<long>, lengths array<long>, keys array<long>, times array<long>, counted array<long>")
    each_doc.write.option("compression", "zstd").parquet(path)


#: Stands for a missing document id: the last of all.
NO_ID = np.iinfo(np.int64).max


def _search(spark: SparkSession, path: str, queries: list[np.ndarray], n_terms: int, top: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of each task for each query."""
    stored = spark.read.parquet(path)
    counted = stored.where("counted is not null").select(F.posexplode("counted").alias("place", "n"))
    counts = dict(counted.groupBy("place").agg(F.sum("n")).collect())  # two numbers and one for each query term
    documents, words = counts.get(0, 0), counts.get(1, 0)
    holding = [counts.get(k + 2, 0) for k in range(n_terms)]
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for b in batches:
            for ids, lengths, keys, times in zip(*b.columns, strict=True):
                ids, n, keys, tf = (x.values.to_numpy() for x in (ids, lengths, keys, times))
                m = 50 + 50 * n * documents // words
                impacts = weight[keys // len(ids)] * (1_000_000_000 * tf // (1000 * tf + 20 * m[keys % len(ids)]))
                useful = impacts > 0
                if useful.any():
                    postings = Postings(keys[useful], impacts[useful], len(ids))
                    best = [best_documents(postings, q, ids, k, top) if len(q) else k for q, k in zip(queries, best, strict=True)]
        found = [np.repeat(np.arange(len(best)), np.array([len(s) for s, _ in best], np.int64))]
        found += [np.concatenate([none, *(x[k] for x in best)]) for k in (1, 0)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "doc_id", "score"])

    blocks = stored.where("doc_ids is not null").select("doc_ids", "lengths", "keys", "times")
    # Searching takes longer than its input suggests, so the blocks are dealt to all tasks.
    blocks = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return blocks.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    top: int = TOP,
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents with the highest scores for each item.

    A term that few documents hold weighs more, and repeats count less and less, the less the
    longer the document. Scores are whole numbers above 0; equal ones rank by ascending id, missing
    ids last. Null and empty texts match nothing. Repeated document rows rank one by one, repeated
    item rows once, and different texts under one item id each have their own ranks. Empty tables
    give an empty result.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "ranked_search")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    parts = items.count() // QUERIES + 1
    results = None
    for part in range(parts):
        # A bounded share of the items; each share is held against all documents.
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        numbers: dict[bytes, int] = {}
        queries = [np.array([numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms(r.text))], np.int64) for r in own]
        _index(source, f"{at}/{part}", numbers)
        found = _search(spark, f"{at}/{part}", queries, len(numbers), top)
        names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(own)], "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(names, "query")
        results = ranked if results is None else results.unionByName(ranked)
    return results.select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
