"""Substring deduplication: passages that a corpus has already said word for word are removed.

Every passage of ``window`` words is sent to a reference shard by its anchor, the smallest hash of
a few neighbouring words in it, so equal passages always meet. Neighbouring passages with one
anchor travel as one stretch. Copies of a stretch are settled by its first place. Where stretches
of one anchor differ, their documents are read again: in order, each stretch is streamed through a
suffix automaton of those before it, which tells at every word how much of what precedes it was
said earlier. Spans at least as long as the window go.

The automata stand in the tasks of their shards, and the stretches come to them: together they grow
with the corpus, so they are not sent to all machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
#: An anchor with more different stretches has its passages compared by their hashes, one by one.
CROWDED = 1024

#: Odd multipliers of the rolling hashes of bytes and of words.
_BYTE, _WORD = 0xA0761D6478BD642F, 0xE7037ED1A0B428DB
_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class Powers:
    """Powers of an odd number modulo 2 ** 64 and of its inverse, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def ranges(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each stretch of ``values``, the same wherever the stretch stands."""
        if len(self.up) <= len(values):
            size = 2 * len(values)
            bases = (self.base, pow(self.base, -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.r_[1, np.full(size, b, np.uint64)], dtype=np.uint64) for b in bases)
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.up[: len(values)], dtype=np.uint64)])
        return mixed((upto[end] - upto[start]) * self.down[start])


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of ``x``."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0x9FB21C651E98DF25)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(32))


_BYTES, _WORDS = Powers(_BYTE), Powers(_WORD)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word of ``text``; words are runs of anything but ASCII white space."""
    letters = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edges = np.flatnonzero(np.diff(_BLANKS[letters], prepend=True, append=True))
    return _BYTES.ranges(letters.astype(np.uint64) + np.uint64(1), edges[::2], edges[1::2])


def stretches(words: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, anchor, content)`` of all stretches of neighbouring windows with one anchor.

    The anchor is the leftmost of the smallest hashes of ``size`` words in a window, so no window
    occurs twice in a stretch. ``end`` is where the last window ends.
    """
    n = len(words) - window + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    at = np.arange(len(words) - size + 1)
    grams = _WORDS.ranges(words, at, at + size)
    # The place in the low bits breaks ties; texts are shorter than 2 ** 28 words.
    least, span, wanted = grams >> np.uint64(28) << np.uint64(28) | at.astype(np.uint64), 1, window - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    start = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(start[1:], n) + window - 1
    return start, end, grams[place[start]], _WORDS.ranges(words, start, end)


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.last, self.sequences = [-1], [0], 0, 0

    def add(self, sequence: list[int]) -> None:
        self.sequences += 1
        for symbol in (*sequence, -self.sequences):  # a sign of its own keeps sequences apart
            self._extend(symbol)

    def _extend(self, symbol: int) -> None:
        steps, link, length = self.next, self.link, self.length
        new, at = len(steps), self.last
        steps.append({}), link.append(0), length.append(length[at] + 1)
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = steps[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(steps)
                steps.append(dict(steps[old])), link.append(link[old]), length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == old:
                    steps[at][symbol] = copy
                    at = link[at]
                link[old] = link[new] = copy
        self.last = new

    def spans(self, sequence: list[int], least: int) -> Iterator[tuple[int, int]]:
        """Longest stretches of ``sequence`` of ``least`` symbols or more that were added before."""
        at = known = 0
        for end, symbol in enumerate(sequence):
            before = known
            while at and symbol not in self.next[at]:
                at = self.link[at]
                known = self.length[at]
            at = self.next[at].get(symbol, 0)
            known = known + 1 if at else 0
            if before >= least and known <= before:
                yield end - before, end
        if known >= least:
            yield len(sequence) - known, len(sequence)


def _ordered(docs: DataFrame, at: str) -> DataFrame:
    """``(key, doc_id, text)`` with a key for each row that rises with the id.

    Ids serve as keys if all are there and differ. Else rows are sorted and numbered.
    """
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    rows = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.withColumn("key", F.monotonically_increasing_id()).write.parquet(f"{at}/ordered")
    return docs.sparkSession.read.parquet(f"{at}/ordered")


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """``(doc_id, n_words, removed, kept_text)`` for every row of ``docs``.

    ``removed`` holds the spans of words that went, as ``(start, end)`` with exclusive ends, and
    ``kept_text`` the others, joined by one space. A word goes if any ``window`` neighbouring words
    around it also start at an earlier place: in a document with a smaller id, or further up in the
    same one. What was removed elsewhere still counts.

    Null, empty and shorter texts lose nothing. Rows with one id are ordered by a hash of their
    texts, and rows without an id come last; of equal rows, one stays whole. An empty table gives
    an empty result. Words are compared by hashes of 64 bits.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "repeated_spans")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    docs = _ordered(docs, at)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, text in zip(*b.columns, strict=True):
                start, end, anchor, content = stretches(word_hashes(text.as_py()), window, anchor_words)
                # What repeats inside the document is known at once and stands without an anchor.
                first = np.zeros(len(start), bool)
                first[np.unique(content, return_index=True)[1]] = True
                columns = [pa.array(np.full(len(start), key.as_py())), pa.array(start), pa.array(end)]
                columns += [pa.array(anchor.view(np.int64), mask=~first), pa.array(content.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "end", "anchor", "content"])

    every = docs.select("key", "text").mapInArrow(cut, "key long, start long, end long, anchor long, content long")
    every.write.option("compression", "zstd").parquet(f"{at}/stretches")
    every = spark.read.parquet(f"{at}/stretches")
    inside = every.where("anchor is null").select("key", "start", "end")

    shared = every.where("anchor is not null").groupBy("anchor")
    shared = shared.agg(F.min("key").alias("first"), F.min("content").alias("low"), F.max("content").alias("high"), F.count("*").alias("n"))
    shared = shared.where("n > 1").select("anchor", "first", (F.col("low") != F.col("high")).alias("varied"))
    every.join(shared, "anchor").write.option("compression", "zstd").parquet(f"{at}/shared")
    found = spark.read.parquet(f"{at}/shared")
    copies = found.where("not varied and key != first").select("key", "start", "end")

    # Of anchors with different stretches, each stretch counts at its first place.
    varied = found.where("varied").drop("first", "varied")
    firsts = varied.groupBy("anchor", "content").agg(F.min("key").alias("first"))
    varied = varied.join(firsts, ["anchor", "content"])
    copies = copies.unionByName(varied.where("key != first").select("key", "start", "end"))
    firsts.groupBy("anchor").agg((F.count("*") > CROWDED).alias("crowded")).where("crowded").write.parquet(f"{at}/crowded")
    crowded = spark.read.parquet(f"{at}/crowded")
    wanted = varied.where("key = first").join(crowded, "anchor", "left")
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "start", "end", "crowded")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, text, wanted in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist(), strict=True):
                words, rows = word_hashes(text.as_py()), []
                for w in wanted:
                    start, end = w["start"], w["end"]
                    if w["crowded"]:
                        each = np.arange(start, end - window + 1)
                        passages = _WORDS.ranges(words[start:end], each - start, each - start + window).view(np.int64)
                        rows += [(p, key, k, None) for p, k in zip(passages.tolist(), each.tolist(), strict=True)]
                    else:
                        rows.append((w["anchor"], key, start, words[start:end].tobytes()))
                columns = [pa.array([r[k] for r in rows], pa.binary() if k == 3 else pa.int64()) for k in range(4)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "key", "start", "words"])

    read = docs.select("key", "text").join(wanted, "key").mapInArrow(fetch, "anchor long, key long, start long, words binary")
    read.write.option("compression", "zstd").parquet(f"{at}/read")
    read = spark.read.parquet(f"{at}/read")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, said = None, SuffixAutomaton()
        for b in batches:
            rows = []
            for anchor, key, start, words in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if anchor != shard:
                    shard, said = anchor, SuffixAutomaton()
                words = np.frombuffer(words, "<u8").tolist()
                rows += [(key, start + s, start + e) for s, e in said.spans(words, window)]
                said.add(words)
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], ["key", "start", "end"])

    sharded = read.where("words is not null").repartition("anchor").sortWithinPartitions("anchor", "key", "start")
    matched = sharded.mapInArrow(match, "key long, start long, end long")

    alone = read.where("words is null").select("anchor", "key", "start")
    earliest = alone.groupBy("anchor").agg(F.min(F.struct("key", "start")).alias("earliest"))
    later = alone.join(earliest, "anchor").where(F.struct("key", "start") > F.col("earliest"))
    later = later.select("key", "start", (F.col("start") + window).alias("end"))

    spans = copies.unionByName(inside).unionByName(matched).unionByName(later)
    spans = spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for b in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(b.column(1), b.column(2).to_pylist(), strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                joined: list[dict[str, int]] = []
                for s in spans or ():
                    if joined and s["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                    else:
                        joined.append(s)
                counts.append(len(words)), removed.append(joined)
                for s in reversed(joined):
                    del words[s["start"] : s["end"]]
                texts.append(b" ".join(words))
            columns = [b.column(0), pa.array(counts, pa.int64()), pa.array(removed, span), pa.array(texts).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "removed", "kept_text"])

    whole = docs.join(spans, "key", "left").select("doc_id", "text", "spans")
    return whole.mapInArrow(remove, "doc_id long, n_words long, removed array<struct<start: long, end: long>>, kept_text string")
