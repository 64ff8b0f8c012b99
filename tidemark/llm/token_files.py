"""Token ids in compact binary blocks: canonical Huffman codes of limited length.

A token file is a folder with two Parquet tables. ``codes`` holds the length of every id's code,
from which the codes follow. ``blocks`` holds whole documents in ascending order of id: their
ids, token counts and one bit string, with the bit position of every ``STEP``-th token. Each block
can be read on its own, and all stretches between checkpoints are decoded side by side by looking
up the next bits in one table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokenizers import text_encoder, tokenizer_file
from tidemark.session import run_folder

END = 0
LONGEST_CODE = 18
STEP = 256
#: Tokens after which a block ends with the document it holds then.
BLOCK = 1 << 18


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each symbol for the shortest total, none over ``longest`` bits.

    Found by pairing packages of symbols level by level. ``counts`` are above zero.
    """
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    assert n <= 1 << longest, "more symbols than codes"
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    level, single = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        place = np.argsort(both, kind="stable")
        level = both[place]
        single.append(place < n)
    lengths, taken = np.zeros(n, np.int64), 2 * (n - 1)
    for alone in reversed(single):
        symbols = int(alone[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Codes:
    """Canonical codes: in order of length, then id, each the previous one plus one."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, lengths = ids[order].astype(np.uint32), lengths[order].astype(np.uint64)
        self.longest = int(lengths[-1])
        spans = np.uint64(1) << (np.uint64(self.longest) - lengths)
        starts = np.cumsum(spans) - spans
        top = int(self.ids.max()) + 1
        self.code, self.length = np.zeros(top, np.uint64), np.zeros(top, np.uint64)
        self.code[self.ids], self.length[self.ids] = starts >> (np.uint64(self.longest) - lengths), lengths
        # What the next ``longest`` bits mean; unused bit strings are never met.
        size = (1 << self.longest) - int(spans.sum())
        self.next_id = np.concatenate([np.repeat(self.ids, spans.astype(np.int64)), np.zeros(size, np.uint32)])
        self.next_length = self.length[self.next_id].astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` in 32-bit words, and the position of every ``STEP``-th one."""
        length = self.length[ids]
        ends = np.cumsum(length)
        starts = ends - length
        word = (starts >> np.uint64(5)).astype(np.int64)
        bits = self.code[ids] << (np.uint64(64) - length - (starts & np.uint64(31)))
        size = int(ends[-1] >> np.uint64(5)) + 3
        high, low = bits >> np.uint64(32), bits & np.uint64(0xFFFFFFFF)
        # Codes never overlap, so sums join them; each sum is below 2 ** 32 and exact.
        words = np.bincount(word, high, size) + np.bincount(word + 1, low, size)
        return words.astype(">u4").tobytes(), starts[::STEP].astype(np.int64)

    def decode(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        words = np.frombuffer(payload, ">u4").astype(np.uint64)
        pairs = np.append(words[:-1] << np.uint64(32) | words[1:], np.zeros(STEP, np.uint64))
        at, out = checkpoints.copy(), np.zeros((len(checkpoints), STEP), np.uint32)
        shift, mask, last = 64 - self.longest, (1 << self.longest) - 1, len(pairs) - 1
        for k in range(STEP):  # the last stretch may run past the end; what it reads there is cut off
            ahead = pairs[np.minimum(at >> 5, last)] >> (shift - (at & 31)).astype(np.uint64)
            ahead = (ahead & np.uint64(mask)).astype(np.int64)
            out[:, k] = self.next_id[ahead]
            at += self.next_length[ahead]
        return out.reshape(-1)[:n]


def write_token_file(
    docs: DataFrame, path: str, id_col: str, text_col: str, tokenizer: str, end: int = END
) -> None:
    """Encode every whole text, with ``end`` after each, and write the token file to ``path``."""
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "token_ids")

    longs = pa.list_(pa.int64())
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), longs, longs]
    written = pa.schema(zip(["doc_id", "part", "place", "ids", "seen", "times"], kinds, strict=True))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, last, total = 0, np.array([end], "<u4").tobytes(), np.zeros(0, np.int64)
        for b in batches:
            ids = [v + last for v in text_encoder(tokenizer).values(t.as_py() for t in b.column(2))]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            places = pa.array(place + np.cumsum(sizes) - sizes)  # tokens of this part before each document
            place += int(sizes.sum())
            n = np.bincount(np.frombuffer(b"".join(ids), "<u4"), minlength=len(total))
            n[: len(total)] += total
            total = n
            columns = [b.column(0), b.column(1), places, pa.array(ids, pa.binary()), *[pa.nulls(len(ids), longs)] * 2]
            yield pa.RecordBatch.from_arrays(columns, schema=written)
        # How often this task met each id.
        seen = np.flatnonzero(total)
        counted = [pa.array([x], longs) for x in (seen, total[seen])]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds[:4]), *counted], schema=written)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # A hash of the text spreads rows of one id, or of none, over several parts.
    rows = rows.withColumn("spread", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread")
    rows = rows.select("doc_id", F.spark_partition_id().cast("long").alias("part"), "text")
    encoded = rows.mapInArrow(encode, "doc_id long, part long, place long, ids binary, seen array<long>, times array<long>")
    encoded.write.option("compression", "zstd").parquet(at)
    encoded = spark.read.parquet(at)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for b in batches:
            ids, times = (c.flatten().to_numpy() for c in b.columns)
            n = np.zeros(max(len(total), ids.max(initial=-1) + 1), np.int64)
            n[: len(total)] = total
            np.add.at(n, ids, times)
            total = n
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    # One short list per task that encoded, added up in a few tasks.
    counts = encoded.where("seen is not null").select("seen", "times").coalesce(16).mapInArrow(add, "id long, n long")
    counts = counts.groupBy("id").agg(F.sum("n").alias("n"))
    counts = counts.orderBy("id").toPandas()  # at most one row per id of the vocabulary
    lengths = code_lengths(counts["n"].to_numpy())
    table = pd.DataFrame({"id": counts["id"].astype("int64"), "length": lengths.astype("int32")})
    spark.createDataFrame(table, "id long, length int").coalesce(1).write.parquet(f"{path}/codes")

    def pack(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, own, size, after = None, [], 0, None

        def block() -> pa.RecordBatch:
            payload, checkpoints = codes.encode(np.concatenate([ids for *_, ids in own]))
            doc_ids, part, place, ids = zip(*own, strict=True)
            row = (part[0], place[0], doc_ids, [len(x) for x in ids], checkpoints, payload)
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, block_kinds.types, strict=True)], schema=block_kinds)

        for b in frames:
            for doc, part, place, ids in zip(*(b.column(k).to_pylist() for k in range(3)), b.column(3), strict=True):
                codes = codes or Codes(table["id"].to_numpy(), lengths)
                if own and (size >= BLOCK or (part, place) != after):
                    yield block()
                    own, size = [], 0
                own.append((doc, part, place, np.frombuffer(ids.as_py(), "<u4")))
                size, after = size + len(own[-1][3]), (part, place + len(own[-1][3]))
        if own:
            yield block()

    block_kinds = pa.schema(
        [("part", pa.int64()), ("place", pa.int64()), ("doc_ids", longs), ("sizes", longs), ("checkpoints", longs), ("payload", pa.binary())]
    )
    encoded.where("ids is not null").select("doc_id", "part", "place", "ids").mapInArrow(
        pack, "part long, place long, doc_ids array<long>, sizes array<long>, checkpoints array<long>, payload binary"
    ).write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document; ``ids`` are little-endian 32-bit integers.

    ``start`` counts the tokens of all documents before it.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    table = spark.read.parquet(f"{path}/codes").toPandas()
    ids, lengths = table["id"].to_numpy(), table["length"].to_numpy()
    sized = blocks.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sized.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = None
        for b in batches:
            for row in range(b.num_rows):
                codes = codes or Codes(ids, lengths)
                part, place, doc_ids, sizes, checkpoints, payload = (b.column(k)[row].as_py() for k in range(6))
                ends = np.cumsum(sizes)
                found = codes.decode(payload, np.array(checkpoints, np.int64), int(ends[-1])).astype("<u4")
                own = [x.tobytes() for x in np.split(found, ends[:-1])]
                n = len(own)
                columns = [pa.array([part] * n), pa.array(doc_ids, pa.int64()), pa.array(place + ends - np.array(sizes))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(own, pa.binary())], ["part", "doc_id", "inside", "ids"])

    read = blocks.select("part", "place", "doc_ids", "sizes", "checkpoints", "payload")
    read = read.mapInArrow(unpack, "part long, doc_id long, inside long, ids binary")
    # One row for each task that encoded.
    read = read.join(F.broadcast(parts), "part")
    return read.select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "ids")


def token_file_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, end: int = END
) -> DataFrame:
    """Write ``docs`` as a token file, read it back and return ``(doc_id, start, n_tokens, ids_crc32)``.

    Null and empty texts are the end id alone. Repeated and null ids keep a row each; null ids
    come first. An empty table gives an empty file.
    """
    path = run_folder(docs.sparkSession, "token_file")
    write_token_file(docs, path, id_col, text_col, tokenizer or tokenizer_file("byte_bpe_50k.json"), end)
    return read_token_file(docs.sparkSession, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
