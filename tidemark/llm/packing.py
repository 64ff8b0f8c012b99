"""Best-fit packing of documents into sequences of a fixed number of tokens.

Only the number of pieces of each length decides how they are packed, so the plan is made from a
table of at most ``capacity`` counts, whatever the size of the corpus. At most two pieces of over
a third of the capacity fit one sequence: each is paired with the longest partner that fits.
Smaller pieces then go, longest first, into the tightest gap that takes them. The plan assigns
runs of equally long pieces to runs of sequences; each piece finds its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tokenizers import text_encoder, tokenizer_file
from tidemark.session import run_folder

CAPACITY = 2048
END = 0

#: ``count`` pieces of ``length`` from ``rank`` on lie at ``offset`` of sequences from ``sequence`` on.
Run = tuple[int, int, int, int, int]


def packing_plan(lengths: Mapping[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Runs ``(length, rank, count, sequence, offset)`` that place every counted piece.

    The number of runs depends on the number of different lengths, not on that of pieces.
    """
    left, used = Counter({k: n for k, n in lengths.items() if n}), Counter()
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, count
    rooms: list[int] = []
    n_sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], count, sequence, offset))
        used[length] += count
        left[length] -= count

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not gaps[room]:
                insort(rooms, room)
            gaps[room].append((sequence, count))

    large = sorted(k for k in left if 3 * k > capacity)
    while large:
        length = large[-1]
        while left[length]:
            k = bisect_left(large, capacity - length + 1) - 1
            while k >= 0 and (not left[large[k]] or (large[k] == length and left[length] < 2)):
                k -= 1
            partner = large[k] if k >= 0 else 0
            count = left[length]
            if partner:
                count = left[length] // 2 if partner == length else min(left[length], left[partner])
            place(length, count, n_sequences, 0)
            if partner:
                place(partner, count, n_sequences, length)
            leave(capacity - length - partner, n_sequences, count)
            n_sequences += count
        large.pop()
        large = [k for k in large if left[k]]

    for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                count = -(-left[length] // each)
                leave(capacity, n_sequences, count)
                n_sequences += count
                continue
            room = rooms[at]
            sequence, count = gaps[room].pop()
            if not gaps[room]:
                rooms.pop(at)
            each = min(room // length, left[length])
            filled = min(count, left[length] // each)
            for k in range(each):
                place(length, filled, sequence, capacity - room + k * length)
            leave(room - each * length, sequence, filled)
            leave(room, sequence + filled, count - filled)
    return runs


def pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int = CAPACITY, end: int = END, with_ids: bool = False
) -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, ranked by length within a task.

    ``ids`` are null unless asked for. ``rank`` counts the pieces of equal length of one task, which ``task`` names.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        last = np.array([end], "<u4").tobytes()
        for b in batches:
            rows = []
            encoded = text_encoder(tokenizer).values(t.as_py() for t in b.column(2))
            for task, doc, ids in zip(*(b.column(k).to_pylist() for k in range(2)), encoded, strict=True):
                ids += last
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    n = len(piece) // 4
                    rows.append((doc, k, at // 4, n, zlib.crc32(piece), task, seen[n], piece if with_ids else None))
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank", "ids"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary()]
    source = docs.select(F.spark_partition_id().cast("long").alias("task"), F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, rank long, ids binary"
    )


def best_fit_packing(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end: int = END,
    with_ids: bool = False,
) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    With ``with_ids``, each piece carries its token ids as little-endian unsigned 32-bit integers;
    those of a sequence, joined by ``offset``, are what a model is trained on.

    A document is its token ids and the id ``end``; only documents over ``capacity`` are cut.
    Null and empty texts are the end id alone. Repeated rows are packed one by one. An empty
    table gives no pieces.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "packing")
    pieces(docs, id_col, text_col, tokenizer or tokenizer_file("word_bpe_49k.json"), capacity, end, with_ids).write.option(
        "compression", "zstd"
    ).parquet(at)
    cut = spark.read.parquet(at)
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    plan = np.array(sorted(packing_plan(counts, capacity)), np.int64).reshape(-1, 5)
    # Lengths and ranks in one sorted key: a length has fewer than 2 ** 48 pieces.
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in frames:
            rank = x["first"].to_numpy(np.int64) + x["rank"].to_numpy(np.int64)
            run = plan[np.searchsorted(keys, (x["length"].to_numpy(np.int64) << 48) + rank, "right") - 1]
            x = x.assign(sequence_id=run[:, 3] + rank - run[:, 1], offset=run[:, 4]).astype({"doc_id": "Int64"})
            yield x.drop(columns=["first", "rank"])

    ranked = cut.join(first, ["length", "task"]).drop("task")
    fields = {"doc_id": "long", "piece": "int", "start": "long", "length": "long", "ids_crc32": "long"} | ({"ids": "binary"} if with_ids else {})
    out = ", ".join(f"{k} {v}" for k, v in (fields | {"sequence_id": "long", "offset": "long"}).items())
    return ranked.select(*fields, "first", "rank").mapInPandas(find, out)
