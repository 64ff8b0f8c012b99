"""Alignment of two tokenizers over one corpus: which tokens end at the same bytes, and how often.

Where a byte-level vocabulary A and a piece vocabulary B both end a token, the text is cut into
groups, and the last tokens of a group are linked. Most groups are one token on each side with the
same bytes. An array from each A id to the B id of the same bytes recognises these, so they are
counted in one vector as long as the vocabulary. Only the links of other groups are shuffled, as
pairs of ids counted per block of documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemark.llm.tokenizers import LibraryEncoder, WordTable, byte_letters, library_tokenizer, tokenizer_file
from tidemark.session import run_folder

#: Stands for a blank in piece vocabularies.
BLANK = "▁"
#: Links after which a block ends with the document it holds then.
BLOCK = 1 << 18

#: Of one word: its groups as text, A and B tokens, A ids of same-byte links, other links, whether the bytes agree.
Aligned = tuple[str, int, int, bytes, bytes, bool]


class Aligner:
    """Aligns short strings; each begins with a blank or a line break, or is empty."""

    def __init__(self, a_path: str, b_path: str):
        self.encode = LibraryEncoder(a_path, plain=True)
        self.pieces = SentencePieceProcessor(model_file=b_path)
        byte_of = {chr(c): b for b, c in byte_letters().items()}
        vocabulary = library_tokenizer(a_path, plain=True).get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            self.a_bytes[k] = bytes(byte_of.get(c, ord(c)) for c in token)
        spelled = [(k, self.pieces.id_to_piece(k), self.pieces.is_byte(k)) for k in range(self.pieces.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace(BLANK, " ").encode() for _, p, byte in spelled]
        # Single bytes come first, so that a letter's own piece replaces the byte it stands for.
        b_id = {self.b_bytes[k]: k for k, _, _ in sorted(spelled, key=lambda s: not s[2])}
        self.same = [b_id.get(b, -1) for b in self.a_bytes]
        self.blank = self.pieces.piece_to_id(BLANK)

    def b_ids(self, texts: list[str]) -> list[list[int]]:
        """The library puts a blank in front of every text, which is left out or taken off again."""
        found = self.pieces.encode([t[1:] if t[:1] == " " else t for t in texts], num_threads=1)
        return [[self.blank] if t == " " else ids if t[:1] == " " else ids[1:] for t, ids in zip(texts, found, strict=True)]

    def __call__(self, texts: list[str]) -> list[Aligned]:
        a_ids = [np.frombuffer(ids, "<u4").tolist() for ids in self.encode(texts)]
        return [self.align(t, a, b) for t, a, b in zip(texts, a_ids, self.b_ids(texts), strict=True)]

    def align(self, text: str, a: list[int], b: list[int]) -> Aligned:
        same = self.same
        if len(a) == len(b) == 1 and same[a[0]] == b[0]:
            return f"{a[0]}|{b[0]}", 1, 1, a[0].to_bytes(4, "little"), b"", True
        a_parts, b_parts = [self.a_bytes[k] for k in a], [self.b_bytes[k] for k in b]
        if not b"".join(a_parts) == b"".join(b_parts) == text.encode():
            return "", 0, 0, b"", b"", False
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        groups, regular, other, i, j = [], [], [], 0, 0
        at = {end: k + 1 for k, end in enumerate(b_ends)}
        for k, end in enumerate(a_ends, 1):
            if m := at.get(end):
                groups.append(f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
                if k - i == m - j == 1 and same[a[i]] == b[j]:
                    regular.append(a[i])
                else:
                    other.append(a[k - 1] << 32 | b[m - 1])
                i, j = k, m
        return ";".join(groups), len(a), len(b), np.array(regular, "<u4").tobytes(), np.array(other, "<i8").tobytes(), True


def _text(words: Iterable[Aligned]) -> Aligned:
    """What a text's words add up to; nothing where the bytes of any word disagree."""
    groups, a, b, regular, other, agree = zip(*words, strict=True)
    if not all(agree):
        return "", 0, 0, b"", b"", False
    return ";".join(filter(None, groups)), sum(a), sum(b), b"".join(regular), b"".join(other), True


@cache
def text_aligner(a_path: str, b_path: str) -> WordTable:
    """Aligner of whole texts, shared by the tasks of one Python worker."""
    return WordTable(Aligner(a_path, b_path), join=_text)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each of the neighbouring stretches that ``values`` consists of."""
    upto, ends = np.concatenate([[0], np.cumsum(values, dtype=np.int64)]), np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def align_tokenizers(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """One row per document: its tokens, groups and links, and how frequent its links are in the corpus.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` and ``n_links`` groups and links, ``n_best`` the
    links that are the most frequent one of their B id, ties included, and ``count_sum`` adds up the
    links' counts. ``groups_sha256`` is a digest of ``a1,a2|b1;a3|b2,b3``: A and B ids of each group.

    Both vocabularies see the text behind one blank. Null and empty texts, and those that a
    vocabulary can't give back byte by byte, have zeros and an empty digest. Repeated rows and rows
    without an id count and are returned like others; an empty table gives an empty result.
    """
    spark, at = docs.sparkSession, run_folder(docs.sparkSession, "token_alignment")
    a_path = a_path or tokenizer_file("byte_bpe_50k.json")
    b_path = b_path or tokenizer_file("piece_bpe_32k.model")

    longs = pa.list_(pa.int64())
    names = ["part", "block", "doc_ids", "n_a", "n_b", "digests", "regular_sizes", "regular", "other_sizes", "other"]
    kinds = [pa.int64(), pa.int64(), longs, longs, longs, pa.list_(pa.string()), longs, pa.binary(), longs, pa.binary()]
    kinds = pa.schema([*zip(names, kinds, strict=True), ("ids", longs), ("pairs", longs), ("counts", longs)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, size, block, part = [], 0, 0, None
        vector = np.zeros(0, np.int64)

        def row(*values) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds.types, strict=True)], schema=kinds)

        def aligned() -> pa.RecordBatch:
            nonlocal vector
            doc_ids, found = zip(*own, strict=True)
            groups, a, b, regular, other, _ = zip(*found, strict=True)
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
            sizes = [len(r) // 4 for r in regular], [len(o) // 8 for o in other]
            regular, other = b"".join(regular), b"".join(other)
            counts = np.bincount(np.frombuffer(regular, "<u4"), minlength=len(vector))
            counts[: len(vector)] += vector
            vector = counts
            pairs = np.unique(np.frombuffer(other, "<i8"), return_counts=True)
            return row(part, block, doc_ids, a, b, digests, sizes[0], regular, sizes[1], other, None, *pairs)

        for b in batches:
            part = b.column(0)[0].as_py() if b.num_rows else part
            texts = (f" {t}" if (t := text.as_py()) else "" for text in b.column(2))
            table = text_aligner(a_path, b_path)
            for doc_id, found in zip(b.column(1).to_pylist(), table.values(texts), strict=True):
                own.append((doc_id, found))
                size += len(found[3]) // 4 + len(found[4]) // 8
                if size >= BLOCK:
                    yield aligned()
                    own, size, block = [], 0, block + 1
        if own:
            yield aligned()
        ids = np.flatnonzero(vector)
        if len(ids):
            yield row(part, None, *[None] * 8, ids, None, vector[ids])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "text")
    rows.mapInArrow(
        encode,
        "part long, block long, doc_ids array<long>, n_a array<long>, n_b array<long>, digests array<string>, "
        "regular_sizes array<long>, regular binary, other_sizes array<long>, other binary, "
        "ids array<long>, pairs array<long>, counts array<long>",
    ).write.option("compression", "zstd").parquet(f"{at}/blocks")
    stored = spark.read.parquet(f"{at}/blocks")
    blocks = stored.where("block is not null")

    # Vectors of at most one number per id of a vocabulary.
    regular = stored.where("ids is not null").select(F.explode(F.arrays_zip("ids", "counts")).alias("x"))
    regular = regular.groupBy("x.ids").agg(F.sum("x.counts").alias("n")).toPandas()
    count_of = np.zeros(int(regular["ids"].max()) + 1 if len(regular) else 0, np.int64)
    count_of[regular["ids"]] = regular["n"]

    each = blocks.select("part", "block", F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
    each = each.select("part", "block", F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    each.groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(f"{at}/pairs")
    pairs = spark.read.parquet(f"{at}/pairs")
    most = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("n")).toPandas()
    same = np.array(Aligner(a_path, b_path).same)
    used = np.flatnonzero(count_of)
    best = np.zeros(max(same.max(), most["b"].max() if len(most) else 0) + 1, np.int64)
    best[most["b"]] = most["n"]
    np.maximum.at(best, same[used], count_of[used])
    is_best = np.zeros(len(count_of), bool)
    is_best[used] = count_of[used] == best[same[used]]

    def regular_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, block, doc_ids, n_a, n_b, digests, sizes, ids, others in zip(*(c.to_pylist() for c in b.columns), strict=True):
                ids, sizes = np.frombuffer(ids, "<u4"), np.array(sizes)
                columns = [[part] * len(sizes), [block] * len(sizes), range(len(sizes)), doc_ids, n_a, n_b, digests]
                columns += [sizes + others, _sums(is_best[ids], sizes), _sums(count_of[ids], sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, out.types, strict=True)], schema=out)

    fields = ["part", "block", "place", "doc_id", "n_a", "n_b", "digest", "n_links", "n_best", "count_sum"]
    out = pa.schema([(f, pa.string() if f == "digest" else pa.int64()) for f in fields])
    result = blocks.select(*names[:8], "other_sizes").mapInArrow(
        regular_sums,
        "part long, block long, place long, doc_id long, n_a long, n_b long, digest string, n_links long, n_best long, count_sum long",
    )

    def other_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part, block, sizes, other, known in zip(*(c.to_pylist() for c in b.columns), strict=True):
                known = np.array([(k["pair"], k["n"]) for k in known], np.int64)
                known = known[np.argsort(known[:, 0])]
                links, sizes = np.frombuffer(other, "<i8"), np.array(sizes)
                counts = known[np.searchsorted(known[:, 0], links), 1]
                columns = [[part] * len(sizes), [block] * len(sizes), range(len(sizes))]
                columns += [_sums(counts == best[links & 0xFFFFFFFF], sizes), _sums(counts, sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "block", "place", "more_best", "more_sum"])

    # A frequent pair is one row per block, and a block's pairs are no more than its links.
    known = each.join(pairs.withColumnRenamed("n", "total"), "pair").groupBy("part", "block")
    known = known.agg(F.collect_list(F.struct("pair", F.col("total").alias("n"))).alias("known"))
    more = blocks.select("part", "block", "other_sizes", "other").join(known, ["part", "block"]).mapInArrow(
        other_sums, "part long, block long, place long, more_best long, more_sum long"
    )
    result = result.join(more, ["part", "block", "place"], "left")
    return result.select(
        "doc_id",
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        F.col("digest").alias("groups_sha256"),
    )
