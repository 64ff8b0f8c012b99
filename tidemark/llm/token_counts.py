"""Token counts without encoding: merges of many words at once on ragged arrays.

The symbols of all new words lie in one array. In each round every word applies its lowest-ranked
pair, wherever that pair occurs in it, at the same time as all other words do. What is left when
no pair has a rank are its tokens; only their number is kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokenizers import LETTERS, LibraryEncoder, WordTable, tokenizer_file

LIMIT = 512
NONE = np.iinfo(np.int32).max
#: Symbols of one piece beyond which it is left to the library, as rounds grow with its length.
LONGEST_PIECE = 512


class MergeCounter:
    """Number of tokens of strings under a byte-pair tokenizer file."""

    def __init__(self, path: str):
        self.library = LibraryEncoder(path)
        tokenizer = self.library.tokenizer
        model = json.loads(tokenizer.to_str())["model"]
        vocabulary = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.letters = np.zeros(0x200, np.int64)
        for symbol, number in vocabulary.items():
            if len(symbol) == 1:
                self.letters[ord(symbol)] = number
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NONE)

    def surviving(self, words: list[str]) -> np.ndarray:
        """Symbols left of each spelled word after all merges."""
        counts = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), counts)
        # The rank of each symbol with the next one of its word.
        rank = np.full(len(symbols), NONE, np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = lowest < NONE
            symbols, word, rank, lowest = symbols[open_], word[open_], rank[open_], lowest[open_]
            hit = rank == lowest
            # Of overlapping pairs, as in "aaa", every second one is merged, from the left.
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            at = np.flatnonzero(hit)
            symbols[at] = self.merged[rank[at]]
            np.subtract.at(counts, word[at], 1)
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            symbols, word, rank, at = symbols[keep], word[keep], rank[keep], moved[at]
            for left in (at, at[at > 0] - 1):
                joined = np.zeros(len(left), bool)
                inner = left + 1 < len(word)
                joined[inner] = word[left[inner]] == word[left[inner] + 1]
                rank[left] = NONE
                rank[left[joined]] = self.rank(symbols[left[joined]], symbols[left[joined] + 1])
        return counts

    def __call__(self, texts: list[str]) -> list[bytes]:
        plain, owner, counts = [], [], np.zeros(len(texts), "<u4")
        letters, letter_owner = [], []
        tokenizer = self.library.tokenizer
        for k, text in enumerate(texts):
            if m := LETTERS.fullmatch(text):
                letters.append(m[2])
                letter_owner.append(k)
                counts[k] = len(m[1]) + len(m[3])  # a line break or mark is one token
            elif any(s in text for s in self.special) or len(text) > LONGEST_PIECE:
                counts[k] = len(self.library.encode(text)) // 4
            else:
                form = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
                found = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(form)]
                plain += found
                owner += [k] * len(found)
        words = (self.library.spelled(letters) if letters else []) + plain
        np.add.at(counts, np.array(letter_owner + owner, np.int64), self.surviving(words).astype("<u4"))
        joined = counts.tobytes()
        return [joined[i : i + 4] for i in range(0, len(joined), 4)]


@cache
def counter(path: str) -> WordTable:
    return WordTable(MergeCounter(path), entries=1_000_000)


def token_counts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    limit: int = LIMIT,
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    Tokens are counted as the tokenizer library encodes the whole text without added begin or end
    tokens. ``tokenizer`` is a byte-level byte-pair file of that library. Null and empty texts
    have none. Repeated rows are counted one by one.
    """
    path = tokenizer or tokenizer_file("byte_bpe_50k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values = counter(path).values(t.as_py() for t in b.column(2))
            tokens = pa.array([int(np.frombuffer(v, "<u4").sum()) for v in values], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), tokens], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n"), text)
    counted = source.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
