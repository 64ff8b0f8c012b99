"""Tokenizer alignment against both libraries on whole texts and a plain count of all links."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor

from tidemark.llm import alignment
from tidemark.llm.tokenizers import library_tokenizer, tokenizer_file

# Texts made up for the test.
TEXTS = [
    (1, "The quick brown fox, and the other  one.\nA new line\n\nand two\ttabs \n"),
    (2, "The quick brown fox, and the other  one.\nA new line\n\nand two\ttabs \n"),
    (3, None),
    (4, ""),
    (5, " "),
    (6, "  leading and trailing  "),
    (7, "naïve café — übermäßig 東京 🙂 é"),
    (8, "a blank of its own kind: ▁ here"),
    (9, "<s> and <|endoftext|> and </s>[INST] are plain text"),
    (10, "\x01 control \x02 letters \x00"),
    (11, "unbrokenwordwithoutanyblank" * 300),
    (12, "\nstarts with a line"),
    (None, "no id here"),
    (None, "no id here"),
    (13, "A A A <0x41> 100000 3.14159"),
]


def plainly(texts: list[tuple[int | None, str | None]]) -> list[tuple]:
    a_file = library_tokenizer(tokenizer_file("byte_bpe_50k.json"), plain=True)
    b_file = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    aligner = alignment.Aligner(tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    rows, count = [], Counter()
    for doc_id, text in texts:
        a = a_file.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_file.encode(text) if text else []
        a_parts, b_parts = [aligner.a_bytes[k] for k in a], [aligner.b_bytes[k] for k in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            a = b = a_parts = b_parts = []
        a_ends, b_ends = list(accumulate(map(len, a_parts))), list(accumulate(map(len, b_parts)))
        links = [(x, y) for x, p in zip(a, a_ends, strict=True) for y, q in zip(b, b_ends, strict=True) if p == q]
        count.update(links)
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            sides = [[k for k, e in zip(*s, strict=True) if start < e <= end] for s in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, s)) for s in sides))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((doc_id, len(a), len(b), len(groups), links, digest))
    best = defaultdict(int)
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return [
        (i, a, b, g, len(x), sum(count[p] == best[p[1]] for p in x), sum(count[p] for p in x), d) for i, a, b, g, x, d in rows
    ]


@pytest.mark.parametrize("block", [1, 1 << 18])
def test_alignment_counts_every_link(spark, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    docs = spark.createDataFrame([(t, i, 0) for i, t in TEXTS], "text string, doc_id long, part int").repartition(3)
    found = alignment.align_tokenizers(docs).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plainly(TEXTS)))


def test_alignment_of_an_empty_table(spark):
    assert alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_alignment_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 150")
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, alignment.align_tokenizers(docs).collect())) == sorted(plainly(texts))
