"""Ranked search against scores of all documents worked out one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plainly(docs: list[tuple], items: list[tuple], top: int) -> list[tuple]:
    held = [(i, Counter(plain_terms(t))) for i, t in docs]
    n, words = sum(bool(h) for _, h in held), sum(h.total() for _, h in held)
    df = Counter(t for _, h in held for t in h)
    out = []
    for item, text in set(items):
        scores = []
        for i, h in held:
            m = 50 + 50 * h.total() * n // max(words, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * h[t] // (1000 * h[t] + 20 * m))
                for t in set(plain_terms(text))
            )
            if score:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, k, i, -s) for k, (s, _, _, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def check(spark, docs, items, top):
    frames = (
        spark.createDataFrame([(0, t, i) for i, t in docs], "rank int, text string, doc_id long").repartition(3),
        spark.createDataFrame([(1, t, i) for i, t in items], "score int, text string, item_id long"),
    )
    found = [tuple(r) for r in ranked_search(*frames, top=top).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, plainly(docs, items, top)))


@pytest.mark.parametrize("block, ahead, queries", [(7, 1, 4), (1 << 13, 128, 4096)])
def test_ranks_match_scores_of_all_documents(spark, monkeypatch, block, ahead, queries):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "AHEAD", ahead)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    rng = np.random.default_rng(5)
    # Made-up texts of few words, so that scores tie, with copies, odd signs and missing values.
    words = ["Über", "the", "THE", "a-b", "x7", "東京", "é", "rare", "[mark]", "_", "{", "kelvinK"]
    odds = np.arange(len(words), 0, -1) / sum(range(len(words) + 1))
    texts = [" ".join(rng.choice(words, rng.integers(0, 30), p=odds)) for _ in range(120)]
    docs = [*enumerate(texts), *((500 + i, texts[3]) for i in range(30)), (None, texts[4]), (None, None), (7, texts[9]), (900, "the " * 9000)]
    items = [(i, " ".join(rng.choice(words, 4))) for i in range(12)] + [(3, "the"), (3, "the"), (40, None), (41, ""), (None, "rare x7")]
    check(spark, docs, items, 10)


def test_empty_tables(spark):
    check(spark, [], [(1, "a")], 5)
    check(spark, [(1, "a"), (2, "b")], [], 5)
    check(spark, [(1, None), (2, "..")], [(1, "a")], 5)


def test_ranks_of_benchmark_items(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    check(spark, docs, items, 50)
