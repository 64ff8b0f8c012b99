"""Removal of repeated passages against a plain look-up of every window."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import repeated_spans
from tidemark.llm.repeated_spans import SuffixAutomaton, remove_repeats, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plainly(texts: list[str | None], window: int) -> list[tuple]:
    """Words and what is kept of each text, in the order given."""
    seen, out = set(), []
    for text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            passage = tuple(words[i : i + window])
            gone |= set(range(i, i + window)) if passage in seen else set()
            seen.add(passage)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def found(rows) -> list[tuple]:
    return [(r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in rows]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    # Made-up texts of few words: passages overlap, repeat at shifted places and inside one text.
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)] + ["é", "東京", "a\x85b"])
    line = " ".join(rng.choice(words, 30))
    out = [None, "", " \n", "x " * 90, "x " * 7, "x y " * 40, line, line, f"{line} {line}"]
    for _ in range(120):
        parts = [" ".join(rng.choice(words, rng.integers(1, 25)))]
        for _ in range(rng.integers(0, 4)):
            source = WORD.findall(out[rng.integers(3, len(out))])
            cut = rng.integers(0, len(source))
            parts += ["\n".join(source[cut : cut + rng.integers(1, 60)]), str(rng.choice(words))]
        out.append("  ".join(parts))
    return out


@pytest.mark.parametrize("crowded, window, anchor", [(1024, 20, 8), (1, 20, 8), (1024, 6, 3), (2, 3, 3)])
def test_removes_what_was_said_before(spark, monkeypatch, texts, crowded, window, anchor):
    monkeypatch.setattr(repeated_spans, "CROWDED", crowded)
    rows = [(i - 5, t, 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, key int").repartition(5)
    got = sorted(remove_repeats(docs, window=window, anchor_words=anchor).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    assert found(got) == plainly(texts, window)


def test_repeated_and_missing_ids(spark):
    # Made-up passages.
    said, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "ab")
    rows = [(4, said), (4, said), (None, f"new {said}"), (None, other), (9, f"{other} end"), (4, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.kept_text) for r in got) == [(4, ""), (4, ""), (4, said), (9, f"{other} end"), (99, ""), (99, "new")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@given(st.lists(st.text("ab", max_size=12), max_size=5), st.text("abc", max_size=14), st.integers(1, 4))
def test_automaton_finds_the_longest_known_stretches(known, text, least):
    automaton = SuffixAutomaton()
    for k in known:
        automaton.add(list(map(ord, k)))
    holds = {(i, j) for i in range(len(text)) for j in range(i + least, len(text) + 1) if any(text[i:j] in k for k in known)}
    longest = {(i, j) for i, j in holds if (i - 1, j) not in holds and (i, j + 1) not in holds}
    assert set(automaton.spans(list(map(ord, text)), least)) == longest


@given(st.text(st.sampled_from("ab é\n\t\x0b\x1c\x85　"), max_size=40))
def test_equal_words_have_equal_hashes(text):
    words, hashes = WORD.findall(text), word_hashes(text).tolist()
    assert len(words) == len(hashes)
    assert len(set(words)) == len(set(zip(words, hashes, strict=True))) == len(set(hashes))


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = sorted(remove_repeats(docs).collect(), key=lambda r: r.doc_id)
    assert found(got) == plainly([r.text for r in docs.orderBy("doc_id").collect()], 20)
