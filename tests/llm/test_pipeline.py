"""Pipeline stages on small made-up documents with missing and repeated ids and clashing columns."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import tokenizers
from tidemark.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row long, kept boolean, _at int"


def prose(seed: int, words: int = 80) -> str:
    """Made-up prose; texts of different seeds share no long passage."""
    rng = random.Random(seed)
    own = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(60)]
    return " ".join(rng.choice(["the", "of", "and", "to", "in"] if i % 3 == 0 else own) for i in range(words))


ITEM = prose(99, 20)


@pytest.fixture(scope="module")
def root(spark):
    at = run_folder(spark, "test_pipeline")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None, "k", 1, None, 2) for i, t in rows], SCHEMA)


def left(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_quality_judges_texts_not_ids(spark, root):
    docs = table(spark, [(1, prose(1)), (1, "too short"), (None, prose(2)), (None, None), (2, ""), (3, prose(3)), (3, prose(3))])
    kept = corpus_pipeline.keep_quality(spark, docs, root)
    assert kept.schema == docs.schema
    assert left(kept) == left(table(spark, [(1, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(3))]))


def test_one_document_of_each_group_stays(spark, root):
    docs = table(
        spark,
        [
            (7, prose(1)), (5, prose(1)), (5, prose(1)), (None, prose(1)),  # copies, one of them repeated
            (5, prose(2)), (None, prose(3)), (None, prose(3)),  # an id used twice, a group without ids
            (8, None), (9, ""),
        ],
    )
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, root)
    assert kept.schema == docs.schema
    assert left(kept) == left(table(spark, [(5, prose(1)), (5, prose(2)), (None, prose(3)), (8, None)]))


def test_leaks_go_whatever_their_id(spark, root):
    leak = f"{prose(4)} {ITEM} {prose(5)}"
    docs = table(spark, [(1, leak), (1, prose(1)), (None, leak), (None, prose(2)), (2, None)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, root)
    assert kept.schema == docs.schema
    assert left(kept) == left(table(spark, [(1, prose(1)), (None, prose(2)), (2, None)]))


def test_secrets_are_masked_in_place(spark, root):
    # A made-up credential.
    docs = table(spark, [(1, "password=abcdefgh1 ok"), (None, None), (2, "")])
    hidden = corpus_pipeline.mask_secrets(spark, docs, root)
    assert hidden.schema == docs.schema
    assert left(hidden) == [(1, "[secret] ok"), (2, ""), (None, None)]


def test_whole_run(spark, root):
    folders = {n: run_folder(spark, "test_pipeline_run") for n in ("some", "none")}
    # One text holds a made-up credential.
    rows = [(1, prose(1)), (2, prose(1)), (None, f"password=abcdefgh1 {prose(2)}"), (3, f"{prose(3)} {ITEM}"), (4, None)]
    for name, at in folders.items():
        table(spark, rows if name == "some" else []).write.parquet(f"{at}/documents.parquet")
        spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{at}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, folders["some"]).collect()
    assert sorted((r.doc_id for r in packed), key=str) == [1, None]
    # The sequences hold the tokens of the masked texts, also of those without an id.
    library = tokenizers.library_tokenizer(tokenizers.tokenizer_file("word_bpe_49k.json"))
    want = {(i, *library.encode(t, add_special_tokens=False).ids, 0) for i, t in ((1, prose(1)), (None, f"[secret] {prose(2)}"))}
    assert {(r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in packed} == want
    assert corpus_pipeline.run(spark, folders["none"]).count() == 0
