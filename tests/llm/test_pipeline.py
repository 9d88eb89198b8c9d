"""The stages from raw documents to a training mix, on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from featurekiln.session import new_run_folder, stage_table

DRAW = random.Random(8)
QUESTION = "Yesterday Ben bought 15 apples for 8 dollars and gave Lucy 6 of them, so how many apples does Ben have left now?"


def _prose(letters):
    return " ".join("".join(DRAW.choices(letters, k=DRAW.randint(2, 8))) for _ in range(80)).capitalize() + "."


# Two invented languages, copies, a leaked question, personal data and rows
# that are hard on every stage. All addresses are made up.
CLEAN = [(_prose("aeioulmnr"), "xx") for _ in range(60)] + [(_prose("ökztschwü"), "yy") for _ in range(60)]
LEAKED = [(f"{CLEAN[0][0]} {QUESTION}", "xx")]
PRIVATE = [(f"{_prose('aeioulmnr')} jo@site.example.org", "xx")]
ODD = [(None, "xx"), ("", None), ("12 !? 34", "yy"), (" \n", None)]
DOCS = CLEAN + LEAKED + PRIVATE + [CLEAN[3], CLEAN[3], CLEAN[70]] + ODD


@pytest.fixture(scope="module")
def folder(spark):
    folder = new_run_folder(spark, "test")
    rows = [(k, text, lang, ["a", "b", None][k % 3], 7) for k, (text, lang) in enumerate(DOCS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_copies int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_does_its_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage_table(stage(spark, docs, folder), "test")
        assert sorted(docs.columns) == sorted(columns)
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    clean, leaked, private = range(len(CLEAN)), len(CLEAN), len(CLEAN) + 1
    odd = range(len(DOCS) - len(ODD), len(DOCS))
    assert set(kept["language"]) == set(range(len(DOCS))) - set(odd)
    assert set(kept["near duplicates"]) == {*clean, leaked, private}
    assert set(kept["benchmark leaks"]) == {*clean, private}
    redacted = kept["personal data"]
    assert set(redacted) == {*clean, private} and redacted[private]["text"].endswith(" [EMAIL]")
    assert all(redacted[k]["text"] == CLEAN[k][0] for k in clean)
    assert set(kept["mix"]) <= set(redacted) and {r["mix_copies"] for r in kept["mix"].values()} <= {1, 2, 3}


def test_empty_tables(spark, folder):
    empty = new_run_folder(spark, "test")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
