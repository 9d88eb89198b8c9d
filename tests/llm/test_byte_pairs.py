"""Byte-level BPE against the library whose rank files it reads."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import tracemalloc

import pytest
import tiktoken
from pyspark.sql import functions as F

from featurekiln.llm import byte_pairs

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
DRAW = random.Random(4)
SIGNS = "aeinst'ELM .,!?\n\r\t019²éüßñЖ日本कि́  　\u0085​😀👩\u001c\x00"
TEXTS = [
    None, "", " ", "\n\n  \n", "x", "don't they'll WE'RE it's 'd", "!!", "...!!??", "a" * 700, "ab" * 300, "unbelievable " * 500, "日本語" * 200,
    "   word  two   three \r\n end ", *("".join(DRAW.choices(SIGNS, k=DRAW.randint(1, 80))) for _ in range(400)),
]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.mark.parametrize("frequent_words", [0, 50, byte_pairs.FREQUENT_WORDS])
def test_ids_and_round_trip(spark, ranks, frequent_words):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, word string").repartition(4)
    model = byte_pairs.BytePairs(ranks)
    encoded = model.encode(docs, frequent_words)
    rows = encoded.select("doc_id", byte_pairs.token_ids(F.col("tokens")).alias("ids"), model.decode(F.col("tokens")).alias("bytes")).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {k: own.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r["doc_id"]: bytes(r["bytes"]) for r in rows} == {k: (t or "").encode() for k, t in enumerate(TEXTS)}


def test_report_digests(spark, ranks):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS[:40])), "doc_id long, text string")
    for row in byte_pairs.token_report(docs, ranks).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = own.encode_ordinary(text)
        digests = [hashlib.sha256(data).hexdigest() for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [len(ids), *digests]
    assert byte_pairs.token_report(docs.limit(0), ranks).count() == 0


def test_unusable_vocabularies_are_refused():
    single = {bytes([b]): b for b in range(256)}
    with pytest.raises(ValueError):
        byte_pairs.BytePairs({b"a": 0})
    with pytest.raises(ValueError):
        byte_pairs.BytePairs(single | {b"ab": byte_pairs.MOST_TOKENS})


def test_lookup_tables_stay_in_spark(spark, ranks):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    tracemalloc.start()
    encoded = byte_pairs.BytePairs(ranks).encode(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15_000_000
    assert encoded.select(F.length("tokens")).first()[0] > 0
