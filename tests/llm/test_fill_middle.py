"""Fill-in-the-middle examples against a plain reimplementation."""

from __future__ import annotations

import hashlib
import re

from featurekiln.llm import fill_middle

TEXTS = [
    None, "", " ", "a", "one two, three.", "a<P>b", "x <S", "<M>", "é😀 naïve\r\n\ttext " * 40, "<" * 30, "P>S>M>" * 9, "A" * 50_000,
    "word 12 " * 30_000, "same text here", "same text here",
]


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    first, second = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_their_restored_texts(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "x", 7) for k in range(20 * len(TEXTS))] + [(None, "no id", "x", 7), (3, "id again", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int").repartition(5)
    got = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restored_text(fill_middle.F.col("output"), fill_middle.F.col("form")))
    key = lambda row: (str(row[0]), str(row[1:]))
    found = sorted([(r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored"]) for r in got.collect()], key=key)
    assert found == sorted([(k, *_expected(k, text), text or "") for k, text, *_ in rows], key=key)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_report_digests(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r["doc_id"]: tuple(r)[1:] for r in fill_middle.fill_middle_report(docs).collect()}
    assert got == {k: (*_expected(k, t)[:4], sha(_expected(k, t)[4]), sha(t or "")) for k, t in enumerate(TEXTS)}
    assert fill_middle.fill_middle_report(docs.limit(0)).count() == 0
