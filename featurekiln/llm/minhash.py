"""Fingerprints of documents by one-permutation MinHash.

Every shingle of five words is hashed once. The top bits of the hash choose a
bin, the smallest hash of each bin is kept, and empty bins borrow from a full
one by a fixed random order of their own (optimal densification), so unlike
texts do not agree in empty bins. Four low-order bits of each bin are stored;
the likeness of two fingerprints is corrected for bits that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.hashing import mix, windows, word_hashes

_BIN_BITS = 9
_BINS = 1 << _BIN_BITS
_KEPT_BITS = 4  # one hexadecimal digit
_SALT = mix(np.arange(_BINS, dtype=np.uint64))
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


#: For each bin (row), how late it asks each other bin for its hash.
_DONOR_ORDER = mix(np.arange(1, _BINS * _BINS + 1, dtype=np.uint64)).reshape(_BINS, _BINS).argsort(axis=1).argsort(axis=1).astype(np.int16)


def sketch(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """The kept bits of every bin. A text with fewer words than a shingle is
    one shingle, and so is a text without words."""
    hashes = np.sort(windows(word_hashes(text or ""), shingle_words))
    bins = (hashes >> np.uint64(64 - _BIN_BITS)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    full = bins[first]
    kept = np.zeros(_BINS, np.uint64)
    kept[full] = hashes[first]
    if len(full) < _BINS:
        empty = np.setdiff1d(np.arange(_BINS), full, assume_unique=True)
        donors = full[_DONOR_ORDER[np.ix_(empty, full)].argmin(axis=1)]
        kept[empty] = kept[donors]
    # Salted by the bin, so that two hashes which many bins of short texts
    # have borrowed do not agree by chance in all of them at once.
    return (mix(kept ^ _SALT) & np.uint64((1 << _KEPT_BITS) - 1)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles, from 0 to 1."""
    by_chance = 1 / (1 << _KEPT_BITS)
    return float(max(0.0, (np.mean(a == b) - by_chance) / (1 - by_chance)))


def as_text(kept: np.ndarray) -> str:
    """The packed fingerprint: one hexadecimal digit for each bin."""
    return _DIGITS[kept].tobytes().decode()


def minhash_fingerprints(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; null counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_text(sketch(x.as_py(), shingle_words)) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` in partitions that run down the ids, each ended
    by a ``guest``: the first row of the partition that follows.

    So every document meets the next one in its own partition, texts are
    shuffled once and no partition holds the whole order. The first document
    follows the last.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(1, count)] or [0.5]
    ends, top = docs.agg(F.percentile_approx("doc_id", shares, 10_000), F.max("doc_id")).first()
    # Partition k holds the ids above ends[k - 1], up to ends[k]; all ends are ids.
    ends = sorted(set(ends or []) - {top}) if count > 1 else []
    held = F.array(*map(F.lit, ends)).cast("array<bigint>")
    own = F.size(F.filter(held, lambda end: end < F.col("doc_id")))
    follows = F.when(F.col("doc_id") == F.lit(top), 0).otherwise(F.nullif(F.array_position(held, F.col("doc_id")), F.lit(0)))
    places = F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")), F.struct(follows.cast("int").alias("part"), F.lit(True).alias("guest")))
    placed = docs.select("doc_id", "text", F.inline(F.filter(places, lambda p: p["part"].isNotNull())))
    dealt = placed.repartitionById(len(ends) + 1, F.col("part"))
    return dealt.sortWithinPartitions("guest", F.desc("doc_id"), "text").select("doc_id", "text", "guest")


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit of known size.

    The last third of every text is replaced by the beginning of the next
    document's. Returns both fingerprints and the likeness of the first to
    that of the edited text and to that of the next document.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(doc_id: int, text: str, own: np.ndarray, following: str, other: np.ndarray) -> tuple:
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        changed = own if edited == text else sketch(edited)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, as_text(own), as_text(changed), likeness(own, changed), likeness(own, other)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for doc_id, text, guest in zip(*(column.to_pylist() for column in batch.columns)):
                own = sketch(text)
                if last:
                    done.append(compare(*last, text, own))
                last = None if guest else (doc_id, text, own)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done])

    return with_next(docs).mapInArrow(rows, schema)
