"""Language identification by nearest centroid.

Texts become TF-IDF vectors of byte trigrams (letters only, lower-cased).
Each language is described by a few spherical k-means centroids, so that
unlike kinds of text in one language do not share one mean. A text takes the
language of the centroid with the greatest cosine and is rejected if even
that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.session import stage_table

UNDETERMINED = "und"
_BITS = 12
_PIECE = 1 << 20
# Bytes of a trigram: letters of any script stay, everything else is a gap.
_KEPT = np.zeros(256, np.uint32)
_KEPT[97:123] = np.arange(97, 123)
_KEPT[65:91] = np.arange(97, 123)
_KEPT[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids (rows, unit length) with the language of each, and weights
    of the trigram buckets."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram bucket occurs in the whole text."""
    counts, data = np.zeros(1 << _BITS, np.int64), b" " + text.lower().encode() + b" "
    for at in range(0, len(data), _PIECE):
        codes = _KEPT[np.frombuffer(data[at : at + _PIECE + 2], np.uint8)]
        grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
        buckets = (grams[codes[1:-1] > 0] * np.uint32(2654435761)) >> np.uint32(32 - _BITS)
        counts += np.bincount(buckets, minlength=1 << _BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; starts from rows that are far from each other."""
    centres = rows[:1]
    while len(centres) < min(count, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = np.vstack([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)])
        centres = _unit(centres)
    return centres


def fit_languages(
    labelled: DataFrame, documents_per_language: int = 400, clusters: int = 3
) -> LanguageModel:
    """Learn centroids from ``text`` and ``lang`` of labelled documents.

    At most ``documents_per_language`` documents of each language are used,
    chosen by a hash of their doc_id, so the driver holds a bounded number of
    fixed-length vectors. Rows without a language, a text or a letter teach
    nothing.
    """
    order = Window.partitionBy("lang").orderBy("chance", "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A first cut leaves about twice the number wanted, so that ranking a
    # language costs the same however many documents it has.
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    totals = usable.groupBy("lang").agg(F.count("*").alias("total"))
    chosen = usable.select("doc_id", "lang", chance.alias("chance")).join(totals, "lang")
    # Stored, or Spark would keep the join's partitions and rank a language
    # where all its documents are.
    chosen = stage_table(chosen.where(F.col("chance") * F.col("total") <= 2 * documents_per_language), "language_sample")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents_per_language).select("doc_id").distinct()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [trigram_counts(x.as_py()).astype(np.int32).tobytes() for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array(rows, pa.binary())], ["doc_id", "lang", "counts"])

    # At most documents_per_language ids for each language: small by construction.
    sample = usable.select(F.col("doc_id").cast("string"), "lang", "text").join(
        F.broadcast(chosen.select(F.col("doc_id").cast("string"))), "doc_id", "left_semi"
    )
    rows = sample.mapInArrow(vectors, "doc_id string, lang string, counts binary").collect()
    rows = sorted((r for r in rows if any(r.counts)), key=lambda r: (r.lang, r.doc_id, r.counts))
    if not rows:
        return LanguageModel([], np.zeros((0, 1 << _BITS), np.float32), np.ones(1 << _BITS, np.float32))
    counts = np.vstack([np.frombuffer(r.counts, np.int32) for r in rows])
    idf = (np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    units = _unit(np.sqrt(counts).astype(np.float32) * idf)
    names, languages, centroids = np.array([r.lang for r in rows]), [], []
    for name in dict.fromkeys(names.tolist()):
        centres = _clusters(units[names == name], clusters)
        languages += [name] * len(centres)
        centroids.append(centres)
    return LanguageModel(languages, np.vstack(centroids).astype(np.float32), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, min_cosine: float = 0.1) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs``.

    The score is the cosine to the nearest centroid. A null text, a text
    without a letter and any text of a model without languages are ``und``
    with score 0 and rejected. So are texts whose score is below
    ``min_cosine``; a text of few distinct trigrams cannot come close to a
    centroid, so below 50 of them the bound falls with their square root.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, rejected = [], [], []
            for text in (x.as_py() for x in batch["text"]):
                if not model.languages or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    rejected.append(True)
                    continue
                counts = trigram_counts(text)
                near = model.centroids @ _unit(np.sqrt(counts).astype(np.float32) * model.idf)
                names.append(model.languages[best := int(np.argmax(near))])
                scores.append(float(min(max(near[best], 0.0), 1.0)))
                rejected.append(scores[-1] < min_cosine * min(1.0, np.count_nonzero(counts) / 50) ** 0.5)
            columns = [batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    found = docs.select(F.col("doc_id").cast("long"), "text")
    return found.mapInArrow(rows, "doc_id long, lang_pred string, score double, rejected boolean")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: a fixed third of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model that has seen only
    documents that are not held out."""
    model = fit_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
