"""Near-duplicate documents by SimHash and multi-index hashing.

Two fingerprints that differ in at most two bits meet at a string that is at
most one flipped bit away from each. Each half of a fingerprint is therefore
looked up under its Hamming ball of radius one, the other half unchanged. An
entry of that table can hold no more than 65 fingerprints however many
documents are alike, so no bucket needs a cap and no group of copies is
expanded into pairs: its members are linked to the smallest one, after
checking the complete distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.components import connected_components
from featurekiln.session import stage_table

#: Words of a text that are hashed at a time, to bound memory.
_AT_ONCE = 200_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of ``text``; 0 for a text without words.

    A bit is set if more than half of the shingles' hashes (XXH64, seed 42)
    have it. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count, bits = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, count, _AT_ONCE):
        part = words[at : min(at + _AT_ONCE, count) + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > count).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, simhash) for each row; the fingerprint is a signed bigint."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(x.as_py(), shingle_words) for x in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, simhash long")


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct values of ``simhash``. The links are true ones
    (their distance is checked) and connect whatever is reachable.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    # Each fingerprint becomes 65 rows: spread them before, not after. Spark
    # would leave out a repartitioning by the column they are grouped by.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ball = prints.select("simhash").repartition(parts, F.xxhash64("simhash")).select("simhash", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("flip")).select(
        F.expr("if(flip < 64, simhash ^ shiftleft(1L, flip), simhash)").alias("entry"),
        F.expr("if(flip < 64, shiftleft(1L, flip), 0L)").alias("flipped"),
        (F.col("flip") == 64).alias("itself"),
    )
    table = ball.groupBy("entry").agg(F.bit_or("flipped").alias("flipped"), F.bool_or("itself").alias("itself"))
    table = table.where("bit_count(flipped) + int(itself) > 1")
    neighbours = F.expr(
        "transform(filter(sequence(0, 63), i -> getbit(flipped, i) = 1), i -> entry ^ shiftleft(1L, i))"
    )
    if max_distance == 2:
        table = table.withColumn("near", neighbours).withColumn("first", F.expr("if(itself, entry, near[0])"))
    else:
        table = table.where("itself").withColumn("near", neighbours).withColumn("first", F.col("entry"))
    links = table.select(F.col("first").alias("a"), F.explode("near").alias("b"))
    return links.where(f"a <> b and bit_count(a ^ b) <= {max_distance}")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The group of near duplicates of every document.

    Takes ``doc_id`` and ``text`` of ``docs``; returns one row per row of it:
    doc_id, simhash (bigint) and component_id, the smallest doc_id that is
    reachable over fingerprints that differ in at most ``max_distance`` bits.
    Null and empty texts have fingerprint zero and are linked like any other.
    """
    marked = stage_table(fingerprints(docs, shingle_words), "simhash")
    groups = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    if max_distance:
        parts = connected_components(fingerprint_links(groups.select("simhash"), max_distance))
        groups = groups.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left")
        groups = groups.withColumn("component", F.coalesce("component", "simhash"))
        smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
        groups = groups.join(smallest, "component")
    else:
        groups = groups.withColumnRenamed("first_id", "component_id")
    return marked.join(groups.select("simhash", "component_id"), "simhash").select("doc_id", "simhash", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 hexadecimal digits."""
    found = near_duplicates(docs, shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
