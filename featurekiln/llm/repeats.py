"""Repeated passages: removes every byte of a text that belongs to a string of
100 bytes which also starts earlier.

Texts are cut into blocks by their content: each string of 100 bytes belongs
to the block of its least 37-byte hash, so equal strings get equal keys
wherever they stand. Blocks whose key occurs once hold nothing repeated. Equal
blocks are recognised as a whole. What is left, different blocks with one key,
is compared by Burrows-Wheeler transforms: those of small shards are merged by
refining their interleave one character at a time. A suffix that shares its
characters so far with no other cannot share more of them and leaves the merge,
so after 100 steps those remain that share their first 100 characters.

A common line can give very many different blocks one key. Their strings of
100 bytes are grouped by hash instead, so no task has to hold them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.llm.hashing import gram_hashes, span_hashes
from featurekiln.session import stage_table

LENGTH = 100
_GRAM, _SPAN = 37, 64  # a string of 100 bytes has 64 grams
_SHARD, _BATCH = 64, 256  # blocks in a shard, and at least in a batch of shards
_DOCS = 64  # documents whose blocks are held at once
_MANY = 2_000  # different blocks of one key that are merged at most
_COMPLEMENT = bytes(range(255, -1, -1))


def _sliding(values: np.ndarray, reduce) -> np.ndarray:
    """``reduce`` over every window of 64 values."""
    for step in (1, 2, 4, 8, 16, 32):
        values = reduce(values[:-step], values[step:])
    return values


def content_blocks(data: bytes) -> tuple[np.ndarray, ...]:
    """The blocks of a text: (key, hash of the content, start, number of
    100-byte strings, whether a string may repeat within the block)."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    grams = gram_hashes(data, _GRAM)
    least = _sliding(grams, np.minimum)
    new = np.flatnonzero(least[1:] != least[:-1]) + 1
    edges = np.concatenate([[0], new, [count]])
    if np.diff(edges).max() > _SPAN:  # only text of a short period
        edges = np.unique(np.concatenate([edges, np.arange(0, count, _SPAN)]))
    start, size = edges[:-1], np.diff(edges)
    border = np.zeros(_SPAN - 1, np.uint64)
    anchors = np.flatnonzero(grams == _sliding(np.concatenate([border, least, border]), np.maximum))
    twice = (np.diff(anchors) < _SPAN) & (grams[anchors[1:]] == grams[anchors[:-1]])
    inside = np.zeros(len(start), bool)
    for place in (anchors[1:][twice] - _SPAN + 1, anchors[:-1][twice], anchors[1:][twice]):
        inside[np.searchsorted(start, np.clip(place, 0, count - 1), "right") - 1] = True
    return least[start], span_hashes(data, start, start + size + LENGTH - 1), start, size, inside


def _transform(blocks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a few blocks, each closed by a 0, and the
    places of the sorted suffixes in the joined blocks."""
    width = max(map(len, blocks)) + 1
    padded = np.zeros((len(blocks), 2 * width), np.uint8)
    for row, block in zip(padded, blocks):
        row[: len(block)] = np.frombuffer(block, np.uint8) + 1  # UTF-8 has no byte 255
    sizes = np.array([len(b) + 1 for b in blocks])
    first = np.cumsum(sizes) - sizes
    offset = np.arange(sizes.sum()) - np.repeat(first, sizes)
    where = np.repeat(np.arange(len(blocks)) * 2 * width, sizes) + offset
    flat = padded.ravel()
    suffixes = np.ndarray(len(flat) - width, f"S{width}", flat.data, strides=(1,)) if len(flat) > width else flat
    order = np.argsort(suffixes[np.minimum(where, len(suffixes) - 1)], kind="stable")
    before = np.where(offset > 0, flat[where - 1], 0).astype(np.uint8)
    return before[order], order


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards' transforms: for each suffix that shares ``length``
    characters with another, in merged order, its place in the joined shards
    and the number of the run that shares them."""
    at = np.cumsum([0, *(len(order) for _, order in shards[:-1])])
    chars = np.concatenate([bwt for bwt, _ in shards])
    places = np.concatenate([order + k for (_, order), k in zip(shards, at)])
    # Within its shard, the suffix that is one character longer stands where
    # a stable sort of the shard's transform puts that character.
    longer = np.empty(len(chars), np.int32)
    for (bwt, _), k in zip(shards, at):
        longer[k + np.argsort(bwt, kind="stable")] = np.arange(k, k + len(bwt), dtype=np.int32)
    suffix, run = np.arange(len(chars), dtype=np.int32), np.zeros(len(chars), np.int32)
    for _ in range(length):
        # Sorting the interleaved suffixes by the character before each, and
        # else leaving their order, interleaves those one character longer.
        before = chars[suffix]
        moved = np.argsort(before, kind="stable")[np.count_nonzero(before == 0) :]
        old, char = run[moved], before[moved]
        starts = np.ones(len(moved) + 1, bool)
        starts[1:-1] = (old[1:] != old[:-1]) | (char[1:] != char[:-1])
        shared = ~(starts[:-1] & starts[1:])
        suffix = longer[suffix[moved[shared]]]
        run = np.cumsum(starts[:-1][shared], dtype=np.int32)
    return places[suffix], run


def repeated_starts(blocks: list[bytes], owned: list[int], length: int = LENGTH) -> list[np.ndarray]:
    """For each block, which of its first ``owned`` strings of ``length``
    bytes stand earlier: in a block before it, or further left in it."""
    shards = [_transform(blocks[k : k + _SHARD]) for k in range(0, len(blocks), _SHARD)]
    place, run = merge_transforms(shards, length)
    sizes = np.array([len(b) + 1 for b in blocks])
    first = np.cumsum(sizes) - sizes
    own = np.zeros(sizes.sum(), bool)
    for start, count in zip(first.tolist(), owned):
        own[start : start + count] = True
    kept = own[place]
    place, run = place[kept], run[kept]
    earliest = np.full(int(run.max(initial=0)) + 1, len(own))
    np.minimum.at(earliest, run, place)
    again = np.zeros(len(own), bool)
    again[place] = place > earliest[run]
    return [np.flatnonzero(again[s : s + n]) for s, n in zip(first.tolist(), owned)]


_BLOCK = "key long, same long, doc_id long, start long, size int, inside boolean"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: a document has many blocks."""
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCS):
            yield batch.slice(at, _DOCS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        found = [content_blocks((text or "").encode()) for text in part["text"].to_pylist()]
        key, same, start, size, inside = map(np.concatenate, zip(*found))
        doc_id = np.repeat(part["doc_id"].to_numpy(), [len(blocks[0]) for blocks in found])
        columns = [key.view(np.int64), same.view(np.int64), doc_id, start, size.astype(np.int32), inside]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["key", "same", "doc_id", "start", "size", "inside"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the blocks listed for each document."""
    for part in _parts(batches):
        texts = [text.encode() for text in part["text"].to_pylist()]
        owner = np.repeat(np.arange(len(texts)), part["blocks"].value_lengths().to_numpy())
        key, start, size = part["blocks"].flatten().flatten()
        content = [texts[k][s : s + n + LENGTH - 1] for k, s, n in zip(owner.tolist(), start.to_pylist(), size.to_pylist())]
        columns = [key, part["doc_id"].take(pa.array(owner)), start, size, pa.array(content, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "start", "size", "content"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes and the place of every 100-byte string that starts in the
    blocks listed for each document."""
    for part in _parts(batches):
        for doc_id, text, blocks in zip(*(c.to_pylist() for c in part.columns)):
            data = text.encode()
            at = np.concatenate([np.arange(b["start"], b["start"] + b["size"]) for b in blocks])
            # The complement's bytes have other codes, so its hash tells apart
            # strings whose first hash is the same.
            pair = (gram_hashes(d, LENGTH)[at].view(np.int64) for d in (data, data.translate(_COMPLEMENT)))
            yield pa.RecordBatch.from_arrays([*map(pa.array, pair), pa.array(np.full(len(at), doc_id)), pa.array(at)], ["hash", "other", "doc_id", "start"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of blocks that arrive by key, then place."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = []
        for (_, doc_id, start, _, _), again in zip(rows, repeated_starts([r[4] for r in rows], [r[3] for r in rows])):
            if len(again):
                parts = np.split(again, np.flatnonzero(np.diff(again) > 1) + 1)
                found += [(doc_id, start + int(p[0]), start + int(p[-1]) + LENGTH) for p in parts]
        columns = zip(*found) if found else ([],) * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "end"])

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(held) >= _BATCH and held[-1][0] != row[0]:
                yield spans(held)
                held = []
            held.append(row)
    if held:
        yield spans(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) in bytes of everything that stands earlier: in a
    document of smaller doc_id, or further left in the same one. Spans may
    overlap. ``docs`` holds doc_id, which must be unique, and text."""
    blocks = stage_table(_suspects(docs), "blocks")
    copies = blocks.where("not first").select("doc_id", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("end"))
    merged = _listed(docs, blocks.where("first and not crowded")).mapInArrow(_contents, "key long, doc_id long, start long, size int, content binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = merged.repartition(parts, "key").sortWithinPartitions("key", "doc_id", "start")
    merged = by_key.mapInArrow(_compare, "doc_id long, start long, end long")
    return copies.union(merged).union(_repeated_strings(_listed(docs, blocks.where("first and crowded"))))


def _suspects(docs: DataFrame) -> DataFrame:
    """The blocks that may hold something repeated: whether each is the first
    of its content, and whether its key has too many contents to merge."""
    alike, keyed = Window.partitionBy("key", "same"), Window.partitionBy("key")
    place = F.struct("doc_id", "start")
    blocks = docs.mapInArrow(_cut, _BLOCK).withColumn("first", F.min(place).over(alike) == place)
    contents = F.sum(F.col("first").cast("long")).over(keyed)
    return blocks.withColumn("contents", contents).where("not first or contents > 1 or inside").withColumn("crowded", F.col("contents") > _MANY)


def _listed(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    listed = blocks.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "size")).alias("blocks"))
    return docs.join(listed, "doc_id").select("doc_id", "text", "blocks")


def _repeated_strings(listed: DataFrame) -> DataFrame:
    """Every string of the listed blocks that stands earlier in one of them."""
    strings = listed.mapInArrow(_strings, "hash long, other long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    earliest = strings.groupBy("hash", "other").agg(F.min(place).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    again = strings.join(earliest, ["hash", "other"]).where(place != F.col("earliest"))
    return again.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text without its repeated passages.

    Returns doc_id, n_bytes, ``spans`` (maximal removed runs of bytes) and
    ``kept`` (the remaining bytes) for each row. Null and empty texts have
    none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
        for part in _parts(batches):
            done = []
            for doc_id, text, found in zip(*(c.to_pylist() for c in part.columns)):
                data, runs = text.encode(), []
                for span in found or []:
                    if runs and span["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                    else:
                        runs.append(dict(span))
                borders = [0, *(x for r in runs for x in (r["start"], r["end"])), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
                done.append({"doc_id": doc_id, "n_bytes": len(data), "spans": runs, "kept": kept})
            yield pa.RecordBatch.from_pylist(done, schema)

    joined = docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(rows, "doc_id long, n_bytes long, spans array<struct<start:bigint,end:bigint>>, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """How much of every text repeats, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
