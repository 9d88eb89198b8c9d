"""Benchmark questions that leaked into documents, also with new parameters.

Numbers, units and names are replaced by typed placeholders, so a question
keeps its template when somebody changes its values. Windows of five template
words are hash-joined with those of the benchmark. A re-used question must
also fill its slots consistently: wherever the benchmark repeats a value, the
document repeats one too. Questions too short for such windows, or made of
little but values, are found as exact copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.llm.hashing import mix, span_hashes, windows

# Words that are units when a number stands before them.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes "
    "ml l litre litres liter liters gallon gallons cup cups s sec second seconds min minute minutes "
    "h hr hour hours day days week weeks month months year years percent dollar dollars euro euros "
    "cent cents degree degrees kmh mph watt watts volt volts joule joules newton newtons"
).split()

_FILTER_WORDS = 1 << 18  # of 64 bits each: 2 MB, whatever the benchmark's size
_NUMBER, _UNIT, _NAME = np.uint64(1), np.uint64(2), np.uint64(3)

_FRACTION = re.compile(rb"[0-9][.,][0-9]")
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".!?:;|\n\r")] = True


# Capitals of any script and their small letters, where both take as many bytes.
_SMALL = {c: low for c in range(0x1F000) if not 0xD800 <= c < 0xE000 and (low := chr(c).lower()) != chr(c) and len(low.encode()) == len(chr(c).encode())}


def _hash_units() -> np.ndarray:
    data = " ".join(UNITS).encode()
    ends = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return np.sort(span_hashes(data, np.concatenate([[0], ends[:-1] + 1]), ends))


_UNIT_HASHES = _hash_units()


def templates(text: str, listings: tuple[str, ...]) -> list[tuple]:
    """The template words of ``text`` for each of ``listings``: (hashes,
    is_slot, is_value, starts, ends, bytes), and the plain words: (hashes,
    starts, ends).

    Words are runs of letters and digits, lower-cased. A word with a digit is
    a number and a unit follows a number. Names are capitalised words: none if
    the listing is ``plain``, those inside a sentence if it is ``inner``, and
    also the first of a sentence if it is ``all``. As many of those are no
    names, they are slots but not counted as values. Neighbouring parts of one
    number or name are one slot, so values of other lengths leave the template
    as it is.
    """
    data = text.encode()
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return [(none, none > 0, none > 0, starts, ends, data, (none, starts, ends))] * len(listings)
    lowered = data.lower() if text.isascii() else text.translate(_SMALL).encode()
    hashes = span_hashes(lowered, starts, ends)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[raw])])
    stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
    before = np.concatenate([[0], ends[:-1]])
    inner = stops[starts] == stops[before]
    inner[0] = False
    number = digits[ends] > digits[starts]
    after_number = np.concatenate([[False], number[:-1]])
    unit = after_number & ~number & np.isin(hashes, _UNIT_HASHES)
    # A letter is a capital if lower-casing changes any of its bytes.
    changed, lead = (np.append(x, np.zeros(8, x.dtype)) for x in (raw != np.frombuffer(lowered, np.uint8), raw))
    wide = lambda at: [lead[at] >= least for least in (192, 224, 240)]
    large = lambda at: np.logical_or.reduce([changed[at], *(w & changed[at + k] for k, w in enumerate(wide(at), 1))])
    second = starts + 1 + sum(w.astype(np.int64) for w in wide(starts))
    capital = large(starts) & (second < ends) & (lead[second] >= 97) & ~large(second) & ~number & ~unit
    value = number * _NUMBER + unit * _UNIT
    out = []
    for listing in listings:
        kind = value + {"plain": capital & False, "inner": capital & inner, "all": capital}[listing] * _NAME
        joined = np.concatenate([[False], (kind[1:] == kind[:-1]) & (kind[1:] > 0)]) & (starts - before == 1)
        first = np.flatnonzero(~joined)
        last = np.concatenate([first[1:], [len(starts)]]) - 1
        slot = kind[first] > 0
        counted = slot & (inner | ~capital)[first]
        # In "Yesterday Ben" only the last word tells who it is.
        begin = starts[np.where((kind[first] == _NAME) & (listing == "all"), last, first)]
        out.append((np.where(slot, mix(kind[first]), hashes[first]), slot, counted, begin, ends[last], data, (hashes, starts, ends)))
    return out


def _passes(found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    bits = wanted[(found >> np.uint64(6)) % np.uint64(_FILTER_WORDS)] >> (found & np.uint64(63))
    return (bits & np.uint64(1)).astype(bool)


def _windows(parsed: tuple, size: int, wanted: np.ndarray | None) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """(window hash, place, windows in the text, 0, slot values) of the windows
    that pass the filter ``wanted`` or, without one, are mostly words."""
    words, slot, counted, starts, ends, data, _ = parsed
    if len(words) < size:
        return
    found = windows(words, size)
    if wanted is None:
        values = np.concatenate([[0], np.cumsum(counted)])
        usable = values[size:] - values[:-size] <= size // 2
    else:
        usable = _passes(found, wanted)
    total = int(usable.sum())
    for at in np.flatnonzero(usable).tolist():
        values = [data[starts[k] : ends[k]].decode() for k in range(at, at + size) if slot[k]]
        yield int(found[at : at + 1].view(np.int64)[0]), at, total, 0, values


def _copies(parsed: tuple, size: int, wanted: np.ndarray | None) -> Iterator[tuple[int, int, int, int, list[str]]]:
    """(window hash, place, 1, size, what is written there) of the windows of
    ``size`` plain words that pass the filter; small letters without white
    space. Windows that cut a number such as 7.5 are left out."""
    *_, data, (words, starts, ends) = parsed
    if not 0 < size <= len(words):
        return
    found = windows(words, size)
    for at in range(len(found)) if wanted is None else np.flatnonzero(_passes(found, wanted)).tolist():
        start, end = int(starts[at]), int(ends[at + size - 1])
        if not (_FRACTION.fullmatch(data[max(start - 2, 0) : start + 1]) or _FRACTION.fullmatch(data[end - 1 : end + 2])):
            written = "".join(data[start:end].decode().lower().split())
            yield int(found[at : at + 1].view(np.int64)[0]), at, 1, size, [written]


def template_windows(texts: DataFrame, size: int, wanted: np.ndarray | None = None, listings: tuple[str, ...] = ("plain", "inner", "all"), whole: tuple[int, ...] = ()) -> DataFrame:
    """The template windows of every row of (id, text) for each listing, and
    exact windows of as many words as ``whole`` lists. Without a filter, texts
    without template windows in the ``inner`` listing are one exact window."""

    def listed(text: str | None) -> Iterator[tuple]:
        sizes = whole
        for listing, parsed in zip(listings, templates(text or "", listings)):
            found = list(_windows(parsed, size, wanted))
            yield from ((listing, *window) for window in found)
            if listing == "inner" and not found and wanted is None:
                sizes = (len(parsed[-1][0]),)
        for words in sizes:
            yield from (("exact", *window) for window in _copies(parsed, words, wanted))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["id"], []
            for k, text in enumerate(batch["text"]):
                found += [(k, *window) for window in listed(text.as_py())]
                if len(found) > 50_000 or k + 1 == len(batch):
                    at, *rest = zip(*found) if found else ([],) * 7
                    kinds = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.string()))
                    columns = [ids.take(pa.array(at, pa.int64())), *map(pa.array, rest, kinds)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "listing", "template", "place", "total", "whole", "slots"])
                    found = []

    return texts.mapInArrow(rows, "id long, listing string, template long, place int, total int, whole int, slots array<string>")


def leaked_items(docs: DataFrame, benchmark: DataFrame, window_words: int = 5, min_share: float = 0.8) -> DataFrame:
    """Which benchmark items stand in which documents.

    Takes doc_id and text of ``docs`` and item_id and text of ``benchmark``;
    returns (doc_id, item_id, share) for every pair in which at least
    ``min_share`` of the item's template windows occur in the document with
    consistently filled slots. Items shorter than a window, or made of little
    but numbers and names, match where they are written with the same values
    and signs, whatever their letter case and white space. Null and empty texts
    match nothing. Repeated rows give one result.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").distinct()
    # Texts in capitals or small letters only show no names, so items are also
    # listed with their names as plain words, to be found in such texts. Names
    # often begin a sentence, so a third listing takes every first word for one.
    items = template_windows(items, window_words).select(
        F.col("id").alias("item_id"), F.col("listing").alias("names"), F.when(F.col("listing") == "plain", "inner").otherwise(F.col("listing")).alias("listing"),
        "template", F.col("place").alias("item_place"), "total", "whole", F.col("slots").alias("item_slots"),
    )
    # A filter of fixed size lets nearly all windows of clean text go before
    # the join; the join decides, so a full filter costs time, not results.
    bits = items.groupBy(F.expr(f"pmod(shiftrightunsigned(template, 6), {_FILTER_WORDS})").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(template & 63))")).alias("bits")
    ).toPandas()
    wanted = np.zeros(_FILTER_WORDS, np.uint64)
    wanted[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    sizes = tuple(r[0] for r in items.where("whole > 0").select("whole").distinct().collect())
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = template_windows(texts, window_words, wanted, ("inner", "all"), sizes).withColumnRenamed("id", "doc_id").drop("total")
    same = found.join(items, ["listing", "template", "whole"]).where(F.size("slots") == F.size("item_slots"))
    same = same.where((F.col("whole") == 0) | (F.col("slots") == F.col("item_slots")))
    same = same.withColumn("pairs", F.arrays_zip("item_slots", "slots"))
    # One copy of an item keeps its distance to the item's places; values may
    # differ between copies but not within one.
    copies = same.groupBy("doc_id", "item_id", "names", "total", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs")
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.col("pairs.item_slots")))
    shares = copies.where(consistent).groupBy("doc_id", "item_id", "names", "total").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.col("total")).alias("share")
    )
    return shares.where(F.col("share") >= min_share).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each contaminated document, with the items it contains."""
    found = leaked_items(docs, benchmark).groupBy("doc_id")
    return found.agg(
        F.array_join(F.array_sort(F.collect_set("item_id")), ",").alias("items"), F.max("share").alias("share")
    )
