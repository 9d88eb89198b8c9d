"""Fill-in-the-middle training texts: a document's middle is moved to its end.

A text is a sequence of units: runs of ASCII letters, and every other character
by itself. Two cuts between units part it into prefix, middle and suffix,
which are joined in another order behind markers, so that a model learns to
write the middle from what surrounds it.

One full match of a repeated unit keeps the end of every repetition, so the
number of units and both cuts are read from the match.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Hundredths of the texts that stay as they are, and of the others those
#: whose suffix comes first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
# Possessive, so that the matcher keeps no way back for each unit.
_UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")


def cut_text(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of units n of ``text`` and two places in it: those behind as
    many units as the remainders of ``first`` and ``second`` by n + 1, the
    smaller one first."""
    ends = [0, *_UNITS.fullmatch(text).ends(1)]
    low, high = sorted((first % len(ends), second % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *kept, first, second = batch.columns
        cuts = [cut_text(t.as_py(), a.as_py(), b.as_py()) for t, a, b in zip(batch["text"], first, second)]
        places = [pa.array(column, pa.int64()) for column in zip(*cuts)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*kept, *places], [*batch.schema.names[:-2], "n", "low", "high"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every text of ``docs`` (doc_id, text) as a fill-in-the-middle example.

    Returns doc_id, text, n (units), form, prefix_chars, middle_chars and
    output. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix,
    prefix, middle) or ``plain``, the text itself. Cuts and form depend on
    ``seed`` and doc_id alone, so rows with the same doc_id are cut alike and a
    rerun gives the same examples; a null doc_id counts as an empty one.
    Empty texts, null ones (which count as empty) and those that contain a
    marker stay plain; the two lengths are then null.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    plain = (text == "") | marked | (number(2) % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(number(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    drawn = docs.select("doc_id", text.alias("text"), form.alias("form"), number(0).alias("first"), number(1).alias("second"))
    kind = drawn.schema["doc_id"].dataType.simpleString()
    cut = drawn.mapInArrow(_cut, f"doc_id {kind}, text string, form string, n long, low long, high long")

    low, high = F.col("low").cast("int"), F.col("high").cast("int")
    prefix, middle = F.substring("text", F.lit(1), low), F.substring("text", low + 1, high - low)
    suffix = F.substring("text", high + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    cut_only = lambda length: F.when(F.col("form") != "plain", length)
    return cut.select(
        "doc_id", "text", "n", "form", cut_only(F.col("low")).alias("prefix_chars"), cut_only(F.col("high") - F.col("low")).alias("middle_chars"), output.alias("output")
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    ordered = lambda *places: F.concat(*[F.get(parts, F.lit(k)) for k in places])
    return F.when(form == "plain", output).when(form == "psm", ordered(1, 3, 2)).otherwise(ordered(2, 3, 1))


def fill_middle_report(docs: DataFrame) -> DataFrame:
    """The cuts of every text, with digests of the example and of the text
    restored from it."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
