"""Secrets in texts: exact patterns plus a battery of randomness tests.

The patterns find assigned credentials, access keys and long hexadecimal
strings. The tests find other keys: long strings whose characters look drawn
at random. For each string the alphabet is inferred, and it must pass a
chi-squared test of uniform characters and a test of serial correlation. A
runs test then asks how likely written text, which seldom changes between
letters and digits, would change so often. Long strings give it more evidence
than short ones, and the share of false discoveries among all strings of the
corpus is kept below a bound.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.session import stage_table

#: kind, what a text with a match contains, the pattern of a whole match with
#: one group for the value, and the least length of that value.
PATTERNS = (
    (
        "assign",
        r"(?i)passw|secret|token|api_?key",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "AKIA", "(AKIA[A-Z0-9]+)", 20),
    ("hex", r"[0-9a-f]{24}", r"(?<![0-9a-f])([0-9a-f]{24,}+)", 24),
    ("random", r"[A-Za-z0-9+/_-]{20}", r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,}+)", 20),
)
KINDS = tuple(name for name, *_ in PATTERNS)

#: How often written text changes between letters and digits, at most.
_CHANGES_IN_TEXT = 0.2


def _matches(text: Column, hint: str, pattern: str) -> Column:
    """Every leftmost match: (gap before it, its length, value)."""
    # Each step takes the gap up to the next match, and \G lets none start
    # elsewhere: one pass, and the lengths add up to positions.
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    part = lambda group: F.regexp_extract_all(text, whole, F.lit(group))
    zipped = F.transform(
        F.arrays_zip(part(1).alias("gap"), part(2).alias("match"), part(3).alias("value")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("length"), m["value"].alias("value")),
    )
    return F.when(text.rlike(hint), zipped)


def randomness(value: Column) -> Column:
    """Test results of a string: struct(uniform, serial, log_p).

    ``uniform`` and ``serial`` are z values of the chi-squared and the serial
    correlation test, ``log_p`` is the natural logarithm of a bound on the
    chance that written text changes so often between kinds of characters.
    """
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabet = (
        F.when(value.rlike("^[0-9a-f]+$"), digits + "abcdef")
        .when(value.rlike("^[0-9A-F]+$"), digits + "ABCDEF")
        .when(value.rlike("^[A-Z2-7]+$"), upper + "234567")
        .when(value.rlike("^[A-Z0-9]+$"), upper + digits)
        .when(value.rlike("^[a-z0-9]+$"), lower + digits)
        .when(value.rlike("^[A-Za-z]+$"), upper + lower)
        .otherwise(upper + lower + digits + "+/-_")
    )
    n, size = F.length(value).cast("double"), F.length(alphabet).cast("double")
    letters = F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(value, c)), F.lit(2.0))
    )
    freedom = size - 1
    spread = F.lit(2.0) / (freedom * 9)
    uniform = (F.pow((size / n * squares - n) / freedom, F.lit(1 / 3)) - (F.lit(1.0) - spread)) / F.sqrt(spread)
    places = F.transform(letters, lambda c: F.call_function("instr", alphabet, c) - (size + 1) / 2)
    product = F.zip_with(places, F.slice(places, F.lit(2), F.length(value)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    add = lambda total, x: total + x
    energy = F.aggregate(F.transform(places, lambda x: x * x), F.lit(0.0), add)
    serial = F.aggregate(product, F.lit(0.0), add) / F.when(energy > 0, energy) * F.sqrt(n)
    changes = F.regexp_count(value, F.lit("(?<=[0-9])[^0-9]|(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]"))
    share, q = F.least(changes / (n - 1), F.lit(1 - 1e-9)), _CHANGES_IN_TEXT
    distance = share * F.log(share / q) + (F.lit(1.0) - share) * F.log((F.lit(1.0) - share) / (1 - q))
    log_p = F.when(share > q, -(n - 1) * distance).otherwise(0.0)
    return F.struct(uniform.alias("uniform"), F.coalesce(serial, F.lit(99.0)).alias("serial"), log_p.alias("log_p"))


def discovery_bound(tested: DataFrame, false_share: float) -> float:
    """The greatest ``log_p`` at which no more than ``false_share`` of the
    discoveries are expected to be false (Benjamini-Hochberg)."""
    # A histogram of at most 3,001 steps of a tenth of a power of ten.
    step = F.least(F.floor(F.col("log_p") * (-10 / math.log(10))), F.lit(3000)).alias("step")
    counts = sorted(((r[0], r[1]) for r in tested.groupBy(step).count().collect()), reverse=True)
    total, found, bound = sum(n for _, n in counts), 0, -math.inf
    for at, n in counts:
        found += n
        if 10 ** (-at / 10) <= false_share * found / total:
            bound = -at / 10 * math.log(10)
    return bound


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """The secrets in every whole text.

    Returns one row per row of ``docs``: doc_id and ``spans``, an array of
    (start, order, end, kind) in code points, end exclusive, by start, then
    kind in the order of ``KINDS``. Null and empty texts have an empty array.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        # Stored at once, so the row number stays what it is.
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long"),
        *(_matches(text, hint, pattern).alias(kind) for kind, hint, pattern, _ in PATTERNS),
    )
    found = stage_table(found, "secrets")
    least = F.create_map(*(F.lit(x) for name, *_, length in PATTERNS for x in (name, length)))
    each = None
    for order, kind in enumerate(KINDS):
        one = found.where(F.col(kind).isNotNull()).select("row", F.lit(order).alias("order"), F.lit(kind).alias("kind"), F.posexplode(kind).alias("place", "match"))
        each = one if each is None else each.union(one)
    upto = Window.partitionBy("row", "order").orderBy("place")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(upto)
    placed = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("match.length")).withColumn("value", F.col("match.value"))
    placed = placed.where(F.length("value") >= least[F.col("kind")])
    # Strings of one kind of characters never change between kinds.
    has = lambda kind: F.col("value").rlike(kind)
    mixed = (has("[0-9]") & has("[A-Za-z]") | has("[A-Z]") & has("[a-z]")) & ~F.col("value").rlike("^(AKIA[A-Z0-9]+|[0-9a-f]{24,})$")
    tested = placed.where((F.col("kind") == "random") & mixed).withColumn("test", randomness(F.col("value"))).select("*", "test.log_p")
    tested = stage_table(tested.select("row", "start", "order", "end", "kind", "test", "log_p"), "random-strings")
    bound = discovery_bound(tested, false_share)
    secret = tested.where((F.col("log_p") <= bound) & (F.col("test.uniform") < 3) & (F.abs("test.serial") < 3))
    columns = ["row", "start", "order", "end", "kind"]
    spans = placed.where("kind <> 'random'").select(columns).union(secret.select(columns))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(*columns[1:]))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the exact patterns, a digest of where they stand, and all spans."""
    base = F.filter("spans", lambda s: s["kind"] != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
