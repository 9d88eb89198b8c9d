"""Allow and block lists of hosts and paths, looked up by a Bloom filter.

A rule names a host, with all its subdomains, and the beginning of a path. A
URL is looked up under each of its parent hosts and path beginnings. A blocked
Bloom filter, whose bits for one key lie in a single 64-bit word, lets nearly
all unlisted keys go at once; the others go to an exact hash join, which
removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of 64 bits in the filter: 1 MB, whatever the length of the list.
_WORDS = 1 << 17


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty without ``://`` or for null."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_WORDS)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits within the key's word."""
    h = F.xxhash64(key, F.lit(1))
    one = lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, shift).bitwiseAND(63).cast("int"))
    return one(0).bitwiseOR(one(6)).bitwiseOR(one(12)).bitwiseOR(one(18))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (with a ``url``) plus host, path, rule and verdict.

    ``rules`` holds host, path and verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest fitting
    rule wins. URLs that no rule fits, null and malformed ones among them,
    get ``default`` and a null rule. If a rule is listed with both verdicts,
    ``block`` wins. Every row of ``pages`` stays; columns of it that are
    called like new ones are replaced.
    """
    key = F.concat("host", "path")
    listed = rules.groupBy(key.alias("rule")).agg(
        F.max("verdict").alias("verdict"), F.max(F.size(F.split("host", "[.]"))).alias("labels"), F.max(F.length("path")).alias("length")
    ).where("rule is not null")
    # A URL is looked up only under as many labels of its host, together with
    # as many characters of its path, as some rule has.
    shapes = [tuple(r) for r in listed.select("labels", "length").distinct().collect()]
    bits = listed.groupBy(_word(F.col("rule")).alias("word")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))

    named = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    asked = named.select("host", "path").distinct().select("host", "path", F.explode(F.array_distinct(F.array(*keys)).cast("array<string>")).alias("rule"))
    asked = asked.withColumns({"word": _word(F.col("rule")), "asked_bits": _bits(F.col("rule"))})
    possible = asked.join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(F.col("asked_bits")) == F.col("asked_bits"))
    fitting = possible.select("host", "path", "rule").join(listed.select("rule", "verdict"), "rule")
    longest = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
    judged = named.join(longest.select("host", "path", "best.rule", "best.verdict"), ["host", "path"], "left")
    return judged.select(
        *(c for c in named.columns if c not in ("host", "path")), "host", "path",
        "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


#: host, path, verdict
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def url_report(pages: DataFrame) -> DataFrame:
    """The verdict of the standard rules on every page."""
    rules = pages.sparkSession.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), rules).drop("url")
