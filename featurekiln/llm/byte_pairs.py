"""Byte-level BPE: texts to token ids and back, as Spark expressions.

A text is split into words by a pattern, and the bytes of each word are merged
pair by pair, the pair of lowest rank first, until no pair is in the
vocabulary. While that happens, a sequence of tokens is a piece of text with
one character per token, whose code is the token's id: Spark joins, cuts and
looks up such text quickly.

Merging is a fold over the bytes of a word. Few words make up most of a
corpus, so words are counted first and those that occur most often are merged
only once; their tokens travel with the plan, as the merges do. Every other
word is merged where it stands, by the same fold, so the number of frequent
words changes no result.

The fold keeps what every two neighbours would become. A merge changes that
only for the token's two new pairs, so no other pair is looked up again.
"""

from __future__ import annotations

import base64
import json
import uuid
from collections.abc import Callable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln.session import stage_table

#: Splits a text into words: English endings, then letters, digits or other
#: signs with a space before them, then white space. White space is that of
#: Unicode.
WORD = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
#: Words that are merged once. This bounds what every task receives.
FREQUENT_WORDS = 1 << 19
#: Characters from the first surrogate on do not stand for tokens; two of
#: those behind them separate the entries of a lookup table.
MOST_TOKENS = 0xD800
_KEY, _VALUE = "\ue000", "\ue001"
#: Stands for no token where two neighbours do not merge; it sorts last.
_APART = "\uf8ff"
_REST = 1 << 30


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in a rank file: one token a line, in base64, and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


class _Lookup:
    """A constant table that gives the text of a key, or empty text.

    It is a list of short texts, each with the entries whose keys have one
    hash. Spark puts it together and keeps it as a session variable, so the
    program that calls Spark never holds it. ``drop`` it once the columns that
    use it are part of a DataFrame.
    """

    def __init__(self, entries: DataFrame) -> None:
        """``entries`` holds distinct ``key`` and ``value``, both text."""
        self.spark, self.name = entries.sparkSession, f"session.lookup_{uuid.uuid4().hex}"
        self.size = 1 << (entries.count() // 3).bit_length()
        entry = F.concat(F.lit(_KEY), "key", F.lit(_VALUE), "value")
        texts = entries.groupBy(self._place(F.col("key")).cast("long").alias("id")).agg(F.array_join(F.collect_list(entry), "").alias("text"))
        every = self.spark.range(self.size).join(texts, "id", "left").select("id", F.coalesce("text", F.lit("")).alias("text"))
        listed = F.transform(F.array_sort(F.collect_list(F.struct("id", "text"))), lambda part: part["text"])
        self.spark.sql(f"DECLARE VARIABLE {self.name} ARRAY<STRING>")
        self.spark.sql(f"SET VARIABLE {self.name} = (SELECT listed FROM {{texts}})", texts=every.agg(listed.alias("listed")))
        self.table = F.expr(self.name)

    def drop(self) -> None:
        self.spark.sql(f"DROP TEMPORARY VARIABLE {self.name}")

    def _place(self, key: Column) -> Column:
        return F.xxhash64(key).bitwiseAND(F.lit(self.size - 1)).cast("int")

    def find(self, table: Column, key: Column) -> Column:
        behind = F.call_function("substring_index", F.get(table, self._place(key)), F.concat(F.lit(_KEY), key, F.lit(_VALUE)), F.lit(-1))
        return F.substring_index(behind, _KEY, 1)


def _constant(texts: str) -> Column:
    """A list of texts, given as JSON."""
    return F.from_json(F.lit(texts), "array<string>")


class BytePairs:
    """Encodes and decodes with the vocabulary ``ranks``: bytes to ids.

    It must hold every single byte, so that any text can be encoded, and at
    most ``MOST_TOKENS`` tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        if max(ranks.values()) >= MOST_TOKENS:
            raise ValueError(f"ids must be less than {MOST_TOKENS}")
        self.ranks = ranks

    def _tokens(self, spark: SparkSession) -> DataFrame:
        """The vocabulary: the bytes of each token and its character."""
        return spark.createDataFrame([(token, chr(rank)) for token, rank in self.ranks.items()], "bytes binary, token string")

    def _merges(self, spark: SparkSession) -> _Lookup:
        """The token that two neighbours become, for all that do."""
        tokens = self._tokens(spark)
        cut = tokens.where("length(bytes) > 1").select("token", "bytes", F.explode(F.expr("sequence(1, length(bytes) - 1)")).alias("cut"))
        halves = cut.selectExpr("token AS value", "substring(bytes, 1, cut) AS left", "substring(bytes, cut + 1) AS right")
        for half in ("left", "right"):
            halves = halves.join(tokens.select(F.col("bytes").alias(half), F.col("token").alias(f"{half}_token")), half)
        return _Lookup(stage_table(halves.select(F.concat("left_token", "right_token").alias("key"), "value"), "merges"))

    def _merged(self, merges: _Lookup, table: Column, word: Column) -> Column:
        """The tokens of a word by folding the merges over its bytes."""
        pair = lambda tokens, at: F.rpad(merges.find(table, tokens.substr(at, F.lit(2))), 1, _APART)
        # A token's character, and in the same place of the other text what it
        # and the next one become.
        state = lambda tokens, pairs: F.struct(tokens.alias("tokens"), pairs.alias("pairs"))

        def replaced(s: Column, t: Column, at: Column) -> Column:
            tokens = F.concat(s["tokens"].substr(F.lit(1), at - 1), t, s["tokens"].substr(at + 2, F.lit(_REST)))
            before = lambda new: F.when(at > 1, F.concat(s["pairs"].substr(F.lit(1), at - 2), pair(new, at - 1))).otherwise("")
            return _let(tokens, lambda new: state(new, F.concat(before(new), pair(new, at), s["pairs"].substr(at + 2, F.lit(_REST)))))

        def merge(s: Column, _: Column) -> Column:
            # Ids are ranks, and text is ordered by the codes of its characters.
            lowest = F.array_min(F.split(s["pairs"], ""))
            return _let(lowest, lambda t: F.when(t == _APART, s).otherwise(_let(F.position(t, s["pairs"]), lambda at: replaced(s, t, at))))

        single_bytes = _constant(json.dumps([chr(self.ranks[bytes([b])]) for b in range(256)]))
        latin = F.split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        first = F.array_join(F.transform(latin, lambda b: F.get(single_bytes, F.ascii(b))), "")
        places = lambda tokens: F.sequence(F.lit(1), F.length(tokens))
        start = lambda tokens: state(tokens, F.array_join(F.transform(places(tokens), lambda k: pair(tokens, k)), ""))
        return _let(first, lambda single: F.aggregate(places(single), start(single), merge, lambda s: s["tokens"]))

    def _known_words(self, docs: DataFrame, merges: _Lookup, frequent_words: int) -> _Lookup:
        """The tokens of the words that occur most often in ``docs`` and of
        those that are one token."""
        text = F.expr("try_validate_utf8(CAST(bytes AS STRING))")  # a part of a character is never a word
        whole = self._tokens(docs.sparkSession).select(text.alias("key"), F.col("token").alias("value")).where("key IS NOT NULL")
        counts = stage_table(docs.select(F.explode(_words(F.col("text"))).alias("key")).groupBy("key").count(), "words")
        # Counts fall into few classes; the classes that fit are taken whole.
        level = F.floor(F.log2("count") * 8)
        levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
        fitting = [r["level"] for r, total in zip(levels, accumulate(r["words"] for r in levels)) if total <= frequent_words]
        frequent = counts.where(level >= min(fitting)) if fitting else counts.limit(0)
        merged = _let(merges.table, lambda table: self._merged(merges, table, F.col("key"))).alias("value")
        frequent = frequent.join(F.broadcast(whole), "key", "left_anti").select("key", merged)
        return _Lookup(stage_table(frequent.union(whole), "known_words"))

    def encode(self, docs: DataFrame, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
        """``docs`` with the column ``tokens``: the tokens of ``text``, one
        character each. Null and empty texts have none. ``token_ids`` gives
        their ids and ``decode`` their bytes."""
        merges = self._merges(docs.sparkSession)
        known = self._known_words(docs, merges, frequent_words)

        def encoded(tables: Column) -> Column:
            def tokens(words: Column) -> Column:
                found = F.transform(words, lambda w: known.find(F.get(tables, F.lit(1)), w))
                merged = lambda k: self._merged(merges, F.get(tables, F.lit(0)), F.get(words, k))
                return F.transform(found, lambda t, k: F.when(t != "", t).otherwise(merged(k)))

            return F.array_join(_let(_words(F.col("text")), tokens), "")

        result = docs.withColumn("tokens", _let(F.array(merges.table, known.table), encoded))
        merges.drop()
        known.drop()
        return result

    def decode(self, tokens: Column) -> Column:
        """The bytes that ``tokens`` stand for: their pieces, concatenated."""
        pieces = [""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            pieces[rank] = token.decode("latin-1")
        joined = lambda table: F.array_join(F.transform(F.split(tokens, ""), lambda t: F.get(table, F.ascii(t))), "")
        return F.when(tokens == "", F.lit(b"")).otherwise(F.encode(_let(_constant(json.dumps(pieces)), joined), "ISO-8859-1"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def token_ids(tokens: Column) -> Column:
    """The ids of encoded text, as an array of integers."""
    return F.when(tokens == "", F.array().cast("array<int>")).otherwise(F.transform(F.split(tokens, ""), lambda t: F.ascii(t)))


def token_report(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """The number of tokens of every text, a digest of its ids as
    little-endian 32-bit integers, and one of the bytes they decode to."""
    model = BytePairs(ranks)
    encoded = model.encode(docs.select("doc_id", "text"))
    # A token's character and a zero, in two bytes each, make up its integer.
    widened = F.concat(F.array_join(F.split("tokens", ""), "\0"), F.lit("\0"))
    ids = F.when(F.col("tokens") == "", F.lit(b"")).otherwise(F.encode(widened, "UTF-16LE"))
    return encoded.select(
        "doc_id",
        F.length("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2(model.decode(F.col("tokens")), 256).alias("decoded_sha256"),
    )
