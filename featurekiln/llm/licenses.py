"""Licence notices in documents: exact phrases plus a set-similarity join.

The join finds every block of text that contains at least a given share of
the words of a notice. Words are ordered by how many documents hold them,
rarest first. A block can only reach the share if it has one of the notice's
few rarest words (prefix filter), enough of its words at all (length filter)
and enough of them left after the first common one (positional filter); what
passes is counted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln.session import stage_table

#: Phrases that settle a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Public licence notices, as their publishers word them.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
    "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
    "distribute sublicense and or sell copies of the software",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
    "you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
    "published by the free software foundation",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
}


def spaced_words(text: Column) -> Column:
    """The words of ``text`` with one space before and after each. Words are
    runs of letters and digits, any non-ASCII character included; A-Z is
    lower-cased."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    lowered = F.translate(gaps, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(lowered), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _phrase_places(words: Column, n_words: Column) -> list[Column]:
    """For each phrase a struct (label, n, first, last), null without one."""
    out = []
    for phrase, label in PHRASES.items():
        before = F.substring_index(words, f" {phrase} ", 1)
        after = F.substring_index(words, f" {phrase} ", -1)
        found = F.struct(
            F.lit(label).alias("label"),
            F.regexp_count(words, F.lit(f" {phrase}(?= )")).cast("long").alias("n"),
            _spaces(before).cast("long").alias("first"),
            (n_words - _spaces(after) - len(phrase.split())).cast("long").alias("last"),
        )
        out.append(F.when(F.contains(words, F.lit(f" {phrase} ")), found))
    return out


def similar_blocks(docs: DataFrame, frequencies: dict[str, int], notices: dict[str, str], min_share: float = 0.8) -> DataFrame:
    """(doc_id, label, share) of every notice some block contains.

    ``docs`` holds doc_id and words (see ``spaced_words``). A block is twice
    as long as the notice and half of it overlaps the next, so a notice always
    lies within one block. ``frequencies`` orders the words; any order is
    exact, a true one is fast.
    """
    spark, index, sets = docs.sparkSession, [], []
    for label, notice in notices.items():
        tokens = sorted(set(notice.split()), key=lambda t: (frequencies.get(t, 0), t))
        needed = math.ceil(min_share * len(tokens) - 1e-9)
        sets.append((label, len(notice.split()), needed, tokens))
        index += [(label, len(notice.split()), token, place) for place, token in enumerate(tokens[: len(tokens) - needed + 1])]
    # Both tables are as small as the list of notices.
    prefixes = F.broadcast(spark.createDataFrame(index, "label string, span int, token string, place int"))
    sets = F.broadcast(spark.createDataFrame(sets, "label string, span int, needed int, tokens array<string>"))

    rare = F.array(*map(F.lit, sorted({row[2] for row in index})))
    spans = F.array(*map(F.lit, sorted({row[1] for row in index})))
    words = docs.withColumn("words", F.split(F.trim("words"), " ")).where(F.arrays_overlap("words", rare))
    spread = words.withColumn("span", F.explode(spans))
    blocks = spread.select(
        "doc_id", "span",
        F.explode(F.transform(F.sequence(F.lit(0), F.size("words") - 1, F.col("span")), lambda k: F.array_distinct(F.slice("words", k + 1, 2 * F.col("span"))))).alias("block"),
    )
    hits = blocks.withColumn("token", F.explode(F.array_intersect("block", rare))).join(prefixes, ["span", "token"])
    paired = hits.join(sets, ["label", "span"])
    long_enough = F.size("block") >= F.col("needed")
    enough_left = F.size("tokens") - F.col("place") >= F.col("needed")
    common = F.size(F.array_intersect("tokens", "block"))
    counted = paired.where(long_enough & enough_left).withColumn("common", common).where("common >= needed")
    return counted.groupBy("doc_id", "label").agg(F.max(F.col("common") / F.size("tokens")).alias("share"))


def find_licenses(docs: DataFrame, min_share: float = 0.8) -> DataFrame:
    """The licences of every whole text.

    Returns one row per row of ``docs``: doc_id, n_words, ``places`` (for each
    phrase found: label, n, first and last word) and ``blocks`` (label and
    share of each notice found; null if none). Null and empty texts have no
    words and no licence.
    """
    docs = docs.select(F.col("doc_id").cast("long"), spaced_words(F.col("text")).alias("words"))
    vocabulary = sorted({token for notice in NOTICES.values() for token in notice.split()})
    n_words = F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1)
    known = F.array_intersect(F.split("words", " "), F.array(*map(F.lit, vocabulary)))
    counted = docs.withColumn("n_words", n_words.cast("long"))
    places = F.filter(F.array(*_phrase_places(F.col("words"), F.col("n_words"))), lambda p: p.isNotNull())
    base = stage_table(counted.select("doc_id", "n_words", places.alias("places"), known.alias("known")), "licenses")
    # As many rows as the notices have words.
    frequencies = {r[0]: r[1] for r in base.select(F.explode("known").alias("token")).groupBy("token").count().collect()}
    blocks = similar_blocks(docs, frequencies, NOTICES, min_share).groupBy("doc_id")
    blocks = blocks.agg(F.collect_list(F.struct("label", "share")).alias("blocks"))
    return base.drop("known").join(blocks, "doc_id", "left")


def license_report(docs: DataFrame) -> DataFrame:
    """Counts, first and last place of the phrases, and all labels."""
    places, labels = F.col("places"), lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    blocks = F.coalesce("blocks", F.array().cast("array<struct<label:string,share:double>>"))
    phrases = F.col("places.label")
    best = F.coalesce(F.array_max(blocks["share"]), F.lit(0.0))
    return find_licenses(docs).select(
        "doc_id", "n_words",
        F.aggregate(places, F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(places["first"]).alias("first_word"),
        F.array_max(places["last"]).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.concat(phrases, blocks["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(best).alias("score"),
    )
