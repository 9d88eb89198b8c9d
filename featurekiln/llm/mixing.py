"""Mixing sources to target token counts by entropy balancing.

Every document gets a rate, the number of times it should enter the mix. The
rates stay as close to one as the targets allow, in relative entropy, which
makes them exponential in a document's size: ``exp(tilt * x)``, capped. One
tilt for each source solves the convex dual problem; Newton steps find it from
sums that Spark takes over (source, size) counts. Rates are then rounded to
whole copies so that each source meets its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.session import stage_table

#: Parts into which the documents of one source are dealt for running sums.
_PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """``sizes`` (source, source_size, one row for each source) with ``target``.

    The sources, in order and the empty one last, take ``weights`` in turn
    and share the total size by them. No target exceeds ``max_copies`` times
    its source's size; what is cut off goes to the others by weight until
    none exceeds it.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source") == "", "source")) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), place))
    # Sources fill up in order of room per weight. ``level`` is what each unit
    # of weight gets if all sources before this one are full and it is not.
    rising = Window.orderBy(F.col("room") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    filled = (
        ranked.withColumn("room", (F.lit(max_copies) * F.col("source_size")).cast("double"))
        .withColumn("spread", F.sum("source_size").over(everything) - F.sum("room").over(rising) + F.col("room"))
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(rising) + F.col("weight"))
        .withColumn("level", F.col("spread") / F.col("open"))
        .withColumn("full", F.col("room") <= F.col("level") * F.col("weight"))
        .withColumn("final", F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), F.col("room") / F.col("weight"))).over(everything))
    )
    return filled.withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("final") * F.col("weight"))).select(
        *sizes.columns, "target"
    )


def _leaning(size: Column, mean_size: Column) -> Column:
    """How strongly a tilt acts on a document: near 0 for a tiny one, up to 1."""
    return size / (size + mean_size + 1)


def document_rate(max_copies: int) -> Column:
    """``exp(tilt * x)``, never more than ``max_copies``."""
    exponent = F.col("tilt") * _leaning(F.col("size"), F.col("mean_size"))
    cap = float(max_copies)
    return F.when(F.col("at_cap") | (exponent >= math.log(cap)), cap).otherwise(F.exp(F.least(exponent, F.lit(math.log(cap)))))


def solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-4, steps: int = 60) -> DataFrame:
    """``targets`` with the ``tilt`` that brings each source to its target.

    ``counts`` holds (source, size, n), the number n of its documents of that
    size, so a step costs the number of different sizes, not of documents. A
    Newton step on the logarithm of a source's size stays inside the interval
    known to hold the solution, so it cannot run away where the cap flattens
    the dual. Sources whose target is their cap take it at once.
    """
    at_cap = F.col("target") >= max_copies * F.col("source_size")
    start = F.when(at_cap, 0.0).otherwise(1.5 * F.log(F.col("target") / F.col("source_size")))
    columns = {"at_cap": at_cap, "tilt": start, "low": F.lit(-1e6), "high": F.lit(1e6), "solved": at_cap}
    state = stage_table(targets.withColumns(columns), "tilts")
    for _ in range(steps):
        if state.where("not solved").isEmpty():
            break
        rate = document_rate(max_copies)
        words = F.col("size") * F.col("n") * rate
        slope = F.when(rate < max_copies, words * _leaning(F.col("size"), F.col("mean_size"))).otherwise(0.0)
        sums = counts.join(state.where("not solved"), "source").groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        gap = F.log(F.col("target") / F.col("words"))
        newton = F.col("tilt") + gap * F.col("words") / F.when(F.col("slope") > 0, F.col("slope"))
        moved = state.join(sums, "source", "left").withColumns({"gap": gap, "newton": newton}).withColumns(
            {
                "solved": F.col("solved") | (F.abs("gap") < tolerance),
                "low": F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("low")),
                "high": F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("high")),
            }
        )
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        following = F.when(F.col("solved"), F.col("tilt")).when(inside, F.col("newton")).otherwise((F.col("low") + F.col("high")) / 2)
        state = stage_table(moved.withColumn("tilt", following).select(*state.columns), "tilts")
    # Sums of doubles differ in their last digits from run to run.
    return state.select(*targets.columns, "at_cap", F.round("tilt", 6).alias("tilt"))


def _add_copies(docs: DataFrame) -> DataFrame:
    """Give one more copy to documents, in ``turn``, while their source's
    target leaves room for them.

    Running sums are taken in parts of each source and shifted by the sums of
    the parts before, so a large source is not gathered in one task.
    """
    # Stored, the sums have a known size: Spark broadcasts them if they are
    # small, and so leaves the documents of a large source where they are.
    taken = stage_table(docs.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")), "taken")
    free = docs.join(taken, "source").withColumn("room", F.col("target") - F.col("taken"))
    fits = F.col("may_grow") & (F.col("size") <= F.col("room"))
    free = free.withColumn("wish", F.when(fits, F.col("size")).otherwise(0)).withColumn(
        "part", F.when(fits, F.floor(F.col("turn") * _PARTS)).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)))
    )
    # Both are stored, or Spark would keep the join's partitions by source and
    # so gather a source's documents, or the sums of its parts, in one task.
    free = stage_table(free, "turns")
    parts = stage_table(free.groupBy("source", "part").agg(F.sum("wish").alias("in_part")), "parts")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(before), F.lit(0))).drop("in_part")
    inside = Window.partitionBy("source", "part").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    summed = free.withColumn("sum", F.sum("wish").over(inside)).join(parts, ["source", "part"])
    more = (F.col("wish") > 0) & (F.col("before") + F.col("sum") <= F.col("room"))
    return stage_table(
        summed.withColumn("copies", F.col("copies") + more.cast("int")).select(*docs.columns),
        "copies",
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How many copies of each document enter the mix.

    Takes doc_id, text and source of ``docs``. Returns one row per row of it:
    doc_id, size (words), source_size, target (of its source), rate and
    copies (0 to ``max_copies``). The order of sampling comes from a hash of
    doc_id, so a rerun gives the same mix. A null source is a source of its
    own; null and empty texts have size 0 and no copies.
    """
    # Sources get a mark in front, so that the null one can be the empty text.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stage_table(docs.select(F.col("doc_id").cast("long"), source.alias("source"), word_count(F.col("text")).alias("size")), "sizes")
    counts = stage_table(sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    tilts = solve_tilts(counts, source_targets(sizes, weights, max_copies), max_copies)
    rated = sized.join(tilts, "source").withColumn("rate", F.when(F.col("size") > 0, document_rate(max_copies)).otherwise(0.0))
    # Documents take turns by a random number over the fraction of a copy
    # they are due: the greater the fraction, the earlier on average.
    due = F.col("rate") - F.floor("rate")
    chance = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) + 1) / float(1 << 30)
    rated = rated.select(
        "doc_id", "source", "size", "source_size", "target", "rate",
        F.floor("rate").cast("int").alias("copies"),
        (due > 0).alias("may_grow"),
        (chance / (chance + F.when(due > 0, due).otherwise(1.0))).alias("turn"),
    )
    # The first pass leaves less room than the first document it refused; the
    # next ones fill it with smaller documents, whatever fraction they are due.
    for _ in range(3):
        rated = _add_copies(rated).withColumn("may_grow", (F.col("size") > 0) & (F.col("copies") < max_copies))
    return rated.select("doc_id", "size", "source_size", "target", "rate", "copies")


def mix_report(docs: DataFrame) -> DataFrame:
    """The mix of all documents with the words it takes from each."""
    return mix_sources(docs).withColumn("taken", F.col("copies") * F.col("size"))
