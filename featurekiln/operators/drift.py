"""How far the features' distributions move from one run to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC = ("clicks_1h", "sessions_24h", "purchase_value_24h", "click_to_impression_ratio_24h", "dominant_category_share")
_PAIR = ["feature_version", "as_of_ts", "feature"]


def _consecutive_runs(snapshots: DataFrame) -> DataFrame:
    """Every run that has an earlier one of its version, with that one."""
    order = Window.partitionBy("feature_version").orderBy("as_of_ts")
    runs = snapshots.groupBy("feature_version", "as_of_ts").agg(F.count("*").alias("entities"))
    return runs.withColumns(
        {"previous_as_of_ts": F.lag("as_of_ts").over(order), "previous_entities": F.lag("entities").over(order)}
    ).where(F.col("previous_as_of_ts").isNotNull())


def _share_gap(now: Column, before: Column) -> Column:
    return F.abs(now / F.col("entities") - before / F.col("previous_entities"))


def feature_drift(snapshots: DataFrame) -> DataFrame:
    """Exact drift of each feature between consecutive runs of a version.

    ``snapshots`` holds one row per entity, run and version and is read more
    than once. Numeric features give the greatest gap between the two runs'
    cumulative shares; the dominant category gives half the summed gaps of
    its shares. Everything works on counts of distinct values. Their running
    sums are taken within each whole number and shifted by the sums of the
    numbers below, so no run is gathered in one task.
    """
    values = [F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for n in NUMERIC]
    values.append(F.struct(F.lit("dominant_category").alias("feature"), F.lit(None).cast("double").alias("number"), F.col("dominant_category").alias("text")))
    counts = snapshots.select("feature_version", "as_of_ts", F.inline(F.array(*values))).groupBy(*_PAIR, "number", "text").agg(F.count("*").alias("n"))

    runs = _consecutive_runs(snapshots)
    nothing = F.lit(0).cast("bigint")
    now = counts.join(runs.select("feature_version", "as_of_ts"), ["feature_version", "as_of_ts"]).withColumns({"now": F.col("n"), "before": nothing})
    following = runs.select("feature_version", F.col("as_of_ts").alias("next_ts"), F.col("previous_as_of_ts").alias("as_of_ts"))
    before = counts.join(following, ["feature_version", "as_of_ts"]).withColumns({"as_of_ts": F.col("next_ts"), "now": nothing, "before": F.col("n")})
    both = now.unionByName(before.drop("next_ts")).groupBy(*_PAIR, "number", "text").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    both = both.join(runs, ["feature_version", "as_of_ts"])

    categories = both.where("feature = 'dominant_category'").groupBy(*_PAIR).agg((F.sum(_share_gap(F.col("now"), F.col("before"))) / 2).alias("drift"))
    # NaN stands above all numbers.
    whole = F.when(F.isnan("number"), F.lit((1 << 63) - 1)).otherwise(F.floor("number"))
    numbers = both.where("feature <> 'dominant_category' and number is not null").withColumn("whole", whole)
    below = Window.partitionBy(*_PAIR).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*_PAIR, "whole").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    sums = numbers.groupBy(*_PAIR, "whole").agg(F.sum("now").alias("now_here"), F.sum("before").alias("before_here"))
    sums = sums.select(
        *_PAIR, "whole",
        F.coalesce(F.sum("now_here").over(below), nothing).alias("now_below"),
        F.coalesce(F.sum("before_here").over(below), nothing).alias("before_below"),
    )
    running = numbers.withColumns({"now": F.sum("now").over(inside), "before": F.sum("before").over(inside)}).join(sums, [*_PAIR, "whole"])
    gap = _share_gap(F.col("now") + F.col("now_below"), F.col("before") + F.col("before_below"))
    drifts = running.groupBy(*_PAIR).agg(F.max(gap).alias("drift")).unionByName(categories)

    features = F.explode(F.array(*map(F.lit, (*NUMERIC, "dominant_category")))).alias("feature")
    return runs.select("*", features).join(drifts, _PAIR, "left").select(
        *_PAIR, "previous_as_of_ts", "entities", "previous_entities", F.coalesce("drift", F.lit(0.0)).alias("drift")
    )
