"""Per-entity trailing-window features (the ``v1`` feature set).

The as-of time ``T`` is the latest event time of the whole raw table, shared
by every entity; a window of width ``w`` holds events with
``T - w <= event_ts <= T``. Entities without events in a window still get a
row (zeros), and null entity ids are dropped from the rows but still move
``T``.

Plan shape: ``T`` is an uncorrelated scalar subquery (one small aggregate,
run once). Only recency (the latest event time) needs every event; it is a
single ``max`` per entity. The window features need only the events of the
last 24 hours, so those rows are filtered first and aggregated twice, once
per entity and once per (entity, category) pair. The exact distinct-session
count therefore expands and shuffles the window's rows, not the whole
history. That filter compares the bare time column, so it reaches the Parquet
scan and skips what is older; a table stored in order of time is then read
only at its end. Every aggregation combines partially before its shuffle, so a hot
entity is combined on the map side, and all three are joined on the entity
key that they are already partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import exact_ratio, money_sum, round_half_even

IN_SHORT = "_in_short"
IN_LONG = "_in_long"


def anchor_value(current: DataFrame) -> Column:
    """``T`` as a scalar subquery: the greatest non-null event time."""
    return current.select(F.max("event_ts")).scalar()


def latest_window(current: DataFrame) -> DataFrame:
    """The events of the 24 hours up to ``T``."""
    start = current.select(F.max("event_ts") - F.expr(f"interval {config.LONG_WINDOW}")).scalar()
    return current.where(F.col("event_ts") >= start)


def as_of_anchor(current: DataFrame) -> DataFrame:
    """One row holding ``T``; null when no event has a time."""
    return current.agg(F.max("event_ts").alias("as_of_ts"))


def flag_windows(
    events: DataFrame,
    anchor: Column,
    short_micros: int = config.SHORT_WINDOW_MICROS,
    long_micros: int = config.LONG_WINDOW_MICROS,
) -> DataFrame:
    """Add boolean short/long window columns relative to ``anchor``.

    Lower bounds are inclusive; an event after the anchor or without a time
    is in neither window.
    """
    ts = F.unix_micros("event_ts")
    a = F.unix_micros(anchor)

    def inside(width: int) -> Column:
        return F.coalesce((ts >= a - F.lit(width)) & (ts <= a), F.lit(False))

    return events.withColumn(IN_SHORT, inside(short_micros)).withColumn(IN_LONG, inside(long_micros))


def trailing_window(current: DataFrame) -> DataFrame:
    """Each current event with its 1-hour and 24-hour window flags."""
    flagged = flag_windows(current, anchor_value(current))
    return flagged.select(
        "event_id",
        "entity_id",
        "event_ts",
        F.col(IN_SHORT).alias("in_1h"),
        F.col(IN_LONG).alias("in_24h"),
    )


def _type_is(name: str) -> Column:
    return F.col("event_type") == F.lit(name)


def _count_columns() -> list[Column]:
    return [
        F.count_if(F.col(IN_SHORT) & _type_is("click")).alias("clicks_1h"),
        F.count_if(F.col(IN_LONG) & _type_is("click")).alias("clicks_24h"),
        F.count_if(F.col(IN_LONG) & _type_is("page_view")).alias("page_views_24h"),
    ]


def _sessions_column() -> Column:
    return F.count_distinct(F.when(F.col(IN_LONG), F.col("session_id"))).alias("sessions_24h")


def _money_column() -> Column:
    value = money_sum(F.col(IN_LONG) & _type_is("purchase"), F.col("price"))
    return round_half_even(value, 2).alias("purchase_value_24h")


def _ratio_column() -> Column:
    return exact_ratio(F.col("clicks_24h"), F.col("page_views_24h"), 4).alias(
        "click_to_impression_ratio_24h"
    )


def category_stats(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dominant category and its share among categorised long-window events.

    Counts are taken per (keys, category) first, so the per-entity step sees
    one row per category. Ties go to the category seen earliest in the
    window, then to the smaller text.
    """
    per_category = (
        flagged.where(F.col(IN_LONG) & F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first_ts"))
    )
    rank = F.struct((-F.col("n")).alias("neg_n"), F.col("first_ts"), F.col("category"))
    return per_category.groupBy(*keys).agg(
        F.min_by("category", rank).alias("dominant_category"),
        F.max("n").alias("_top"),
        F.sum("n").alias("_total"),
    ).select(
        *keys,
        "dominant_category",
        exact_ratio(F.col("_top"), F.col("_total"), 4).alias("dominant_category_share"),
    )


def window_aggregates(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All v1 aggregates of flagged events grouped by ``keys``.

    Returns the keys plus the counts, sessions, purchase value, ratio,
    dominant category and share, and the greatest event time of the rows.
    """
    main = flagged.groupBy(*keys).agg(
        *_count_columns(),
        _sessions_column(),
        _money_column(),
        F.max("event_ts").alias("last_active_ts"),
    )
    stats = category_stats(flagged, keys)
    return (
        main.join(stats, list(keys), "left")
        .withColumn("click_to_impression_ratio_24h", _ratio_column())
        .withColumn("dominant_category_share", F.coalesce("dominant_category_share", F.lit(0.0)))
    )


def recent_aggregates(events: DataFrame, flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The v1 aggregates per ``keys`` when most rows lie outside the long
    window: recency over all ``events``, every window feature over the long
    window's rows only, which ``flagged`` holds. Keys without window rows get
    zeros and no category, as ``window_aggregates`` gives them."""
    recency = events.groupBy(*keys).agg(F.max("event_ts").alias("last_active_ts"))
    window = window_aggregates(flagged.where(F.col(IN_LONG)), keys).drop("last_active_ts")
    joined = recency.join(window, list(keys), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *keys,
        F.coalesce("clicks_1h", zero).alias("clicks_1h"),
        F.coalesce("clicks_24h", zero).alias("clicks_24h"),
        F.coalesce("page_views_24h", zero).alias("page_views_24h"),
        F.coalesce("sessions_24h", zero).alias("sessions_24h"),
        F.coalesce("purchase_value_24h", F.lit(0.0)).alias("purchase_value_24h"),
        "last_active_ts",
        "dominant_category",
        F.coalesce("dominant_category_share", F.lit(0.0)).alias("dominant_category_share"),
        F.coalesce("click_to_impression_ratio_24h", F.lit(0.0)).alias("click_to_impression_ratio_24h"),
    )


def _entity_events(current: DataFrame) -> DataFrame:
    return current.where(F.col("entity_id").isNotNull())


def feature_snapshots(current: DataFrame, version: str = config.FEATURE_VERSION, as_of=None) -> DataFrame:
    """The v1 snapshot of every entity at ``T``.

    With ``as_of`` (a datetime; naive means UTC), the snapshot is taken at
    that time instead, from events up to it: a one-time backfill.
    """
    if as_of is not None:
        from featurekiln.operators.asof import AsOfTimes, backfill_snapshots

        return backfill_snapshots(current, AsOfTimes(current.sparkSession, [as_of]), version)
    anchor = anchor_value(current)
    flagged = flag_windows(_entity_events(latest_window(current)), anchor)
    agg = recent_aggregates(_entity_events(current), flagged, ["entity_id"])
    return agg.select(
        "entity_id",
        anchor.alias("as_of_ts"),
        F.lit(version).alias("feature_version"),
        "clicks_1h",
        "sessions_24h",
        "purchase_value_24h",
        "last_active_ts",
        "click_to_impression_ratio_24h",
        "dominant_category",
        "dominant_category_share",
    )


def _window_per_entity(current: DataFrame, *aggs: Column) -> DataFrame:
    """Every entity with ``aggs`` over its long-window events; null
    aggregates for an entity without any. Only the window's rows are
    aggregated; the entity list is a separate, partially combined distinct."""
    flagged = flag_windows(_entity_events(latest_window(current)), anchor_value(current))
    entities = _entity_events(current).select("entity_id").distinct()
    window = flagged.where(F.col(IN_LONG)).groupBy("entity_id").agg(*aggs)
    return entities.join(window, "entity_id", "left")


def windowed_count(current: DataFrame) -> DataFrame:
    """Clicks in 1 h and 24 h and page views in 24 h, per entity."""
    counts = _window_per_entity(current, *_count_columns())
    zero = F.lit(0).cast("bigint")
    return counts.select(
        "entity_id", *[F.coalesce(c, zero).alias(c) for c in ("clicks_1h", "clicks_24h", "page_views_24h")]
    )


def windowed_distinct(current: DataFrame) -> DataFrame:
    """Exact distinct non-null sessions in 24 h, per entity."""
    sessions = _window_per_entity(current, _sessions_column())
    return sessions.select("entity_id", F.coalesce("sessions_24h", F.lit(0).cast("bigint")).alias("sessions_24h"))


def windowed_sum(current: DataFrame) -> DataFrame:
    """Purchase value in 24 h, per entity, to two decimals."""
    value = _window_per_entity(current, _money_column())
    return value.select("entity_id", F.coalesce("purchase_value_24h", F.lit(0.0)).alias("purchase_value_24h"))


def windowed_ratio(current: DataFrame) -> DataFrame:
    """Clicks per page view in 24 h, per entity."""
    counts = windowed_count(current)
    return counts.select("entity_id", _ratio_column())


def dominant_category(current: DataFrame) -> DataFrame:
    """Dominant 24 h category and its share; null and 0.0 without one."""
    flagged = flag_windows(_entity_events(latest_window(current)), anchor_value(current))
    entities = _entity_events(current).select("entity_id").distinct()
    stats = category_stats(flagged.where(F.col(IN_LONG)), ["entity_id"])
    return entities.join(stats, "entity_id", "left").select(
        "entity_id",
        "dominant_category",
        F.coalesce("dominant_category_share", F.lit(0.0)).alias("dominant_category_share"),
    )


def last_active(current: DataFrame) -> DataFrame:
    """Greatest event time of each entity over all history."""
    return _entity_events(current).groupBy("entity_id").agg(F.max("event_ts").alias("last_active_ts"))
