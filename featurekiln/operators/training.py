"""Training rows: latest stored features joined to purchase labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import MONEY, money, money_sum, round_half_even, round_half_up
from featurekiln.operators.asof import attach_snapshots
from featurekiln.operators.store import latest_snapshots
from featurekiln.schemas import SNAPSHOT_COLUMNS, TRAINING_COLUMNS


def purchase_labels(current: DataFrame) -> DataFrame:
    """Per entity over all history: any purchase (0/1) and the summed price
    of all its events, halves rounded away from zero."""
    events = current.where(F.col("entity_id").isNotNull())
    return events.groupBy("entity_id").agg(
        F.max(F.when(F.col("event_type") == F.lit("purchase"), F.lit(1)).otherwise(F.lit(0)))
        .cast("bigint")
        .alias("purchased_24h"),
        round_half_up(F.coalesce(F.sum(F.coalesce(money(F.col("price")), F.lit(0).cast(MONEY))), F.lit(0)), 2).alias(
            "purchase_value_24h_label"
        ),
    )


def training_dataset(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Latest snapshot of each entity with its labels; missing labels are 0."""
    latest = latest_snapshots(history).drop("last_active_ts")
    joined = latest.join(labels, "entity_id", "left")
    return joined.select(
        *[c for c in TRAINING_COLUMNS if c not in ("purchased_24h", "purchase_value_24h_label")],
        F.coalesce(F.col("purchased_24h"), F.lit(0)).cast("bigint").alias("purchased_24h"),
        F.coalesce(F.col("purchase_value_24h_label"), F.lit(0.0)).alias("purchase_value_24h_label"),
    )


def training_dataset_with_horizon(
    history: DataFrame, current: DataFrame, horizon_micros: int = config.LONG_WINDOW_MICROS
) -> DataFrame:
    """Latest snapshot of each entity labelled without leakage: a purchase
    counts only when ``as_of_ts < event_ts <= as_of_ts + horizon``.

    An entity has one latest snapshot, so its purchases join it by entity and
    are summed where they meet it; the history is ranked once.
    """
    latest = latest_snapshots(history).drop("last_active_ts")
    purchases = current.where((F.col("event_type") == F.lit("purchase")) & F.col("event_ts").isNotNull())
    bought = purchases.select(F.col("entity_id").alias("buyer"), F.unix_micros("event_ts").alias("bought_us"), "price")
    taken_us = F.unix_micros("as_of_ts")
    within = (F.col("bought_us") > taken_us) & (F.col("bought_us") <= taken_us + F.lit(horizon_micros))
    joined = latest.join(bought, (F.col("entity_id") == F.col("buyer")) & within, "left")
    found = F.col("buyer").isNotNull()
    labelled = joined.groupBy("entity_id").agg(
        F.any_value(F.struct(*latest.columns)).alias("snapshot"),
        F.max(found.cast("bigint")).alias("purchased_24h"),
        F.coalesce(round_half_up(money_sum(found, F.col("price")), 2), F.lit(0.0)).alias("purchase_value_24h_label"),
    )
    return labelled.select("snapshot.*", "purchased_24h", "purchase_value_24h_label").select(*TRAINING_COLUMNS)


def sessions(current: DataFrame) -> DataFrame:
    """Each entity's sessions: their start, whether they led to a purchase
    and the value bought."""
    bought = F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False))
    named = current.where(F.col("entity_id").isNotNull() & F.col("session_id").isNotNull())
    return named.groupBy("entity_id", "session_id").agg(
        F.min("event_ts").alias("session_start_ts"),
        F.max(bought.cast("bigint")).alias("purchased"),
        round_half_up(money_sum(bought, F.col("price")), 2).alias("purchase_value"),
    )


def session_training_set(started: DataFrame, history: DataFrame) -> DataFrame:
    """``sessions`` with the features stored before each began; null features
    where there were none. Later snapshots never change a row."""
    features = [F.col(f"snapshot.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "entity_id"]
    return attach_snapshots(started, "session_start_ts", history).select(
        "entity_id", "session_id", "session_start_ts", *features, "purchased", "purchase_value"
    )


def training_summary(training: DataFrame) -> DataFrame:
    """Row count, positive labels, label rate (4 decimals) and latest as-of."""
    agg = training.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("purchased_24h"), F.lit(0)).cast("bigint").alias("positive_labels"),
        F.max("as_of_ts").alias("as_of_ts"),
    )
    rate = F.when(
        F.col("rows") > 0,
        round_half_even(F.col("positive_labels").cast("decimal(20,0)") / F.col("rows").cast("decimal(20,0)"), 4),
    ).otherwise(F.lit(0.0))
    return agg.select("rows", "positive_labels", rate.alias("label_rate"), "as_of_ts")
