"""Refresh feature snapshots from what arrived since the last run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.operators.events import current_events
from featurekiln.operators.features import anchor_value, feature_snapshots, latest_window


def changed_events(keyed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Arrivals that are new or replace an event of ``keyed`` (current events
    with ``ingest_seq``), with the entity that the replaced event had."""
    known = keyed.select("event_id", F.col("entity_id").alias("old_entity_id"), F.col("ingest_seq").alias("old_seq"))
    newest = current_events(arrivals, keep_sequence=True).join(known, "event_id", "left")
    return newest.where("old_seq is null or ingest_seq > old_seq").drop("old_seq")


def apply_changes(keyed: DataFrame, changed: DataFrame) -> DataFrame:
    """The current events after the changes, still with ``ingest_seq``."""
    kept = keyed.join(changed.select("event_id"), "event_id", "left_anti")
    return kept.unionByName(changed.drop("old_entity_id"))


def refreshed_snapshots(
    current: DataFrame,
    changed: DataFrame,
    previous: DataFrame,
    version: str = config.FEATURE_VERSION,
    stage: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """The snapshots of all entities at the new ``T``.

    ``changed`` names the entities that a change touched, in ``entity_id`` and
    ``old_entity_id``; it may name others too. Features are computed from the
    events of the 24 hours up to ``T``, which ``stage`` may store, as several
    aggregations read them. Every other entity is idle. It takes
    ``last_active_ts`` from the ``previous`` snapshots or, if it was touched,
    from its history, and has no activity otherwise.
    """
    window = stage(latest_window(current))
    computed = feature_snapshots(window, version)
    active = window.select("entity_id").where("entity_id is not null").distinct()
    touched = changed.select(F.explode(F.array("entity_id", "old_entity_id")).alias("entity_id")).distinct()
    quiet = current.join(touched.join(active, "entity_id", "left_anti"), "entity_id", "left_semi")
    last_active = previous.select("entity_id", "last_active_ts").join(touched.union(active), "entity_id", "left_anti")
    last_active = last_active.unionByName(quiet.groupBy("entity_id").agg(F.max("event_ts").alias("last_active_ts")))
    idle = {
        "as_of_ts": anchor_value(window),
        "feature_version": F.lit(version),
        "dominant_category": F.lit(None).cast("string"),
        **{c: F.lit(0).cast("bigint") for c in ("clicks_1h", "sessions_24h")},
        **{c: F.lit(0.0) for c in ("purchase_value_24h", "click_to_impression_ratio_24h", "dominant_category_share")},
    }
    return computed.unionByName(last_active.withColumns(idle))
