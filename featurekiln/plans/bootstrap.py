"""Bootstrap: seed an empty raw table, materialize when no snapshots exist,
always export the training set, and report the table sizes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from featurekiln.operators.training import purchase_labels, training_dataset
from featurekiln.plans.exports import export_training_set
from featurekiln.plans.materialize import materialize_features
from featurekiln.plans.stores import RawEventStore, SnapshotStore
from featurekiln.session import stage_table


@dataclass
class BootstrapResult:
    summary: DataFrame
    training_path: str


def bootstrap(
    raw: RawEventStore,
    offline: SnapshotStore,
    seed_events: DataFrame,
    training_folder: str,
) -> BootstrapResult:
    """``seed_events`` are flattened events with partition, offset and
    timestamp columns (as a topic gives them). Each step is guarded by an
    emptiness check, so a second run adds nothing."""
    spark = seed_events.sparkSession
    seeded = 0
    if raw.is_empty():
        raw.append_messages(seed_events)
        seeded = raw.event_count().first()[0]
    has_events = not raw.is_empty()
    # The current events feed the features (several reads) and the labels:
    # resolve them once.
    current = stage_table(raw.current(), "current_events")
    materialized = 0
    if has_events and offline.read().isEmpty():
        materialized = materialize_features(current, offline, None, write_online=False).snapshot_count
    history = offline.read()
    training = training_dataset(history, purchase_labels(current))
    export = export_training_set(training, training_folder)
    training_rows = export.summary.select("rows").first()[0]
    summary = spark.createDataFrame(
        [(seeded, raw.event_count().first()[0], history.count(), materialized, training_rows)],
        "seeded_events bigint, raw_event_count bigint, feature_snapshot_count bigint, "
        "materialized_features bigint, training_dataset_rows bigint",
    )
    return BootstrapResult(summary, export.path)
