"""Runnable jobs: one function per query, each taking a Spark session and
the folder that holds the store's tables (``<folder>/<table>.parquet``).

Jobs set the session to UTC, read the tables they need and return a
DataFrame. Jobs that write (stores, exports, streams) write into a fresh
folder under the cluster's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln import config, schemas
from featurekiln.operators import asof, contract, drift, events, export, features, incremental, propensity, quality, skew, store, training
from featurekiln.plans import bootstrap as bootstrap_plan
from featurekiln.plans import exports as export_plans
from featurekiln.plans.materialize import materialize_features as materialize_plan
from featurekiln.plans.materialize import store_snapshots
from featurekiln.plans.quarantine import Quarantine
from featurekiln.plans.stores import OnlineStore, RawEventStore, SnapshotStore
from featurekiln.session import new_run_folder, stage_table, staged_table, use_utc
from featurekiln.sources import tables
from featurekiln.sources.storage import path_exists
from featurekiln.streaming import ingest

DEFAULT_PROJECT = "featurekiln-local"


# Columns of the current events that each family of jobs reads.
FEATURE_INPUT = schemas.FEATURE_INPUT
QUALITY_INPUT = ("event_id", "entity_id", "event_type", "event_ts", "schema_version", "session_id", "page", "product_id")


def _current(
    spark: SparkSession,
    folder: str,
    keep_sequence: bool = False,
    columns: tuple[str, ...] = schemas.EVENT_COLUMNS,
    stage: bool = False,
) -> DataFrame:
    """Current events of the raw log, projected to ``columns``.

    With ``stage``, the resolved rows are written once to the shared folder
    and read back: jobs whose plan reads the current events several times
    (the as-of subquery, then one or more aggregations) would otherwise
    repeat the key-resolution shuffle for each, since each reads different
    columns and Spark cannot reuse one exchange for all.
    """
    use_utc(spark)
    needed = list(dict.fromkeys(["event_id", *columns, "ingest_seq"]))
    current = events.current_events(tables.raw_event_log(spark, folder).select(*needed), keep_sequence)
    return stage_table(current, "current_events") if stage else current


def _dated_events(spark: SparkSession, folder: str) -> DataFrame:
    """What features at past times read of the current events, stored once.

    Event ids only serve to resolve the log; stored, they would take more room
    than all other columns together."""
    return stage_table(_current(spark, folder, columns=FEATURE_INPUT).drop("event_id"), "current_events")


def _history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.offline_features(spark, folder)


# ---- features -------------------------------------------------------------


def feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_snapshots(_current(spark, folder, columns=FEATURE_INPUT, stage=True))


def as_of_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return features.as_of_anchor(_current(spark, folder, columns=("event_ts",)))


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    return features.trailing_window(_current(spark, folder, columns=("entity_id", "event_ts"), stage=True))


def windowed_count(spark: SparkSession, folder: str) -> DataFrame:
    return features.windowed_count(_current(spark, folder, columns=FEATURE_INPUT, stage=True))


def windowed_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return features.windowed_distinct(_current(spark, folder, columns=FEATURE_INPUT, stage=True))


def windowed_sum(spark: SparkSession, folder: str) -> DataFrame:
    return features.windowed_sum(_current(spark, folder, columns=FEATURE_INPUT, stage=True))


def windowed_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return features.windowed_ratio(_current(spark, folder, columns=FEATURE_INPUT, stage=True))


def dominant_category(spark: SparkSession, folder: str) -> DataFrame:
    return features.dominant_category(_current(spark, folder, columns=FEATURE_INPUT, stage=True))


def last_active(spark: SparkSession, folder: str) -> DataFrame:
    return features.last_active(_current(spark, folder, columns=("entity_id", "event_ts")))


def backfill_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    times = asof.AsOfTimes.from_column(history, "as_of_ts")
    return asof.backfill_snapshots(_dated_events(spark, folder), times)


def backfill_check(spark: SparkSession, folder: str) -> DataFrame:
    history = _history(spark, folder)
    times = asof.AsOfTimes.from_column(history, "as_of_ts")
    recomputed = asof.backfill_snapshots(_dated_events(spark, folder), times)
    return asof.backfill_check(history, recomputed)


def forward_purchase_labels(spark: SparkSession, folder: str, horizon_hours: int = 24) -> DataFrame:
    history = _history(spark, folder)
    times = asof.AsOfTimes.from_column(history, "as_of_ts")
    current = _current(spark, folder, columns=("entity_id", "event_type", "event_ts", "price"))
    return asof.forward_purchase_labels(current, history, times, horizon_hours * 3_600_000_000)


# ---- contract and ingestion ------------------------------------------------


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.event_messages(spark, folder)


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    return contract.decode_events(_messages(spark, folder))


def enforce_contract(spark: SparkSession, folder: str, strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """The verdict on every message. Rejected messages are written with their
    reasons to the ``quarantine`` folder (a fresh one by default); a strict
    job fails on the first of them instead."""
    judged = stage_table(contract.judge_messages(_messages(spark, folder)), "judged_messages")
    rejected = judged.where("not accepted").select("key", "value", "partition", "offset", "timestamp", "reasons")
    if strict:
        contract.refuse_rejected(rejected)
    rejected.write.parquet(quarantine or new_run_folder(spark, "quarantine"))
    return judged.select("partition", "offset", "accepted", "reasons")


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    return contract.flatten_events(_messages(spark, folder))


def schema_gate(spark: SparkSession, folder: str, supported: str = config.SUPPORTED_SCHEMA_VERSIONS, target: str | None = None) -> DataFrame:
    """Which accepted events are held back for their schema version.

    Held-back events are written to ``<target>/held_back``; the others go on
    to the raw table in ``<target>/raw`` (a fresh folder by default)."""
    use_utc(spark)
    run = target or new_run_folder(spark, "schema_gate")
    gated = stage_table(contract.gate_versions(contract.accepted_events(_messages(spark, folder)), supported), "gated_events")
    gated.where("held_back").drop("held_back").write.parquet(f"{run}/held_back")
    _raw_store(spark, folder, run).append_messages(gated.where("not held_back").drop("held_back"))
    return gated.select("partition", "offset", "event_id", "schema_version", "held_back")


def replay_quarantine(
    spark: SparkSession, folder: str, supported: str = config.SUPPORTED_SCHEMA_VERSIONS, newly_supported: str = "2.0.0"
) -> DataFrame:
    """The raw table after events that were held back for their schema version
    are released, because ``newly_supported`` versions are accepted too."""
    use_utc(spark)
    run = new_run_folder(spark, "replay")
    raw = _raw_store(spark, folder, run)
    quarantine = Quarantine(spark, f"{run}/quarantine")
    quarantine.ingest(_messages(spark, folder), raw, supported)
    quarantine.release(raw, f"{supported},{newly_supported}")
    return raw.current()


def ingest_report(
    spark: SparkSession, folder: str, supported: str = config.SUPPORTED_SCHEMA_VERSIONS, newly_supported: str = "2.0.0"
) -> DataFrame:
    """What becomes of the messages of each topic partition when events of
    unsupported versions are held back and ``newly_supported`` ones released."""
    return contract.message_outcomes(_messages(spark, folder), supported, f"{supported},{newly_supported}")


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    return contract.encode_events(_current(spark, folder))


def upsert_events(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder, keep_sequence=True)
    target = new_run_folder(spark, "raw_table")
    current.write.parquet(target)
    schema = T.StructType(schemas.RAW_EVENT.fields + [T.StructField("ingest_seq", T.LongType())])
    return spark.read.schema(schema).parquet(target)


def scan_events(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    if not path_exists(spark, tables.table_path(folder, tables.RAW_EVENTS)):
        return spark.createDataFrame([(0,)], "raw_event_count bigint")
    return events.event_count(tables.raw_event_log(spark, folder))


def events_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    return export_plans.write_events_jsonl(_current(spark, folder), new_run_folder(spark, "events_jsonl"))


def publish_events(spark: SparkSession, folder: str) -> DataFrame:
    return export_plans.publish_events(_current(spark, folder), new_run_folder(spark, "topic")).messages


def _raw_store(spark: SparkSession, folder: str, run: str) -> RawEventStore:
    return RawEventStore(spark, f"{run}/raw", tables.table_path(folder, tables.RAW_EVENTS))


def ingest_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "ingest")
    raw = _raw_store(spark, folder, run)
    stream = ingest.topic_stream(spark, tables.table_path(folder, tables.EVENT_MESSAGES))
    result = ingest.ingest_messages(stream, raw, f"{run}/quarantine", f"{run}/checkpoint")
    return result.raw.current()


def stream_features(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "stream_features")
    raw = _raw_store(spark, folder, run)
    offline = SnapshotStore(spark, f"{run}/offline")
    online = OnlineStore(spark, f"{run}/online")
    stream = ingest.topic_stream(spark, tables.table_path(folder, tables.EVENT_MESSAGES))
    ingest.stream_features(stream, raw, offline, online, f"{run}/quarantine", f"{run}/checkpoint")
    return store.online_read(online.current())


def stream_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "stream_history")
    raw = _raw_store(spark, folder, run)
    offline = SnapshotStore(spark, f"{run}/offline")
    online = OnlineStore(spark, f"{run}/online")
    stream = ingest.topic_stream(spark, tables.table_path(folder, tables.EVENT_MESSAGES))
    ingest.stream_features(stream, raw, offline, online, f"{run}/quarantine", f"{run}/checkpoint")
    return offline.read()


def ingest_and_materialize(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "refresh")
    raw = _raw_store(spark, folder, run)
    stream = ingest.topic_stream(spark, tables.table_path(folder, tables.EVENT_MESSAGES))
    ingest.ingest_messages(stream, raw, f"{run}/quarantine", f"{run}/checkpoint")
    offline = SnapshotStore(spark, f"{run}/offline", tables.table_path(folder, tables.OFFLINE_FEATURES))
    online = OnlineStore(spark, f"{run}/online", tables.table_path(folder, tables.ONLINE_FEATURES))
    with staged_table(raw.current().select(*FEATURE_INPUT), "current_events") as current:
        return materialize_plan(current, offline, online, write_online=True).snapshots


def bootstrap_demo(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "bootstrap")
    raw = _raw_store(spark, folder, run)
    offline = SnapshotStore(spark, f"{run}/offline", tables.table_path(folder, tables.OFFLINE_FEATURES))
    seed = contract.accepted_events(_messages(spark, folder))
    return bootstrap_plan.bootstrap(raw, offline, seed, f"{run}/training").summary


# ---- stores ----------------------------------------------------------------


def materialize_features(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "materialize")
    offline = SnapshotStore(spark, f"{run}/offline", tables.table_path(folder, tables.OFFLINE_FEATURES))
    online = OnlineStore(spark, f"{run}/online", tables.table_path(folder, tables.ONLINE_FEATURES))
    with staged_table(_current(spark, folder, columns=FEATURE_INPUT), "current_events") as current:
        return materialize_plan(current, offline, online, write_online=True).snapshots


def incremental_materialize(spark: SparkSession, folder: str, previous_until: datetime | None = None) -> DataFrame:
    """Materialize what had arrived by ``previous_until`` (by default a day
    before the latest event), then refresh the snapshots from later arrivals."""
    use_utc(spark)
    run = new_run_folder(spark, "incremental")
    offline = SnapshotStore(spark, f"{run}/offline", tables.table_path(folder, tables.OFFLINE_FEATURES))
    online = OnlineStore(spark, f"{run}/online", tables.table_path(folder, tables.ONLINE_FEATURES))
    until = asof.to_micros(previous_until) if previous_until else _day_before_latest(_current(spark, folder, columns=("event_ts",)))
    log = tables.raw_event_log(spark, folder).select(*FEATURE_INPUT, "ingest_seq", "ingested_at")
    arrived = F.coalesce(F.col("ingested_at") <= F.timestamp_micros(F.lit(until)), F.lit(False))
    keyed = stage_table(events.current_events(log.where(arrived), keep_sequence=True), "current_events")
    previous = materialize_plan(keyed, offline, online).snapshots

    changed = stage_table(incremental.changed_events(keyed, log.where(~arrived)), "changed_events")
    current = stage_table(incremental.apply_changes(keyed, changed), "current_events")
    return store_snapshots(incremental.refreshed_snapshots(current, changed, previous), offline, online).snapshots


def _day_before_latest(current: DataFrame) -> int | None:
    """24 hours before the latest event, in microseconds since the epoch."""
    return current.select(F.unix_micros(F.max("event_ts")) - config.LONG_WINDOW_MICROS).first()[0]


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "snapshot_history")
    offline = SnapshotStore(spark, f"{run}/offline", tables.table_path(folder, tables.OFFLINE_FEATURES))
    with staged_table(_current(spark, folder, columns=FEATURE_INPUT), "current_events") as current:
        offline.append(features.feature_snapshots(current))
    return offline.read().agg(F.count(F.lit(1)).alias("feature_snapshot_count"))


def compact_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "compact")
    offline = SnapshotStore(spark, f"{run}/offline", tables.table_path(folder, tables.OFFLINE_FEATURES))
    offline.compact()
    return offline.read().select(*schemas.SNAPSHOT_COLUMNS)


def latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return store.latest_snapshots(_history(spark, folder))


def online_publish(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    run = new_run_folder(spark, "online_publish")
    online = OnlineStore(spark, f"{run}/online", tables.table_path(folder, tables.ONLINE_FEATURES))
    path = online.publish(store.latest_snapshots(_history(spark, folder)))
    return spark.read.parquet(path).select("key", "value")


def online_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The online table and the writes since, as one new table of latest values."""
    use_utc(spark)
    latest = store.compact_online(tables.online_features(spark, folder), tables.online_writes(spark, folder))
    return stage_table(latest, "online_compacted")


def online_read(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return store.online_read(tables.online_features(spark, folder))


def feature_lookup(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return store.feature_lookup(
        tables.lookup_requests(spark, folder),
        tables.read_table_or_none(spark, folder, tables.ONLINE_FEATURES),
        tables.read_table_or_none(spark, folder, tables.OFFLINE_FEATURES),
    )


# ---- quality ---------------------------------------------------------------


def raw_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_event_summary(_current(spark, folder, columns=("entity_id", "event_ts")))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feature_summary(_history(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return quality.duplicate_ids(tables.raw_event_log(spark, folder))


def duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_fingerprints(_current(spark, folder, columns=QUALITY_INPUT))


def missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_fields(_current(spark, folder, columns=QUALITY_INPUT))


def null_rates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_rates(_current(spark, folder, columns=QUALITY_INPUT))


def unsupported_versions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unsupported_versions(_current(spark, folder, columns=("schema_version",)))


def schema_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    return quality.schema_compatibility(_current(spark, folder, columns=("schema_version",)))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    raw_log = tables.raw_event_log(spark, folder)
    current = _current(spark, folder, columns=QUALITY_INPUT, stage=True)
    return quality.validation_summary(raw_log, current)


def freshness(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    current = _current(spark, folder, columns=("event_ts",)) if path_exists(spark, tables.table_path(folder, tables.RAW_EVENTS)) else None
    history = tables.read_table_or_none(spark, folder, tables.OFFLINE_FEATURES)
    return quality.freshness(current, history, spark=spark)


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return quality.reconcile_rows(tables.offline_features(spark, folder), tables.online_features(spark, folder))


def reconcile_summary(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    use_utc(spark)
    return quality.reconcile_summary(
        tables.read_table_or_none(spark, folder, tables.OFFLINE_FEATURES),
        tables.read_table_or_none(spark, folder, tables.ONLINE_FEATURES),
        limit=limit,
        spark=spark,
        stage=lambda rows: stage_table(rows, "reconcile_rows"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    raw_log = tables.raw_event_log(spark, folder)
    return quality.quality_report(
        raw_log,
        _current(spark, folder, columns=QUALITY_INPUT, stage=True),
        tables.read_table_or_none(spark, folder, tables.OFFLINE_FEATURES),
        tables.read_table_or_none(spark, folder, tables.ONLINE_FEATURES),
        stage=lambda rows: stage_table(rows, "reconcile_rows"),
    )


def serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """How old and how wrong the stored features were at each lookup."""
    current = _dated_events(spark, folder)
    requests = tables.lookup_requests(spark, folder)
    return skew.serving_skew(requests, stage_table(skew.question_times(requests), "question_times"), _history(spark, folder), current)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    return drift.feature_drift(stage_table(store.compact_snapshots(_history(spark, folder)), "compacted_snapshots"))


# ---- training --------------------------------------------------------------


def purchase_labels(spark: SparkSession, folder: str) -> DataFrame:
    return training.purchase_labels(_current(spark, folder, columns=("entity_id", "event_type", "price")))


def training_dataset(spark: SparkSession, folder: str) -> DataFrame:
    labels = training.purchase_labels(_current(spark, folder, columns=("entity_id", "event_type", "price")))
    return training.training_dataset(_history(spark, folder), labels)


def training_dataset_with_horizon(spark: SparkSession, folder: str, horizon_hours: int = 24) -> DataFrame:
    """Training rows whose labels look only forward from each snapshot."""
    current = _current(spark, folder, columns=("entity_id", "event_type", "event_ts", "price"))
    return training.training_dataset_with_horizon(_history(spark, folder), current, horizon_hours * 3_600_000_000)


def session_training_set(spark: SparkSession, folder: str) -> DataFrame:
    current = _current(spark, folder, columns=("entity_id", "session_id", "event_type", "event_ts", "price"))
    return training.session_training_set(stage_table(training.sessions(current), "sessions"), _history(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Each entity's chance to purchase in the 24 hours after ``as_of``, by
    default a day before the latest event, and whether it did."""
    current = _dated_events(spark, folder)
    return propensity.purchase_propensity(current, asof.to_micros(as_of) if as_of else _day_before_latest(current))


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    return training.training_summary(training_dataset(spark, folder))


def export_training_set(spark: SparkSession, folder: str) -> DataFrame:
    target = new_run_folder(spark, "training_export")
    return export_plans.export_training_set(training_dataset(spark, folder), target).summary


# ---- exports ---------------------------------------------------------------


def message_envelopes(spark: SparkSession, folder: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    return export.message_envelopes(_current(spark, folder), project)


def warehouse_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return export.warehouse_event_rows(_current(spark, folder))


def warehouse_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    return export.warehouse_feature_rows(features.feature_snapshots(_current(spark, folder, columns=FEATURE_INPUT, stage=True)))


def warehouse_layout(spark: SparkSession, folder: str) -> DataFrame:
    target = new_run_folder(spark, "warehouse")
    written, _ = export_plans.write_warehouse_layout(_current(spark, folder), _history(spark, folder), target)
    return written


def export_bundle(spark: SparkSession, folder: str, project: str = DEFAULT_PROJECT) -> DataFrame:
    current = _current(spark, folder, stage=True)
    target = new_run_folder(spark, "bundle")
    return export_plans.export_bundle(current, features.feature_snapshots(current), target, project).summary

