"""Plan checks: batch jobs stay on the JVM, never pair all rows with all
rows, and push filters and column pruning down to the Parquet scan."""

from __future__ import annotations

import pytest

from featurekiln import jobs, schemas
from featurekiln.operators import features, store
from featurekiln.operators.events import current_events
from featurekiln.plans import exports
from featurekiln.plans.stores import RawEventStore
from featurekiln.session import use_utc
from featurekiln.sources import tables
from tests.builders import event, raw_log, write_tables

BATCH_JOBS = [
    "feature_snapshots", "trailing_window", "windowed_count", "dominant_category", "backfill_snapshots",
    "forward_purchase_labels", "decode_events", "enforce_contract", "encode_events", "validation_summary",
    "schema_compatibility", "freshness", "reconcile_summary", "feature_lookup", "training_dataset",
    "warehouse_event_rows", "message_envelopes", "quality_report", "null_rates", "backfill_check",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_key_resolution_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(current_events(tables.raw_event_log(spark, sf0001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_staged_features_do_not_resolve_again(spark, sf0001):
    plan = _plan(jobs.feature_snapshots(spark, sf0001))
    assert "WindowGroupLimit" not in plan


def test_training_rows_with_horizon_rank_the_history_once(spark, sf0001):
    plan = _plan(jobs.training_dataset_with_horizon(spark, sf0001))
    assert plan.count("offline_features") == 1


def test_version_filter_reaches_the_scan(spark, sf0001):
    history = tables.offline_features(spark, sf0001)
    plan = _plan(store.latest_snapshots(history, version="v1"))
    assert "PushedFilters: [IsNotNull(feature_version), EqualTo(feature_version,v1)]" in plan


def test_anchor_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.as_of_anchor(spark, sf0001))
    assert "ReadSchema: struct<event_id:string,event_ts:timestamp,ingest_seq:bigint>" in plan


def _rows_scanned(spark, df) -> int:
    """How many rows the only table scan of ``df`` reads."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        assert scans.size() == 1
        return scans.head().metrics().apply("numOutputRows").value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_window_reads_only_recent_files_of_the_raw_table(spark, scratch):
    use_utc(spark)
    # Made-up events, one an hour over 40 days.
    log = raw_log(spark, [event(n, "click", -60 * n, f"s{n}") for n in range(960)])
    folder = write_tables(spark, scratch, raw_events=log)
    raw = RawEventStore(spark, f"{scratch}/raw", tables.table_path(folder, tables.RAW_EVENTS))
    # So few rows would be joined into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        raw.materialize_seed()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    window = features.latest_window(raw.seed_current())
    assert window.count() == 25
    assert 25 <= _rows_scanned(spark, window) <= 2 * 960 / 8


def test_warehouse_reads_of_absent_ids_skip_the_events(spark, scratch):
    use_utc(spark)
    # Made-up events; the ids asked for lie between those that exist.
    current = current_events(raw_log(spark, [event(n, "click", -n, "s", entity=f"visitor_{n}") for n in range(3_000)]))
    events, _ = exports.write_warehouse_layout(current, spark.createDataFrame([], schemas.STORED_SNAPSHOT), f"{scratch}/warehouse")
    assert _rows_scanned(spark, events) == 3_000
    for column, absent in (("event_id", "evt_1500x"), ("entity_id", "visitor_1500x")):
        assert _rows_scanned(spark, events.where(events[column] == absent)) == 0
    assert events.where("event_id = 'evt_1500'").count() == events.where("entity_id = 'visitor_1500'").count() == 1
