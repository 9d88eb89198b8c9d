"""Jobs on one small feature store whose results were worked out by hand.

Two visitors, Ann and Ben, were last stored an hour ago and now. One event was
sent twice, one has an unknown schema version and an empty page, one has no
entity. All names and values are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from featurekiln import jobs, schemas
from featurekiln.operators import store
from tests.builders import BASE, at, event, raw_log, write_tables


def _snapshot(entity, minutes, clicks, sessions, value, ratio, category, share, number):
    return (entity, at(minutes), "v1", clicks, sessions, value, at(minutes), ratio, category, share, number)


@pytest.fixture(scope="module")
def folder(spark):
    from featurekiln.session import new_run_folder

    log = [
        event(0, "page_view", -30, "s1", entity="ann"),
        event(1, "click", -20, "s1", entity="ann"),
        event(2, "purchase", -10, "s1", entity="ann", price=12.5),
        event(3, "click", -2, "s2", entity="ben", version="9.0.0", page="", category=None),
        event(1, "click", -20, "s1", entity="ann", seq=4),
        event(5, "click", 0, "s2", entity=None),
    ]
    history = [
        _snapshot("ann", -60, 0, 0, 0.0, 0.0, "books", 1.0, 1),
        _snapshot("ben", -60, 0, 0, 0.0, 0.0, "garden", 1.0, 2),
        _snapshot("ann", 0, 1, 1, 12.5, 1.0, "garden", 1.0, 3),
        _snapshot("ben", 0, 3, 1, 0.0, 0.0, "garden", 0.5, 4),  # Ben clicked once, and on no category
    ]
    offline = spark.createDataFrame(history, schemas.STORED_SNAPSHOT)
    served = offline.where(F.col("as_of_ts") == F.lit(BASE)).withColumn("clicks_1h", F.when(F.col("entity_id") == "ben", 99).otherwise(F.col("clicks_1h")))
    writes = [("k1", "older", 1, BASE), ("k1", "newest", 2, BASE), ("k2", "first", 1, BASE)]
    return write_tables(
        spark,
        new_run_folder(spark, "worked_examples"),
        raw_events=raw_log(spark, log),
        offline_features=offline,
        online_features=store.online_rows(served).union(spark.createDataFrame([("k1", "stored"), ("k3", "stored")], schemas.ONLINE_ROW)),
        online_writes=spark.createDataFrame(writes, schemas.ONLINE_WRITE),
    )


def test_event_and_snapshot_counts(spark, folder):
    assert jobs.scan_events(spark, folder).first()[0] == 5
    # Four stored snapshots, and one new one for each visitor.
    assert jobs.snapshot_history(spark, folder).first()[0] == 6


def test_null_rates(spark, folder):
    got = {r["column_name"]: (r["missing_count"], r["total_rows"], r["null_rate"]) for r in jobs.null_rates(spark, folder).collect()}
    missing = {"entity_id": (1, 5, 0.2), "page": (1, 5, 0.2)}
    names = ("event_id", "entity_id", "event_type", "event_ts", "schema_version", "session_id", "page")
    assert got == {name: missing.get(name, (0, 5, 0.0)) for name in names}


def test_drift_between_two_runs(spark, folder):
    rows = jobs.feature_drift(spark, folder).select("feature", "drift", "entities", "previous_entities", F.col("as_of_ts") - F.col("previous_as_of_ts"))
    got = {r[0]: tuple(r[1:4]) for r in rows.collect()}
    drift = {
        "clicks_1h": 1.0, "sessions_24h": 1.0, "purchase_value_24h": 0.5, "click_to_impression_ratio_24h": 0.5,
        "dominant_category_share": 0.5, "dominant_category": 0.5,
    }
    assert got == {feature: (value, 2, 2) for feature, value in drift.items()}


def test_newest_write_of_each_key_stays(spark, folder):
    got = {r["key"]: r["value"] for r in jobs.online_compact(spark, folder).collect()}
    assert {k: v for k, v in got.items() if k.startswith("k")} == {"k1": "newest", "k2": "first", "k3": "stored"}
    assert len(got) == 5


def test_sessions_take_the_features_stored_before_them(spark, folder):
    rows = jobs.session_training_set(spark, folder).select(
        "entity_id", "session_id", (F.unix_timestamp("session_start_ts") - F.unix_timestamp("as_of_ts")) / 60, "dominant_category", "purchased", "purchase_value"
    )
    assert sorted(map(tuple, rows.collect())) == [("ann", "s1", 30.0, "books", 1, 12.5), ("ben", "s2", 58.0, "garden", 0, 0.0)]


def test_backfill_finds_the_wrong_snapshot(spark, folder):
    rows = jobs.backfill_check(spark, folder).withColumn("now", F.col("as_of_ts") == F.lit(BASE))
    # Nobody had been active an hour ago, so nothing is computed for then.
    assert sorted(map(tuple, rows.select("entity_id", "now", "recomputed_found", "is_mismatch").collect())) == [
        ("ann", False, False, False), ("ann", True, True, False), ("ben", False, False, False), ("ben", True, True, True),
    ]


def test_quality_report(spark, folder):
    report = jobs.quality_report(spark, folder).first().asDict(recursive=True)
    part = lambda section, *names: tuple(report[section][name] for name in names)
    assert part("raw_events", "total_events", "distinct_entities") == (5, 2)
    assert part("features", "total_feature_snapshots", "distinct_entities", "latest_snapshot_entities") == (4, 2, 2)
    counts = {name: n for name, n in report["validations"].items() if name.endswith("_count") and n}
    assert counts == {"duplicate_event_id_count": 1, "null_entity_id_count": 1, "null_page_count": 1, "unsupported_schema_version_count": 1}
    assert part("schema_compatibility", "status", "incompatible_versions", "compatible_event_count") == ("warning", ["9.0.0"], 4)
    assert part("freshness", "status", "lag_seconds") == ("ok", 0.0)
    assert part("reconciliation", "checked_entities", "online_entities_found", "mismatch_count") == (2, 2, 1)
    assert "ben" in report["reconciliation"]["mismatch_sample"][0]
