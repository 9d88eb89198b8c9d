"""Hand-written cases: the behaviours the feature store promises, with
expected values worked out by hand. All inputs are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from featurekiln.operators import features, quality, store, training
from featurekiln.operators.events import current_events
from featurekiln.plans.exports import export_training_set, read_training_export
from featurekiln.plans.materialize import materialize_features
from featurekiln.plans.stores import OnlineStore, SnapshotStore
from tests.builders import BASE, at, event, raw_log


def _naive(ts: datetime) -> datetime:
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def _current(spark, rows):
    return current_events(raw_log(spark, rows))


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_features_of_one_busy_visitor(spark):
    rows = [
        event(1, "page_view", -300, "morning", category="garden"),
        event(2, "page_view", -52, "noon", category="toys"),
        event(3, "page_view", -51, "noon", category="toys"),
        event(4, "click", -50, "noon", category="toys"),
        event(5, "purchase", -7, "noon", category="toys", price=12.25),
        event(6, "purchase", -6, "noon", category="garden", price=3.5),
        event(7, "page_view", -2, "late", category="toys"),
    ]
    snap = _one(features.feature_snapshots(_current(spark, rows)))
    assert (snap["clicks_1h"], snap["sessions_24h"], snap["purchase_value_24h"]) == (1, 3, 15.75)
    assert snap["click_to_impression_ratio_24h"] == 0.25
    assert (snap["dominant_category"], snap["dominant_category_share"]) == ("toys", 0.7143)
    assert snap["as_of_ts"] == snap["last_active_ts"] == _naive(at(-2))


def test_a_rerun_adds_nothing_to_either_store(spark, scratch):
    rows = [event(n, "click", -n, "s", entity=who) for n, who in enumerate(["ada", "bo", "ada", "cy"], 1)]
    current, offline, online = _current(spark, rows), SnapshotStore(spark, f"{scratch}/offline"), OnlineStore(spark, f"{scratch}/online")
    state = lambda: (_sorted(offline.read().drop("write_seq")), _sorted(online.current()))
    assert materialize_features(current, offline, online).snapshot_count == 3
    before = state()
    assert materialize_features(current, offline, online).snapshot_count == 3
    assert state() == before and len(before[0]) == 3


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_compaction_prefers_latest_activity_then_newest_write(spark):
    t = datetime(2026, 4, 24, 12, 0)
    schema = "entity_id string, as_of_ts timestamp, feature_version string, clicks_1h bigint, sessions_24h bigint, purchase_value_24h double, last_active_ts timestamp, click_to_impression_ratio_24h double, dominant_category string, dominant_category_share double, write_seq bigint"
    rows = [
        ("a", t, "v1", 1, 1, 0.0, t - timedelta(minutes=5), 0.0, None, 0.0, 9),
        ("a", t, "v1", 2, 1, 0.0, t, 0.0, None, 0.0, 1),
        ("a", t, "v1", 3, 1, 0.0, t, 0.0, None, 0.0, 2),
        ("a", t, "v2", 7, 1, 0.0, t, 0.0, None, 0.0, 3),
    ]
    kept = {r["feature_version"]: r["clicks_1h"] for r in store.compact_snapshots(spark.createDataFrame(rows, schema)).collect()}
    assert kept == {"v1": 3, "v2": 7}
    latest = store.latest_snapshots(spark.createDataFrame(rows, schema)).collect()
    assert [(r["feature_version"], r["clicks_1h"]) for r in latest] == [("v2", 7)]
    only_v1 = store.latest_snapshots(spark.createDataFrame(rows, schema), version="v1").collect()
    assert [(r["feature_version"], r["clicks_1h"]) for r in only_v1] == [("v1", 3)]


def test_quality_follows_the_stored_history(spark, scratch):
    rows = [event(n, "page_view", 3 * n, f"s{n}", entity=who) for n, who in enumerate(["ada", "bo", "bo", "cy", "dee"])]
    offline = SnapshotStore(spark, f"{scratch}/offline")
    materialize_features(_current(spark, rows[:3]), offline, None, write_online=False)
    current = _current(spark, rows)
    fresh = _one(quality.freshness(current, offline.read(), warning_lag_seconds=300, error_lag_seconds=400))
    assert (fresh["lag_seconds"], fresh["status"]) == (360.0, "warning")
    materialize_features(current, offline, None, write_online=False)
    raw, feats = _one(quality.raw_event_summary(current)), _one(quality.feature_summary(offline.read()))
    assert (raw["total_events"], raw["distinct_entities"]) == (5, 4)
    assert (feats["total_feature_snapshots"], feats["distinct_entities"], feats["latest_snapshot_entities"]) == (6, 4, 4)
    assert _one(quality.freshness(current, offline.read()))["status"] == "ok"


def test_validation_counts_each_kind_of_fault(spark):
    rows = [event(n, "click", 0, "same") for n in range(3)]
    rows += [event(7, "click", 1, "other", page=None), event(8, "click", 2, "other", page="", version="9.1"), event(9, "click", 3, "other", version="7")]
    raw = raw_log(spark, rows)
    current = current_events(raw)
    summary, compat = _one(quality.validation_summary(raw, current)), _one(quality.schema_compatibility(current, "1.0.0, 7"))
    assert (summary["status"], summary["potential_duplicate_event_count"], summary["null_page_count"]) == ("warning", 2, 2)
    assert summary["duplicate_event_id_count"] == 0
    assert (compat["schema_versions_seen"], compat["incompatible_versions"]) == (["1.0.0", "7", "9.1"], ["9.1"])
    assert (compat["compatible_event_count"], compat["incompatible_event_count"]) == (5, 1)


def test_training_file_reads_back_as_written(spark, scratch):
    # Made-up text that is hard on CSV: spaces, quotes, line breaks, nothing.
    who = [" padded ", 'quo"ted, twice', "two\nlines", "plain", "none"]
    kinds = [" toys ", 'a "b", c', "x\r\ny", "", None]
    rows = [event(n, "purchase", -n, "s", entity=w, category=k, price=2.5 * n) for n, (w, k) in enumerate(zip(who, kinds))]
    current, offline = _current(spark, rows), SnapshotStore(spark, f"{scratch}/offline")
    materialize_features(current, offline, None, write_online=False)
    training_set = training.training_dataset(offline.read(), training.purchase_labels(current))
    for _ in range(2):
        result = export_training_set(training_set, f"{scratch}/training")
    summary = _one(result.summary)
    assert (summary["rows"], summary["positive_labels"], summary["label_rate"]) == (5, 5, 1.0)
    assert _sorted(read_training_export(spark, result.path)) == _sorted(training_set)


def test_very_large_prices_are_summed_not_dropped(spark):
    rows = [event(1, "purchase", -1, "s", price=1e23), event(2, "purchase", -2, "s", price=5e22)]
    assert _one(features.windowed_sum(_current(spark, rows)))["purchase_value_24h"] == pytest.approx(1.5e23, rel=1e-12)


K_ROWS = [
    # entity, type, minutes, session, category, price
    ("a", "click", -60, "s1", "home", None),
    ("a", "click", -60 - 1 / 60_000_000, "s1", "books", None),
    ("a", "page_view", -1440, "s2", "home", None),
    ("a", "purchase", -1441, "s3", "books", 9.0),
    ("a", "purchase", -30, "s1", "books", None),
    ("b", "purchase", -3000, "s4", "home", 5.0),
    ("c", "click", -10, "s5", None, 7.0),
    (None, "click", 0, "s6", "home", None),
]


def _k_current(spark):
    rows = []
    for i, (entity, kind, minutes, session, category, price) in enumerate(K_ROWS, start=1):
        r = list(event(i, kind, 0, session, entity=entity, category=category, price=price))
        r[3] = BASE + timedelta(microseconds=round(minutes * 60_000_000))
        rows.append(tuple(r))
    return _current(spark, rows)


def test_k_window_edges_ties_idle_and_null_entities(spark):
    current = _k_current(spark)
    got = {r["entity_id"]: r for r in features.feature_snapshots(current).collect()}
    assert set(got) == {"a", "b", "c"}
    expected = {
        "a": (1, 2, 0.0, -30, 2.0, "home", 0.5),
        "b": (0, 0, 0.0, -3000, 0.0, None, 0.0),
        "c": (1, 1, 0.0, -10, 0.0, None, 0.0),
    }
    for entity, (clicks, sessions, value, last, ratio, category, share) in expected.items():
        r = got[entity]
        assert r["as_of_ts"] == _naive(BASE)
        assert (r["clicks_1h"], r["sessions_24h"], r["purchase_value_24h"]) == (clicks, sessions, value), entity
        assert r["last_active_ts"] == _naive(at(last)), entity
        assert (r["click_to_impression_ratio_24h"], r["dominant_category"], r["dominant_category_share"]) == (ratio, category, share), entity
    labels = {r["entity_id"]: (r["purchased_24h"], r["purchase_value_24h_label"]) for r in training.purchase_labels(current).collect()}
    assert labels == {"a": (1, 9.0), "b": (1, 5.0), "c": (0, 7.0)}


def test_ratio_and_share_round_half_to_even(spark):
    # 1 click over 32 page views is 0.03125 exactly, a tie that goes to 0.0312;
    # 3 clicks over 160 page views is 0.01875, which goes to 0.0188.
    rows = [event(i, "page_view", -10, "s1", entity="e1") for i in range(32)]
    rows += [event(100, "click", -10, "s1", entity="e1")]
    rows += [event(200 + i, "page_view", -10, "s1", entity="e2") for i in range(160)]
    rows += [event(400 + i, "click", -10, "s1", entity="e2") for i in range(3)]
    got = {r["entity_id"]: r["click_to_impression_ratio_24h"] for r in features.windowed_ratio(_current(spark, rows)).collect()}
    assert got == {"e1": 0.0312, "e2": 0.0188}


def test_purchase_value_is_exact_and_order_free(spark):
    prices = [0.1, 0.2, 0.3, 1e-3, 2.675, float("nan"), None, -1.0]
    rows = [event(i, "purchase", -i, "s1", price=p) for i, p in enumerate(prices)]
    current = _current(spark, rows)
    a = features.windowed_sum(current).collect()[0]["purchase_value_24h"]
    b = features.windowed_sum(current.repartition(7)).collect()[0]["purchase_value_24h"]
    assert a == b == 2.28


def test_upsert_last_arrival_wins_even_with_earlier_time(spark):
    rows = [
        event(1, "click", -5, "s1", event_id="x", seq=1),
        event(2, "page_view", -50, "s9", event_id="x", seq=2),
        event(3, "click", -1, "s1", event_id="y", seq=3),
        event(3, "click", -1, "s1", event_id="y", seq=3),
    ]
    raw = raw_log(spark, rows)
    current = {r["event_id"]: r for r in current_events(raw).collect()}
    assert current["x"]["event_type"] == "page_view" and current["x"]["session_id"] == "s9"
    assert len(current) == 2
    assert _one(quality.duplicate_ids(raw))["duplicate_event_id_count"] == 1
    again = current_events(current_events(raw, keep_sequence=True).withColumn("ingested_at", F.current_timestamp()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current_events(raw).collect()))


def _snapshot_rows(spark, rows):
    schema = "entity_id string, as_of_ts timestamp, feature_version string, clicks_1h bigint, sessions_24h bigint, purchase_value_24h double, last_active_ts timestamp, click_to_impression_ratio_24h double, dominant_category string, dominant_category_share double, write_seq bigint"
    return spark.createDataFrame(rows, schema)


def test_m_lookup_sources(spark):
    t = datetime(2026, 4, 24, 12, 0)
    history = _snapshot_rows(spark, [
        ("both", t, "v1", 1, 1, 1.0, t, 0.5, "home", 0.5, 1),
        ("offline_only", t, "v1", 2, 1, 2.0, t, 0.5, "books", 1.0, 2),
    ])
    online = spark.createDataFrame([
        ("features:both", '{"entity_id": "both", "as_of_ts": "2026-04-23T12:00:00", "feature_version": "v1", "clicks_1h": 9, '
         '"sessions_24h": 1, "purchase_value_24h": 1.0, "last_active_ts": "2026-04-23T12:00:00", '
         '"click_to_impression_ratio_24h": 0.5, "dominant_category": null, "dominant_category_share": 0.0}'),
        ("session:both", "not features"),
    ], "key string, value string")
    requests = spark.createDataFrame([(1, "both"), (2, "offline_only"), (3, "nobody"), (4, None), (5, " both")], "request_id bigint, entity_id string")
    got = {r["request_id"]: r for r in store.feature_lookup(requests, online, history).collect()}
    assert {k: v["source"] for k, v in got.items()} == {1: "online", 2: "offline", 3: "missing", 4: "missing", 5: "missing"}
    assert got[1]["clicks_1h"] == 9 and got[1]["dominant_category"] is None
    assert got[2]["dominant_category"] == "books"
    assert got[3]["clicks_1h"] is None


def test_m_late_click_counts_at_next_materialize(spark, scratch):
    rows = [event(1, "page_view", -30, "s1"), event(2, "click", -10, "s1"), event(3, "page_view", 0, "s1")]
    offline = SnapshotStore(spark, f"{scratch}/offline")
    first = materialize_features(_current(spark, rows), offline, None, write_online=False).snapshots.collect()[0]
    late = rows + [event(4, "click", -20, "s1", seq=99)]
    second = materialize_features(_current(spark, late), offline, None, write_online=False).snapshots.collect()[0]
    assert first["as_of_ts"] == second["as_of_ts"] and first["last_active_ts"] == second["last_active_ts"]
    assert (first["clicks_1h"], second["clicks_1h"]) == (1, 2)
    stored = offline.read().collect()
    assert len(stored) == 1 and stored[0]["clicks_1h"] == 2


@pytest.mark.parametrize("lag,status", [(299, "ok"), (300, "warning"), (1799, "warning"), (1800, "error")])
def test_n_freshness_grades(spark, lag, status):
    t = datetime(2026, 4, 24, 12, 0)
    current = spark.createDataFrame([(t,)], "event_ts timestamp")
    history = spark.createDataFrame([(t - timedelta(seconds=lag),)], "as_of_ts timestamp")
    assert _one(quality.freshness(current, history))["status"] == status


def test_n_freshness_unavailable(spark):
    t = datetime(2026, 4, 24, 12, 0)
    current = spark.createDataFrame([(t,)], "event_ts timestamp")
    empty = spark.createDataFrame([], "as_of_ts timestamp")
    r = _one(quality.freshness(current, empty))
    assert r["status"] == "unavailable" and r["lag_seconds"] is None
    assert _one(quality.freshness(current, None, spark=spark))["status"] == "unavailable"


def test_n_reconcile_statuses(spark):
    t = datetime(2026, 4, 24, 12, 0)
    rows = [(f"u{i:02d}", t, "v1", i, 1, 1.005, t, 0.25, "home", 0.5, i) for i in range(20)]
    history = _snapshot_rows(spark, rows)
    online_rows = store.online_rows(store.latest_snapshots(history))
    assert _one(quality.reconcile_summary(None, online_rows, spark=spark))["status"] == "unavailable"
    assert _one(quality.reconcile_summary(history.limit(0), online_rows))["status"] == "empty"
    assert _one(quality.reconcile_summary(history, None))["status"] == "skipped"
    assert _one(quality.reconcile_summary(history, online_rows.limit(0)))["status"] == "skipped"
    partial = online_rows.where(~F.col("key").isin("features:u03", "features:u04"))
    ok = _one(quality.reconcile_summary(history, partial))
    assert (ok["status"], ok["checked_entities"], ok["online_entities_found"], ok["mismatch_count"]) == ("ok", 20, 18, 0)
    changed = history.withColumn("clicks_1h", F.when(F.col("clicks_1h") % 3 == 0, F.col("clicks_1h") + 1).otherwise(F.col("clicks_1h")))
    bad = _one(quality.reconcile_summary(history, store.online_rows(store.latest_snapshots(changed))))
    assert (bad["status"], bad["mismatch_count"]) == ("mismatch", 7)
    assert bad["mismatch_sample"] == ["u00", "u03", "u06", "u09", "u12"]
    first25 = _one(quality.reconcile_summary(history, store.online_rows(store.latest_snapshots(changed)), limit=4))
    assert (first25["checked_entities"], first25["mismatch_count"]) == (4, 2)


class _FileClient:
    """A stand-in key/value client that appends to a local file (test only)."""

    def __init__(self, path):
        self.handle = open(path, "a", encoding="utf-8")

    def set(self, key, value):
        self.handle.write(key + "\t" + value + "\n")

    def close(self):
        self.handle.close()


def test_publish_with_client_and_online_lookup(spark, tmp_path):
    import json

    t = datetime(2026, 4, 24, 12, 0)
    history = _snapshot_rows(spark, [
        ("a", t, "v1", 1, 1, 1.0, t, 0.5, "home", 0.5, 1),
        ("b", t, "v1", 2, 1, 2.0, t, 0.5, None, 0.0, 2),
    ])
    target = tmp_path / "kv.tsv"
    store.publish_with_client(store.latest_snapshots(history), lambda: _FileClient(str(target)))
    written = dict(line.rstrip("\n").split("\t", 1) for line in target.read_text().splitlines())
    assert set(written) == {"features:a", "features:b"}
    assert json.loads(written["features:b"])["dominant_category"] is None
    online = spark.createDataFrame(list(written.items()), "key string, value string")
    asked = spark.createDataFrame([("a",), ("zzz",)], "entity_id string")
    got = {r["entity_id"]: r for r in store.online_lookup(asked, online).collect()}
    assert got["a"]["online_found"] and got["a"]["clicks_1h"] == 1
    assert not got["zzz"]["online_found"] and got["zzz"]["clicks_1h"] is None
    one = store.latest_snapshots(history, entity_ids=["b"]).collect()
    assert [r["entity_id"] for r in one] == ["b"]
    assert [r["entity_id"] for r in store.latest_snapshots(history, limit=1).collect()] == ["a"]


def test_snapshot_at_a_given_time(spark):
    rows = [event(1, "click", -90, "s1"), event(2, "click", -30, "s1"), event(3, "page_view", 0, "s2")]
    current = _current(spark, rows)
    snap = _one(features.feature_snapshots(current, as_of=at(-20)))
    assert snap["as_of_ts"] == _naive(at(-20))
    assert (snap["clicks_1h"], snap["sessions_24h"]) == (1, 1)
    assert snap["last_active_ts"] == _naive(at(-30))
