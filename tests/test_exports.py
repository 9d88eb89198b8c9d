"""Writers: what they write reads back as promised."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from featurekiln.operators import contract, export, features, store
from featurekiln.operators.events import current_events
from featurekiln.plans import bootstrap as bootstrap_plan
from featurekiln.plans import exports
from featurekiln.plans.materialize import materialize_features
from featurekiln.plans.stores import OnlineStore, RawEventStore, SnapshotStore
from featurekiln.sources import tables


def _current(spark, folder):
    return current_events(tables.raw_event_log(spark, folder))


def _instant(text):
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value.astimezone(timezone.utc)


def test_events_jsonl_replaces_output(spark, odd, scratch):
    current = _current(spark, odd)
    target = f"{scratch}/jsonl"
    exports.write_events_jsonl(current, target)
    lines = exports.write_events_jsonl(current, target)
    got = sorted(json.dumps(json.loads(r["line"]), sort_keys=True) for r in lines.collect())
    want = sorted(json.dumps(json.loads(r["value"].decode()), sort_keys=True) for r in contract.encode_events(current).collect())
    assert got == want and len(got) == current.count()
    assert all("\n" not in r["line"] for r in lines.collect())


def test_publish_keeps_each_key_in_one_partition_in_time_order(spark, odd, scratch):
    current = _current(spark, odd)
    published = exports.publish_events(current, f"{scratch}/topic", partitions=4)
    rows = published.messages.collect()
    assert published.count == current.count() == len(rows)
    by_key = {}
    for r in rows:
        obj = json.loads(r["value"].decode())
        by_key.setdefault(r["key"], []).append((r["partition"], r["offset"], obj["event_ts"], obj["event_id"]))
    for key, items in by_key.items():
        if key is None:
            continue
        assert len({p for p, _, _, _ in items}) == 1, key
        items.sort(key=lambda x: x[1])
        order = [(ts is None, _instant(ts) if ts else None, eid) for _, _, ts, eid in items]
        assert order == sorted(order, key=lambda o: (o[0], o[1] or datetime.min.replace(tzinfo=timezone.utc), o[2])), key


def test_warehouse_rows(spark, odd):
    current = _current(spark, odd)
    rows = {r["event_id"]: r for r in export.warehouse_event_rows(current).collect()}
    for c in current.limit(300).collect():
        w = rows[c["event_id"]]
        assert w["source"] == "pubsub_dry_run"
        if c["event_ts"] is None:
            assert w["event_ts"] is None
        else:
            assert _instant(w["event_ts"]) == c["event_ts"].replace(tzinfo=timezone.utc)
        attrs = w["attributes_json"]
        assert list(json.loads(attrs)) == sorted(json.loads(attrs))
    snaps = export.warehouse_feature_rows(features.feature_snapshots(current)).collect()
    assert snaps and all(r["source"] == "feature_materialization_dry_run" for r in snaps)
    assert all(_instant(r["as_of_ts"]) for r in snaps)


def test_warehouse_layout_reads_back(spark, sf0001, scratch):
    current = _current(spark, sf0001)
    history = tables.offline_features(spark, sf0001)
    events, snaps = exports.write_warehouse_layout(current, history, f"{scratch}/wh")
    want = current.withColumn("event_date", F.to_date("event_ts"))
    assert sorted(map(tuple, events.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    compacted = store.compact_snapshots(history).drop("write_seq").withColumn("as_of_date", F.to_date("as_of_ts"))
    assert sorted(map(tuple, snaps.collect()), key=repr) == sorted(map(tuple, compacted.collect()), key=repr)
    days = [p for p in spark.sparkContext._jvm.java.io.File(f"{scratch}/wh/raw_events".replace("file:", "")).list() if p.startswith("event_date=")]
    assert days


def test_export_bundle_counts_and_envelopes(spark, sf0001, scratch):
    current = _current(spark, sf0001)
    snaps = features.feature_snapshots(current)
    result = exports.export_bundle(current, snaps, f"{scratch}/bundle", project="demo-project")
    summary = result.summary.collect()[0]
    assert summary["pubsub_messages"] == summary["raw_event_rows"] == current.count()
    assert summary["feature_snapshot_rows"] == snaps.count()
    assert (summary["project_id"], summary["pubsub_topic"]) == ("demo-project", "feature-events")
    for path in result.paths.values():
        for line in spark.read.text(path).limit(20).collect():
            obj = json.loads(line["value"])
            assert list(obj) == sorted(obj)
    env = export.message_envelopes(current, "demo-project").limit(50).collect()
    for e in env:
        assert e["topic_path"] == "projects/demo-project/topics/feature-events"
        assert json.loads(base64.b64decode(e["data_base64"]).decode()) == json.loads(e["payload"])
        payload = json.loads(e["payload"])
        assert e["ordering_key"] == payload["entity_id"] and e["message_id"] == payload["event_id"]
        assert json.loads(payload["metadata"]["attributes_json"]) == payload["metadata"]["attributes"]
        assert set(e["attributes"]) == {"entity_id", "event_type", "schema_version", "category"}


def test_online_publish_round_trip(spark, sf001, scratch):
    history = tables.offline_features(spark, sf001)
    online = OnlineStore(spark, f"{scratch}/online", tables.table_path(sf001, tables.ONLINE_FEATURES))
    before = {r["key"]: r["value"] for r in tables.online_features(spark, sf001).collect()}
    latest = store.latest_snapshots(history)
    online.publish(latest)
    after = {r["key"]: r["value"] for r in online.current().collect()}
    published = {f"features:{r['entity_id']}" for r in latest.collect()}
    assert set(after) == set(before) | published
    assert all(after[k] == v for k, v in before.items() if k not in published)
    read = sorted(map(tuple, store.online_read(online.current()).where(F.col("entity_id").isin([k[9:] for k in published])).collect()), key=repr)
    assert read == sorted(map(tuple, latest.collect()), key=repr)


def test_materialize_leaves_compacted_history_and_updated_online(spark, sf0001, scratch):
    current = _current(spark, sf0001)
    seed_history = tables.offline_features(spark, sf0001)
    offline = SnapshotStore(spark, f"{scratch}/offline", tables.table_path(sf0001, tables.OFFLINE_FEATURES))
    online = OnlineStore(spark, f"{scratch}/online", tables.table_path(sf0001, tables.ONLINE_FEATURES))
    result = materialize_features(current, offline, online)
    new = features.feature_snapshots(current)
    assert sorted(map(tuple, result.snapshots.collect()), key=repr) == sorted(map(tuple, new.collect()), key=repr)
    big = 10**15
    expected = store.compact_snapshots(
        seed_history.unionByName(new.withColumn("write_seq", F.lit(big) + F.monotonically_increasing_id()))
    ).drop("write_seq")
    assert sorted(map(tuple, offline.read().drop("write_seq").collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    stored_online = {r["key"]: r["value"] for r in online.current().collect()}
    for r in store.online_rows(new).collect():
        assert json.loads(stored_online[r["key"]]) == json.loads(r["value"])


def test_bootstrap_seeds_once(spark, sf0001, scratch):
    msgs = tables.event_messages(spark, sf0001)
    seed = contract.accepted_events(msgs)
    raw = RawEventStore(spark, f"{scratch}/raw")
    offline = SnapshotStore(spark, f"{scratch}/offline")
    first = bootstrap_plan.bootstrap(raw, offline, seed, f"{scratch}/training").summary.collect()[0]
    distinct_ids = seed.select("event_id").distinct().count()
    assert first["seeded_events"] == distinct_ids == first["raw_event_count"]
    assert first["materialized_features"] == first["feature_snapshot_count"] == first["training_dataset_rows"] > 0
    second = bootstrap_plan.bootstrap(raw, offline, seed, f"{scratch}/training").summary.collect()[0]
    assert (second["seeded_events"], second["materialized_features"]) == (0, 0)
    assert second["raw_event_count"] == first["raw_event_count"]
    assert second["feature_snapshot_count"] == first["feature_snapshot_count"]


def test_second_materialize_rewrites_only_its_day(spark, scratch):
    from datetime import timedelta

    from tests.builders import event, raw_log

    day1 = [event(1, "page_view", -20, "s1"), event(2, "click", -10, "s1", entity="visitor_8")]
    day2 = day1 + [event(3, "click", 60 * 24 * 2, "s2")]
    offline = SnapshotStore(spark, f"{scratch}/offline")
    materialize_features(current_events(raw_log(spark, day1)), offline, None, write_online=False)
    materialize_features(current_events(raw_log(spark, day1)), offline, None, write_online=False)
    materialize_features(current_events(raw_log(spark, day2)), offline, None, write_online=False)
    gens = offline.table.generations()
    last_patch = [g for g in gens if g.kind == "patch"][-1]
    assert offline.table._partition_values(last_patch.path) == {(datetime(2026, 5, 11) + timedelta(days=2)).date().isoformat()}
    history = offline.read()
    assert history.count() == 4
    assert history.groupBy("entity_id", "as_of_ts", "feature_version").count().where("count > 1").count() == 0
