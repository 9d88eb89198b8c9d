"""Topic ingestion and the feature stream: equal to a batch computation,
whatever the batch sizes, and after a stop and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurekiln import jobs, schemas
from featurekiln.operators import contract, features, store
from featurekiln.operators.events import current_events
from featurekiln.plans.stores import OnlineStore, RawEventStore, SnapshotStore
from featurekiln.sources import tables
from featurekiln.streaming import ingest
from tests.builders import event, message, messages, raw_log, wire_event, write_tables


def _expected_raw(spark, folder):
    """Batch reading of the ingest rule: the latest accepted message of an
    id (by timestamp, partition, offset) replaces the raw row."""
    seed = tables.raw_event_log(spark, folder)
    w = Window.partitionBy("event_id").orderBy(F.col("ingest_seq").desc())
    base = seed.withColumn("r", F.row_number().over(w)).where("r = 1").select(*schemas.EVENT_COLUMNS)
    flat = contract.accepted_events(tables.event_messages(spark, folder))
    wm = Window.partitionBy("event_id").orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc())
    latest = flat.withColumn("r", F.row_number().over(wm)).where("r = 1").select(*schemas.EVENT_COLUMNS)
    return base.join(latest.select("event_id"), "event_id", "left_anti").unionByName(latest)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_topic(spark, folder, target, parts):
    msgs = tables.event_messages(spark, folder)
    # Scatter the messages so that each file holds a mix of times and partitions.
    msgs.repartition(parts, F.xxhash64("offset", "partition")).write.parquet(target)
    return target


def _ingest(spark, folder, root, topic, max_files=None, **options):
    raw = RawEventStore(spark, f"{root}/raw", tables.table_path(folder, tables.RAW_EVENTS))
    stream = ingest.topic_stream(spark, topic, max_files_per_trigger=max_files)
    return ingest.ingest_messages(stream, raw, f"{root}/quarantine", f"{root}/checkpoint", **options)


def test_ingest_matches_batch_rule(spark, sf001, scratch):
    result = _ingest(spark, sf001, scratch, tables.table_path(sf001, tables.EVENT_MESSAGES))
    expected = _expected_raw(spark, sf001)
    assert _rows(result.raw.current()) == _rows(expected)
    rejected = result.quarantine.read()
    assert rejected.count() == contract.enforce_contract(tables.event_messages(spark, sf001)).where("not accepted").count()
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert result.events_applied == contract.decode_events(tables.event_messages(spark, sf001)).count()


def test_ingest_is_the_same_for_any_batch_split(spark, odd, scratch):
    topic = _split_topic(spark, odd, f"{scratch}/topic", 5)
    one = _ingest(spark, odd, f"{scratch}/one", topic)
    many = _ingest(spark, odd, f"{scratch}/many", topic, max_files=1)
    assert len(many.raw.log.generations()) >= 5
    assert _rows(one.raw.current()) == _rows(many.raw.current()) == _rows(_expected_raw(spark, odd))


def test_folding_the_log_during_a_stream_keeps_the_table(spark, odd, scratch):
    topic = _split_topic(spark, odd, f"{scratch}/topic", 5)
    folded = _ingest(spark, odd, f"{scratch}/folded", topic, max_files=1, fold_every=2)
    bases = [g.index for g in folded.raw.base.generations()]
    assert bases[0] == 0 and bases[-1] >= 4
    # Reads resolve only the log generations after the newest base.
    assert folded.raw.log.read(after=bases[-1]).count() <= folded.raw.messages().count()
    assert _rows(folded.raw.current()) == _rows(_expected_raw(spark, odd))


def test_replaying_a_folded_batch_changes_nothing(spark, odd, scratch):
    raw = RawEventStore(spark, f"{scratch}/raw", tables.table_path(odd, tables.RAW_EVENTS))
    raw.materialize_seed()
    quarantine = ingest.GenerationTable(spark, f"{scratch}/q", ingest.QUARANTINE)
    writer = ingest._BatchWriter(raw, quarantine, False, None, None, fold_every=1)
    batch = tables.event_messages(spark, odd)
    writer(batch, 0)
    once = _rows(raw.current())
    writer(batch, 0)
    assert _rows(raw.current()) == once == _rows(_expected_raw(spark, odd))


def test_restart_resumes_without_loss_or_repeat(spark, odd, scratch):
    msgs = tables.event_messages(spark, odd)
    topic = f"{scratch}/topic"
    first, second = msgs.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{topic}/part=a")
    root = f"{scratch}/run"
    run1 = _ingest(spark, odd, root, f"{topic}/*", max_files=1)
    before = run1.raw.messages().count()
    second.write.parquet(f"{topic}/part=b")
    run2 = _ingest(spark, odd, root, f"{topic}/*", max_files=1)
    assert run2.raw.messages().count() > before
    assert _rows(run2.raw.current()) == _rows(_expected_raw(spark, odd))
    # A third start with nothing new changes nothing.
    run3 = _ingest(spark, odd, root, f"{topic}/*", max_files=1)
    assert run3.raw.messages().count() == run2.raw.messages().count()


def test_replayed_batch_is_written_once(spark, odd, scratch):
    raw = RawEventStore(spark, f"{scratch}/raw", tables.table_path(odd, tables.RAW_EVENTS))
    quarantine = ingest.GenerationTable(spark, f"{scratch}/q", ingest.QUARANTINE)
    writer = ingest._BatchWriter(raw, quarantine, False, None, None)
    batch = tables.event_messages(spark, odd)
    writer(batch, 0)
    writer(batch, 0)
    assert raw.messages().count() == contract.decode_events(batch).count()


def test_strict_mode_fails_on_a_bad_message(spark, odd, scratch):
    raw = RawEventStore(spark, f"{scratch}/raw")
    quarantine = ingest.GenerationTable(spark, f"{scratch}/q", ingest.QUARANTINE)
    writer = ingest._BatchWriter(raw, quarantine, True, None, None)
    try:
        writer(tables.event_messages(spark, odd), 0)
    except ValueError as err:
        assert "event contract" in str(err)
    else:
        raise AssertionError("strict mode accepted a bad message")


def test_stream_features_equal_batch_features(spark, odd, scratch):
    topic = _split_topic(spark, odd, f"{scratch}/topic", 3)
    raw = RawEventStore(spark, f"{scratch}/raw", tables.table_path(odd, tables.RAW_EVENTS))
    offline = SnapshotStore(spark, f"{scratch}/offline")
    online = OnlineStore(spark, f"{scratch}/online")
    stream = ingest.topic_stream(spark, topic, max_files_per_trigger=1)
    ingest.stream_features(stream, raw, offline, online, f"{scratch}/quarantine", f"{scratch}/checkpoint")
    expected = features.feature_snapshots(_expected_raw(spark, odd))
    assert _rows(store.online_read(online.current())) == _rows(expected)
    history = offline.read()
    assert history.select("as_of_ts").distinct().count() >= 1
    assert history.groupBy("write_seq").count().where("count > 1").count() == 0


def test_stream_features_with_folding_equal_batch_features(spark, odd, scratch):
    topic = _split_topic(spark, odd, f"{scratch}/topic", 4)
    raw = RawEventStore(spark, f"{scratch}/raw", tables.table_path(odd, tables.RAW_EVENTS))
    offline = SnapshotStore(spark, f"{scratch}/offline")
    online = OnlineStore(spark, f"{scratch}/online")
    stream = ingest.topic_stream(spark, topic, max_files_per_trigger=1)
    ingest.stream_features(stream, raw, offline, online, f"{scratch}/quarantine", f"{scratch}/checkpoint", fold_every=2)
    assert [g.index for g in online.table.generations() if g.kind == "base"] == [2, 4]
    expected = features.feature_snapshots(_expected_raw(spark, odd))
    assert _rows(store.online_read(online.current())) == _rows(expected)
    # Replaying the last batch changes neither store's current values.
    before = _rows(online.current())
    assert online.compact(4) is None
    assert _rows(online.current()) == before


def test_refresh_returns_features_of_the_ingested_table(spark, odd):
    from featurekiln import jobs

    got = jobs.ingest_and_materialize(spark, odd)
    assert _rows(got) == _rows(features.feature_snapshots(_expected_raw(spark, odd)))


def test_writes_are_numbered_in_order_after_many_batches(spark, scratch):
    from featurekiln.plans.stores import WRITE_STEP

    current = current_events(raw_log(spark, [event(n, "click", -n, "s", entity=f"e{n}") for n in range(4)]))
    offline = SnapshotStore(spark, f"{scratch}/offline")
    for index in (9_300, 5_000_000):
        offline.append(features.feature_snapshots(current), index, seq_base=index * WRITE_STEP)
    numbers = sorted(r["write_seq"] for r in offline.read().collect())
    assert len(set(numbers)) == 8 and numbers[3] < 5_000_000 * WRITE_STEP <= numbers[4]


def test_an_idle_restart_applies_no_event(spark, scratch):
    topic = messages(spark, [message(0, n, wire_event(event_id=f"e{n}")) for n in range(3)])
    topic.write.parquet(f"{scratch}/topic")
    raw = RawEventStore(spark, f"{scratch}/raw", None)
    applied = []
    for _ in range(2):
        stream = ingest.topic_stream(spark, f"{scratch}/topic")
        applied.append(ingest.ingest_messages(stream, raw, f"{scratch}/quarantine", f"{scratch}/checkpoint").events_applied)
    assert applied == [3, 0]


def test_quarantines_hold_what_does_not_pass(spark, scratch):
    rows = [message(0, 1, wire_event()), message(0, 2, "{broken"), message(0, 3, wire_event(event_id="new") | {"schema_version": "2.0.0"})]
    write_tables(spark, scratch, event_messages=messages(spark, rows), raw_events=raw_log(spark, [event(1, "click", 0, "s")]))
    verdicts = jobs.enforce_contract(spark, scratch, quarantine=f"{scratch}/rejected").collect()
    assert {r["offset"]: r["accepted"] for r in verdicts} == {1: True, 2: False, 3: True}
    kept = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [(r["offset"], r["reasons"]) for r in kept] == [(2, ["message value is not valid JSON"])]
    with pytest.raises(ValueError, match="offset 2"):
        jobs.enforce_contract(spark, scratch, strict=True)
    jobs.schema_gate(spark, scratch, target=f"{scratch}/gate")
    assert [r["event_id"] for r in spark.read.parquet(f"{scratch}/gate/held_back").collect()] == ["new"]
    raw = RawEventStore(spark, f"{scratch}/gate/raw", f"{scratch}/raw_events.parquet")
    assert {r["schema_version"] for r in raw.current().collect()} == {"1.0.0"}
