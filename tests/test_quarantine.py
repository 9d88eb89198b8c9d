"""Strict reading of messages, and what happens to those that are held back.

All messages are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import Observation
from pyspark.sql import functions as F

from featurekiln import jobs
from featurekiln.functions.json import parse_json_text
from featurekiln.operators import contract, store
from featurekiln.plans.quarantine import Quarantine
from featurekiln.plans.stores import RawEventStore
from tests.builders import at, message, messages, wire_event


def _event(event_id, version="1.0.0", **fields):
    return wire_event(event_id, **fields) | {"schema_version": version}


def test_only_whole_json_values_are_read(spark):
    texts = ['{"a":1}', ' {"a":1} ', '{"a":1},"end"]', '{"a":1},"end"],[1', '{"a":1} 2', '{"a":1}]', '{"a":1},2', "", "[", None]
    read = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").where(parse_json_text(F.col("text")).isNotNull())
    assert sorted(r["k"] for r in read.collect()) == [0, 1]


def test_times_end_with_their_text(spark):
    rows = [message(0, k, _event(f"evt_{k}", ts=ts)) for k, ts in enumerate(["2026-04-24T12:00:00Z", "2026-04-24T12:00:00Z\n", "2026-04-24T12:00\n", "2026-04-24T12:00"])]
    rows.append(message(0, 9, json.dumps(_event("evt_9")) + ',"end"]'))
    assert sorted(r["offset"] for r in contract.decode_events(messages(spark, rows)).collect()) == [0, 3]


def test_online_values_are_whole_json(spark):
    value = '{"entity_id":"visitor_7","clicks_1h":4}'
    rows = [("features:a", value), ("features:b", value + ',"end"]')]
    got = {r["entity_id"]: r["clicks_1h"] for r in store.online_read(spark.createDataFrame(rows, "key string, value string")).collect()}
    assert got == {"a": 4, "b": None}


def test_released_events_leave_the_quarantine(spark, scratch):
    topic = messages(spark, [
        message(0, 1, _event("evt_1")), message(0, 2, _event("evt_1", "2.0.0", page="/new")), message(0, 3, _event("evt_2", "3.0.0")),
        message(0, 4, "not json"), message(1, 1, _event("evt_3", "2.0.0", page="/old"), at(1)), message(1, 2, _event("evt_3", page="/latest"), at(9)),
    ])
    raw, quarantine = RawEventStore(spark, f"{scratch}/raw"), Quarantine(spark, f"{scratch}/quarantine")
    quarantine.ingest(topic, raw)
    pages = lambda: {r["event_id"]: r["page"] for r in raw.current().collect()}
    held = lambda: sorted((r["event_id"], r["offset"]) for r in quarantine.held_back.read().collect())
    assert pages() == {"evt_1": "/items/31", "evt_3": "/latest"} and held() == [("evt_1", 2), ("evt_2", 3), ("evt_3", 1)]
    assert [(r["offset"], r["reasons"]) for r in quarantine.rejected.read().collect()] == [(4, ["message value is not valid JSON"])]
    for released in (2, 0):
        result = quarantine.release(raw, "1.0.0,2.0.0")
        assert (result.released_count, result.remaining_count) == (released, 1)
        assert pages() == {"evt_1": "/new", "evt_3": "/latest"} and held() == [("evt_2", 3)]

    outcomes = contract.message_outcomes(topic, "1.0.0", "1.0.0,2.0.0")
    assert outcomes.columns == ["topic", "partition", "messages", "rejected", "applied", "released", "held_back", "current_events"]
    assert sorted(tuple(r)[1:] for r in outcomes.collect()) == [(0, 4, 1, 1, 1, 1, 1), (1, 2, 0, 1, 1, 0, 1)]


def test_purchase_scores_after_observed_metrics(spark, sf0001):
    seen = Observation("rows")
    spark.range(5).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get["n"] == 5
    scores = [r["score"] for r in jobs.purchase_propensity(spark, sf0001).collect()]
    assert scores and all(0 < s < 1 for s in scores)


def test_training_export_is_one_file_in_parts(spark, odd):
    from featurekiln.plans.exports import export_training_set, read_training_export
    from featurekiln.session import new_run_folder

    rows = jobs.training_dataset(spark, odd)
    rows = rows.withColumn("dominant_category", F.when(F.col("dominant_category").isNull(), F.lit(None)).when(F.col("clicks_1h") == 0, "").otherwise('a "b",\n c'))
    export = export_training_set(rows, new_run_folder(spark, "export"))
    text = "".join(r["value"] for r in spark.read.text(export.path, wholetext=True).select("value", F.input_file_name().alias("name")).orderBy("name").collect())
    header, first = text.split("\n")[:2]
    assert header == ",".join(rows.columns) and text.count(header) == 1
    assert "\\N" not in text and first.split(",")[0] == rows.agg(F.min("entity_id")).first()[0]
    assert sorted(map(repr, read_training_export(spark, export.path).collect())) == sorted(map(repr, rows.collect()))
