"""Results do not depend on partitioning, hot keys or store layout."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from featurekiln.operators import features, quality
from featurekiln.operators.events import current_events
from featurekiln.plans.stores import RawEventStore
from featurekiln.sources import tables
from featurekiln.streaming import ingest
from tests.builders import event, raw_log


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_features_do_not_depend_on_partitioning(spark, odd, parts):
    current = current_events(tables.raw_event_log(spark, odd))
    want = _rows(features.feature_snapshots(current))
    assert _rows(features.feature_snapshots(current.repartition(parts))) == want
    assert _rows(features.feature_snapshots(current.repartition(parts, "entity_id"))) == want


def _skewed_log(spark, n=6000, seed=11):
    # Made-up events: one user sends a third of them, one event id is replayed
    # hundreds of times, and many events share one session and one category.
    rng = random.Random(seed)
    rows = []
    types = ["page_view", "click", "add_to_cart", "purchase"]
    for i in range(n):
        entity = "user_hot" if i % 3 == 0 else f"user_{rng.randrange(200):04d}"
        minutes = -rng.uniform(0, 60 * 48)
        kind = rng.choice(types)
        price = round(rng.uniform(1, 300), 2) if kind == "purchase" else None
        category = rng.choice(["home", "books", "", None, "Books"])
        rows.append(event(i, kind, minutes, f"s{rng.randrange(40)}", entity=entity, category=category, price=price))
    replay = event(n, "click", -1, "s1", entity="user_hot", event_id="evt_replayed", seq=n)
    rows += [replay] * 400
    rows += [event(n + 1, "purchase", -2, "s2", entity="user_hot", event_id="evt_replayed", seq=n + 1, price=5.0)]
    return raw_log(spark, rows)


def test_hot_entity_is_combined_before_the_shuffle(spark):
    current = current_events(_skewed_log(spark))
    plan = current._jdf.queryExecution().executedPlan().toString()
    plan = features.windowed_count(current)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_raw_store_compaction_keeps_the_table(spark, odd, scratch):
    raw = RawEventStore(spark, f"{scratch}/raw", tables.table_path(odd, tables.RAW_EVENTS))
    stream = ingest.topic_stream(spark, tables.table_path(odd, tables.EVENT_MESSAGES))
    ingest.ingest_messages(stream, raw, f"{scratch}/quarantine", f"{scratch}/checkpoint")
    before = _rows(raw.current())
    count_before = raw.event_count().first()[0]
    raw.compact()
    assert _rows(raw.current()) == before
    assert raw.event_count().first()[0] == count_before == len(before)
    base = raw._base_generation()
    assert raw.log.read(after=base.index).count() == 0


def test_validation_counts_do_not_depend_on_partitioning(spark, odd):
    raw = tables.raw_event_log(spark, odd)
    want = _rows(quality.validation_summary(raw, current_events(raw)))
    shuffled = raw.repartition(5, F.rand(3))
    assert _rows(quality.validation_summary(shuffled, current_events(shuffled))) == want


def test_messages_are_spread_over_as_many_partitions_as_asked(spark, odd):
    plain, spread = tables.event_messages(spark, odd), tables.event_messages(spark, odd, partitions=5)
    assert spread.rdd.getNumPartitions() == 5
    assert _rows(spread) == _rows(plain)
