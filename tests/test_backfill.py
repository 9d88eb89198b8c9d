"""Point-in-time backfill and forward labels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from featurekiln.operators import asof, features
from featurekiln.operators.events import current_events
from featurekiln.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_at_the_anchor_equals_feature_snapshots(spark, odd):
    current = current_events(tables.raw_event_log(spark, odd))
    anchor = current.agg(F.max("event_ts")).collect()[0][0]
    early = anchor - timedelta(days=3)
    times = asof.AsOfTimes(spark, [anchor, early])
    back = asof.backfill_snapshots(current, times)
    at_anchor = back.where(F.col("as_of_ts") == F.lit(anchor)).drop()
    expected = features.feature_snapshots(current).where(F.col("last_active_ts").isNotNull())
    assert _rows(at_anchor) == _rows(expected)
    # At the earlier time only events up to it count, with windows ending at it.
    got_early = back.where(F.col("as_of_ts") == F.lit(early))
    upto = current.where(F.col("event_ts") <= F.lit(early))
    assert got_early.count() == upto.where(F.col("entity_id").isNotNull()).select("entity_id").distinct().count()


def test_backfill_without_times_is_empty(spark, odd):
    current = current_events(tables.raw_event_log(spark, odd))
    assert asof.backfill_snapshots(current, asof.AsOfTimes(spark, [])).count() == 0


def test_forward_labels_match_brute_force(spark, odd):
    current = current_events(tables.raw_event_log(spark, odd))
    history = tables.offline_features(spark, odd)
    times = asof.AsOfTimes.from_column(history, "as_of_ts")
    horizon = 6 * 3_600_000_000
    got = {(r["entity_id"], r["as_of_ts"]): (r["purchased"], r["purchase_value"])
           for r in asof.forward_purchase_labels(current, history, times, horizon).collect()}
    purchases = [r for r in current.where("event_type = 'purchase' and entity_id is not null and event_ts is not null").collect()]
    keys = {(r["entity_id"], r["as_of_ts"]) for r in history.select("entity_id", "as_of_ts").collect()}
    assert set(got) == keys
    from decimal import ROUND_HALF_UP, Decimal

    for entity, at in keys:
        hits = [p for p in purchases if p["entity_id"] == entity and at < p["event_ts"] <= at + timedelta(hours=6)]
        total = sum(((Decimal(repr(p["price"])) if p["price"] is not None and p["price"] == p["price"] else Decimal(0)) for p in hits), Decimal(0))
        want = (1 if hits else 0, float(total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))
        assert got[(entity, at)] == want, (entity, at)


def test_sparse_times_carry_activity_across_gaps(spark):
    from tests.builders import at, event, raw_log

    # Made-up events: visitor_7 is active on day 0 and day 3, visitor_8 only
    # on day 3; one event falls exactly on an as-of time.
    rows = [
        event(1, "page_view", 0, "s1", entity="visitor_7"),
        event(2, "click", 30, "s1", entity="visitor_7"),
        event(3, "purchase", 60, "s1", entity="visitor_7", price=9.99),
        event(4, "click", 3 * 1440 + 10, "s2", entity="visitor_7"),
        event(5, "page_view", 3 * 1440 + 20, "s3", entity="visitor_8", category=None),
        event(6, "click", 5 * 1440, "s4", entity="visitor_9"),
    ]
    current = current_events(raw_log(spark, rows))
    times_at = [at(-60), at(45), at(2 * 1440), at(3 * 1440 + 20), at(3 * 1440 + 2000), at(4 * 1440)]
    got = {(r["entity_id"], r["as_of_ts"]): r for r in asof.backfill_snapshots(current, asof.AsOfTimes(spark, times_at)).collect()}
    events_by_entity = {}
    for r in current.collect():
        events_by_entity.setdefault(r["entity_id"], []).append(r["event_ts"])
    expected_keys = set()
    for entity, stamps in events_by_entity.items():
        for t in (t.replace(tzinfo=None) for t in times_at):
            before = [s for s in stamps if s <= t]
            if before:
                expected_keys.add((entity, t))
                assert got[(entity, t)]["last_active_ts"] == max(before), (entity, t)
    assert set(got) == expected_keys
    # Two days after the first activity nothing is in the windows.
    idle = got[("visitor_7", at(2 * 1440).replace(tzinfo=None))]
    assert (idle["clicks_1h"], idle["sessions_24h"], idle["purchase_value_24h"]) == (0, 0, 0.0)
    assert got[("visitor_7", at(45).replace(tzinfo=None))]["clicks_1h"] == 1


def test_training_rows_with_horizon_match_brute_force(spark, odd):
    from decimal import ROUND_HALF_UP, Decimal

    from featurekiln.operators import training
    from featurekiln.operators.store import latest_snapshots

    current = current_events(tables.raw_event_log(spark, odd))
    history = tables.offline_features(spark, odd)
    got = training.training_dataset_with_horizon(history, current, 6 * 3_600_000_000)
    latest = {r["entity_id"]: r for r in latest_snapshots(history).collect()}
    rows = got.collect()
    assert sorted(r["entity_id"] for r in rows) == sorted(latest)
    purchases = current.where("event_type = 'purchase' and entity_id is not null and event_ts is not null").collect()
    for r in rows:
        at = latest[r["entity_id"]]["as_of_ts"]
        assert r["as_of_ts"] == at
        hits = [p for p in purchases if p["entity_id"] == r["entity_id"] and at < p["event_ts"] <= at + timedelta(hours=6)]
        total = sum(((Decimal(repr(p["price"])) if p["price"] is not None and p["price"] == p["price"] else Decimal(0)) for p in hits), Decimal(0))
        assert (r["purchased_24h"], r["purchase_value_24h_label"]) == (
            1 if hits else 0,
            float(total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)),
        ), r["entity_id"]
