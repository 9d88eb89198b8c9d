"""Incremental refresh, quarantine release and purchase scores."""

from __future__ import annotations

import math
from datetime import timedelta

from featurekiln import jobs
from featurekiln.operators import features
from featurekiln.operators.events import current_events
from featurekiln.operators.incremental import apply_changes, changed_events, refreshed_snapshots
from tests.builders import BASE, event, raw_log

DAY = 24 * 60


def refreshed(spark, before, after):
    """The refreshed snapshots, and those computed from all events at once."""
    keyed = current_events(raw_log(spark, before), keep_sequence=True)
    changed = changed_events(keyed, raw_log(spark, after))
    got = refreshed_snapshots(apply_changes(keyed, changed), changed, features.feature_snapshots(keyed))
    full = features.feature_snapshots(current_events(raw_log(spark, before + after)))
    return sorted(map(tuple, got.select(*full.columns).collect())), sorted(map(tuple, full.collect()))


def test_refresh_equals_a_full_run(spark):
    before = [
        event(1, "click", 0, "s1", entity="idle"),
        event(2, "purchase", 5, "s2", entity="late", price=4.0),
        event(3, "click", 6, "s3", entity="leaves"),
        event(4, "click", 2 * DAY, "s4", entity="busy"),
        event(5, "click", 7, "s5", entity="moved"),
    ]
    after = [
        event(6, "click", 9, "s6", entity="late"),
        event(7, "click", 8, "s7", entity="busy", event_id="evt_3"),
        event(8, "page_view", 1, "s8", entity="moved", event_id="evt_5"),
        event(9, "click", 3 * DAY, "s9", entity="new"),
    ]
    got, full = refreshed(spark, before, after)
    assert got == full
    assert {row[0] for row in got} == {"idle", "late", "busy", "moved", "new"}


def test_refresh_when_the_latest_event_moves_back(spark):
    before = [event(1, "click", 0, "s1", entity="a"), event(2, "click", 3 * DAY, "s2", entity="b")]
    got, full = refreshed(spark, before, [event(3, "click", 60, "s2", entity="b", event_id="evt_2")])
    assert got == full
    assert got[0][3] == 1


def test_refresh_without_arrivals(spark):
    got, full = refreshed(spark, [event(1, "click", 0, "s1"), event(2, "click", 2 * DAY, "s2", entity="b")], [])
    assert got == full


def test_refresh_from_any_earlier_state(spark, odd):
    expected = sorted(map(repr, jobs.feature_snapshots(spark, odd).collect()))
    first = jobs.incremental_materialize(spark, odd, previous_until=BASE - timedelta(days=3650))
    assert sorted(map(repr, first.collect())) == expected


def test_released_events_are_as_if_never_held_back(spark, sf0001):
    released = jobs.replay_quarantine(spark, sf0001)
    at_once = jobs.replay_quarantine(spark, sf0001, supported="1.0.0,2.0.0", newly_supported="2.0.0")
    without = jobs.replay_quarantine(spark, sf0001, newly_supported="1.0.0")
    assert sorted(map(repr, released.collect())) == sorted(map(repr, at_once.collect()))
    assert sorted(map(repr, released.collect())) != sorted(map(repr, without.collect()))


def test_scores_beat_the_overall_share(spark, sf01):
    rows = jobs.purchase_propensity(spark, sf01).collect()
    assert len({r.entity_id for r in rows}) == len(rows) >= 1000
    assert all(0 < r.score < 1 for r in rows)
    share = sum(r.purchased for r in rows) / len(rows)
    loss = lambda chance: -sum(math.log(chance(r) if r.purchased else 1 - chance(r)) for r in rows) / len(rows)
    assert loss(lambda r: r.score) < loss(lambda r: share)
