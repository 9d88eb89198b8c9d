"""Jobs move and store no more than they need."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from featurekiln import jobs
from featurekiln.operators import features
from featurekiln.operators.events import current_events
from featurekiln.operators.timeline import features_at
from featurekiln.plans import exports
from featurekiln.sources import tables
from tests.builders import at, event, raw_log


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_scores_are_read_from_stored_examples(spark, sf0001):
    # Fitting reads its examples many times; none may resolve events again.
    assert _shuffles(jobs.purchase_propensity(spark, sf0001)) == 0


def test_export_bundle_is_compressed(spark, sf0001, scratch):
    current = current_events(tables.raw_event_log(spark, sf0001))
    paths = exports.export_bundle(current, features.feature_snapshots(current), f"{scratch}/bundle", project="demo-project").paths
    for path in (paths["pubsub_messages"], paths["raw_event_rows"]):
        stored = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()[0]
        text = spark.read.text(path).agg(F.sum(F.length("value"))).first()[0]
        assert stored < text / 3


@pytest.mark.parametrize("job, most", [("backfill_check", 12), ("backfill_snapshots", 6), ("serving_skew", 12)])
def test_features_at_past_times_take_few_shuffles(spark, sf0001, job, most):
    assert _shuffles(getattr(jobs, job)(spark, sf0001)) <= most


def test_features_at_past_times_store_no_event_ids(spark, sf0001):
    assert "event_id" not in jobs._dated_events(spark, sf0001).columns


def test_features_at_any_time_match_brute_force(spark):
    # Made-up events on few distinct minutes, so that many share a time, a
    # session or a category count, and windows begin and end exactly on events.
    rng = random.Random(5)
    rows = []
    for i in range(400):
        kind = rng.choice(["page_view", "click", "purchase"])
        price = round(rng.uniform(1, 90), 2) if kind == "purchase" else None
        session, category = rng.choice(["s1", "s2", "s3", None]), rng.choice(["home", "books", "", None])
        rows.append(event(i, kind, 30 * rng.randrange(240), session, entity=f"visitor_{rng.randrange(4)}", category=category, price=price))
    current = current_events(raw_log(spark, rows))
    asked = [(f"visitor_{n}", at(30 * m)) for n in range(5) for m in sorted(rng.sample(range(-10, 400), 60))]
    got = features_at(current, spark.createDataFrame(asked, "entity_id string, as_of_ts timestamp")).collect()
    found = {(r["entity_id"], r["as_of_ts"]): r for r in got}
    assert len(found) == len(got)
    for entity, time in asked:
        past = [r for r in rows if r[1] == entity and r[3] <= time]
        row = found.pop((entity, time.replace(tzinfo=None)), None)
        assert (row is not None) == bool(past)
        if not past:
            continue
        day = [r for r in past if r[3] >= time - timedelta(hours=24)]
        clicks, views = (sum(r[2] == kind for r in day) for kind in ("click", "page_view"))
        kinds = [r[8] for r in sorted(day, key=lambda r: r[3]) if r[8] is not None]
        seen = {c: min(r[3] for r in day if r[8] == c) for c in set(kinds)}
        best = min(seen, key=lambda c: (-kinds.count(c), seen[c], c), default=None)
        assert row["clicks_1h"] == sum(r[2] == "click" and r[3] >= time - timedelta(hours=1) for r in day)
        assert row["sessions_24h"] == len({r[5] for r in day} - {None})
        assert row["purchase_value_24h"] == float(sum((Decimal(str(r[9])) for r in day if r[9]), Decimal(0)))
        assert row["last_active_ts"] == max(r[3] for r in past).replace(tzinfo=None)
        assert row["click_to_impression_ratio_24h"] == pytest.approx(clicks / views if views else 0, abs=6e-5)
        assert row["dominant_category"] == best
        assert row["dominant_category_share"] == pytest.approx(kinds.count(best) / len(kinds) if kinds else 0, abs=6e-5)
    assert not found
