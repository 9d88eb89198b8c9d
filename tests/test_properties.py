"""Property checks over generated inputs (all generated values are made up)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featurekiln.operators import store
from tests.builders import message, messages, wire_event
from tests.test_contract import _check_table

_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-5, 5),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["", " ", "click", "Click", "page_view", "purchase", "1.5", "abc", "2026-04-24T12:00:00Z",
                     "2026-04-24 12:00", "2026-04-24T12:00:00.123456789+05:30", "yesterday", "1.0.0", "é☃"]),
    st.lists(st.integers(0, 3), max_size=2),
    st.dictionaries(st.sampled_from(["device", "x"]), st.integers(0, 3), max_size=2),
)
_top = ["event_id", "entity_id", "event_type", "event_ts", "schema_version", "metadata", "extra"]
_meta = ["session_id", "page", "product_id", "category", "price", "attributes", "extra"]

_mutation = st.tuples(
    st.sampled_from(["top", "meta"]),
    st.sampled_from(_top + _meta),
    st.one_of(st.just("drop"), _values),
)


def _mutate(changes):
    event = wire_event()
    for level, field, value in changes:
        target = event if level == "top" else event.get("metadata")
        if not isinstance(target, dict):
            continue
        if value == "drop":
            target.pop(field, None)
        else:
            target[field] = value
    return json.dumps(event)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_mutation, min_size=1, max_size=3), min_size=40, max_size=40))
def test_contract_agrees_with_python_judge_on_mutations(spark, batch):
    rows = [message(0, i, _mutate(changes)) for i, changes in enumerate(batch)]
    _check_table(spark, messages(spark, rows))


def test_online_read_odd_values(spark):
    # Made-up online values: not JSON, not an object, wrong types, offsets.
    rows = [
        ("features:a", "not json"),
        ("features:b", "[1, 2]"),
        ("features:c", '{"clicks_1h": "x", "as_of_ts": "2026-04-24T14:00:00+02:00", "dominant_category": null}'),
        ("features:d", '{"clicks_1h": 3, "as_of_ts": "2026-04-24T12:00:00"}'),
        ("Features:e", '{"clicks_1h": 1}'),
        ("session:f", '{"clicks_1h": 1}'),
    ]
    online = spark.createDataFrame(rows, "key string, value string")
    got = {r["entity_id"]: r for r in store.online_read(online).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert all(v is None for k, v in got["a"].asDict().items() if k != "entity_id")
    assert all(v is None for k, v in got["b"].asDict().items() if k != "entity_id")
    assert got["c"]["clicks_1h"] is None and got["c"]["as_of_ts"] == got["d"]["as_of_ts"]
    assert got["d"]["clicks_1h"] == 3

