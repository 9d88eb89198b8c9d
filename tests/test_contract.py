"""The event contract against an independent pure-Python judge, on whole
message tables and on hand-made bad messages."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pytest

from featurekiln import config
from featurekiln.operators import contract
from featurekiln.sources import tables
from tests.builders import message, messages, wire_event

_ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?$")


def _parse_ts(text):
    if not isinstance(text, str) or not _ISO.match(text):
        return None
    fixed = text.replace("z", "Z").replace("t", "T")
    if fixed.endswith("Z"):
        fixed = fixed[:-1] + "+00:00"
    frac = re.search(r"\.(\d+)", fixed)
    if frac and len(frac.group(1)) > 6:
        fixed = fixed.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        value = datetime.fromisoformat(fixed)
    except ValueError:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def _price(value):
    """(ok, price) for a metadata price."""
    if value is None:
        return True, None
    if isinstance(value, bool):
        return False, None
    if isinstance(value, (int, float)):
        return True, float(value)
    if isinstance(value, str):
        try:
            return True, float(value)
        except ValueError:
            return False, None
    return False, None


def judge(value: bytes | None):
    """Pure-Python reading of the contract: (accepted, decoded or None)."""
    if value is None:
        return False, None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    meta = obj.get("metadata")
    ts = _parse_ts(obj.get("event_ts"))
    ok = (
        isinstance(obj.get("event_id"), str)
        and isinstance(obj.get("entity_id"), str)
        and isinstance(obj.get("event_type"), str)
        and obj["event_type"] in config.EVENT_TYPES
        and ts is not None
        and ("schema_version" not in obj or isinstance(obj["schema_version"], str))
        and isinstance(meta, dict)
    )
    if not ok:
        return False, None
    price_ok, price = _price(meta.get("price"))
    ok = (
        isinstance(meta.get("session_id"), str)
        and isinstance(meta.get("page"), str)
        and (meta.get("product_id") is None or isinstance(meta.get("product_id"), str))
        and (meta.get("category") is None or isinstance(meta.get("category"), str))
        and price_ok
        and ("attributes" not in meta or isinstance(meta["attributes"], dict))
    )
    if not ok:
        return False, None
    decoded = {
        "event_id": obj["event_id"],
        "entity_id": obj["entity_id"],
        "event_type": obj["event_type"],
        "event_ts": ts,
        "schema_version": obj.get("schema_version", "1.0.0"),
        "session_id": meta["session_id"],
        "page": meta["page"],
        "product_id": meta.get("product_id"),
        "category": meta.get("category"),
        "price": price,
        "attributes": meta.get("attributes", {}),
    }
    return True, decoded


def _check_table(spark, msgs):
    verdicts = {(r["partition"], r["offset"]): r for r in contract.enforce_contract(msgs).collect()}
    flat = {(r["partition"], r["offset"]): r for r in contract.flatten_events(msgs).collect()}
    source = msgs.collect()
    assert len(verdicts) == len(source)
    accepted = 0
    for row in source:
        key = (row["partition"], row["offset"])
        ok, expected = judge(row["value"])
        verdict = verdicts[key]
        assert verdict["accepted"] == ok, (key, row["value"], verdict["reasons"])
        if not ok:
            assert verdict["reasons"] and all(verdict["reasons"]), key
            assert key not in flat
            continue
        accepted += 1
        assert verdict["reasons"] == []
        got = flat[key]
        for field in ("event_id", "entity_id", "event_type", "schema_version", "session_id", "page", "product_id", "category"):
            assert got[field] == expected[field], (key, field)
        assert got["event_ts"].replace(tzinfo=timezone.utc) == expected["event_ts"], (key, "event_ts")
        if expected["price"] is None:
            assert got["price"] is None
        else:
            assert got["price"] == pytest.approx(expected["price"], nan_ok=True)
        assert json.loads(got["attributes_json"]) == expected["attributes"]
    assert len(flat) == accepted


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_whole_topic_matches_python_judge(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    _check_table(spark, tables.event_messages(spark, folder))


def test_hand_made_messages(spark):
    # Made-up messages, one per rule of the contract.
    good = wire_event()
    cases = [
        "{broken",
        "[1, 2]",
        None,
        json.dumps({**good, "event_type": "error"}),
        json.dumps({**good, "event_type": "Purchase"}),
        json.dumps({k: v for k, v in good.items() if k != "metadata"}),
        json.dumps({**good, "metadata": {**good["metadata"], "page": None}}),
        json.dumps({**good, "schema_version": None}),
        json.dumps({**good, "metadata": {**good["metadata"], "price": "abc"}}),
        json.dumps({**good, "event_ts": "yesterday"}),
        json.dumps({**good, "event_id": 17}),
        json.dumps({**good, "metadata": {**good["metadata"], "attributes": None}}),
        json.dumps({k: v for k, v in good.items() if k != "schema_version"}),
        json.dumps({**good, "metadata": {k: v for k, v in good["metadata"].items() if k != "attributes"}}),
        json.dumps({**good, "metadata": {**good["metadata"], "page": ""}}),
        json.dumps({**good, "metadata": {**good["metadata"], "price": "1.5"}}),
        json.dumps({**good, "client_build": "x"}),
        json.dumps({**good, "event_ts": "2026-04-24T14:00:00+02:00"}),
        json.dumps({**good, "event_ts": "2026-04-24T12:00:00"}),
        json.dumps({**good, "metadata": {**good["metadata"], "attributes": {"note": "café ☃"}}}),
        json.dumps({**good, "metadata": {**good["metadata"], "attributes": {"note": "café"}}}, ensure_ascii=False),
        json.dumps({**good, "metadata": {**good["metadata"], "price": 3}}),
        json.dumps({**good, "metadata": {**good["metadata"], "price": True}}),
        json.dumps({**good, "metadata": {**good["metadata"], "category": 5}}),
    ]
    rows = [message(0, i, c) for i, c in enumerate(cases)]
    msgs = messages(spark, rows)
    _check_table(spark, msgs)
    verdicts = {r["offset"]: r["accepted"] for r in contract.enforce_contract(msgs).collect()}
    assert [verdicts[i] for i in range(len(cases))] == [
        False, False, False, False, False, False, False, False, False, False, False, False,
        True, True, True, True, True, True, True, True, True, True, False, False,
    ]
    flat = {r["offset"]: r for r in contract.flatten_events(msgs).collect()}
    assert flat[12]["schema_version"] == "1.0.0"
    assert flat[13]["attributes_json"] == "{}"
    assert flat[15]["price"] == 1.5
    assert flat[17]["event_ts"] == flat[18]["event_ts"]


def test_schema_gate_holds_back_unsupported(spark):
    good = wire_event()
    cases = [good, {**good, "schema_version": "2.0.0"}, {**good, "schema_version": " 1.0.0"}, {**good, "schema_version": ""},
             {k: v for k, v in good.items() if k != "schema_version"}]
    msgs = messages(spark, [message(0, i, c) for i, c in enumerate(cases)])
    held = {r["offset"]: r["held_back"] for r in contract.schema_gate(msgs).collect()}
    assert held == {0: False, 1: True, 2: True, 3: True, 4: False}
    held2 = {r["offset"]: r["held_back"] for r in contract.schema_gate(msgs, " 1.0.0 , 2.0.0,").collect()}
    assert held2 == {0: False, 1: False, 2: True, 3: True, 4: False}


def test_encode_then_decode_keeps_fields(spark, sf001):
    from featurekiln.operators.events import current_events

    current = current_events(tables.raw_event_log(spark, sf001))
    encoded = contract.encode_events(current)
    as_messages = encoded.selectExpr("key", "value", "'raw-events' as topic", "0 as partition",
                                     "monotonically_increasing_id() as offset", "current_timestamp() as timestamp")
    decoded = contract.flatten_events(as_messages)
    want = {r["event_id"]: r for r in current.collect()}
    got = decoded.collect()
    assert got
    for r in got:
        w = want[r["event_id"]]
        for field in ("entity_id", "event_type", "event_ts", "schema_version", "session_id", "page", "product_id", "category"):
            assert r[field] == w[field], field
        if w["price"] is not None and w["price"] == w["price"]:
            assert r["price"] == w["price"]
    for r in encoded.limit(50).collect():
        obj = json.loads(r["value"].decode())
        assert set(obj) == {"event_id", "entity_id", "event_type", "event_ts", "schema_version", "metadata"}
        assert set(obj["metadata"]) == {"session_id", "page", "product_id", "category", "price", "attributes"}
        assert r["key"] == (obj["entity_id"].encode() if obj["entity_id"] is not None else None)


def test_times_without_seconds_are_accepted(spark):
    # Made-up messages whose event times leave out the seconds.
    rows = [
        message(0, 0, wire_event(event_id="evt_a", ts="2026-04-24 12:00")),
        message(0, 1, wire_event(event_id="evt_b", ts="2026-04-24T12:00+02:00")),
    ]
    _check_table(spark, messages(spark, rows))
    got = {r["event_id"]: r["event_ts"] for r in contract.flatten_events(messages(spark, rows)).collect()}
    assert got["evt_a"] - got["evt_b"] == timedelta(hours=2)


@pytest.mark.parametrize(
    ("text", "accepted"),
    [
        ("%s", True),
        (" %s\n", True),
        ("%s x", False),
        ("%s}", False),
        ("%s]", False),
        ("%s, %s", False),
        ("%s %s", False),
        ('%s,"end"', False),
    ],
)
def test_a_message_is_one_json_object_and_nothing_else(spark, text, accepted):
    # Made-up messages with text around the object.
    payload = text.replace("%s", json.dumps(wire_event()))
    assert [r["accepted"] for r in contract.enforce_contract(messages(spark, [message(0, 1, payload)])).collect()] == [accepted]


def test_repeated_keys_bad_bytes_and_number_like_text(spark):
    # Made-up messages, some deliberately corrupted.
    good = json.dumps(wire_event())
    rows = [
        message(0, 1, good[:-1] + ', "extra": 1, "extra": 2}'),
        message(0, 2, wire_event(price="1.5d")),
        message(0, 3, wire_event(price="-1.5e3")),
        message(0, 4, wire_event(ts="2026-05-11t09:30:00z")),
        (b"k", good.encode()[:-2] + b"\xff}}", "raw-events", 0, 5, None),
    ]
    got = {r["offset"]: r["accepted"] for r in contract.enforce_contract(messages(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False}
