"""Builders of small, hand-written input tables for tests.

All ids, times and values here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from featurekiln import schemas

BASE = datetime(2026, 5, 11, 9, 30, tzinfo=timezone.utc)


def at(minutes: float, base: datetime = BASE) -> datetime:
    return base + timedelta(minutes=minutes)


def event(
    n: int,
    event_type: str,
    minutes: float,
    session: str,
    entity: str | None = "visitor_7",
    category: str | None = "garden",
    price: float | None = None,
    product: str | None = "sku_31",
    page: str | None = "/items/31",
    version: str | None = "1.0.0",
    base: datetime = BASE,
    event_id: str | None = None,
    seq: int | None = None,
):
    return (
        event_id or f"evt_{n}",
        entity,
        event_type,
        at(minutes, base),
        version,
        session,
        page,
        product,
        category,
        price,
        json.dumps({"agent": "kiosk"}),
        seq if seq is not None else n,
        at(minutes, base),
    )


def raw_log(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENT_LOG)


def write_tables(spark, folder: str, **frames) -> str:
    """Write DataFrames as ``<folder>/<name>.parquet`` tables."""
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def message(partition: int, offset: int, payload, ts: datetime | None = None, key: str | None = "visitor_7"):
    """A topic message; ``payload`` is a dict (sent as JSON) or raw text."""
    value = payload if isinstance(payload, (str, type(None))) else json.dumps(payload)
    return (
        key.encode() if key is not None else None,
        value.encode() if value is not None else None,
        "raw-events",
        partition,
        offset,
        ts or at(offset),
    )


def messages(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGE)


def wire_event(event_id="evt_1", entity="visitor_7", event_type="click", ts="2026-04-24T12:00:00+00:00", **meta):
    metadata = {"session_id": "s1", "page": "/items/31", "product_id": "sku_31", "category": "garden", "price": None,
                "attributes": {"agent": "kiosk"}}
    metadata.update(meta)
    return {"event_id": event_id, "entity_id": entity, "event_type": event_type, "event_ts": ts,
            "schema_version": "1.0.0", "metadata": metadata}
