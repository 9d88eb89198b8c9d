"""Explicit schemas of every table the library reads or writes.

Schemas are always passed to readers, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_COLUMNS = (
    "event_id",
    "entity_id",
    "event_type",
    "event_ts",
    "schema_version",
    "session_id",
    "page",
    "product_id",
    "category",
    "price",
    "attributes_json",
)

RAW_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("attributes_json", T.StringType()),
    ]
)

# The appended raw-event log: the event columns plus arrival order.
RAW_EVENT_LOG = T.StructType(
    RAW_EVENT.fields
    + [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

SNAPSHOT_COLUMNS = (
    "entity_id",
    "as_of_ts",
    "feature_version",
    "clicks_1h",
    "sessions_24h",
    "purchase_value_24h",
    "last_active_ts",
    "click_to_impression_ratio_24h",
    "dominant_category",
    "dominant_category_share",
)

SNAPSHOT = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("as_of_ts", T.TimestampType()),
        T.StructField("feature_version", T.StringType()),
        T.StructField("clicks_1h", T.LongType()),
        T.StructField("sessions_24h", T.LongType()),
        T.StructField("purchase_value_24h", T.DoubleType()),
        T.StructField("last_active_ts", T.TimestampType()),
        T.StructField("click_to_impression_ratio_24h", T.DoubleType()),
        T.StructField("dominant_category", T.StringType()),
        T.StructField("dominant_category_share", T.DoubleType()),
    ]
)

# A stored snapshot row carries its append order.
STORED_SNAPSHOT = T.StructType(SNAPSHOT.fields + [T.StructField("write_seq", T.LongType())])

ONLINE_ROW = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

ONLINE_WRITE = T.StructType(
    ONLINE_ROW.fields + [T.StructField("write_seq", T.LongType()), T.StructField("written_at", T.TimestampType())]
)

LOOKUP_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TRAINING_COLUMNS = tuple(c for c in SNAPSHOT_COLUMNS if c != "last_active_ts") + (
    "purchased_24h",
    "purchase_value_24h_label",
)

TRAINING_ROW = T.StructType(
    [f for f in SNAPSHOT.fields if f.name != "last_active_ts"]
    + [
        T.StructField("purchased_24h", T.LongType()),
        T.StructField("purchase_value_24h_label", T.DoubleType()),
    ]
)

# Wire form of an event, as decoded from a message.
EVENT_METADATA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("attributes_json", T.StringType()),
    ]
)

#: Columns of the current events that the features are computed from.
FEATURE_INPUT = ("event_id", "entity_id", "event_type", "event_ts", "session_id", "price", "category")
