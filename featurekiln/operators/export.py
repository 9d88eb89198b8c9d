"""Message envelopes and flat warehouse load rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import iso_utc
from featurekiln.operators.contract import JSON_OPTIONS, attributes_object, event_payload, finite_price
from featurekiln.schemas import SNAPSHOT_COLUMNS


def _sorted_struct(col_names_and_cols: list[tuple[str, object]]):
    return F.struct(*[c.alias(n) for n, c in sorted(col_names_and_cols, key=lambda nc: nc[0])])


def envelope_payload(current: DataFrame):
    """The event's wire form with ``metadata.attributes_json`` added, every
    object's fields in sorted order (so its JSON has sorted keys)."""
    attrs = attributes_object(F.col("attributes_json"))
    metadata = _sorted_struct(
        [
            ("attributes", attrs),
            ("attributes_json", F.to_json(attrs)),
            ("category", F.col("category")),
            ("page", F.col("page")),
            ("price", finite_price(F.col("price"))),
            ("product_id", F.col("product_id")),
            ("session_id", F.col("session_id")),
        ]
    )
    return _sorted_struct(
        [
            ("entity_id", F.col("entity_id")),
            ("event_id", F.col("event_id")),
            ("event_ts", iso_utc(F.col("event_ts"))),
            ("event_type", F.col("event_type")),
            ("metadata", metadata),
            ("schema_version", F.col("schema_version")),
        ]
    )


def message_envelopes(current: DataFrame, project: str, topic: str = config.DEFAULT_EXPORT_TOPIC) -> DataFrame:
    """Publish-ready envelopes: topic path, ordering key (entity), message id
    (event), four string attributes, base64 data, and the payload as
    key-sorted JSON text (the same bytes the data field encodes)."""
    payload = envelope_payload(current)
    data = F.to_json(payload, JSON_OPTIONS).cast("binary")
    return current.select(
        F.lit(f"projects/{project}/topics/{topic}").alias("topic_path"),
        F.col("entity_id").alias("ordering_key"),
        F.col("event_id").alias("message_id"),
        F.create_map(
            F.lit("category"), F.col("category"),
            F.lit("entity_id"), F.col("entity_id"),
            F.lit("event_type"), F.col("event_type"),
            F.lit("schema_version"), F.col("schema_version"),
        ).alias("attributes"),
        F.regexp_replace(F.base64(data), r"[\r\n]", "").alias("data_base64"),
        F.to_json(payload, JSON_OPTIONS).alias("payload"),
    )


def warehouse_event_rows(current: DataFrame) -> DataFrame:
    """Flat event rows: ISO times with a zone, key-sorted attributes JSON."""
    return current.select(
        "event_id",
        "entity_id",
        "event_type",
        iso_utc(F.col("event_ts")).alias("event_ts"),
        "schema_version",
        "session_id",
        "page",
        "product_id",
        "category",
        "price",
        F.to_json(attributes_object(F.col("attributes_json"))).alias("attributes_json"),
        F.lit(config.EVENT_ROW_SOURCE).alias("source"),
    )


def warehouse_feature_rows(snapshots: DataFrame) -> DataFrame:
    """Flat snapshot rows with ISO times and a source tag."""
    cols = []
    for name in SNAPSHOT_COLUMNS:
        if name in ("as_of_ts", "last_active_ts"):
            cols.append(iso_utc(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return snapshots.select(*cols, F.lit(config.FEATURE_ROW_SOURCE).alias("source"))


def sorted_json_lines(df: DataFrame) -> DataFrame:
    """Rows as JSON text with top-level keys in sorted order."""
    ordered = F.struct(*[F.col(c) for c in sorted(df.columns)])
    return df.select(F.to_json(ordered, JSON_OPTIONS).alias("value"))
