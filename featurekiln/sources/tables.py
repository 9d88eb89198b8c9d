"""Batch readers of the stored tables, each with its fixed schema.

A folder of tables holds one Parquet dataset per table name
(``<folder>/<name>.parquet``). Timestamps load as instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from featurekiln import schemas
from featurekiln.sources.storage import path_exists

RAW_EVENTS = "raw_events"
EVENT_MESSAGES = "event_messages"
OFFLINE_FEATURES = "offline_features"
ONLINE_FEATURES = "online_features"
ONLINE_WRITES = "online_writes"
LOOKUP_REQUESTS = "lookup_requests"

TABLE_SCHEMAS: dict[str, T.StructType] = {
    RAW_EVENTS: schemas.RAW_EVENT_LOG,
    EVENT_MESSAGES: schemas.MESSAGE,
    OFFLINE_FEATURES: schemas.STORED_SNAPSHOT,
    ONLINE_FEATURES: schemas.ONLINE_ROW,
    ONLINE_WRITES: schemas.ONLINE_WRITE,
    LOOKUP_REQUESTS: schemas.LOOKUP_REQUEST,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_table_or_none(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Read a table, or None when it does not exist."""
    if not path_exists(spark, table_path(folder, name)):
        return None
    return read_table(spark, folder, name)


def raw_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RAW_EVENTS)


def event_messages(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The event topic's messages. ``partitions`` spreads an input that
    arrives in few splits, such as one file of one row group."""
    messages = read_table(spark, folder, EVENT_MESSAGES)
    return messages.repartition(partitions) if partitions else messages


def offline_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OFFLINE_FEATURES)


def online_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ONLINE_FEATURES)


def online_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ONLINE_WRITES)


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOOKUP_REQUESTS)
