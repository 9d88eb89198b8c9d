"""Offline snapshot history and online key/value operators.

The offline history is appended, never updated in place; compaction keeps
one row per snapshot key. The online store maps ``prefix + entity_id`` to
the snapshot's JSON, latest write only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import parse_iso_utc
from featurekiln.functions.json import parse_json_text
from featurekiln.operators.contract import JSON_OPTIONS
from featurekiln.operators.keys import latest_by_key
from featurekiln.schemas import SNAPSHOT_COLUMNS

SNAPSHOT_KEY = ["entity_id", "as_of_ts", "feature_version"]


def compact_snapshots(history: DataFrame) -> DataFrame:
    """One row per (entity, as-of time, version): the greatest
    ``last_active_ts``, then the newest write."""
    kept = latest_by_key(history, SNAPSHOT_KEY, [F.col("last_active_ts").desc(), F.col("write_seq").desc()])
    return kept.select(*SNAPSHOT_COLUMNS, "write_seq")


def latest_snapshots(
    history: DataFrame,
    version: str | None = None,
    keep_seq: bool = False,
    entity_ids: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Newest snapshot of each entity over all versions (or one version).

    Ties on the as-of time go to the greater version text, then the greater
    ``last_active_ts``, then the newest write. ``entity_ids`` restricts the
    result to those entities (the filter reaches the Parquet scan);
    ``limit`` keeps the first entities by id (a top-k, not a sort of all).
    """
    rows = history if version is None else history.where(F.col("feature_version") == F.lit(version))
    if entity_ids is not None:
        rows = rows.where(F.col("entity_id").isin(list(entity_ids)))
    order = [
        F.col("as_of_ts").desc(),
        F.col("feature_version").desc(),
        F.col("last_active_ts").desc(),
        F.col("write_seq").desc(),
    ]
    kept = latest_by_key(rows, ["entity_id"], order)
    out = kept.select(*SNAPSHOT_COLUMNS, *(["write_seq"] if keep_seq else []))
    return out.orderBy("entity_id").limit(int(limit)) if limit is not None else out


def snapshot_json(snapshots: DataFrame) -> DataFrame:
    """Online rows for snapshots: key = prefix + entity, value = JSON."""
    return snapshots.select(
        F.col("entity_id"),
        F.to_json(F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS]), JSON_OPTIONS).alias("value"),
    )


def online_rows(snapshots: DataFrame, prefix: str = config.ONLINE_KEY_PREFIX) -> DataFrame:
    rows = snapshot_json(snapshots)
    return rows.select(F.concat(F.lit(prefix), F.col("entity_id")).alias("key"), "value")


def online_read(online: DataFrame, prefix: str = config.ONLINE_KEY_PREFIX) -> DataFrame:
    """Online values under ``prefix`` as typed snapshot columns.

    Keys of other applications are skipped. Absent fields and JSON nulls
    give nulls; a value that is not a JSON object gives nulls throughout.
    Timestamp text without an offset is UTC.
    """
    rows = online.where(F.col("key").startswith(prefix))
    v = parse_json_text(F.col("value"))

    def get(name: str, kind: str):
        return F.try_variant_get(v, f"$.{name}", kind)

    return rows.select(
        F.substring(F.col("key"), len(prefix) + 1, 1 << 30).alias("entity_id"),
        parse_iso_utc(get("as_of_ts", "string")).alias("as_of_ts"),
        get("feature_version", "string").alias("feature_version"),
        get("clicks_1h", "bigint").alias("clicks_1h"),
        get("sessions_24h", "bigint").alias("sessions_24h"),
        get("purchase_value_24h", "double").alias("purchase_value_24h"),
        parse_iso_utc(get("last_active_ts", "string")).alias("last_active_ts"),
        get("click_to_impression_ratio_24h", "double").alias("click_to_impression_ratio_24h"),
        get("dominant_category", "string").alias("dominant_category"),
        get("dominant_category_share", "double").alias("dominant_category_share"),
    )


def compact_online(online: DataFrame, writes: DataFrame) -> DataFrame:
    """One row per key: its newest write, or its stored value if it has none.

    Every write is newer than ``online``. Values are kept as they are,
    whichever application wrote them.
    """
    rows = online.select("key", "value").unionByName(writes.select("key", "value", "write_seq"), allowMissingColumns=True)
    return latest_by_key(rows, ["key"], [F.col("write_seq").desc_nulls_last()]).select("key", "value")


def online_lookup(entities: DataFrame, online: DataFrame, prefix: str = config.ONLINE_KEY_PREFIX) -> DataFrame:
    """Typed online snapshots for a table of ``entity_id`` values; an entity
    without an online value gets a row of nulls (``online_found`` false)."""
    found = online_read(online, prefix).withColumn("online_found", F.lit(True))
    joined = entities.select("entity_id").join(found, "entity_id", "left")
    return joined.withColumn("online_found", F.coalesce("online_found", F.lit(False)))


def publish_with_client(snapshots: DataFrame, make_client, prefix: str = config.ONLINE_KEY_PREFIX) -> None:
    """Write online rows to a caller's key/value service, one client per task.

    ``make_client()`` runs on the executors and returns an object with
    ``set(key, value)`` (and optionally ``close()``); each task streams its
    partition of rows through one client, so no data passes the driver.
    """
    rows = online_rows(snapshots, prefix)

    def write_partition(partition):
        client = make_client()
        try:
            for row in partition:
                client.set(row["key"], row["value"])
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    rows.foreachPartition(write_partition)


def upsert_online(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The online table after writing ``new_rows``: same keys replaced,
    every other key kept."""
    kept = current.join(new_rows.select("key"), "key", "left_anti")
    return kept.unionByName(new_rows.select("key", "value"))


FEATURE_FIELDS = [c for c in SNAPSHOT_COLUMNS if c != "entity_id"]


def feature_lookup(requests: DataFrame, online: DataFrame | None, history: DataFrame | None) -> DataFrame:
    """Answer lookups: online value first, else latest offline, else missing.

    Only the requested entities are read from the stores: the distinct
    requested ids (combined map-side, so a popular entity is one row) are
    semi-joined to each store first, so online values are parsed, and
    offline snapshots ranked, for those entities alone. Online and offline
    are then combined per entity (both are keyed by entity), so the request
    table, which can be large and skewed towards popular entities, is joined
    only once. The features come whole from one source.
    """
    spark = requests.sparkSession
    wanted = requests.where(F.col("entity_id").isNotNull()).select("entity_id").distinct()
    parts = []
    if online is not None:
        keys = wanted.select(F.concat(F.lit(config.ONLINE_KEY_PREFIX), F.col("entity_id")).alias("key"))
        asked = online.join(keys, "key", "left_semi")
        parts.append(online_read(asked).select("entity_id", F.lit(0).alias("_rank"), F.lit("online").alias("source"), *FEATURE_FIELDS))
    if history is not None:
        asked = history.join(wanted, "entity_id", "left_semi")
        parts.append(
            latest_snapshots(asked).select("entity_id", F.lit(1).alias("_rank"), F.lit("offline").alias("source"), *FEATURE_FIELDS)
        )
    if parts:
        served = parts[0]
        for part in parts[1:]:
            served = served.unionByName(part)
        served = latest_by_key(served, ["entity_id"], [F.col("_rank").asc()]).drop("_rank")
    else:
        schema = "entity_id string, source string, " + ", ".join(
            f"{c} {t}" for c, t in zip(FEATURE_FIELDS, ["timestamp", "string", "bigint", "bigint", "double", "timestamp", "double", "string", "double"])
        )
        served = spark.createDataFrame([], schema)
    joined = requests.select("request_id", "entity_id").join(served, "entity_id", "left")
    return joined.select(
        "request_id",
        "entity_id",
        F.coalesce(F.col("source"), F.lit("missing")).alias("source"),
        *FEATURE_FIELDS,
    )
