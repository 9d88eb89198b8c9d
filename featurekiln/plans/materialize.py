"""Materialize features: compute once, append offline, publish online,
compact. Rerunning at the same as-of time leaves both stores as they were."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from featurekiln import config, schemas
from featurekiln.operators.features import feature_snapshots
from featurekiln.plans.stores import OnlineStore, SnapshotStore


@dataclass
class MaterializeResult:
    snapshots: DataFrame
    snapshot_count: int
    offline_path: str
    online_path: str | None


def materialize_features(
    current: DataFrame,
    offline: SnapshotStore,
    online: OnlineStore | None = None,
    write_online: bool = True,
    version: str = config.FEATURE_VERSION,
    prefix: str = config.ONLINE_KEY_PREFIX,
) -> MaterializeResult:
    """Compute snapshots from the current events and store them."""
    return store_snapshots(feature_snapshots(current, version), offline, online if write_online else None, prefix)


def store_snapshots(
    snapshots: DataFrame, offline: SnapshotStore, online: OnlineStore | None, prefix: str = config.ONLINE_KEY_PREFIX
) -> MaterializeResult:
    """Append snapshots to the history, publish them and compact the history.

    The snapshots are computed once: the appended generation is the only
    evaluation of the feature plan, and the online rows and the returned
    rows are read back from it. Only the days appended since the last
    compaction are rewritten.
    """
    spark = snapshots.sparkSession
    path = offline.append(snapshots)
    written = spark.read.schema(schemas.STORED_SNAPSHOT).parquet(path).select(*schemas.SNAPSHOT_COLUMNS)
    online_path = None
    if online is not None:
        online_path = online.publish(written, prefix)
    offline.compact()
    return MaterializeResult(written, written.count(), path, online_path)
