"""Key resolution of the raw-event log.

The raw table is keyed by ``event_id``: the last arrival of an id replaces
earlier ones whole, whatever their event times. The log records arrival
order in ``ingest_seq``; rows sharing an ``ingest_seq`` are identical replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.operators.keys import latest_by_key
from featurekiln.schemas import EVENT_COLUMNS


def current_events(raw_log: DataFrame, keep_sequence: bool = False) -> DataFrame:
    """One row per ``event_id``: its arrival of greatest ``ingest_seq``.

    The event columns present in ``raw_log`` are kept (so a caller may
    project the log to the columns it needs before resolving it).
    """
    resolved = latest_by_key(raw_log, ["event_id"], [F.col("ingest_seq").desc()])
    columns = [c for c in EVENT_COLUMNS if c in raw_log.columns] + (["ingest_seq"] if keep_sequence else [])
    return resolved.select(*columns)


def event_count(raw_log: DataFrame) -> DataFrame:
    """One row: the number of current events, that is of distinct event ids
    in the log (no row needs resolving to count them)."""
    return raw_log.agg(F.count_distinct("event_id").alias("raw_event_count"))
