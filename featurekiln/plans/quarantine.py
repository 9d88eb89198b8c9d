"""Ingestion that holds back what the raw table may not take yet, and the
later release of it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln import config, schemas
from featurekiln.operators.contract import ARRIVAL, flatten, gate_versions, judge_messages
from featurekiln.plans.stores import RawEventStore
from featurekiln.session import stage_table
from featurekiln.sources.storage import GenerationTable

HELD_BACK = T.StructType([f for f in schemas.MESSAGE.fields if f.name in ARRIVAL] + schemas.RAW_EVENT.fields)
REJECTED = T.StructType(
    [f for f in schemas.MESSAGE.fields if f.name in ("key", "value", *ARRIVAL)] + [T.StructField("reasons", T.ArrayType(T.StringType()))]
)


@dataclass
class Release:
    released_count: int
    remaining_count: int


class Quarantine:
    """Messages that are not in the raw table: ``rejected`` ones, with the
    reasons, and ``held_back`` events of unsupported schema versions."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.rejected = GenerationTable(spark, f"{root}/rejected", REJECTED)
        self.held_back = GenerationTable(spark, f"{root}/held_back", HELD_BACK)

    def ingest(self, messages: DataFrame, raw: RawEventStore, supported: str = config.SUPPORTED_SCHEMA_VERSIONS) -> None:
        """Append accepted events of supported versions to the raw table and
        everything else to the quarantine."""
        judged = stage_table(judge_messages(messages), "judged_messages")
        self.rejected.append(judged.where("not accepted"))
        gated = gate_versions(flatten(judged.where("accepted"), ARRIVAL), supported)
        self.held_back.append(gated.where("held_back"))
        raw.append_messages(gated.where("not held_back").drop("held_back"))

    def release(self, raw: RawEventStore, supported: str) -> Release:
        """Move the held-back events whose versions are ``supported`` now to
        the raw table.

        They carry the arrival of their messages, so the raw table ends as if
        they had never been held back. They reach it before they leave the
        quarantine: a release that fails in between can be repeated.
        """
        gated = gate_versions(self.held_back.read(), supported)
        remaining, released = gated.where("held_back"), gated.where("not held_back").drop("held_back")
        counts = gated.agg(F.count_if(~F.col("held_back")), F.count_if("held_back")).first()
        if counts[0]:
            raw.append_messages(released)
            self.held_back.replace(remaining)
        return Release(*counts)
