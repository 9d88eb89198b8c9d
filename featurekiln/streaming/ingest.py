"""Drain the event topic into the raw table, and keep features current.

The topic is read with Structured Streaming from its earliest offset with
the fixed message schema: a Kafka topic (``fmt="kafka"``) or a folder of
Parquet key/value files. ``trigger(availableNow=True)`` drains what is
available when the query starts, in batches bounded by the source's
per-trigger limit, then stops. Each micro-batch is handled in
``foreachBatch``:

* rejected messages go, with reasons, to a quarantine generation named by
  the batch id;
* accepted, flattened events go to the raw table's message log in a
  generation named by the batch id; every ``fold_every`` batches the log is
  folded into a new stored base of current events, so the log that each
  batch resolves stays short however long the stream runs;
* for the feature stream, snapshots are written offline and online, again
  under the batch id. The first batch computes them from the whole raw table.
  Each later one computes the entities with events in the last 24 hours or in
  the batch, and carries the others forward from the batch before (``T`` is
  global and late events count, so there is no watermark).

Writing every output under the batch id makes a replayed batch rewrite the
same files, and the streaming checkpoint makes a restart resume after the
last committed batch, so messages are neither lost nor applied twice.
"""

from __future__ import annotations

import posixpath
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln import config, schemas
from featurekiln.operators.contract import flatten, gate_versions, judge_messages, refuse_rejected
from featurekiln.operators.features import feature_snapshots
from featurekiln.operators.incremental import refreshed_snapshots
from featurekiln.plans.stores import WRITE_STEP, OnlineStore, RawEventStore, SnapshotStore
from featurekiln.session import staged_table
from featurekiln.sources.storage import GenerationTable, is_file

QUARANTINE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
    ]
)


def topic_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = config.FILES_PER_BATCH,
) -> DataFrame:
    """The event topic as a streaming DataFrame of messages.

    For files, ``source`` is a folder of message files, or one file (read
    through an exact glob, as the file source lists folders).
    """
    reader = spark.readStream
    if fmt == "kafka":
        reader = reader.format("kafka").option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*[f.name for f in schemas.MESSAGE.fields])
    path = source
    if is_file(spark, source):
        folder, name = posixpath.split(source.rstrip("/"))
        path = f"{folder}/[{name[0]}]{name[1:]}"
    reader = reader.format(fmt).schema(schemas.MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(path)


@dataclass
class IngestResult:
    raw: RawEventStore
    quarantine: GenerationTable
    events_applied: int


class _BatchWriter:
    def __init__(
        self,
        raw: RawEventStore,
        quarantine: GenerationTable,
        strict: bool,
        supported: str | None,
        held_back: GenerationTable | None,
        offline: SnapshotStore | None = None,
        online: OnlineStore | None = None,
        prefix: str = config.ONLINE_KEY_PREFIX,
        fold_every: int = config.FOLD_LOG_EVERY,
    ) -> None:
        self.raw = raw
        self.quarantine = quarantine
        self.strict = strict
        self.supported = supported
        self.held_back = held_back
        self.offline = offline
        self.online = online
        self.prefix = prefix
        self.fold_every = fold_every
        self.events_applied = 0
        # Batches number their snapshots after whatever the history began with.
        self.first_number = offline.first_number() if offline is not None else 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        index = int(batch_id) + 1
        judged = judge_messages(batch).persist()
        try:
            rejected = judged.where(~F.col("accepted"))
            if self.strict:
                refuse_rejected(rejected)
            self.quarantine.append(rejected.select(*[f.name for f in QUARANTINE.fields]), index)
            accepted = judged.where("accepted")
            if self.supported is not None:
                gated = gate_versions(accepted, self.supported)
                if self.held_back is not None:
                    self.held_back.append(flatten(gated.where("held_back"), ("partition", "offset", "timestamp")), index)
                accepted = gated.where(~F.col("held_back"))
            self.raw.append_messages(flatten(accepted, ("partition", "offset", "timestamp")), index)
            self.events_applied += accepted.count()
        finally:
            judged.unpersist()
        if self.fold_every and index % self.fold_every == 0:
            # Keep the message log that every read resolves short, however
            # long the stream runs.
            self.raw.compact()
        if self.offline is not None or self.online is not None:
            current = self.raw.current(before=index + 1).select(*schemas.FEATURE_INPUT)
            previous = self.offline.written(index - 1) if self.offline is not None else None
            # What several aggregations read is stored once, and removed after.
            with ExitStack() as stored:
                stage = lambda rows: stored.enter_context(staged_table(rows, "current_events"))
                if previous is None:
                    snapshots = feature_snapshots(stage(current))
                else:
                    snapshots = refreshed_snapshots(current, self.raw.touched(index), previous, stage=stage)
                self._store(snapshots, index)

    def _store(self, snapshots: DataFrame, index: int) -> None:
        if self.offline is not None:
            path = self.offline.append(snapshots, index, seq_base=self.first_number + index * WRITE_STEP)
            snapshots = self.offline.spark.read.schema(schemas.STORED_SNAPSHOT).parquet(path)
        if self.online is not None:
            self.online.publish(snapshots, self.prefix, index)
            if self.fold_every and index % self.fold_every == 0:
                # Each batch publishes every entity again; folding keeps
                # the generations that a read resolves few.
                self.online.compact(index)


def _run(stream: DataFrame, writer: _BatchWriter, checkpoint: str) -> None:
    writer.raw.materialize_seed()
    query = (
        stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_messages(
    stream: DataFrame,
    raw: RawEventStore,
    quarantine_root: str,
    checkpoint: str,
    strict: bool = False,
    supported: str | None = None,
    held_back_root: str | None = None,
    fold_every: int = config.FOLD_LOG_EVERY,
) -> IngestResult:
    """Drain the topic into the raw table; report the events applied."""
    spark = stream.sparkSession
    quarantine = GenerationTable(spark, quarantine_root, QUARANTINE)
    held = GenerationTable(spark, held_back_root, _held_schema()) if held_back_root else None
    writer = _BatchWriter(raw, quarantine, strict, supported, held, fold_every=fold_every)
    _run(stream, writer, checkpoint)
    return IngestResult(raw, quarantine, writer.events_applied)


def _held_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType())]
        + list(schemas.RAW_EVENT.fields)
    )


def stream_features(
    stream: DataFrame,
    raw: RawEventStore,
    offline: SnapshotStore,
    online: OnlineStore,
    quarantine_root: str,
    checkpoint: str,
    prefix: str = config.ONLINE_KEY_PREFIX,
    fold_every: int = config.FOLD_LOG_EVERY,
) -> IngestResult:
    """Ingest each batch, then refresh the snapshots and write both stores."""
    spark = stream.sparkSession
    quarantine = GenerationTable(spark, quarantine_root, QUARANTINE)
    writer = _BatchWriter(raw, quarantine, False, None, None, offline, online, prefix, fold_every)
    _run(stream, writer, checkpoint)
    return IngestResult(raw, quarantine, writer.events_applied)
