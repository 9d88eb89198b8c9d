"""The three stored tables of the feature store, on plain Parquet.

* ``RawEventStore``: the keyed raw-event table. A read-only seed log (with
  ``ingest_seq``) plus appended generations of flattened topic messages.
  A message always arrives after every seed row; among messages the later
  one has the greater (timestamp, partition, offset), whatever batch
  brought it. The current table is resolved on read from the newest stored
  base (current events, each with the arrival of its message) and the log
  appended since: base rows are kept or replaced by joins against the
  newest message of each id in that (much smaller) log, so the base is not
  re-sorted for every read. Folding the log into a new base keeps it short.
* ``SnapshotStore``: the offline snapshot history, partitioned by as-of
  date, appended and compacted into new generations.
* ``OnlineStore``: key/value rows; each publish appends a generation and the
  newest generation wins per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln import config, schemas
from featurekiln.operators.events import current_events
from featurekiln.operators.keys import latest_by_key
from featurekiln.operators.store import compact_snapshots, online_rows, upsert_online
from featurekiln.sources.storage import GenerationTable, read_parquet_or_empty

MESSAGE_LOG = T.StructType(
    schemas.RAW_EVENT.fields
    + [
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("arrival_partition", T.IntegerType()),
        T.StructField("arrival_offset", T.LongType()),
    ]
)

# Columns that order message arrivals: the greater (timestamp, partition,
# offset) arrived later.
ARRIVAL = ("arrival_ts", "arrival_partition", "arrival_offset")

ONLINE_LOG = T.StructType(schemas.ONLINE_ROW.fields + [T.StructField("generation", T.LongType())])


def _by_time(events: DataFrame) -> DataFrame:
    """Deal events to files by time, so that reads of a recent window skip
    all others. The event id divides moments that have very many events."""
    return events.repartitionByRange("event_ts", "event_id").sortWithinPartitions("event_ts")


class RawEventStore:
    def __init__(self, spark: SparkSession, root: str, seed_log: str | None = None) -> None:
        self.spark = spark
        self.root = root
        self.seed_log = seed_log
        self.log = GenerationTable(spark, f"{root}/messages", MESSAGE_LOG)
        # A base holds current events with the arrival of the message each
        # came from (null for rows of the seed log, which every message beats).
        self.base = GenerationTable(spark, f"{root}/base", MESSAGE_LOG)

    def _base_generation(self, before: int | None = None):
        """The newest stored base usable for a read of log generations
        below ``before``; its index is the last log generation it holds."""
        bases = [g for g in self.base.generations() if before is None or g.index < before]
        return bases[-1] if bases else None

    def seed_current(self, before: int | None = None) -> DataFrame:
        """The current events that the message log is applied to: the newest
        stored base, else the seed log resolved on read."""
        base = self._base_generation(before)
        if base is not None:
            return self.spark.read.schema(MESSAGE_LOG).parquet(base.path)
        seed = read_parquet_or_empty(self.spark, self.seed_log, schemas.RAW_EVENT_LOG)
        resolved = current_events(seed)
        return resolved.select(
            *schemas.EVENT_COLUMNS,
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE_LOG.fields if f.name in ARRIVAL],
        )

    def materialize_seed(self) -> None:
        """Resolve the seed log once and store it, so that repeated reads
        (one per stream batch) do not shuffle the whole log again."""
        if not self.base.generations():
            self.base.replace(_by_time(self.seed_current()), index=0)

    def compact(self) -> str | None:
        """Fold the message log into a new base holding the current events.

        The base is indexed by the last log generation it includes; later
        reads apply only the log generations after it, so the log that each
        read resolves stays short however long the stream runs.
        """
        gens = self.log.generations()
        if not gens:
            return None
        last = gens[-1].index
        base = self._base_generation()
        if base is not None and base.index >= last:
            # Already folded (a replayed stream batch): rewriting the base
            # would overwrite the very files the fold reads.
            return None
        return self.base.replace(_by_time(self._resolved()), index=last)

    def is_empty(self) -> bool:
        """True when no event exists: no base or seed row and no message."""
        if self._base_generation() is not None:
            return self.seed_current().isEmpty() and self.log.read(after=self._base_generation().index).isEmpty()
        seed = read_parquet_or_empty(self.spark, self.seed_log, schemas.RAW_EVENT_LOG)
        return seed.isEmpty() and self.log.read().isEmpty()

    def event_count(self) -> DataFrame:
        """One row: the number of current events (distinct event ids)."""
        base = self._base_generation()
        log_ids = self.log.read(after=base.index if base else None).select("event_id")
        if base is not None:
            ids = self.seed_current().select("event_id")
        else:
            ids = read_parquet_or_empty(self.spark, self.seed_log, schemas.RAW_EVENT_LOG).select("event_id")
        return ids.unionByName(log_ids).agg(F.count_distinct("event_id").alias("raw_event_count"))

    def append_messages(self, flattened: DataFrame, index: int | None = None) -> str:
        """Append flattened accepted messages (with partition, offset and
        timestamp); an explicit index makes a replay rewrite the same files."""
        rows = flattened.withColumnRenamed("timestamp", "arrival_ts").withColumnRenamed(
            "partition", "arrival_partition"
        ).withColumnRenamed("offset", "arrival_offset")
        return self.log.append(rows, index)

    def messages(self, before: int | None = None) -> DataFrame:
        """Every stored accepted message (the whole log)."""
        return self.log.read(before)

    def touched(self, index: int) -> DataFrame:
        """The entities that log generation ``index`` can have changed: those
        of its events (``entity_id``), and those that had an event of the same
        id before (``old_entity_id``)."""
        arrived = self.log.read(before=index + 1, after=index - 1).select("event_id", "entity_id")
        base = self._base_generation(index)
        logged = self.log.read(index, after=base.index if base else None).select("event_id", "entity_id")
        earlier = self.seed_current(index).select("event_id", "entity_id").unionByName(logged)
        replaced = earlier.join(arrived.select("event_id"), "event_id", "left_semi")
        return arrived.select("entity_id").unionByName(
            replaced.select(F.col("entity_id").alias("old_entity_id")), allowMissingColumns=True
        )

    def current(self, before: int | None = None) -> DataFrame:
        """The keyed raw table: one row per event id, latest arrival whole."""
        return self._resolved(before).select(*schemas.EVENT_COLUMNS)

    def _resolved(self, before: int | None = None) -> DataFrame:
        """Current events with the arrival of the message each came from.

        The newest message of each id in the log (after the base) replaces
        the base row unless the base row came from a later message; a base
        row from the seed log is always replaced. The base is only joined,
        on its id and arrival, to the newest message keys, which are few
        (one per id in the short log), so it is never re-sorted.
        """
        base_gen = self._base_generation(before)
        log = self.log.read(before, after=base_gen.index if base_gen is not None else None)
        latest = latest_by_key(
            log,
            ["event_id"],
            [F.col("arrival_ts").desc(), F.col("arrival_partition").desc(), F.col("arrival_offset").desc()],
        )
        base = self.seed_current(before)
        newest = latest.select(
            F.col("event_id").alias("_id"), F.struct(*[F.col(c) for c in ARRIVAL]).alias("_newer")
        )
        same_id = F.col("event_id") == F.col("_id")
        replaced = F.col("arrival_ts").isNull() | (F.col("_newer") > F.struct(*[F.col(c) for c in ARRIVAL]))
        kept_base = base.join(newest, same_id & replaced, "left_anti")
        base_wins = base.join(newest, same_id & ~replaced, "left_semi").select("event_id")
        fresh = latest.join(base_wins, "event_id", "left_anti")
        return kept_base.unionByName(fresh.select(*[f.name for f in MESSAGE_LOG.fields]))


#: Numbers that one write of a stream may use; enough for 8 million batches.
WRITE_STEP = 1 << 40


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        self.spark = spark
        self.table = GenerationTable(
            spark,
            root,
            schemas.STORED_SNAPSHOT,
            seeds=(seed,) if seed else (),
            partition_by={"as_of_date": F.to_date("as_of_ts")},
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(self, before: int | None = None) -> DataFrame:
        return self.table.read(before)

    def append(self, snapshots: DataFrame, index: int | None = None, seq_base: int | None = None) -> str:
        """Append snapshots, numbering them after every stored write.

        ``write_seq`` is the stored maximum plus a unique, rising id per row;
        no window or shuffle is needed to number them. With ``seq_base`` the
        ids follow that number and stay below the next ``WRITE_STEP``.
        """
        if seq_base is None:
            base = self.read(index).select(F.coalesce(F.max("write_seq"), F.lit(0))).scalar()
            number = base + F.lit(1) + F.monotonically_increasing_id()
        else:
            # The generated id has the task above bit 33; here it comes last.
            made = F.monotonically_increasing_id()
            task, row = F.shiftright(made, 33), made.bitwiseAND((1 << 33) - 1)
            within = row * (1 << 16) + task
            fits = (task < 1 << 16) & (within < WRITE_STEP)
            number = F.lit(seq_base).cast("bigint") + F.when(fits, within).otherwise(
                F.raise_error(F.lit("too many snapshots in one write to number them")).cast("bigint")
            )
        rows = snapshots.select(*schemas.SNAPSHOT_COLUMNS).withColumn("write_seq", number)
        return self.table.append(rows, index)

    def written(self, index: int) -> DataFrame | None:
        """The snapshots that were appended under ``index``, if any were."""
        for generation in self.table.generations():
            if generation.index == index and generation.kind == "append":
                return self.spark.read.schema(schemas.STORED_SNAPSHOT).parquet(generation.path)
        return None

    def first_number(self) -> int:
        """The greatest write number of the table this store was seeded with."""
        seeded = self.table.read(before=1)
        return seeded.select(F.coalesce(F.max("write_seq"), F.lit(0))).first()[0]

    def compact_all(self) -> str:
        """Replace the whole history by its compaction, in a new generation."""
        return self.table.replace(compact_snapshots(self.read()))

    def compact(self) -> str | None:
        """Compact what may hold duplicate snapshot keys.

        Snapshots of different as-of days never share a compaction key, so
        once the history is compacted, only the days appended since need
        rewriting: they are written as a patch generation, and partition
        filters keep every other day out of the job. A history that still
        reads a seed (an input path of unknown state) is compacted whole.
        """
        if self.table.has_live_seed() or not self.table.generations():
            return self.compact_all()
        days = self.table.dirty_partitions()
        if not days:
            return None
        return self.table.replace_partitions(compact_snapshots(self.table.read(partitions=days)))


class OnlineStore:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None) -> None:
        self.spark = spark
        self.table = GenerationTable(spark, root, ONLINE_LOG, seeds=(seed,) if seed else ())

    def exists(self) -> bool:
        return self.table.exists()

    def current(self, before: int | None = None) -> DataFrame:
        """Latest value per key; seed rows count as the oldest generation."""
        return self._latest(before).select("key", "value")

    def _latest(self, before: int | None = None) -> DataFrame:
        rows = self.table.read(before).withColumn("generation", F.coalesce("generation", F.lit(0).cast("bigint")))
        return latest_by_key(rows, ["key"], [F.col("generation").desc()])

    def publish(self, snapshots: DataFrame, prefix: str = config.ONLINE_KEY_PREFIX, index: int | None = None) -> str:
        """Write snapshots under ``prefix + entity_id``, replacing old values."""
        idx = self.table.next_index() if index is None else index
        rows = online_rows(snapshots, prefix).withColumn("generation", F.lit(idx).cast("bigint"))
        return self.table.append(rows, idx)

    def compact(self, index: int | None = None) -> str | None:
        """Rewrite the table as one base generation of its current values,
        each keeping the generation it was written in.

        With ``index`` (a stream's batch id, after that batch published)
        the base takes that index, and a replayed batch that finds it
        already written does nothing, as rewriting it would overwrite the
        files it reads.
        """
        if index is not None:
            bases = [g for g in self.table.generations() if g.kind == "base"]
            if bases and bases[-1].index >= index:
                return None
        idx = self.table.next_index() if index is None else index
        return self.table.replace(self._latest(), idx)


__all__ = ["RawEventStore", "SnapshotStore", "OnlineStore", "upsert_online"]
