"""Writers of exported files: JSON Lines events, topic messages, training
CSV, warehouse tables and the export bundle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln import config, schemas
from featurekiln.operators.contract import JSON_OPTIONS, encode_events, event_payload
from featurekiln.operators.export import (
    message_envelopes,
    sorted_json_lines,
    warehouse_event_rows,
    warehouse_feature_rows,
)
from featurekiln.operators.store import compact_snapshots
from featurekiln.operators.training import training_summary


def write_events_jsonl(current: DataFrame, folder: str) -> DataFrame:
    """Write each event's wire JSON as one line, replacing earlier output;
    return the lines read back."""
    lines = encode_events(current).select(F.col("value").cast("string").alias("value"))
    lines.write.mode("overwrite").text(folder)
    return current.sparkSession.read.text(folder).withColumnRenamed("value", "line")


@dataclass
class PublishResult:
    messages: DataFrame
    count: int


def publish_events(
    current: DataFrame,
    target: str,
    partitions: int = 8,
    topic: str = config.EVENT_TOPIC,
    fmt: str = "parquet",
    options: dict | None = None,
) -> PublishResult:
    """Publish events keyed by entity, each key's messages in event-time order.

    A key's messages all go to topic partition ``pmod(hash(key), partitions)``.
    Rows are range-partitioned on (key, event time, event id) and sorted
    within each task; the offset is Spark's monotonically increasing id,
    which rises with the task number and with the row inside a task. So
    offsets rise with event time for every key, and a hot key is spread
    over several tasks instead of landing in one.
    ``fmt="kafka"`` sends the same rows to a broker instead of files (the
    broker then assigns partitions and offsets).
    """
    keyed = current.select(
        F.col("entity_id").cast("binary").alias("key"),
        F.to_json(event_payload(current), JSON_OPTIONS).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("entity_id"), F.lit(partitions)).alias("partition"),
        "event_ts",
        "event_id",
    )
    order = [F.col("key").asc_nulls_first(), F.col("event_ts").asc_nulls_last(), F.col("event_id").asc()]
    arranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    published = arranged.select(
        "key", "value", "topic", "partition", F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    if fmt == "kafka":
        # One task sends all messages of a key, in order. The broker, not
        # this job, gives partitions and offsets.
        by_key = keyed.repartition("key").sortWithinPartitions(*order).select("key", "value", "topic")
        by_key.write.format("kafka").options(**(options or {})).save()
        sent = by_key.select("key", "value", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))
        return PublishResult(sent, sent.count())
    else:
        published.write.mode("overwrite").partitionBy("partition").parquet(target)
        written = current.sparkSession.read.schema(schemas.MESSAGE).parquet(target)
    out = written.select("key", "value", "partition", "offset")
    return PublishResult(out, out.count())


# Times keep microseconds and carry their zone. Text is kept to the letter:
# spaces, quotes and line breaks. A null is an empty field, empty text a pair
# of quotes.
CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "charToEscapeQuoteEscaping": "\0",
    "nullValue": "",
}


@dataclass
class TrainingExport:
    summary: DataFrame
    path: str


def export_training_set(training: DataFrame, folder: str) -> TrainingExport:
    """Write the training set as one CSV file in parts, replacing any earlier
    export: a header line, then the rows ascending by entity.

    The parts, in name order, hold consecutive ranges of it, so joining them
    gives the whole file and no task writes all rows.
    """
    spark, names = training.sparkSession, schemas.TRAINING_ROW.names
    header = spark.createDataFrame([(0, None, ",".join(names))], "place int, entity_id string, value string")
    line = F.to_csv(F.struct(*names), CSV_OPTIONS | {"emptyValue": '""'})
    rows = training.select(F.lit(1).alias("place"), "entity_id", line.alias("value"))
    header.union(rows).orderBy("place", "entity_id").select("value").write.mode("overwrite").text(folder)
    return TrainingExport(training_summary(read_training_export(spark, folder)), folder)


def read_training_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported training set back with its types."""
    text = ", ".join(f"{name} string" for name in schemas.TRAINING_ROW.names)
    # The reader takes an empty field for this character, and empty text as it is.
    reading = CSV_OPTIONS | {"nullValue": "\ue000", "emptyValue": "", "multiLine": True}
    lines = spark.read.schema(text).options(**reading).csv(folder)
    rows = lines.where(~F.col("as_of_ts").eqNullSafe("as_of_ts"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRAINING_ROW])


#: Bloom filters on the ids, each as large as its row group needs.
ID_FILTERS = {
    "parquet.bloom.filter.enabled#event_id": "true",
    "parquet.bloom.filter.enabled#entity_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


def write_warehouse_layout(current: DataFrame, history: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Events partitioned by UTC day and clustered by entity and type;
    compacted snapshots partitioned by as-of day and clustered by entity.

    Range partitioning on (day, cluster keys) gives each task a contiguous
    key range, so every day folder gets few, internally sorted files. Events
    carry Bloom filters on both ids: a read of one event or one entity skips
    the row groups that do not hold it, on every day.
    """
    spark = current.sparkSession
    events = current.withColumn("event_date", F.to_date("event_ts"))
    (
        # Time and id split what one busy user did on one day.
        events.repartitionByRange("event_date", "entity_id", "event_type", "event_ts", "event_id")
        .sortWithinPartitions("event_date", "entity_id", "event_type")
        .write.mode("overwrite")
        .options(**ID_FILTERS)
        .partitionBy("event_date")
        .parquet(f"{folder}/raw_events")
    )
    snaps = compact_snapshots(history).drop("write_seq").withColumn("as_of_date", F.to_date("as_of_ts"))
    (
        snaps.repartitionByRange("as_of_date", "entity_id")
        .sortWithinPartitions("as_of_date", "entity_id")
        .write.mode("overwrite")
        .partitionBy("as_of_date")
        .parquet(f"{folder}/feature_snapshots")
    )
    event_schema = T.StructType(schemas.RAW_EVENT.fields + [T.StructField("event_date", T.DateType())])
    read_events = spark.read.schema(event_schema).parquet(f"{folder}/raw_events")
    snap_schema = T.StructType(schemas.SNAPSHOT.fields + [T.StructField("as_of_date", T.DateType())])
    read_snaps = spark.read.schema(snap_schema).parquet(f"{folder}/feature_snapshots")
    return read_events.select(*[f.name for f in event_schema.fields]), read_snaps


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    """Write sorted-key JSON Lines and count rows during the same job. The
    lines repeat every field's name, so the files are compressed."""
    obs = Observation(name)
    sorted_json_lines(df).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").text(path, compression="gzip")
    return int(obs.get["rows"])


@dataclass
class BundleResult:
    summary: DataFrame
    paths: dict


def export_bundle(
    current: DataFrame,
    snapshots: DataFrame,
    folder: str,
    project: str,
    topic: str = config.DEFAULT_EXPORT_TOPIC,
) -> BundleResult:
    """Write envelopes, warehouse event rows and snapshot rows as JSON Lines."""
    spark = current.sparkSession
    paths = {
        "pubsub_messages": f"{folder}/pubsub_messages",
        "raw_event_rows": f"{folder}/raw_event_rows",
        "feature_snapshot_rows": f"{folder}/feature_snapshot_rows",
    }
    # In a JSON file the payload is an object, not text within text.
    envelopes = message_envelopes(current, project, topic).withColumn("payload", F.parse_json("payload"))
    n_messages = _write_counted(envelopes, paths["pubsub_messages"], "messages")
    n_events = _write_counted(warehouse_event_rows(current), paths["raw_event_rows"], "event_rows")
    n_snaps = _write_counted(warehouse_feature_rows(snapshots), paths["feature_snapshot_rows"], "snapshot_rows")
    summary = spark.createDataFrame(
        [(project, topic, n_messages, n_events, n_snaps)],
        "project_id string, pubsub_topic string, pubsub_messages bigint, raw_event_rows bigint, feature_snapshot_rows bigint",
    )
    return BundleResult(summary, paths)
