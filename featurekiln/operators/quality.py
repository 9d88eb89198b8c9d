"""Data-quality checks of the raw table and the feature stores.

Every check is a DataFrame. One-row results are built from aggregates; a
report that combines several is assembled from scalar subqueries, each of
which Spark runs once, so no check ever joins all rows to all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import is_missing, round_half_even
from featurekiln.operators.contract import parse_supported
from featurekiln.operators.store import latest_snapshots, online_read

REQUIRED_TEXT = ("event_id", "entity_id", "event_type", "schema_version", "session_id", "page")
REQUIRED_COLUMNS = ("event_id", "entity_id", "event_type", "event_ts", "schema_version", "session_id", "page")


def one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A one-row DataFrame of scalar expressions (typically subqueries)."""
    return spark.range(1).select(*[col.alias(name) for name, col in columns.items()])


def struct_scalar(df: DataFrame) -> Column:
    """All columns of a one-row DataFrame as one struct-valued scalar."""
    return df.select(F.struct(*df.columns)).scalar()


def raw_event_summary(current: DataFrame) -> DataFrame:
    return current.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("entity_id").alias("distinct_entities"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
    )


def feature_summary(history: DataFrame) -> DataFrame:
    latest = history.select(F.max("as_of_ts")).scalar()
    return history.agg(
        F.count(F.lit(1)).alias("total_feature_snapshots"),
        F.count_distinct("entity_id").alias("distinct_entities"),
        F.max("as_of_ts").alias("latest_as_of_ts"),
        F.count_if(F.col("as_of_ts") == latest).alias("latest_snapshot_entities"),
    )


def duplicate_ids(raw_log: DataFrame) -> DataFrame:
    """Surplus arrivals per event id; rows sharing an ``ingest_seq`` are one
    arrival. Arrivals are first made distinct per (id, sequence), which also
    collapses replayed copies on the map side."""
    arrivals = raw_log.select("event_id", "ingest_seq").distinct()
    per_id = arrivals.groupBy("event_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.where("n > 1").agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_event_id_count")
    )


def fingerprint(df: DataFrame) -> list[Column]:
    return [
        F.col("entity_id"),
        F.col("event_type"),
        F.col("event_ts"),
        F.col("session_id"),
        F.coalesce(F.col("product_id"), F.lit("")).alias("product_key"),
    ]


def duplicate_fingerprints(current: DataFrame) -> DataFrame:
    """Surplus events per fingerprint (entity, type, time, session, product)."""
    groups = current.groupBy(*fingerprint(current)).agg(F.count(F.lit(1)).alias("n"))
    return groups.where("n > 1").agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("potential_duplicate_event_count")
    )


def _missing_columns() -> list[Column]:
    cols = []
    for name in REQUIRED_COLUMNS:
        cond = is_missing(F.col(name), text=name != "event_ts")
        cols.append(F.count_if(cond).alias(f"null_{name}_count"))
    return cols


def missing_fields(current: DataFrame) -> DataFrame:
    return current.agg(*_missing_columns())


def version_counts(current: DataFrame) -> DataFrame:
    """Event count per non-blank schema version (a small table)."""
    version = F.col("schema_version")
    return (
        current.where(version.isNotNull() & (version != F.lit("")))
        .groupBy("schema_version")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _version_report(current: DataFrame, supported: str) -> DataFrame:
    allowed = parse_supported(supported)
    counts = version_counts(current)
    ok = F.col("schema_version").isin(*allowed) if allowed else F.lit(False)
    return counts.agg(
        F.sort_array(F.collect_list("schema_version")).alias("schema_versions_seen"),
        F.sort_array(F.collect_list(F.when(ok, F.col("schema_version")))).alias("compatible_versions"),
        F.sort_array(F.collect_list(F.when(~ok, F.col("schema_version")))).alias("incompatible_versions"),
        F.coalesce(F.sum(F.when(ok, F.col("n"))), F.lit(0)).cast("bigint").alias("compatible_event_count"),
        F.coalesce(F.sum(F.when(~ok, F.col("n"))), F.lit(0)).cast("bigint").alias("incompatible_event_count"),
    )


def unsupported_versions(current: DataFrame, supported: str = config.SUPPORTED_SCHEMA_VERSIONS) -> DataFrame:
    report = _version_report(current, supported)
    return report.select(
        "schema_versions_seen",
        F.col("incompatible_versions").alias("unsupported_schema_versions"),
        F.col("incompatible_event_count").alias("unsupported_schema_version_count"),
    )


def schema_compatibility(current: DataFrame, supported: str = config.SUPPORTED_SCHEMA_VERSIONS) -> DataFrame:
    allowed = parse_supported(supported)
    report = _version_report(current, supported)
    ok = F.size("incompatible_versions") == 0
    return report.select(
        F.array(*[F.lit(v) for v in allowed]).cast("array<string>").alias("supported_versions"),
        "schema_versions_seen",
        "compatible_versions",
        "incompatible_versions",
        "compatible_event_count",
        "incompatible_event_count",
        F.when(ok, F.lit("ok")).otherwise(F.lit("warning")).alias("status"),
        F.when(ok, F.lit(config.ACTION_ALL_SUPPORTED)).otherwise(F.lit(config.ACTION_BLOCK_PRODUCERS)).alias(
            "recommended_action"
        ),
    )


VALIDATION_COUNTS = (
    "duplicate_event_id_count",
    "potential_duplicate_event_count",
    "null_event_id_count",
    "null_entity_id_count",
    "null_event_type_count",
    "null_event_ts_count",
    "null_schema_version_count",
    "null_session_id_count",
    "null_page_count",
    "unsupported_schema_version_count",
)


def validation_summary(raw_log: DataFrame, current: DataFrame, supported: str = config.SUPPORTED_SCHEMA_VERSIONS) -> DataFrame:
    """Duplicate ids, fingerprint duplicates, missing fields and unsupported
    versions in one verdict: ``ok`` when every count is 0."""
    spark = current.sparkSession
    dup = struct_scalar(duplicate_ids(raw_log))
    fp = struct_scalar(duplicate_fingerprints(current))
    missing = struct_scalar(missing_fields(current))
    versions = struct_scalar(unsupported_versions(current, supported))
    row = one_row(spark, dup=dup, fp=fp, missing=missing, versions=versions).select("dup.*", "fp.*", "missing.*", "versions.*")
    clean = F.lit(True)
    for name in VALIDATION_COUNTS:
        clean = clean & (F.col(name) == 0)
    return row.select(
        F.when(clean, F.lit("ok")).otherwise(F.lit("warning")).alias("status"),
        *VALIDATION_COUNTS,
        "schema_versions_seen",
        "unsupported_schema_versions",
    )


def freshness(
    current: DataFrame | None,
    history: DataFrame | None,
    warning_lag_seconds: int = config.FRESHNESS_WARNING_SECONDS,
    error_lag_seconds: int = config.FRESHNESS_ERROR_SECONDS,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Lag of the newest snapshot behind the newest event, graded."""
    spark = spark or (current if current is not None else history).sparkSession
    raw_max = current.select(F.max("event_ts")).scalar() if current is not None else F.lit(None).cast("timestamp")
    feat_max = history.select(F.max("as_of_ts")).scalar() if history is not None else F.lit(None).cast("timestamp")
    row = one_row(spark, raw_event_max_ts=raw_max, feature_max_ts=feat_max)
    lag = F.abs(F.unix_micros("raw_event_max_ts") - F.unix_micros("feature_max_ts")) / F.lit(1_000_000.0)
    status = (
        F.when(F.col("raw_event_max_ts").isNull() | F.col("feature_max_ts").isNull(), F.lit("unavailable"))
        .when(F.col("lag_seconds") >= F.lit(float(error_lag_seconds)), F.lit("error"))
        .when(F.col("lag_seconds") >= F.lit(float(warning_lag_seconds)), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    return row.withColumn("lag_seconds", lag.cast("double")).select(
        status.alias("status"),
        "raw_event_max_ts",
        "feature_max_ts",
        "lag_seconds",
        F.lit(int(warning_lag_seconds)).cast("bigint").alias("warning_lag_seconds"),
        F.lit(int(error_lag_seconds)).cast("bigint").alias("error_lag_seconds"),
    )


COMPARED = (
    ("clicks_1h", None),
    ("sessions_24h", None),
    ("purchase_value_24h", 2),
    ("click_to_impression_ratio_24h", 4),
    ("dominant_category", None),
    ("dominant_category_share", 4),
)


def compared_fields(prefix: str) -> Column:
    """The six compared features of one side, rounded, as a struct."""
    parts = []
    for name, scale in COMPARED:
        col = F.col(f"{prefix}{name}")
        parts.append((round_half_even(col, scale) if scale is not None else col).alias(name))
    return F.struct(*parts)


def compare_snapshots(left: DataFrame, right: DataFrame, key: Sequence[str], found_name: str) -> DataFrame:
    """Left-join ``right`` on ``key``; flag rows whose six rounded features
    differ (null equals null). A missing right row is not a mismatch."""
    renamed = right.select(
        *key, F.lit(True).alias(found_name), *[F.col(n).alias(f"r_{n}") for n, _ in COMPARED]
    )
    joined = left.select(*key, *[F.col(n).alias(f"l_{n}") for n, _ in COMPARED]).join(renamed, list(key), "left")
    found = F.coalesce(F.col(found_name), F.lit(False))
    return joined.select(
        *key,
        found.alias(found_name),
        (found & ~compared_fields("l_").eqNullSafe(compared_fields("r_"))).alias("is_mismatch"),
    )


def reconcile_rows(history: DataFrame, online: DataFrame) -> DataFrame:
    """Latest offline snapshot of every entity against its online value."""
    return compare_snapshots(latest_snapshots(history), online_read(online), ["entity_id"], "online_found")


def reconcile_summary(
    history: DataFrame | None,
    online: DataFrame | None,
    limit: int | None = None,
    sample_size: int = config.RECONCILE_SAMPLE_SIZE,
    spark: SparkSession | None = None,
    stage=None,
) -> DataFrame:
    """Agreement of the two stores: status, counts and the smallest
    mismatching entity ids. Pass None for a store that does not exist.

    The per-entity comparison feeds both the counts and the sample; a
    ``stage`` callable (DataFrame -> DataFrame, such as writing it to the
    shared folder) lets both read one computed comparison.
    """
    spark = spark or (history if history is not None else online).sparkSession
    schema = "status string, checked_entities bigint, online_entities_found bigint, mismatch_count bigint, mismatch_sample array<string>"
    if history is None:
        return spark.createDataFrame([("unavailable", 0, 0, 0, [])], schema)
    latest = latest_snapshots(history)
    if limit is not None:
        latest = latest.orderBy("entity_id").limit(int(limit))
    if online is None:
        counted = latest.agg(F.count(F.lit(1)).alias("checked"))
        return counted.select(
            F.when(F.col("checked") == 0, F.lit("empty")).otherwise(F.lit("skipped")).alias("status"),
            F.col("checked").alias("checked_entities"),
            F.lit(0).cast("bigint").alias("online_entities_found"),
            F.lit(0).cast("bigint").alias("mismatch_count"),
            F.array().cast("array<string>").alias("mismatch_sample"),
        )
    rows = compare_snapshots(latest, online_read(online), ["entity_id"], "online_found")
    if stage is not None:
        rows = stage(rows)
    counts = rows.agg(
        F.count(F.lit(1)).alias("checked_entities"),
        F.count_if("online_found").alias("online_entities_found"),
        F.count_if("is_mismatch").alias("mismatch_count"),
    )
    sample = rows.where("is_mismatch").select("entity_id").orderBy("entity_id").limit(sample_size)
    sample_col = sample.select(F.sort_array(F.collect_list("entity_id"))).scalar()
    report = one_row(spark, c=struct_scalar(counts), sample=sample_col).select("c.*", "sample")
    status = (
        F.when(F.col("checked_entities") == 0, F.lit("empty"))
        .when(F.col("online_entities_found") == 0, F.lit("skipped"))
        .when(F.col("mismatch_count") > 0, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    empty_or_skipped = (F.col("checked_entities") == 0) | (F.col("online_entities_found") == 0)
    return report.select(
        status.alias("status"),
        "checked_entities",
        "online_entities_found",
        F.when(empty_or_skipped, F.lit(0)).otherwise(F.col("mismatch_count")).cast("bigint").alias("mismatch_count"),
        F.when(empty_or_skipped, F.array().cast("array<string>"))
        .otherwise(F.coalesce(F.col("sample"), F.array().cast("array<string>")))
        .alias("mismatch_sample"),
    )


def null_rates(current: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Missing count and rate of each listed column, one row per column."""
    text_types = {f.name: f.dataType.simpleString() == "string" for f in current.schema.fields}
    counts = current.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(is_missing(F.col(c), text=text_types[c])).alias(c) for c in columns],
    )
    long = counts.unpivot("_total", list(columns), "column_name", "missing_count")
    return long.select(
        "column_name",
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.col("_total").alias("total_rows"),
        F.when(F.col("_total") > 0, F.col("missing_count") / F.col("_total")).otherwise(F.lit(0.0)).alias("null_rate"),
    )


def quality_report(
    raw_log: DataFrame,
    current: DataFrame,
    history: DataFrame | None,
    online: DataFrame | None,
    supported: str = config.SUPPORTED_SCHEMA_VERSIONS,
    reconcile_limit: int | None = None,
    stage=None,
) -> DataFrame:
    """Six sections in one row: raw events, features, validations, schema
    compatibility, freshness and reconciliation."""
    spark = current.sparkSession
    feature_part = (
        struct_scalar(feature_summary(history)) if history is not None else F.lit(None).cast(
            "struct<total_feature_snapshots:bigint,distinct_entities:bigint,latest_as_of_ts:timestamp,latest_snapshot_entities:bigint>"
        )
    )
    return one_row(
        spark,
        raw_events=struct_scalar(raw_event_summary(current)),
        features=feature_part,
        validations=struct_scalar(validation_summary(raw_log, current, supported)),
        schema_compatibility=struct_scalar(schema_compatibility(current, supported)),
        freshness=struct_scalar(freshness(current, history, spark=spark)),
        reconciliation=struct_scalar(
            reconcile_summary(history, online, limit=reconcile_limit, spark=spark, stage=stage)
        ),
    )
