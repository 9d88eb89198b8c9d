"""Point-in-time work over a list of as-of times.

Backfills take the features at every time from running totals. Forward labels
relate each purchase to the as-of times before it. Joining every purchase to
every time would be quadratic, and joining on the entity would pair all of a
hot entity's purchases with all of its times.

The pairs come from a range join written as an equi-join: each event is sent
to the time buckets (one bucket per window width) that its window touches,
each time to its own bucket, and a filter keeps the exact matches. Events also
carry a hashed salt and the times are repeated once per salt, so one busy
bucket (a hot day) is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import MONEY, money, round_half_up
from featurekiln.operators.keys import latest_by_key
from featurekiln.operators.timeline import features_at
from featurekiln.schemas import SNAPSHOT_COLUMNS
from featurekiln.session import stage_table


def to_micros(value) -> int:
    """Microseconds since the epoch of an instant; naive datetimes are UTC."""
    if isinstance(value, int):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


class AsOfTimes:
    """Distinct as-of instants as a table with one column, ``as_of_ts``."""

    def __init__(self, spark: SparkSession, times: Iterable) -> None:
        """``times`` are datetimes (naive ones are UTC) or epoch microseconds."""
        micros = sorted({to_micros(t) for t in times if t is not None})
        table = spark.createDataFrame([(m,) for m in micros], "as_of_us bigint")
        self.table = table.select(F.timestamp_micros("as_of_us").alias("as_of_ts"))

    @classmethod
    def from_column(cls, df: DataFrame, column: str) -> AsOfTimes:
        """The distinct non-null instants of a column."""
        times = cls.__new__(cls)
        times.table = df.where(F.col(column).isNotNull()).select(F.col(column).alias("as_of_ts")).distinct()
        return times


def _bucket_start(micros: Column, width: int) -> Column:
    """Start (in microseconds) of the ``width``-wide bucket holding an instant."""
    return (micros - F.pmod(micros, F.lit(width))).cast("bigint")


def range_pairs(
    left: DataFrame,
    lo_micros: Column,
    hi_micros: Column,
    salt_of: Column,
    times: DataFrame,
    width: int,
    salts: int = config.RANGE_JOIN_SALTS,
) -> DataFrame:
    """Rows of ``left`` paired with every time of ``times`` (a table with
    ``as_of_ts``) such that ``lo_micros <= as_of_ts <= hi_micros``.

    Each left row goes to the ``width``-wide buckets its range touches and
    to one of ``salts`` salts; each time goes to its bucket under every
    salt. The equi-join on (bucket, salt) finds the candidates and a filter
    keeps the exact matches, so the result has no pair too few or too many.
    """
    a = F.unix_micros("as_of_ts")
    lo, hi = "_range_lo", "_range_hi"
    staged = left.withColumn(lo, lo_micros.cast("bigint")).withColumn(hi, hi_micros.cast("bigint"))
    staged = staged.where(F.col(lo) <= F.col(hi))
    spread = staged.withColumn(
        "_bucket", F.explode(F.sequence(_bucket_start(F.col(lo), width), _bucket_start(F.col(hi), width), F.lit(width).cast("bigint")))
    ).withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    keyed_times = times.select(
        "as_of_ts",
        _bucket_start(a, width).alias("_bucket"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))).alias("_salt"),
    )
    joined = spread.join(keyed_times, ["_bucket", "_salt"])
    return joined.where((a >= F.col(lo)) & (a <= F.col(hi))).drop("_bucket", "_salt", lo, hi)


def attach_snapshots(rows: DataFrame, time: str, history: DataFrame) -> DataFrame:
    """``rows`` with the column ``snapshot``: the entity's newest stored
    snapshot taken strictly before the time in column ``time``, else null.

    A snapshot holds until the next one of its entity, so it is sent to each
    day of that span and joined on (entity, day). A busy entity's rows then
    have many keys, and adaptive execution splits what is still too large.
    ``rows`` is read twice; pass a stored table if it is costly.
    """
    newest = latest_by_key(
        history.where(F.col("entity_id").isNotNull() & F.col("as_of_ts").isNotNull()),
        ["entity_id", "as_of_ts"],
        [F.col("feature_version").desc(), F.col("last_active_ts").desc(), F.col("write_seq").desc()],
    )
    runs = Window.partitionBy("entity_id").orderBy("as_of_ts")
    last = rows.select(F.max(time)).scalar()
    day = lambda ts: F.unix_date(F.to_date(ts))
    held = newest.withColumn("_until", F.lead("as_of_ts").over(runs)).where(F.col("as_of_ts") < last)
    held = held.select(
        F.col("entity_id").alias("_entity"),
        F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "entity_id"]).alias("snapshot"),
        "_until",
        F.explode(F.sequence(day("as_of_ts"), day(F.least("_until", last)))).alias("_day"),
    )
    holds = (F.col("snapshot.as_of_ts") < F.col(time)) & (F.col("_until").isNull() | (F.col(time) <= F.col("_until")))
    same = (F.col("entity_id") == F.col("_entity")) & (day(time) == F.col("_day"))
    return rows.join(held, same & holds, "left").drop("_entity", "_until", "_day")


def backfill_snapshots(
    current: DataFrame,
    times: AsOfTimes,
    version: str = config.FEATURE_VERSION,
    short_micros: int = config.SHORT_WINDOW_MICROS,
    long_micros: int = config.LONG_WINDOW_MICROS,
) -> DataFrame:
    """v1 snapshots as they stood at each as-of time ``A``, from events with
    ``event_ts <= A``: one row per (entity with such an event, A)."""
    events = current.where(F.col("entity_id").isNotNull() & F.col("event_ts").isNotNull())
    ts = F.unix_micros("event_ts")
    last_time = times.table.select(F.max(F.unix_micros("as_of_ts"))).scalar()
    first = events.groupBy("entity_id").agg(F.min(ts).alias("first_us"))
    asked = range_pairs(first, F.col("first_us"), last_time, F.xxhash64("entity_id"), times.table, long_micros)
    asked = stage_table(asked.select("entity_id", "as_of_ts"), "backfill_times")
    found = features_at(events, asked, short_micros, long_micros)
    return found.withColumn("feature_version", F.lit(version)).select(*SNAPSHOT_COLUMNS)


def _event_salt(events: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in events.columns])


def forward_purchase_labels(
    current: DataFrame,
    snapshot_keys: DataFrame,
    times: AsOfTimes,
    horizon_micros: int = config.LONG_WINDOW_MICROS,
) -> DataFrame:
    """Leak-free labels per (entity, as-of time): purchases with
    ``as_of_ts < event_ts <= as_of_ts + horizon``.

    Purchases are paired with the as-of times in ``[ts - horizon, ts)`` and
    summed per (entity, time) with partial aggregation, then attached to
    the snapshot keys.
    """
    purchases = current.where(
        (F.col("event_type") == F.lit("purchase")) & F.col("entity_id").isNotNull() & F.col("event_ts").isNotNull()
    ).select(*[c for c in ("event_id",) if c in current.columns], "entity_id", "event_ts", "price")
    ts = F.unix_micros("event_ts")
    sums_of = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(money(F.col("price")), F.lit(0).cast(MONEY))).alias("value"),
    ]
    width = max(int(horizon_micros), 1)
    paired = range_pairs(purchases, ts - F.lit(horizon_micros), ts - F.lit(1), _event_salt(purchases), times.table, width)
    labelled = paired.groupBy("entity_id", "as_of_ts").agg(*sums_of)
    keys = snapshot_keys.select("entity_id", "as_of_ts").distinct()
    out = keys.join(labelled, ["entity_id", "as_of_ts"], "left")
    return out.select(
        "entity_id",
        "as_of_ts",
        F.when(F.coalesce(F.col("n"), F.lit(0)) > 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("purchased"),
        F.coalesce(round_half_up(F.col("value"), 2), F.lit(0.0)).alias("purchase_value"),
    )


def backfill_check(history: DataFrame, backfill: DataFrame) -> DataFrame:
    """Stored v1 snapshots against a recomputation at their own as-of times."""
    from featurekiln.operators.quality import compare_snapshots
    from featurekiln.operators.store import compact_snapshots

    stored = compact_snapshots(history).where(F.col("feature_version") == F.lit("v1"))
    return compare_snapshots(stored, backfill, ["entity_id", "as_of_ts"], "recomputed_found").select(
        "entity_id", "as_of_ts", "recomputed_found", "is_mismatch"
    )

