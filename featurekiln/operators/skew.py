"""Training-serving skew: what stored features were worth when they were read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekiln.functions.columns import round_half_even
from featurekiln.operators.quality import COMPARED
from featurekiln.operators.timeline import features_at, totals_at
from featurekiln.schemas import SNAPSHOT_COLUMNS


def question_times(requests: DataFrame) -> DataFrame:
    """The distinct entities and times that requests ask for."""
    asked = requests.where(F.col("entity_id").isNotNull() & F.col("requested_at").isNotNull())
    return asked.select("entity_id", F.col("requested_at").alias("as_of_ts")).distinct()


def serving_skew(requests: DataFrame, asked: DataFrame, history: DataFrame, current: DataFrame) -> DataFrame:
    """For each request, how old the stored features were and which of them
    were wrong at that moment.

    The stored features are the entity's newest snapshot of ``history`` up to
    the request; the true ones come from the events up to it. Both are carried
    forward along each entity's time, so a busy entity's requests are never
    paired with its events or snapshots. ``asked`` is ``question_times`` of the
    requests; it and ``current`` are read several times.
    """
    order = ["as_of_ts", "feature_version", "last_active_ts", "write_seq"]
    features = [name for name, _ in COMPARED]
    snapshots = history.where(F.col("entity_id").isNotNull() & F.col("as_of_ts").isNotNull()).select(
        "entity_id", F.unix_micros("as_of_ts").alias("at"), F.struct(*order, *features).alias("stored")
    )
    timed = asked.select("entity_id", "as_of_ts", F.unix_micros("as_of_ts").alias("at"))
    stored = totals_at(timed, snapshots, ["entity_id"], greatest=["stored"]).select("entity_id", "as_of_ts", "stored")
    true = features_at(current, asked).select("entity_id", "as_of_ts", F.struct(*[c for c in SNAPSHOT_COLUMNS if c in features]).alias("true"))
    known = stored.join(true, ["entity_id", "as_of_ts"], "left").withColumnRenamed("as_of_ts", "requested_at")

    def differs(name: str, scale: int | None):
        sides = [F.col(f"{side}.{name}") for side in ("stored", "true")]
        left, right = sides if scale is None else [round_half_even(c, scale) for c in sides]
        return F.when(F.col("stored").isNotNull() & F.col("true").isNotNull() & ~left.eqNullSafe(right), F.lit(name))

    age = (F.unix_micros("requested_at") - F.unix_micros("stored.as_of_ts")) / F.lit(1_000_000.0)
    return requests.join(known, ["entity_id", "requested_at"], "left").select(
        "request_id",
        "entity_id",
        "requested_at",
        F.col("stored").isNotNull().alias("stored_found"),
        F.col("true").isNotNull().alias("true_found"),
        F.col("stored.as_of_ts").alias("stored_as_of_ts"),
        age.alias("age_seconds"),
        F.array_compact(F.array(*[differs(*feature) for feature in sorted(COMPARED)])).alias("skewed_features"),
    )
