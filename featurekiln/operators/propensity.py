"""How likely each entity is to purchase soon, learned from its past."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.operators.asof import AsOfTimes, backfill_snapshots, forward_purchase_labels
from featurekiln.session import stage_table

#: Scores stay this far from 0 and 1.
MARGIN = 1e-6


def _inputs() -> dict[str, Column]:
    """What the model reads of a snapshot."""
    idle = (F.unix_micros("as_of_ts") - F.unix_micros("last_active_ts")) / F.lit(3.6e9)
    return {
        "x_clicks": F.log1p("clicks_1h"),
        "x_sessions": F.log1p("sessions_24h"),
        "x_value": F.log1p(F.greatest("purchase_value_24h", F.lit(0.0))),
        "x_bought": (F.col("purchase_value_24h") > 0).cast("double"),
        "x_ratio": F.log1p("click_to_impression_ratio_24h"),
        "x_idle": F.log1p(idle),
        "x_active": (idle <= 24).cast("double"),
    }


def _fitted_score(examples: DataFrame) -> Column:
    """The chance that a model fitted to ``examples`` (raw, label) gives a
    snapshot, as an expression of the model's weights.

    The expression holds numbers only. The fitted model itself keeps a link to
    the session, which cannot be sent to tasks in every session.
    """
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(examples)
    model = LogisticRegression(regParam=1e-4).fit(scaler.transform(examples))
    margin = F.lit(float(model.intercept))
    for value, mean, spread, weight in zip(_inputs().values(), scaler.mean, scaler.std, model.coefficients):
        if spread > 0:
            margin = margin + (value - F.lit(float(mean))) * F.lit(float(weight / spread))
    return 1 / (1 + F.exp(-margin))


def purchase_propensity(current: DataFrame, as_of_micros: int, days: int = 6, horizon_micros: int = config.LONG_WINDOW_MICROS) -> DataFrame:
    """(entity_id, score, purchased) of every entity with an event up to the
    as-of time.

    A logistic regression learns from the snapshots at ``days`` earlier times,
    one horizon apart, and the purchases that followed each within the
    horizon, all of them before the as-of time. ``purchased`` is what really
    happened after it and influences no score. Without earlier snapshots the
    score is one half.
    """
    past = current.where(F.col("event_ts") <= F.timestamp_micros(F.lit(as_of_micros)))
    times = AsOfTimes(current.sparkSession, [as_of_micros - k * horizon_micros for k in range(days + 1)])
    snapshots = stage_table(backfill_snapshots(past, times), "propensity_snapshots")
    # Fitting reads its examples many times, so they are worked out once.
    outcomes = forward_purchase_labels(current, snapshots, times, horizon_micros).select("entity_id", "as_of_ts", "purchased")
    known = stage_table(snapshots.join(outcomes, ["entity_id", "as_of_ts"]), "propensity_examples")

    # The outcomes of earlier snapshots were all known by the as-of time.
    is_earlier = F.col("as_of_ts") < F.timestamp_micros(F.lit(as_of_micros))
    taught = known.where(is_earlier).withColumns(_inputs()).withColumn("label", F.col("purchased").cast("double"))
    examples = VectorAssembler(inputCols=list(_inputs()), outputCol="raw").transform(taught).select("raw", "label")
    score = F.lit(0.5) if examples.isEmpty() else _fitted_score(examples)
    bounded = F.least(F.greatest(score, F.lit(MARGIN)), F.lit(1 - MARGIN))
    return known.where(~is_earlier).select("entity_id", bounded.alias("score"), "purchased")
