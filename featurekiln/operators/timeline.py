"""Features of any entity at any time, from running totals.

An event counts in a trailing window from its own time until the window's
width later. It therefore adds to a total at the first of these times and is
taken off after the second, and the total at a given time is the sum of all
changes up to it. Events are never paired with the times that are asked for,
so a busy entity with many events and many questions costs their sum, not
their product.

Running totals never cross a busy entity's whole history. ``totals_at`` keeps
them in two levels: each entity's time is cut into stretches, what had changed
before a stretch is carried into it as one row, and the changes within it are
summed up in order. ``features_at`` needs no more than one window's length
before each question, so it cuts time into periods of that length and sends an
event to at most two of them; only the time of last activity is carried over.
A busy entity is thus spread over as many tasks as it has stretches or periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekiln import config
from featurekiln.functions.columns import MONEY, exact_ratio, money, round_half_even

#: The length of a stretch, in microseconds.
STRETCH = config.SHORT_WINDOW_MICROS


def _stretch(time: Column) -> Column:
    return F.floor(time / F.lit(STRETCH))


def totals_at(questions: DataFrame, changes: DataFrame, keys: Sequence[str], sums: Sequence[str] = (), greatest: Sequence[str] = ()) -> DataFrame:
    """``questions`` with the totals of all ``changes`` of the same keys up to
    and including their time.

    Both hold ``keys`` and ``at`` (a whole number). The columns ``sums`` of
    ``changes`` are added up, of ``greatest`` the greatest value is taken;
    without any change they are null.
    """
    values = [*sums, *greatest]
    combined = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in greatest]
    changes = changes.withColumn("_stretch", _stretch(F.col("at")))
    asked = questions.withColumn("_stretch", _stretch(F.col("at"))).withColumn("_asked", F.lit(1))

    per_stretch = changes.groupBy(*keys, "_stretch").agg(*combined)
    stretches = per_stretch.unionByName(asked.select(*keys, "_stretch").distinct(), allowMissingColumns=True)
    stretches = stretches.groupBy(*keys, "_stretch").agg(*combined)
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select(
        *keys, "_stretch", *[F.sum(c).over(before).alias(c) for c in sums], *[F.max(c).over(before).alias(c) for c in greatest]
    )

    rows = changes.select(*keys, "_stretch", "at", *values).withColumn("_asked", F.lit(0))
    rows = rows.unionByName(carried.withColumn("_asked", F.lit(-1)), allowMissingColumns=True)
    rows = rows.unionByName(asked, allowMissingColumns=True)
    # What is carried comes first, and a change counts for questions of its own time.
    so_far = Window.partitionBy(*keys, "_stretch").orderBy(F.when(F.col("_asked") >= 0, F.col("at")).asc_nulls_first(), "_asked")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(so_far) for c in sums} | {c: F.max(c).over(so_far) for c in greatest}
    return rows.withColumns(totals).where("_asked = 1").select(*questions.columns, *values)


def _reached(events: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    """``events`` in each period in which a question can have them in its window.

    A period is as long as the window, so an event reaches its own and the next
    one. It is sent there only if the questions of that period, of whichever
    entity, begin before it leaves the window and end after it has entered.
    """
    # One row for each period with questions, however many there are.
    periods = asked.groupBy("_period").agg(F.min("at").alias("_first"), F.max("at").alias("_last"))
    spread = events.withColumn("_period", F.explode(F.array(F.col("_period"), F.col("_period") + 1)))
    met = (F.col("at") <= F.col("_last")) & (F.col("_first") <= F.col("at") + F.lit(width))
    return spread.join(F.broadcast(periods), "_period").where(met).drop("_first", "_last")


def _active_before(events: DataFrame, asked: DataFrame) -> DataFrame:
    """When each entity was last active before each period it is asked about."""
    seen = events.select("entity_id", "_period", F.col("at").alias("active"), F.lit(False).alias("_wanted"))
    wanted = asked.select("entity_id", "_period", F.lit(None).cast("bigint").alias("active"), F.lit(True).alias("_wanted"))
    periods = seen.unionByName(wanted).groupBy("entity_id", "_period").agg(F.max("active").alias("active"), F.max("_wanted").alias("_wanted"))
    before = Window.partitionBy("entity_id").orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    return periods.withColumn("active", F.max("active").over(before)).where("_wanted and active is not null").drop("_wanted")


def features_at(
    events: DataFrame,
    asked: DataFrame,
    short_micros: int = config.SHORT_WINDOW_MICROS,
    long_micros: int = config.LONG_WINDOW_MICROS,
) -> DataFrame:
    """The v1 features of entities at the times they are asked for.

    ``asked`` holds distinct pairs of ``entity_id`` and ``as_of_ts``. The result
    has one row for each whose entity has an event up to then. Events without
    an entity or a time do not count. ``events`` and ``asked`` are read twice or
    more.

    Events and questions meet in one shuffle by entity and period. Everything
    after it, the changes that events make and their running totals, is worked
    out where the rows already are.
    """
    width = max(short_micros, long_micros, 1)
    period = F.floor(F.col("at") / F.lit(width)).alias("_period")
    events = events.where(F.col("entity_id").isNotNull() & F.col("event_ts").isNotNull())
    is_a = lambda kind: F.col("event_type") == F.lit(kind)
    kind = F.when(is_a("click"), 1).when(is_a("page_view"), 2).when(is_a("purchase"), 3).otherwise(0).cast("tinyint")
    events = events.withColumn("at", F.unix_micros("event_ts")).select(
        "entity_id", period, "at", kind.alias("kind"), F.when(is_a("purchase"), F.col("price")).alias("price"), "session_id", "category"
    )
    asked = asked.select("entity_id", "as_of_ts", F.unix_micros("as_of_ts").alias("at")).select("*", period)

    earlier = _active_before(events, asked).withColumn("at", F.col("_period") * F.lit(width))
    rows = _reached(events, asked, width).unionByName(earlier, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    group = ["entity_id", "_period"]
    rows = rows.repartition(*group)

    totals = _running_totals(_changes(rows, group, short_micros, long_micros), group).where("active is not null")
    share = exact_ratio(F.col("_top"), F.col("_all"), 4)
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint"))
    return _with_dominant_category(totals, group).select(
        "entity_id",
        "as_of_ts",
        count("clicks_1h").alias("clicks_1h"),
        count("sessions_24h").alias("sessions_24h"),
        F.coalesce(round_half_even(F.col("paid_24h"), 2), F.lit(0.0)).alias("purchase_value_24h"),
        F.timestamp_micros("active").alias("last_active_ts"),
        exact_ratio(count("clicks_24h"), count("views_24h"), 4).alias("click_to_impression_ratio_24h"),
        "dominant_category",
        F.coalesce(share, F.lit(0.0)).alias("dominant_category_share"),
    )


#: What is summed up to each question, and what it is counted in.
_SUMS = {"clicks_1h": "bigint", "clicks_24h": "bigint", "views_24h": "bigint", "paid_24h": MONEY, "sessions_24h": "bigint"}


def _changes(rows: DataFrame, group: Sequence[str], short: int, long: int) -> DataFrame:
    """Each event as the changes it makes when it enters and leaves the windows.

    The last moment of a window counts, so an event leaves just after it. A
    session counts from each of its events until its next one, at most for the
    width of the window. An event that leaves also names the next event of its
    category (``first``), which is then the earliest one in the window.
    """
    following = lambda name: F.lead("at").over(Window.partitionBy(*group, name).orderBy("at"))
    rows = rows.withColumn("_session_next", following("session_id")).withColumn("_category_next", following("category"))
    one_if = lambda code: F.when(F.col("kind") == code, F.lit(1).cast("bigint"))
    paid = F.when(F.col("kind") == 3, F.coalesce(money(F.col("price")), F.lit(0).cast(MONEY)))
    in_session, in_category = (F.when(F.col(name).isNotNull(), F.lit(1).cast("bigint")) for name in ("session_id", "category"))
    kinds = _SUMS | {"active": "bigint", "category": "string", "n": "bigint", "first": "bigint", "as_of_ts": "timestamp"}

    def change(at: Column, **values: Column) -> Column:
        return F.struct(at.cast("bigint").alias("at"), *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items()])

    at, category = F.col("at"), F.col("category")
    enters = change(
        at, clicks_1h=one_if(1), clicks_24h=one_if(1), views_24h=one_if(2), paid_24h=paid, sessions_24h=in_session,
        active=F.coalesce("active", F.when(F.col("kind").isNotNull(), at)), category=category, n=in_category,
        first=F.when(category.isNotNull(), at), as_of_ts=F.col("as_of_ts"),
    )
    leaves_short = F.when(F.col("kind") == 1, change(at + F.lit(short + 1), clicks_1h=F.lit(-1)))
    leaves_long = F.when(
        F.col("kind").isin(1, 2, 3) | category.isNotNull(),
        change(at + F.lit(long + 1), clicks_24h=-one_if(1), views_24h=-one_if(2), paid_24h=-paid, category=category, n=-in_category, first=F.col("_category_next")),
    )
    session_ends = F.when(
        F.col("session_id").isNotNull(), change(F.least("_session_next", at + F.lit(long + 1)), sessions_24h=F.lit(-1))
    )
    return rows.select(*group, F.inline(F.array_compact(F.array(enters, leaves_short, leaves_long, session_ends))))


def _so_far(keys: Sequence[str]) -> Window:
    """All rows of the same keys up to this one; a change counts for questions of its own time."""
    return Window.partitionBy(*keys).orderBy("at", F.col("as_of_ts").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)


def _running_totals(changes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Questions with their totals, once for each category near them, and the
    changes to the number of events of a category."""
    so_far = _so_far(group)
    totals = {name: F.sum(name).over(so_far) for name in _SUMS} | {"active": F.max("active").over(so_far)}
    near = F.collect_set("category").over(Window.partitionBy(*group))
    rows = changes.withColumns(totals).withColumn("_near", near).where("as_of_ts is not null or category is not null")
    put_to = F.when(F.col("as_of_ts").isNotNull(), F.col("_near")).otherwise(F.array("category"))
    return rows.withColumn("category", put_to).drop("_near").select("*", F.explode_outer("category").alias("_category")).drop("category")


def _with_dominant_category(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """One row for each question, with the most frequent category in the
    window, its count (``_top``) and that of all categories (``_all``); ties go
    to the category seen earliest in the window, then to the smaller text."""
    so_far = _so_far([*group, "_category"])
    entered = F.min(F.when(F.col("n") > 0, F.col("first"))).over(so_far)
    left = F.max(F.when(F.col("n") < 0, F.col("first"))).over(so_far)
    counted = rows.withColumns({"n": F.sum("n").over(so_far), "first": F.coalesce(left, entered)}).where("as_of_ts is not null")
    rank = F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("fewer"), F.col("first"), F.col("_category")))
    best = F.min(rank).alias("_best")
    totals = [F.first(name).alias(name) for name in (*_SUMS, "active")]
    found = counted.groupBy(*group, "as_of_ts").agg(*totals, best, F.coalesce(F.sum("n"), F.lit(0)).alias("_all"))
    return found.withColumns({"dominant_category": F.col("_best._category"), "_top": -F.col("_best.fewer")})
