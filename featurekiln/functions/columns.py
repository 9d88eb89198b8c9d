"""Reusable column expressions: rounding, money, text times, missing values.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a decimal so that the result does not depend on the
# order in which partitions are combined.
MONEY = "decimal(38,6)"

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
ISO_MICROS_NO_ZONE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# An ISO-8601 date-time: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional 'Z' or numeric offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([Zz]|[+-]\d{2}(:?\d{2})?)?\z"
_HAS_ZONE = r"([Zz]|[+-]\d{2}(:?\d{2})?)\z"
# Date, separator, hours and minutes with no seconds, then the optional zone.
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2})((?:[Zz]|[+-]\d{2}(?::?\d{2})?)?)\z"


def money(price: Column) -> Column:
    """Price as an exact decimal; null, NaN and infinities become null.

    A finite price that does not fit fails the job rather than counting as 0.
    """
    finite = ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    too_big = finite & (F.abs(price) >= F.lit(1e32))
    fitting = F.when(finite, price.try_cast(MONEY))
    return F.when(too_big, F.raise_error(F.lit("price is too large to be summed exactly")).cast(MONEY)).otherwise(fitting)


def money_sum(cond: Column, price: Column) -> Column:
    """Sum of prices where ``cond`` holds, null and NaN as 0."""
    return F.coalesce(F.sum(F.when(cond, F.coalesce(money(price), F.lit(0).cast(MONEY)))), F.lit(0).cast(MONEY))


def round_half_even(value: Column, scale: int) -> Column:
    """Round half to even and return a double."""
    return F.bround(value, scale).cast("double")


def round_half_up(value: Column, scale: int) -> Column:
    """Round halves away from zero and return a double."""
    return F.round(value, scale).cast("double")


def exact_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator of two counts, rounded half to even; 0.0 when
    the denominator is 0. The division is decimal, so halves are exact."""
    q = numerator.cast("decimal(18,0)") / denominator.cast("decimal(18,0)")
    return F.when(denominator > 0, F.bround(q, scale).cast("double")).otherwise(F.lit(0.0))


def iso_utc(ts: Column) -> Column:
    """Timestamp as ISO-8601 text in UTC with microseconds and a '+00:00' offset."""
    return F.date_format(ts, ISO_MICROS)


def parse_iso_utc(text: Column) -> Column:
    """Parse ISO-8601 date-time text into a timestamp.

    An offset converts the time to UTC; text without an offset is UTC. Text
    that is not an ISO-8601 date-time gives null (Spark's own casts would
    also accept words such as 'yesterday', which are not times).
    """
    # Seconds may be left out in ISO-8601; Spark's cast needs them.
    full = F.regexp_replace(F.upper(text), _NO_SECONDS, "$1:00$2")
    zoned = F.when(full.rlike(_HAS_ZONE), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def is_missing(col: Column, text: bool = True) -> Column:
    """Null, or for text exactly '' (no trimming)."""
    if not text:
        return col.isNull()
    return col.isNull() | (col == F.lit(""))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)
