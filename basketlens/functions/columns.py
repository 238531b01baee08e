"""Column expressions shared by the jobs. All are built-in Spark functions (JVM side,
inside whole-stage code generation); none is a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_uid(order_id: str | Column = "order_id", customer_id: str | Column = "customer_id") -> Column:
    """Order key: an order number may be shared by two customers, so an order is the
    (order_id, customer_id) pair, written ``<order_id>_<customer_id>``."""
    return F.concat_ws("_", col_(order_id), col_(customer_id).cast("string"))


def as_double(c: str | Column) -> Column:
    return col_(c).cast("double")


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` as double; null when the denominator is 0."""
    return F.try_divide(as_double(numerator) * F.lit(100.0), as_double(denominator))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def round_half_even(c: str | Column, scale: int = 0) -> Column:
    """Rounding with halves to the even neighbour (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(col_(c), scale)


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Rounding with halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(col_(c), scale)


def trim_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space, keep inner text and case."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def micros_of_day_start(d: str | Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC of a date."""
    return F.unix_date(col_(d)).cast("long") * F.lit(MICROS_PER_DAY)


def is_late(loaded_at: str | Column, order_date: str | Column, days: int = 7) -> Column:
    """A line is late when it was loaded more than ``days`` days after 00:00 UTC of its
    order date."""
    return F.unix_micros(col_(loaded_at)) > micros_of_day_start(order_date) + F.lit(days * MICROS_PER_DAY)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.date_diff(col_(end), col_(start)).cast("long")


def exact_round_percent(numerator: Column, denominator: Column, half_even: bool = True) -> Column:
    """``round(100 * numerator / denominator)`` to a whole number, in exact arithmetic.

    Inputs are integers or decimals with at most 4 decimal places (money). Both are
    scaled to integers, so a quotient that is exactly ``k + 0.5`` is recognised as such
    and never lost to floating point. ``half_even`` rounds halves to the even neighbour,
    otherwise away from zero. Null when the denominator is 0.
    """
    big = "decimal(38,0)"
    scale_up = F.lit(10_000).cast("decimal(5,0)")
    a = (numerator.cast("decimal(30,4)") * scale_up).cast(big)
    b = (denominator.cast("decimal(30,4)") * scale_up).cast(big)
    sign = F.signum(a) * F.signum(b)
    top = F.abs(a) * F.lit(100)
    bottom = F.abs(b)
    rem = F.pmod(top, bottom)
    quot = ((top - rem) / bottom).cast("long")
    twice = rem * 2
    if half_even:
        up = (twice > bottom) | ((twice == bottom) & (F.pmod(quot, F.lit(2)) == 1))
    else:
        up = twice >= bottom
    rounded = (quot + F.when(up, 1).otherwise(0)) * sign.cast("long")
    return F.when(b != 0, rounded.cast("long"))
