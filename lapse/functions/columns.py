"""Column expressions: exact rounded rates, calendar months, labels and elapsed time.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator, denominator, digits: int = 2, scale: int = 100) -> Column:
    """``scale * numerator / denominator`` rounded half up to ``digits`` places, as double.

    Computed with exact integer arithmetic on whole numbers:
    ``floor((2 * 10^digits * scale * a + b) / (2 * b)) / 10^digits``, so 0.125 rounds
    to 0.13 whatever the binary value of the quotient. Null when the denominator is
    0 or null.
    """
    a = _col(numerator).cast(_EXACT)
    b = _col(denominator).cast(_EXACT)
    unit = 10 ** digits
    x = a * F.lit(2 * unit * scale).cast(_EXACT) + b
    y = b * F.lit(2).cast(_EXACT)
    # x - (x mod y) is an exact multiple of y, so this division has no rounding.
    quotient = ((x - F.pmod(x, y)) / y).cast("long")
    return F.when(b != 0, quotient.cast("double") / F.lit(float(unit)))


def month_start(ts) -> Column:
    """First instant (00:00:00) of the calendar month of a zone-less timestamp."""
    return F.trunc(_col(ts), "month").cast("timestamp_ntz")


def months_apart(later, earlier) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later`` (31 Jan to 1 Feb is 1)."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def cohort_label_padded(ts) -> Column:
    """English month name padded to nine characters, a space and the year: 'May       2022'."""
    t = _col(ts)
    return F.concat(F.rpad(F.date_format(t, "MMMM"), 9, " "), F.lit(" "),
                    F.date_format(t, "yyyy"))


def cohort_label(ts) -> Column:
    """Unpadded month label: 'March 2022'."""
    return F.date_format(_col(ts), "MMMM yyyy")


def cutoff(snapshot: Column, days) -> Column:
    """``snapshot`` minus ``days`` 24-hour days."""
    return snapshot - F.make_dt_interval(F.lit(days) if isinstance(days, int) else days)


def _second_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("decimal(12,6)") + F.extract(
        F.lit("SECOND"), ts)


def elapsed_seconds(start, end) -> Column:
    """Exact seconds (with fraction) between two zone-less timestamps.

    Built from the calendar-day difference and the time of day, so the session time
    zone never enters: a zoned difference would gain or lose an hour across a
    daylight-saving change.
    """
    a, b = _col(start), _col(end)
    days = F.datediff(F.to_date(b), F.to_date(a)).cast("decimal(20,6)")
    return days * F.lit(86400) + _second_of_day(b) - _second_of_day(a)


def whole_days(start, end) -> Column:
    """Whole 24-hour periods elapsed from ``start`` to ``end`` (not calendar dates)."""
    return F.floor(elapsed_seconds(start, end) / F.lit(86400)).cast("long")


def whole_seconds(start, end) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``."""
    return F.floor(elapsed_seconds(start, end)).cast("long")


def line_amount(price="price", freight="freight_value") -> Column:
    """Spend of one item line: price plus freight (null if either is null)."""
    return _col(price) + _col(freight)
