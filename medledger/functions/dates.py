"""Date keys and report bounds as column expressions.

Months move with ``add_months``, which keeps the day of month and clamps it to
the target month's length (31 August minus one month is 31 July, 31 October
minus one month is 30 September).  All bounds are functions of an as-of date
column; nothing reads the clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from medledger.functions.measures import text_to_double

# Earliest and latest day numbers (days since 1970-01-01) of years 0001 to 9999.
MIN_EPOCH_DAY = -719162
MAX_EPOCH_DAY = 2932896


def ymd(d: Column) -> Column:
    """Day as yyyy-MM-dd text."""
    return F.date_format(d, "yyyy-MM-dd")


def ym(d: Column) -> Column:
    """Month as yyyy-MM text."""
    return F.date_format(d, "yyyy-MM")


def ym_compact(d: Column) -> Column:
    """Month as yyyyMM text."""
    return F.date_format(d, "yyyyMM")


def previous_ym(d: Column) -> Column:
    """Previous calendar month as yyyy-MM (January gives the previous year's 12)."""
    return F.date_format(F.add_months(F.trunc(d, "MM"), -1), "yyyy-MM")


def month_start(d: Column) -> Column:
    return F.trunc(d, "MM")


def month_end(d: Column) -> Column:
    return F.last_day(d)


def lookback_start(d: Column) -> Column:
    """First day of d's month, three months back."""
    return F.add_months(F.trunc(d, "MM"), -3)


def lookback_end(d: Column) -> Column:
    """d's month end moved one month back (a September date gives 30 August)."""
    return F.add_months(F.last_day(d), -1)


def slow_start(d: Column) -> Column:
    """44 days before d's month end, then one month back."""
    return F.add_months(F.date_sub(F.last_day(d), 44), -1)


def expiry_limit(d: Column) -> Column:
    """d's month end plus day-of-month(d) days, then five months on."""
    return F.add_months(F.date_add(F.last_day(d), F.dayofmonth(d)), 5)


def three_month_start(d: Column) -> Column:
    """The day before d moved two months back, as yyyy-MM."""
    return F.date_format(F.add_months(F.date_sub(d, 1), -2), "yyyy-MM")


def epoch_days_to_date(text: Column) -> Column:
    """Days since 1970 sent as text (``18000`` or ``18000.0``) to a date.

    Any fraction is cut toward zero.  Text that is no number, the text ``null``
    and days outside years 0001-9999 give null.
    """
    days = text_to_double(text)
    whole = F.when(
        (days >= F.lit(MIN_EPOCH_DAY)) & (days < F.lit(MAX_EPOCH_DAY + 1)),
        days.try_cast("int"),
    )
    return F.date_from_unix_date(whole)
