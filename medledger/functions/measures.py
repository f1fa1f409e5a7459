"""Numeric coercions of ledger measures.

Spark runs with ANSI mode on, where a plain cast of an out-of-range value
raises.  ``try_cast`` turns such values into null instead, and a cast from a
decimal to an integer type truncates toward zero, which is what the reports
want: 2.9 pieces is 2, -3.9 is -3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_int(c: Column) -> Column:
    """Truncate toward zero to a 32-bit integer; null when null or out of range."""
    return c.try_cast("int")


def trunc_long(c: Column) -> Column:
    """Truncate toward zero to a 64-bit integer; null when null or out of range."""
    return c.try_cast("bigint")


def negate_int(c: Column) -> Column:
    """Negate an integer column, null on overflow instead of wrapping."""
    return F.try_subtract(F.lit(0), c)


def signed(c: Column, negate: Column) -> Column:
    """``-c`` where ``negate`` holds, else ``c``."""
    return F.when(negate, negate_int(c)).otherwise(c)


def text_to_double(text: Column) -> Column:
    """Decimal or exponent form as a double; null for all else, such as ``12D``, ``1f`` and ``NaN``, which a cast takes."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def text_to_int(text: Column) -> Column:
    """Text cell read as a double, then cut toward zero to INT; null when malformed or out of range."""
    return text_to_double(text).try_cast("int")


def text_to_long(text: Column) -> Column:
    """Text cell read as a double, then cut toward zero to BIGINT; null when malformed or out of range."""
    return text_to_double(text).try_cast("bigint")


def text_to_money(text: Column) -> Column:
    """Text cell to DECIMAL(19,4), rounded half up; exponent forms are accepted."""
    return (text.try_cast("decimal(38,18)")).try_cast("decimal(19,4)")
