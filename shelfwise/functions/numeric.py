"""Strict number parsing for text exported by operational systems.

Spark's casts accept things a data team does not want to accept (``5d``,
``NaN``, ``Infinity``), so text is matched against a plain-number pattern
first and only then cast. Everything stays a Catalyst expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_text

# Optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Plain decimal number with an optional exponent: 12, -1.5, .5, 3., 1e7, 2.5E-3.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer; NULL when malformed or out of range."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal number (optional exponent) as double; else NULL.

    The pattern admits no NaN spelling; a value beyond the double range
    (such as ``1e400``) would cast to an infinity and is refused.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def coerce_number(text: Column) -> Column:
    """Parse text such as `` 5000 `` or ``1e7`` as double; anything else is NULL.

    Surrounding white space is allowed, separators, currency signs, units and
    NaN are not.
    """
    return parse_decimal(strip_text(text.cast("string")))


def coerce_whole_int(text: Column) -> Column:
    """Parse text as a number and keep it only when whole and within int range."""
    value = coerce_number(text)
    whole = (value == F.floor(value)) & (value >= F.lit(_INT_MIN)) & (value <= F.lit(_INT_MAX))
    return F.when(whole, value.cast("int"))
