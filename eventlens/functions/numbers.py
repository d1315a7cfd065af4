"""Strict number parsing: text becomes a number only when it is written exactly as one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (the very end of the text): Java's $ would also accept a trailing line
# break such as a carriage return.
# An optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal with optional point and optional exponent ("5", "-0.5", ".5",
# "5.", "1.5e3"). Words such as NaN or Infinity, hex and type suffixes are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strict_long(text: Column) -> Column:
    """``text`` as a 64-bit integer, or null unless it is a signed integer that fits.

    The cast runs first: text it rejects never reaches the pattern, and the pattern then
    refuses what the cast alone would accept (surrounding blanks, for instance).
    """
    value = text.try_cast("bigint")
    return F.when(value.isNotNull() & text.rlike(INTEGER_PATTERN), value)


def strict_decimal(text: Column) -> Column:
    """``text`` as a finite double, or null unless it is a plain decimal number.

    ``abs(value) < inf`` is false for NaN and for infinities (an overflowing exponent), and
    null when the cast fails; the value is referenced once more only when it is returned.
    """
    value = text.try_cast("double")
    return F.when((F.abs(value) < F.lit(float("inf"))) & text.rlike(DECIMAL_PATTERN), value)
