"""Text expressions: trimming, space tokenising and record formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a JVM String.trim() removes from both ends.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def control_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (space, tab, CR, ...).

    Spark's own ``trim`` removes only spaces; a no-break space (U+00A0) is kept by both.
    """
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def space_tokens(text: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty tokens, dropping trailing ones.

    An empty line gives ``['']`` and a line of only spaces gives ``[]``; tabs, no-break spaces
    and punctuation stay inside tokens.
    """
    stripped = F.rtrim(text, F.lit(" "))
    return (F.when((stripped == "") & (text != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def decimal_text(value: Column) -> Column:
    """The shortest decimal that reads back to the same double, always with a point (``30.0``), in
    E-notation below 1e-3 or from 1e7 in magnitude.

    The JVM's own text is longer than it has to be for a few doubles (2.0E23 comes out with 17
    digits). Where it has 16 or more, the value is rounded to 15, 16 and 17 digits, and the first of
    these that reads back is taken: a decimal of fewer digits is its own rounding to 15.
    """
    own = value.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_replace(own, "E.*", ""), r"^[-0.]+|[-.]", ""))
    shorter = F.lit(None).cast("string")
    for places in (16, 15, 14):
        tried = F.format_string(f"%.{places}e", value)
        shorter = F.when(tried.cast("double") == value, tried).otherwise(shorter)
    mantissa = F.regexp_replace(F.regexp_extract(shorter, r"^(-?[0-9]\.[0-9]+?)0*e", 1), r"\.$", ".0")
    exponent = F.regexp_extract(shorter, "e([-+][0-9]+)$", 1).cast("int")
    plain = F.regexp_extract(shorter.cast("decimal(38,20)").cast("string"), r"^(-?[0-9]+\.[0-9]+?)0*$", 1)
    inside = (F.abs(value) >= 1e-3) & (F.abs(value) < 1e7)
    short = F.when(inside, plain).otherwise(F.concat(mantissa, F.lit("E"), exponent.cast("string")))
    return F.when((digits >= 16) & shorter.isNotNull(), short).otherwise(own)


def reading_text(sensor_id: Column, timestamp: Column, temperature: Column) -> Column:
    """The text form of a reading: ``SensorReading(<id>,<timestamp>,<temperature>)``.

    The temperature is written as ``decimal_text``.
    """
    return F.concat(F.lit("SensorReading("), sensor_id, F.lit(","),
                    timestamp.cast("string"), F.lit(","),
                    decimal_text(temperature), F.lit(")"))


def clock_hms(ts: Column) -> Column:
    """A timestamp as ``HH:mm:ss`` in UTC, whatever the session time zone."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                           (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))
