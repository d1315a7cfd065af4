"""Parsing landed lines into typed readings and logins, with a quarantine for the rest.

Both parsers are single ``select`` projections of built-in expressions, so they stay inside
whole-stage code generation and run before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import strict_decimal, strict_long
from eventlens.functions.text import control_trim
from eventlens.functions.times import epoch_seconds_to_time, epoch_to_time

READING_COLUMNS = ["seq", "sensor_id", "timestamp", "temperature", "event_time"]
LOGIN_COLUMNS = ["seq", "id", "username", "channel", "time", "event_time"]
QUARANTINE_COLUMNS = ["seq", "path", "line"]


def with_reading_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``sensor_id``, ``timestamp``, ``temperature``, ``event_time`` and ``valid``.

    A line is ``sensor_id,timestamp,temperature``: split on commas (at least three fields,
    later ones ignored), each field trimmed of characters up to U+0020, the timestamp a signed
    64-bit integer and the temperature a finite decimal. Case and inner characters are kept.
    ``event_time`` is null for a timestamp that no Spark time can hold; the reading stays valid.
    """
    fields = F.split(F.col(line_col), ",", -1)
    sensor_id = control_trim(F.get(fields, 0))
    ts_text = control_trim(F.get(fields, 1))
    temp_text = control_trim(F.get(fields, 2))
    parsed = lines.select(
        "*",
        F.when(F.size(fields) >= 3, sensor_id).alias("sensor_id"),
        strict_long(ts_text).alias("timestamp"),
        strict_decimal(temp_text).alias("temperature"))
    parsed = parsed.withColumn("event_time", epoch_seconds_to_time(F.col("timestamp")))
    return parsed.withColumn(
        "valid", F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
        & F.col("temperature").isNotNull())


def keep_where(parsed: DataFrame, condition: str, columns: list[str]) -> DataFrame:
    """Rows of ``parsed`` where ``condition`` holds, projected to ``columns``.

    A plain filter would be pushed below the parsing projection with every parsed field
    substituted into the condition, so each line would be split, matched and cast twice.
    Emitting a zero-or-one element array through ``inline`` keeps the parse in one
    projection, where shared sub-expressions are computed once per line.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return parsed.select(F.inline(F.when(F.expr(condition), F.array(row))))


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the lines that parse: seq, sensor_id, timestamp, temperature, event_time."""
    return keep_where(with_reading_fields(lines), "valid", READING_COLUMNS)


def reading_quarantine(lines: DataFrame) -> DataFrame:
    """The lines that do not parse as readings, with their seq and path."""
    return keep_where(with_reading_fields(lines), "NOT valid", QUARANTINE_COLUMNS)


def with_login_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``username``, ``channel``, ``time``, ``event_time`` and ``valid``.

    A line is ``id username channel time`` split on each single space with nothing trimmed, so
    a double space makes an empty field. At least four fields; later ones are ignored. The time
    must be a signed 64-bit integer written alone (a carriage return, '-' or 'null' fail)
    and is kept as written. ``event_time`` reads it as epoch seconds or, from 10^11 in magnitude, as
    milliseconds; it is null outside the years 1 to 9999, and the login stays valid.
    """
    fields = F.split(F.col(line_col), " ", -1)
    parsed = lines.select(
        "*",
        F.get(fields, 0).alias("id"),
        F.get(fields, 1).alias("username"),
        F.get(fields, 2).alias("channel"),
        strict_long(F.get(fields, 3)).alias("time"))
    parsed = parsed.withColumn("event_time", epoch_to_time(F.col("time")))
    return parsed.withColumn("valid", F.col("time").isNotNull())


def parse_logins(lines: DataFrame) -> DataFrame:
    """Typed logins of the lines that parse: seq, id, username, channel, time, event_time."""
    return keep_where(with_login_fields(lines), "valid", LOGIN_COLUMNS)


def login_quarantine(lines: DataFrame) -> DataFrame:
    """The login lines that do not parse, with their seq and path."""
    return keep_where(with_login_fields(lines), "NOT valid", QUARANTINE_COLUMNS)
