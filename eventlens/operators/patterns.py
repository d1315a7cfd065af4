"""Event-sequence patterns: rising triples and repeat logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ordered import (
    DEFAULT_ROWS_PER_CHUNK,
    Chunking,
    plan_chunks,
    with_predecessors,
)


def rising_sequence(readings: DataFrame, chunking: Chunking, within: int = 2,
                    scope: str = "global", key: str = "sensor_id") -> DataFrame:
    """Three consecutive readings of one sensor, each warmer than the last, spanning less than
    ``within`` seconds. Matches may overlap.

    Order is (event time, seq). With ``scope="global"`` the readings of all sensors form one
    sequence, so another sensor's reading in between breaks a match; with ``scope="key"`` each
    sensor is its own sequence. The global sequence is still cut into time chunks, with the
    last two readings of each chunk carried into the next. ``chunking`` must be over
    ``timestamp``. Output: seq1, seq2, seq3 and the sensor, timestamp and temperature of the
    third reading.
    """
    keys = [] if scope == "global" else [key]
    payload = ["seq", key, "timestamp", "temperature"]
    d = with_predecessors(readings, keys, ["timestamp", "seq"], chunking, payload, 2)
    p1, p2 = F.col("prev1"), F.col("prev2")
    cond = ((p2[key] == p1[key]) & (p1[key] == F.col(key))
            & (p2["temperature"] < p1["temperature"]) & (p1["temperature"] < F.col("temperature"))
            & (F.try_subtract("timestamp", p2["timestamp"]) < within))
    return d.filter(cond).select(p2["seq"].alias("seq1"), p1["seq"].alias("seq2"),
                                 F.col("seq").alias("seq3"), key, "timestamp", "temperature")


def as_of_seconds(as_of: str) -> int:
    """A UTC date-time text (``YYYY-MM-DD HH:MM:SS``) as epoch seconds."""
    import datetime as dt

    return int(dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc).timestamp())


def as_of_time(as_of: str):
    """``as_of`` (UTC) as a timestamp column, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(as_of_seconds(as_of)))


def login_cutoff(as_of: str):
    """The start of the recent period: ``as_of`` truncated to the hour, minus six hours."""
    hour = as_of_seconds(as_of) // 3600 * 3600
    return F.timestamp_seconds(F.lit(hour - 6 * 3600))


def login_pairs(logins: DataFrame, as_of: str,
                rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, key: str = "id") -> DataFrame:
    """Each recent login with the same user's next login before ``as_of``: key, first_seq,
    first_event and next_event (timestamps).

    A login L qualifies when its event time is after the cutoff (``login_cutoff``) and the
    user's next login N in (event time, seq) order is before ``as_of``; nothing else limits
    the gap, so three such logins give two pairs. Logins before the cutoff or from ``as_of`` on can
    be neither L nor N, so they are filtered first, which Spark pushes toward the scan.

    The "next login" is the predecessor in reversed order, so the reversed time is chunked.
    """
    inside = (F.col("event_time") > login_cutoff(as_of)) & (F.col("event_time") < as_of_time(as_of))
    recent = logins.filter(inside).select(
        key, "seq", "event_time", (-F.unix_micros("event_time")).alias("_rtime"), (-F.col("seq")).alias("_rseq"))
    chunking = plan_chunks(recent, "_rtime", rows_per_chunk)
    d = with_predecessors(recent, [key], ["_rtime", "_rseq"], chunking, ["event_time"], 1, prefix="next")
    return (d.filter(F.col("next1.event_time").isNotNull())
            .select(key, F.col("seq").alias("first_seq"), F.col("event_time").alias("first_event"),
                    F.col("next1.event_time").alias("next_event")))


def repeat_login(logins: DataFrame, as_of: str,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, key: str = "id") -> DataFrame:
    """``login_pairs`` with both event times in whole epoch seconds, rounded down."""
    return in_seconds(login_pairs(logins, as_of, rows_per_chunk, key))


def in_seconds(pairs: DataFrame) -> DataFrame:
    """Pairs of logins with ``first_time`` and ``next_time`` in epoch seconds for their timestamps."""
    return (pairs.withColumns({"first_time": F.unix_seconds("first_event"), "next_time": F.unix_seconds("next_event")})
            .drop("first_event", "next_event"))


def channel_switches(logins: DataFrame, within: int = 300, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                     total_rows: int | None = None, key: str = "id") -> DataFrame:
    """Consecutive logins of one user through different channels, less than ``within`` seconds apart.

    Order is (event time, seq); other users' logins in between do not matter, and pairs may
    overlap. Logins without an event time take no part. ``total_rows`` may give an upper bound of
    the rows, which saves counting them.
    """
    timed = logins.filter(F.col("event_time").isNotNull()).withColumn("_micros", F.unix_micros("event_time"))
    chunking = plan_chunks(timed, "_micros", rows_per_chunk, total_rows)
    d = with_predecessors(timed, [key], ["_micros", "seq"], chunking, ["seq", "channel", "_micros", "event_time"], 1)
    first = F.col("prev1")
    switched = (first["channel"] != F.col("channel")) & (F.col("_micros") - first["_micros"] < within * 1_000_000)
    return d.filter(switched).select(
        key, first["seq"].alias("first_seq"), F.col("seq").alias("next_seq"),
        first["channel"].alias("first_channel"), F.col("channel").alias("next_channel"),
        first["event_time"].alias("first_time"), F.col("event_time").alias("next_time"))


def describe_rising(matches: DataFrame) -> DataFrame:
    """Add ``message``: a line of text naming the sensor and its three rising readings."""
    return matches.withColumn("message", F.format_string(
        "%s rose three times in a row (readings %d, %d, %d) to %s at %d", F.col("sensor_id"),
        F.col("seq1"), F.col("seq2"), F.col("seq3"), F.col("temperature").cast("string"),
        F.col("timestamp")))


def describe_repeat_login(pairs: DataFrame) -> DataFrame:
    """Add ``message``: the user and the times of the two logins."""
    return pairs.withColumn("message", F.format_string(
        "%s logged in at %d and again at %d", F.col("id"), F.col("first_time"),
        F.col("next_time")))
