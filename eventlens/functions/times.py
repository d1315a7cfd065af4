"""Epoch values as timestamps, whatever unit they were written in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch seconds that a microsecond timestamp can hold.
MAX_EPOCH_SECONDS = 9_223_372_036_854
# Epoch values of at least this magnitude are taken as milliseconds, smaller ones as seconds.
MILLISECONDS_FROM = 100_000_000_000
# The years 1 to 9999 in epoch milliseconds.
FIRST_MILLISECOND, LAST_MILLISECOND = -62_135_596_800_000, 253_402_300_799_999


def epoch_seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds as a UTC timestamp; null when the value is outside the timestamp range."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


def epoch_milliseconds(value: Column) -> Column:
    """An epoch value in seconds or milliseconds, told apart by size, in milliseconds."""
    seconds = value.between(-MILLISECONDS_FROM + 1, MILLISECONDS_FROM - 1)
    return F.when(seconds, value * 1000).otherwise(value)


def epoch_to_time(value: Column) -> Column:
    """An epoch value in seconds or milliseconds as a UTC timestamp; null outside the years 1 to 9999."""
    milliseconds = epoch_milliseconds(value)
    return F.when(milliseconds.between(FIRST_MILLISECOND, LAST_MILLISECOND), F.timestamp_millis(milliseconds))
