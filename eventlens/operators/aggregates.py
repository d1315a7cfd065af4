"""Counts, running counts, running minima and count change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import space_tokens
from eventlens.operators.ordered import Chunking, Running, with_running


def line_tokens(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per line: ``seq`` and ``tokens``, the line split on single spaces."""
    return lines.select("seq", space_tokens(F.col(line)).alias("tokens"))


def word_occurrences(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token occurrence: ``seq``, 0-based ``pos`` and ``word``."""
    return lines.select("seq", F.posexplode(space_tokens(F.col(line))).alias("pos", "word"))


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each distinct word over all lines.

    A plain grouped count: Spark pre-aggregates inside each task before the shuffle, so a very
    common word sends one partial count per task, not one row per occurrence.
    """
    return (word_occurrences(lines, line).groupBy("word")
            .agg(F.count(F.lit(1)).alias("count")))


def running_word_count(lines: DataFrame, chunking: Chunking, line: str = "line") -> DataFrame:
    """For each token occurrence in (seq, pos) order, the word's count so far."""
    occ = word_occurrences(lines, line)
    out = with_running(occ, ["word"], ["seq", "pos"], chunking,
                       [Running("count", F.lit(1), "count")])
    return out.select("seq", "pos", "word", F.col("count").cast("bigint").alias("count"))


def group_count(df: DataFrame, key: str = "sensor_id", name: str = "cnt") -> DataFrame:
    """Rows per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def running_minimum(readings: DataFrame, chunking: Chunking, key: str = "sensor_id",
                    value: str = "temperature") -> DataFrame:
    """After every reading, the lowest value of its key so far in seq order."""
    out = with_running(readings, [key], ["seq"], chunking,
                       [Running("min_temperature", F.col(value), "min")])
    return out.select("seq", key, "min_temperature")


def running_minimum_with_times(readings: DataFrame, chunking: Chunking,
                               key: str = "sensor_id") -> DataFrame:
    """After every reading: the key's lowest temperature so far, the timestamp of its first
    reading, and the timestamp of the reading holding the minimum (earliest seq on ties).

    The minimum is taken over ``(temperature, seq)`` pairs, so equal minima keep the earlier
    arrival; doubles compare numerically, so -0.0 equals 0.0.
    """
    argmin = F.struct(F.col("temperature"), F.col("seq"), F.col("timestamp"))
    out = with_running(readings, [key], ["seq"], chunking, [
        Running("_argmin", argmin, "min"),
        Running("first_timestamp", F.col("timestamp"), "first"),
    ])
    return out.select("seq", key,
                      F.col("_argmin.temperature").alias("min_temperature"),
                      "first_timestamp",
                      F.col("_argmin.timestamp").alias("min_timestamp"))


def final_minimum(readings: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Per key: lowest temperature, first timestamp, and the timestamp of the lowest reading.

    One grouped aggregate with partial aggregation, so a hot key costs no more than others.
    """
    argmin = F.min(F.struct("temperature", "seq", "timestamp"))
    return (readings.groupBy(key)
            .agg(argmin.alias("_m"), F.min_by("timestamp", "seq").alias("first_timestamp"))
            .select(key, F.col("_m.temperature").alias("min_temperature"), "first_timestamp",
                    F.col("_m.timestamp").alias("min_timestamp")))


def count_changelog(readings: DataFrame, chunking: Chunking, key: str = "sensor_id",
                    only_adds: bool = False) -> DataFrame:
    """The per-key count as a retract-and-add change feed, one change pair per row.

    For the n-th row of a key in seq order: a retract of n-1 (step 0, when n > 1), then an
    add of n (step 1). With ``only_adds`` only the adds are kept.
    """
    ranked = with_running(readings, [key], ["seq"], chunking,
                          [Running("cnt", F.lit(1), "count")])
    if only_adds:
        return ranked.select("seq", key, F.col("cnt").cast("bigint").alias("cnt"))
    changes = F.array(
        F.struct(F.lit(0).alias("step"), F.lit(False).alias("is_add"),
                 (F.col("cnt") - 1).alias("cnt")),
        F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), F.col("cnt").alias("cnt")))
    return (ranked.select("seq", key, F.explode(changes).alias("c"))
            .filter(F.col("c.cnt") > 0)
            .select("seq", F.col("c.step").alias("step"), F.col("c.is_add").alias("is_add"),
                    key, F.col("c.cnt").cast("bigint").alias("cnt")))
