"""Audits of landed files and stored values, and the merging of deliveries from several sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.times import epoch_milliseconds
from eventlens.operators.lateness import lateness_audit
from eventlens.operators.ordered import Chunking


def landed_file_audit(parsed: DataFrame, chunking: Chunking, delay: float = 2.0) -> DataFrame:
    """Per file: its lines, how many are valid, failing, repeated or late, and the times covered.

    ``parsed`` holds every landed line with ``seq``, ``path``, ``line``, ``event_time`` and
    ``valid``. A valid line is repeated when its exact text arrived before, in any file; it is
    late when its event time is more than ``delay`` seconds behind the highest one before it.

    First deliveries are counted by grouping on the text, so repeats of one line, however many,
    are combined before the shuffle.
    """
    valid = F.col("valid")
    times = parsed.select("seq", "path", "valid", F.when(valid, F.col("event_time")).alias("event_time"))
    files = lateness_audit(times, chunking, delay).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(valid).alias("valid"),
        F.count_if("is_late").alias("late"), F.lit(0).cast("bigint").alias("first_deliveries"),
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"))
    firsts = (parsed.filter(valid).groupBy("line").agg(F.min_by("path", "seq").alias("path"))
              .groupBy("path").agg(F.count(F.lit(1)).alias("first_deliveries")))
    both = files.unionByName(firsts, allowMissingColumns=True).groupBy("path").agg(
        *[F.sum(c).alias(c) for c in ("lines", "valid", "late", "first_deliveries")],
        F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))
    return both.select("path", "lines", "valid", (F.col("lines") - F.col("valid")).alias("failed"),
                       (F.col("valid") - F.col("first_deliveries")).alias("repeated"), "late",
                       "first_event", "last_event")


def stored_value_audit(readings: DataFrame, stored: DataFrame, key: str = "sensor",
                       value: str = "temps") -> DataFrame:
    """Compare a table of last known temperatures with each sensor's last reading (highest seq).

    ``status`` is ``missing`` (read, not stored), ``unread`` (stored, not read), ``current`` (every
    stored row equals the last reading) or ``stale``. Both sides shrink to one row per sensor
    before they are joined. The largest difference lies at the lowest or the highest stored value.
    """
    last = readings.groupBy(F.col("sensor_id").alias("_read")).agg(
        F.max("seq").alias("last_seq"), F.max_by("temperature", "seq").alias("last_temperature"))
    rows = stored.groupBy(key).agg(
        F.count(F.lit(1)).alias("table_rows"), F.count(value).alias("_known"),
        F.min(value).alias("_low"), F.max(value).alias("_high"))
    low, high, reading = F.col("_low"), F.col("_high"), F.col("last_temperature")
    d = rows.join(last, rows[key] == last["_read"], "full_outer")
    status = (F.when(F.col("table_rows").isNull(), "missing").when(F.col("last_seq").isNull(), "unread")
              .when((F.col("_known") == F.col("table_rows")) & (low == reading) & (high == reading), "current")
              .otherwise("stale"))
    return d.select(F.coalesce(key, "_read").alias(key),
                    F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
                    "last_seq", "last_temperature",
                    F.greatest(F.abs(low - reading), F.abs(high - reading)).alias("max_difference"),
                    status.alias("status"))


def merge_deliveries(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct reading over all ``sources``, with its deliveries counted per source.

    Each source has ``sensor_id``, ``timestamp`` and ``temperature``; its count is the column
    ``<name>_copies``. Temperatures compare as doubles, so -0.0 equals 0.0.
    """
    merged = None
    for name, rows in sources.items():
        part = rows.select("sensor_id", epoch_milliseconds(F.col("timestamp")).alias("event_ms"),
                           (F.col("temperature") + F.lit(0.0)).alias("temperature"),
                           F.lit(name).alias("_source"))
        merged = part if merged is None else merged.unionByName(part)
    return merged.groupBy("sensor_id", "event_ms", "temperature").agg(
        *[F.count_if(F.col("_source") == name).alias(f"{name}_copies") for name in sources])
