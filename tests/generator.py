"""Seeded generator of sensor readings of any size, as a table or a stream.

Values derive from a hash of (seed, row id), so they do not depend on partitioning or on how
often a task is retried.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _uniform(seed: int, salt: int, row: Column) -> Column:
    """A value in (0, 1) from the hash of (seed, salt, row)."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), row), F.lit(1 << 52))
    return (h.cast("double") + 0.5) / float(1 << 52)


def readings_from_ids(ids: DataFrame, seed: int = 0, keys: int = 10, prefix: str = "sensor_",
                      mean: float = 20.0, sd: float = 20.0, start_ms: int = 1_614_556_800_000,
                      interval_ms: int = 1000, max_disorder_s: int = 0,
                      id_col: str = "id") -> DataFrame:
    """Readings for rows of ``ids``: one key of ``keys``, a Gaussian temperature (Box-Muller)
    and a millisecond time that moves back by up to ``max_disorder_s`` whole seconds."""
    row = F.col(id_col)
    key = F.concat(F.lit(prefix), F.pmod(F.xxhash64(F.lit(seed), F.lit(1), row),
                                         F.lit(keys)).cast("string"))
    gauss = F.sqrt(-2.0 * F.log(_uniform(seed, 2, row))) * F.cos(
        2.0 * math.pi * _uniform(seed, 3, row))
    back = (F.pmod(F.xxhash64(F.lit(seed), F.lit(4), row), F.lit(max_disorder_s + 1))
            * 1000 if max_disorder_s else F.lit(0))
    ts = F.lit(start_ms) + row * F.lit(interval_ms) - back
    return ids.select(row.alias("seq"), key.alias("sensor_id"), ts.cast("bigint").alias("timestamp"),
                      (F.lit(mean) + F.lit(sd) * gauss).alias("temperature"))


def generate_readings(spark: SparkSession, rows: int, **kwargs) -> DataFrame:
    """A table of ``rows`` generated readings (see ``readings_from_ids``)."""
    return readings_from_ids(spark.range(rows), **kwargs)


def stream_readings(spark: SparkSession, rows_per_second: int = 1, **kwargs) -> DataFrame:
    """An unbounded stream of generated readings, paced by Spark's rate source."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return readings_from_ids(rate.withColumnRenamed("value", "id"), **kwargs)
