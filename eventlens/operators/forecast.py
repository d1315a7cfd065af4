"""Hourly temperature forecasts from each sensor's own daily cycle.

The model is one row per sensor: its mean temperature and the weights of a sine and a cosine
with a period of one day, fitted by least squares. All it needs are sums over a sensor's
readings, which Spark combines before the shuffle, so one busy sensor costs no more than others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = 86400
HOUR = 3600
# Added to the spread of sine and cosine, so that a sensor seen at few times of the day gets a
# nearly flat cycle instead of a wild one.
RIDGE = 0.1


def _cycle(seconds) -> tuple:
    angle = F.pmod(seconds, F.lit(DAY)) * (2 * math.pi / DAY)
    return F.sin(angle), F.cos(angle)


def learn_daily_cycle(readings: DataFrame, key: str = "sensor_id") -> DataFrame:
    """One row per sensor: level, weights of sine and cosine, and their means; ``n`` readings."""
    s, c = _cycle(F.col("timestamp"))
    rows = readings.select(key, F.col("temperature").alias("t"), s.alias("s"), c.alias("c"))
    n = F.count(F.lit(1))
    m = rows.groupBy(key).agg(
        n.alias("n"), F.avg("t").alias("level"), F.avg("s").alias("mean_sin"), F.avg("c").alias("mean_cos"),
        (F.var_pop("s") * n + RIDGE).alias("ss"), (F.var_pop("c") * n + RIDGE).alias("cc"),
        (F.covar_pop("s", "c") * n).alias("sc"), (F.covar_pop("s", "t") * n).alias("st"),
        (F.covar_pop("c", "t") * n).alias("ct"))
    det = F.col("ss") * F.col("cc") - F.col("sc") * F.col("sc")
    return m.select(key, "n", "level", "mean_sin", "mean_cos",
                    ((F.col("st") * F.col("cc") - F.col("ct") * F.col("sc")) / det).alias("sin_weight"),
                    ((F.col("ct") * F.col("ss") - F.col("st") * F.col("sc")) / det).alias("cos_weight"))


def forecast_hours(hours: DataFrame, model: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Add ``predicted`` to rows of ``key`` and ``hour`` (epoch seconds of the hour's start).

    A sensor that the model does not know gets the mean of all readings it was learned from, or 0
    where there were none.
    """
    overall = model.agg(F.sum(F.col("level") * F.col("n")) / F.sum("n")).first()[0] or 0.0
    s, c = _cycle(F.col("hour") + HOUR // 2)
    own = (F.col("level") + F.col("sin_weight") * (s - F.col("mean_sin"))
           + F.col("cos_weight") * (c - F.col("mean_cos")))
    return hours.join(model, key, "left").select(
        *hours.columns, F.coalesce(own, F.lit(overall)).alias("predicted"))


def hourly_means(readings: DataFrame, key: str = "sensor_id") -> DataFrame:
    """Mean temperature per sensor and hour: ``key``, ``hour`` (epoch seconds), ``actual``."""
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(HOUR))
    return readings.groupBy(key, hour.alias("hour")).agg(F.avg("temperature").alias("actual"))
