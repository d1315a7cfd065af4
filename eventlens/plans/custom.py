"""Example jobs built on caller-supplied functions (``eventlens.operators.custom``)."""

from __future__ import annotations

from math import inf

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import custom
from eventlens.operators.ordered import plan_chunks
from eventlens.plans.sensors import readings, seq_chunks
from eventlens.plans.streams import stream_readings
from eventlens.plans.text import text_lines
from eventlens.session import job_folder, ship_code
from eventlens.streaming.keyed import Context, KeyedProcess, keyed_process

WINDOW_SUMMARY_SCHEMA = ("sensor_id string, window_start timestamp, window_end timestamp, "
                         "readings bigint, spread double, rising_steps bigint")


def window_summary(rows: custom.Rows) -> custom.Rows:
    """A window function: count, max-min spread and number of rises in seq order."""
    count = rises = 0
    lowest, highest, last = inf, -inf, inf
    for row in rows:
        value = row.temperature
        count += 1
        rises += value > last
        lowest, highest, last = min(lowest, value), max(highest, value), value
    yield row.sensor_id, row.window_start, row.window_end, count, highest - lowest, rises


def custom_window_function(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """A caller's function applied to all readings of each sensor's five-second window."""
    return custom.window_apply(readings(spark, data_dir), ["sensor_id"], size, window_summary,
                               WINDOW_SUMMARY_SCHEMA)


class RiseTimer(KeyedProcess):
    """A rise sets a timer ``duration`` seconds ahead unless one is set, a non-rise clears it, and a
    timer that fires is an alert."""

    def __init__(self, duration: int):
        self.duration = duration

    def on_row(self, row: tuple, context: Context) -> None:
        previous = context.state.get("previous", 0.0)
        if row.temperature <= previous:
            context.clear_timers()
        elif previous != 0 and not context.timers:
            context.set_timer(row.timestamp + self.duration)
        context.state["previous"] = row.temperature

    def on_timer(self, time: int, context: Context) -> list[tuple]:
        return [(context.key, time)]


def custom_keyed_process(spark: SparkSession, data_dir: str, duration: int = 2,
                         run_dir: str | None = None) -> DataFrame:
    """A caller's per-sensor process with state and event-time timers, run on a stream.

    A sensor that falls silent in the middle of a rise is alerted too, once the watermark has passed
    its timer. Called again with the same ``run_dir``, it continues with the stored timers.
    """
    run = run_dir or job_folder(spark, "custom_keyed_process", data_dir, duration)
    return keyed_process(stream_readings(spark, data_dir), "sensor_id", RiseTimer(duration),
                         "sensor_id string, alert_time bigint", run)


def to_fahrenheit(celsius: pd.Series) -> pd.Series:
    return celsius * 9.0 / 5.0 + 32.0


def hottest(acc: tuple, row: tuple) -> tuple:
    """Pairwise reduce: keep the hotter reading (the earlier one on ties), count readings."""
    (t1, s1, n1), (t2, s2, n2) = acc, row
    best = (t1, s1) if (t1, -s1) >= (t2, -s2) else (t2, s2)
    return (*best, n1 + n2)


def custom_row_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller functions over readings and text lines.

    Readings are mapped to Fahrenheit (map), kept when their sensor is in a list loaded once
    per task (filter with setup), and reduced per sensor to the hottest reading (pairwise
    reduce). Text lines are flat-mapped to their capitalised words, counted by pairwise sum.
    Output: source, key, count, value (the hottest Fahrenheit reading of a sensor; null for
    words), hottest_seq.
    """
    ship_code(spark)
    r = readings(spark, data_dir).select(
        "sensor_id", "seq", custom.map_column(to_fahrenheit, "double", "temperature").alias("fahrenheit"))
    r = custom.filter_with_setup(
        r, open_fn=lambda: ("sensor_",),
        predicate=lambda prefixes, b: b["sensor_id"].str.startswith(prefixes))
    r = r.select("sensor_id", "seq", "fahrenheit", F.lit(1).cast("bigint").alias("n"))
    hot = custom.reduce_by_key(r, "sensor_id", ["seq"], ["fahrenheit", "seq", "n"], hottest,
                               seq_chunks(spark, data_dir))

    def capitalised(batch: pd.DataFrame) -> pd.DataFrame:
        found = [(seq, word) for seq, line in zip(batch["seq"], batch["line"]) if isinstance(line, str)
                 for word in line.split(" ") if word[:1].isupper()]
        return pd.DataFrame(found, columns=["seq", "word"]).assign(n=1)

    lines = text_lines(spark, data_dir).select("seq", "line")
    words = custom.flat_map(lines, capitalised, "seq bigint, word string, n bigint")
    counted = custom.reduce_by_key(words, "word", ["seq"], ["n"], lambda a, b: (a[0] + b[0],),
                                   plan_chunks(lines, "seq"))
    return (hot.select(F.lit("readings").alias("source"), F.col("sensor_id").alias("key"),
                       F.col("n").alias("count"), F.col("fahrenheit").alias("value"),
                       F.col("seq").alias("hottest_seq"))
            .unionByName(counted.select(F.lit("text").alias("source"),
                                        F.col("word").alias("key"), F.col("n").alias("count"),
                                        F.lit(None).cast("double").alias("value"),
                                        F.lit(None).cast("bigint").alias("hottest_seq"))))

