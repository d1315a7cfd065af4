"""Checks and summaries that draw on several tables, and forecasts learned from the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import audits, forecast
from eventlens.operators.ordered import plan_chunks
from eventlens.operators.ordered import rows_per_chunk as session_rows_per_chunk
from eventlens.operators.patterns import as_of_seconds
from eventlens.plans.logins import LOGINS_SQL, login_lines
from eventlens.plans.sensors import READINGS_SQL, readings, sensor_lines
from eventlens.plans.topics import json_readings
from eventlens.session import run_folder
from eventlens.sources.landed import read_table
from eventlens.sources.parse import with_login_fields, with_reading_fields
from eventlens.sources.topics import complete_json_readings, read_topic, with_reading_text_fields


def _file_audit_sql(source: str, table: str, rows: str) -> str:
    return f"""
    SELECT '{source}' AS source, path, count(*) AS lines, count(p.seq) AS valid,
      count(*) - count(p.seq) AS failed,
      count(*) FILTER (WHERE p.seq > first_seq) AS repeated,
      count(*) FILTER (WHERE event_time < highest - INTERVAL 2 SECOND) AS late,
      min(event_time) AS first_event, max(event_time) AS last_event
    FROM {table} l LEFT JOIN (
      SELECT r.seq, event_time, min(r.seq) OVER (PARTITION BY line) AS first_seq,
        max(event_time) OVER (ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
      FROM ({rows}) r JOIN {table} t ON r.seq = t.seq) p ON l.seq = p.seq
    GROUP BY path"""


LANDED_FILE_AUDIT_SQL = (_file_audit_sql("sensor", "sensor_lines", READINGS_SQL) + "\nUNION ALL"
                         + _file_audit_sql("login", "login_lines", LOGINS_SQL))


def landed_file_audit(spark: SparkSession, data_dir: str, delay: float = 2.0) -> DataFrame:
    """Per landed reading and login file: valid, failing, repeated and late lines, times covered."""
    def audited(source: str, lines: DataFrame, parse) -> DataFrame:
        chunking = plan_chunks(lines, "seq", session_rows_per_chunk(spark), total_rows=lines.count())
        return audits.landed_file_audit(parse(lines), chunking, delay).select(F.lit(source).alias("source"), "*")

    return audited("sensor", sensor_lines(spark, data_dir), with_reading_fields).unionByName(
        audited("login", login_lines(spark, data_dir), with_login_fields))


STORED_TEMPERATURE_AUDIT_SQL = f"""
WITH last AS (SELECT sensor_id, max(seq) AS last_seq, arg_max(temperature, seq) AS last_temperature
              FROM ({READINGS_SQL}) GROUP BY sensor_id)
SELECT coalesce(t.sensor, l.sensor_id) AS sensor, count(t.stored) AS table_rows, last_seq, last_temperature,
  max(abs(temps - last_temperature)) AS max_difference,
  CASE WHEN count(t.stored) = 0 THEN 'missing' WHEN last_seq IS NULL THEN 'unread'
       WHEN bool_and(coalesce(temps = last_temperature, false)) THEN 'current' ELSE 'stale' END AS status
FROM (SELECT *, 1 AS stored FROM temperatures) t FULL JOIN last l ON t.sensor = l.sensor_id
GROUP BY 1, last_seq, last_temperature
"""


def stored_temperature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sensors' stored temperatures are current, stale, missing or no longer read."""
    return audits.stored_value_audit(readings(spark, data_dir), read_table(spark, data_dir, "temperatures"))


def reading_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings of landed files, text topic and JSON topic as one table, repeated deliveries folded.

    The table is written to ``out_dir`` (default: a folder of this run) and read back.
    """
    folder = out_dir or run_folder(spark, "reading-history")
    decoded = complete_json_readings(json_readings(spark, data_dir)).select(
        F.col("SensorId").alias("sensor_id"), F.col("Timestamp").alias("timestamp"),
        F.col("Temperature").alias("temperature"))
    audits.merge_deliveries({
        "file": readings(spark, data_dir),
        "text": with_reading_text_fields(read_topic(spark, data_dir, "sensor-text")).filter("valid"),
        "json": decoded,
    }).write.parquet(folder)
    return spark.read.parquet(folder)


def hourly_temperature_forecast(spark: SparkSession, data_dir: str, split: str = "2021-03-03 00:00:00",
                                model_dir: str | None = None) -> DataFrame:
    """Each sensor's hourly mean from ``split`` (UTC) on, beside a forecast learned before it.

    The learned model is written to ``model_dir`` (default: a folder of this run); later hours can
    be forecast from it with ``forecast.forecast_hours``.
    """
    folder = model_dir or run_folder(spark, "daily-cycle-model")
    rows = readings(spark, data_dir).filter(F.col("event_time").isNotNull())
    start = as_of_seconds(split)
    forecast.learn_daily_cycle(rows.filter(F.col("timestamp") < start)).write.parquet(folder)
    # An hour that begins before the split is left out, also when it ends after it.
    first_hour = -(-start // forecast.HOUR) * forecast.HOUR
    measured = forecast.hourly_means(rows.filter(F.col("timestamp") >= first_hour))
    return forecast.forecast_hours(measured, spark.read.parquet(folder)).select(
        "sensor_id", F.timestamp_seconds("hour").alias("hour_start"), "actual", "predicted")
