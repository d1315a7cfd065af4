"""Sensor jobs over landed reading files (table ``sensor_lines``).

Every job parses the landed lines the same way (``eventlens.sources.parse``), then applies
one operator. Each function takes a session and the folder holding the tables and returns a
DataFrame; ``*_SQL`` constants state the same results in plain SQL over the raw tables, as
a cross-check of the distributed versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import run_folder
from eventlens.sinks.files import write_labelled, written, written_apart
from eventlens.operators import aggregates, alerts, lateness, patterns, routing, windows
from eventlens.operators.ordered import Chunking, plan_chunks, planning_sample
from eventlens.operators.ordered import rows_per_chunk as session_rows_per_chunk
from eventlens.sources.landed import read_lines
from eventlens.sources.parse import parse_readings, reading_quarantine

READING_FIELDS = ["seq", "sensor_id", "timestamp", "temperature"]


def sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "sensor_lines")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every landed line that parses."""
    return parse_readings(sensor_lines(spark, data_dir))


def ordered_readings(spark: SparkSession, data_dir: str, plan) -> tuple[DataFrame, Chunking]:
    """Readings for an order-dependent operator, with their chunks (``seq_chunks`` or ``time_chunks``).

    Such an operator reads its input several times when it spans several chunks, so the parsed
    readings are then written once, in a folder of this run.
    """
    chunking = plan(spark, data_dir)
    rows = readings(spark, data_dir)
    return (rows if chunking.single else written(rows, "ordered-readings")), chunking


def seq_chunks(spark: SparkSession, data_dir: str,
               rows_per_chunk: int | None = None) -> Chunking:
    """Chunks of arrival order, planned from the raw lines.

    The line count comes from parquet metadata; only a table larger than one chunk costs a
    scan of its ``seq`` column.
    """
    lines = sensor_lines(spark, data_dir)
    size = rows_per_chunk or session_rows_per_chunk(spark)
    return plan_chunks(lines, "seq", size, total_rows=lines.count())


def time_chunks(spark: SparkSession, data_dir: str,
                rows_per_chunk: int | None = None) -> Chunking:
    """Chunks of event seconds, for operators ordered by event time.

    Sized by the line count; where the event times lie is read from a sample of parsed lines.
    """
    lines = sensor_lines(spark, data_dir)
    size = rows_per_chunk or session_rows_per_chunk(spark)
    return plan_chunks(lines, "timestamp", size, total_rows=lines.count(),
                       sample=parse_readings(planning_sample(lines, size)), ties="seq")


# Readings in SQL: the same parsing rules, for cross-checks.
READINGS_SQL = r"""
SELECT seq, sensor_id, ts AS "timestamp", temperature, make_timestamp(ts * 1000000) AS event_time
FROM (
  SELECT seq, f1 AS sensor_id,
    CASE WHEN regexp_full_match(f2, '[+-]?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS ts,
    CASE WHEN regexp_full_match(f3, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f3 AS DOUBLE) END AS temperature
  FROM (
    SELECT seq,
      regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
      regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
      regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
    FROM (SELECT seq, string_split(line, ',') AS parts FROM sensor_lines)
    WHERE len(parts) >= 3
  )
)
WHERE ts IS NOT NULL AND temperature IS NOT NULL AND isfinite(temperature)
"""


def _with_readings(body: str) -> str:
    return f"WITH readings AS ({READINGS_SQL})\n{body}"


# ---------------------------------------------------------------- ingest

INGEST_SENSOR_LINES_SQL = _with_readings("SELECT * FROM readings")


def ingest_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings in arrival order: seq, sensor_id, timestamp, temperature, event_time.

    Readings and quarantined lines are landed as two tables of this run; the first is returned.
    """
    paths = ingest_sensor_files(spark, data_dir, run_folder(spark, "ingest-sensor-lines"))
    return spark.read.parquet(paths["readings"])


def ingest_sensor_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Land parsed readings and quarantined lines as two parquet tables under ``out_dir``.

    Each table is written in a pass of its own, so no task holds more than it is writing. Valid plus
    quarantined lines account for every input line because both follow one ``valid`` flag.
    """
    paths = {"readings": f"{out_dir}/readings", "quarantine": f"{out_dir}/quarantine"}
    lines = sensor_lines(spark, data_dir)
    parse_readings(lines).write.parquet(paths["readings"])
    reading_quarantine(lines).write.parquet(paths["quarantine"])
    return paths


# ---------------------------------------------------------------- filters and routes

FILTER_ONE_SENSOR_SQL = _with_readings(
    """SELECT seq, sensor_id, "timestamp", temperature FROM readings
    WHERE sensor_id = 'sensor_3'""")


def filter_one_sensor(spark: SparkSession, data_dir: str, sensor: str = "sensor_3") -> DataFrame:
    """Readings of one sensor, matched exactly."""
    return routing.filter_key(readings(spark, data_dir), sensor).select(*READING_FIELDS)


SENSOR_TABLE_SELECT_SQL = _with_readings(
    "SELECT seq, sensor_id, temperature FROM readings WHERE sensor_id = 'sensor_1'")


def sensor_table_select(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                        view: str = "readings") -> DataFrame:
    """Readings registered as a view and queried with a projection and a filter in SQL."""
    readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT seq, sensor_id, temperature FROM {view} WHERE sensor_id = :sensor",
                     args={"sensor": sensor})


def routed(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    return routing.tag_routes(readings(spark, data_dir), threshold).select(
        *READING_FIELDS, "route", "tags")


ROUTE_BY_TEMPERATURE_SQL = _with_readings(
    """SELECT seq, sensor_id, "timestamp", temperature,
      CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route,
      [CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END] AS tags
    FROM readings""")


def route_by_temperature(spark: SparkSession, data_dir: str,
                         threshold: float = 30.0) -> DataFrame:
    """Every reading tagged high (above ``threshold``) or low.

    The high selection and the one of all readings are also written, each under its label.
    """
    write_routes(spark, data_dir, run_folder(spark, "route-by-temperature"), threshold)
    return routed(spark, data_dir, threshold)


def write_routes(spark: SparkSession, data_dir: str, out_dir: str,
                 threshold: float = 30.0) -> None:
    """Write the 'high' selection and the 'all' selection as labelled outputs in one pass.

    Each reading is written once per label it belongs to, partitioned by ``label``.
    """
    tagged = routed(spark, data_dir, threshold)
    selections = routing.fan_out(tagged, {
        "high": F.arrays_overlap("tags", F.array(F.lit("high"))),
        "all": F.arrays_overlap("tags", F.array(F.lit("high"), F.lit("low"))),
    }, column="label")
    write_labelled(selections, out_dir, "label")


UNION_ROUTES_SQL = _with_readings(
    """SELECT seq, sensor_id, "timestamp", temperature, 'high' AS route FROM readings
    WHERE temperature > 30
    UNION ALL
    SELECT seq, sensor_id, "timestamp", temperature, 'low' AS route FROM readings
    WHERE NOT temperature > 30""")


def union_routes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """The high and low selections merged back into one, duplicates kept.

    Written as one pass that sends each reading to every selection holding it, rather than a
    union of two filtered reads of the same files.
    """
    tagged = routed(spark, data_dir, threshold)
    merged = routing.fan_out(tagged, {
        "high": F.arrays_overlap("tags", F.array(F.lit("high"))),
        "low": F.arrays_overlap("tags", F.array(F.lit("low"))),
    }, column="_selection")
    return merged.select(*READING_FIELDS, "route")


CONNECT_ROUTES_SQL = _with_readings(
    """SELECT 'high' AS side, seq, sensor_id, "timestamp", temperature FROM readings
    WHERE temperature > 30
    UNION ALL
    SELECT 'all' AS side, seq, sensor_id, "timestamp", temperature FROM readings""")


def connect_routes(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """The high and the all selections carried together, each row marked with its side."""
    tagged = routed(spark, data_dir, threshold)
    return routing.fan_out(tagged, {
        "high": F.arrays_overlap("tags", F.array(F.lit("high"))),
        "all": F.arrays_overlap("tags", F.array(F.lit("high"), F.lit("low"))),
    }).select("side", *READING_FIELDS)


FREEZING_SIDE_OUTPUT_SQL = _with_readings(
    """SELECT seq, sensor_id, "timestamp", temperature,
      CASE WHEN temperature > 32 THEN 'side' ELSE 'main' END AS output FROM readings""")


def freezing_side_output(spark: SparkSession, data_dir: str,
                         threshold: float = 32.0) -> DataFrame:
    """Readings above ``threshold`` go to the side output, all others to the main one."""
    r = readings(spark, data_dir)
    return written_apart(routing.side_output(r, F.col("temperature") > threshold).select(
        *READING_FIELDS, "output"), "freezing-side-output")


# ---------------------------------------------------------------- counts and minima

SENSOR_ROW_COUNTS_SQL = _with_readings(
    "SELECT sensor_id, count(*) AS cnt FROM readings GROUP BY sensor_id")


def sensor_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor, as a grouped SQL query."""
    return spark.sql("SELECT sensor_id, count(1) AS cnt FROM {r} GROUP BY sensor_id",
                     r=readings(spark, data_dir))


SENSOR_COUNT_UPSERTS_SQL = _with_readings(
    """SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS cnt
    FROM readings""")


def sensor_count_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its rank among its sensor's readings: the adds of the change feed."""
    return aggregates.count_changelog(*ordered_readings(spark, data_dir, seq_chunks),
                                      only_adds=True)


SENSOR_COUNT_CHANGELOG_SQL = _with_readings(
    """SELECT seq, step, is_add, sensor_id, cnt FROM (
      SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n
      FROM readings),
    LATERAL (SELECT 0 AS step, false AS is_add, n - 1 AS cnt WHERE n > 1
             UNION ALL SELECT 1, true, n)""")


def sensor_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor counts as a retract-and-add change feed, one pair per reading."""
    return aggregates.count_changelog(*ordered_readings(spark, data_dir, seq_chunks))


RUNNING_MINIMUM_SQL = _with_readings(
    """SELECT seq, sensor_id,
      min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_temperature
    FROM readings""")


def running_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading, its sensor's lowest temperature so far."""
    return aggregates.running_minimum(*ordered_readings(spark, data_dir, seq_chunks))


SENSOR_RUNNING_MINIMUM_SQL = _with_readings(
    """SELECT seq, sensor_id, m.temperature AS min_temperature,
      first_value("timestamp") OVER (PARTITION BY sensor_id ORDER BY seq) AS first_timestamp,
      m."timestamp" AS min_timestamp
    FROM (SELECT *, min({'temperature': temperature, 'seq': seq, 'timestamp': "timestamp"})
            OVER (PARTITION BY sensor_id ORDER BY seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m FROM readings)""")


def sensor_running_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading: lowest temperature so far, first timestamp, timestamp of the minimum."""
    return aggregates.running_minimum_with_times(*ordered_readings(spark, data_dir, seq_chunks))


FINAL_MINIMUM_PER_SENSOR_SQL = _with_readings(
    """SELECT sensor_id, min(temperature) AS min_temperature,
      arg_min("timestamp", seq) AS first_timestamp,
      arg_min("timestamp", {'t': temperature, 's': seq}) AS min_timestamp
    FROM readings GROUP BY sensor_id""")


def final_minimum_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: lowest temperature, first timestamp, and timestamp of the lowest reading."""
    return aggregates.final_minimum(readings(spark, data_dir))


COUNT_WINDOW_MINIMUM_SQL = _with_readings(
    """SELECT sensor_id, (n - 1) // 10 + 1 AS window_index, max(seq) AS last_seq,
      min(temperature) AS min_temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS n FROM readings)
    GROUP BY sensor_id, (n - 1) // 10 + 1 HAVING count(*) = 10""")


def count_window_minimum(spark: SparkSession, data_dir: str, size: int = 10,
                         slide: int = 10) -> DataFrame:
    """Every ``slide`` readings of a sensor, the minimum of its last ``size`` readings."""
    return windows.count_window_minimum(*ordered_readings(spark, data_dir, seq_chunks),
                                        size, slide)


# ---------------------------------------------------------------- alerts and patterns

def _jump_sql(condition: str) -> str:
    return _with_readings(
        f"""SELECT seq, sensor_id, previous, temperature AS current FROM (
          SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
          FROM readings)
        WHERE previous IS NOT NULL AND previous <> 0 AND {condition}""")


JUMP_ALERT_SQL = _jump_sql("abs(previous - temperature) > 10")
UPWARD_JUMP_ALERT_SQL = _jump_sql("temperature - abs(previous) > 10")


def jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings more than ``threshold`` away from their sensor's previous reading."""
    return alerts.jump_alert(*ordered_readings(spark, data_dir, seq_chunks), threshold)


def upward_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings exceeding the absolute previous reading by more than ``threshold``."""
    return alerts.jump_alert(*ordered_readings(spark, data_dir, seq_chunks), threshold,
                             upward=True)


HOURLY_JUMP_ALERT_COUNTS_SQL = _with_readings(
    """SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
      time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
      count(*) AS alerts
    FROM (SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous
          FROM readings)
    WHERE previous IS NOT NULL AND previous <> 0 AND abs(previous - temperature) > 10
    GROUP BY ALL""")


def hourly_jump_alert_counts(spark: SparkSession, data_dir: str,
                             threshold: float = 10.0) -> DataFrame:
    """Jump alerts counted per sensor and hour of the alerting reading."""
    found = alerts.jump_alert(*ordered_readings(spark, data_dir, seq_chunks), threshold,
                              keep=["event_time"])
    return windows.time_window_stats(found, ["sensor_id"], 3600,
                                     aggs=[F.count(F.lit(1)).alias("alerts")])


def sustained_rise_alert(spark: SparkSession, data_dir: str, duration: int = 2) -> DataFrame:
    """Alert times of per-sensor rise timers of ``duration`` seconds (event-time order)."""
    return alerts.sustained_rise_alert(*ordered_readings(spark, data_dir, time_chunks),
                                       duration)


_RISING_SQL = _with_readings(
    """SELECT seq1, seq2, seq3, sensor_id, "timestamp", temperature FROM (
      SELECT seq AS seq3, sensor_id, "timestamp", temperature,
        lag(seq, 1) OVER w AS seq2, lag(seq, 2) OVER w AS seq1,
        lag(sensor_id, 1) OVER w AS s2, lag(sensor_id, 2) OVER w AS s1,
        lag(temperature, 1) OVER w AS t2, lag(temperature, 2) OVER w AS t1,
        lag("timestamp", 2) OVER w AS ts1
      FROM readings WINDOW w AS (PARTITION BY {partition} ORDER BY "timestamp", seq))
    WHERE s1 = s2 AND s2 = sensor_id AND t1 < t2 AND t2 < temperature
      AND "timestamp" - ts1 < 2""")
RISING_SEQUENCE_SQL = _RISING_SQL.replace("PARTITION BY {partition} ", "")
RISING_SEQUENCE_BY_SENSOR_SQL = _RISING_SQL.replace("{partition}", "sensor_id")


def rising_sequence(spark: SparkSession, data_dir: str, within: int = 2) -> DataFrame:
    """Three adjacent readings of one sensor rising within ``within`` seconds, across all
    sensors' readings in event-time order."""
    return patterns.rising_sequence(*ordered_readings(spark, data_dir, time_chunks),
                                    within, scope="global")


def rising_sequence_by_sensor(spark: SparkSession, data_dir: str, within: int = 2) -> DataFrame:
    """Three consecutive readings of a sensor rising within ``within`` seconds."""
    return patterns.rising_sequence(*ordered_readings(spark, data_dir, time_chunks),
                                    within, scope="key")


# ---------------------------------------------------------------- windows

def _window_sql(size: int, slide: int) -> str:
    return _with_readings(
        f"""SELECT sensor_id, make_timestamp(ws * 1000000) AS window_start,
          make_timestamp((ws + {size}) * 1000000) AS window_end, count(*) AS cnt,
          min(temperature) AS min_temperature, max(temperature) AS max_temperature,
          sum(temperature) AS sum_temperature
        FROM (SELECT *, unnest(generate_series(
                ("timestamp" // {slide}) * {slide} - {size} + {slide},
                ("timestamp" // {slide}) * {slide}, {slide})) AS ws FROM readings)
        GROUP BY sensor_id, ws""")


TUMBLING_WINDOW_STATS_SQL = _window_sql(5, 5)
SLIDING_WINDOW_STATS_SQL = _window_sql(10, 5)


def tumbling_window_stats(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Count, min, max and sum of each sensor's readings per ``size``-second window."""
    return windows.time_window_stats(readings(spark, data_dir), ["sensor_id"], size)


def sliding_window_stats(spark: SparkSession, data_dir: str, size: int = 10,
                         slide: int = 5) -> DataFrame:
    """The same statistics over ``size``-second windows advancing every ``slide`` seconds."""
    return windows.time_window_stats(readings(spark, data_dir), ["sensor_id"], size, slide)


SESSION_WINDOW_STATS_SQL = _with_readings(
    """SELECT sensor_id, min(event_time) AS window_start,
      max(event_time) + INTERVAL 5 SECOND AS window_end, count(*) AS cnt,
      min(temperature) AS min_temperature, max(temperature) AS max_temperature,
      sum(temperature) AS sum_temperature
    FROM (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY "timestamp", seq) AS sid
          FROM (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (
                  PARTITION BY sensor_id ORDER BY "timestamp", seq) <= 5 THEN 0 ELSE 1 END AS brk
                FROM readings))
    GROUP BY sensor_id, sid""")


def session_window_stats(spark: SparkSession, data_dir: str, gap: int = 5) -> DataFrame:
    """Count, min, max and sum of each sensor's bursts separated by more than ``gap`` seconds."""
    rows, chunking = ordered_readings(spark, data_dir, time_chunks)
    return windows.session_window_stats(rows, ["sensor_id"], gap, chunking=chunking)


def window_contents(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Each sensor's readings per ``size``-second window, with the bounds as clock times."""
    return windows.window_contents(readings(spark, data_dir), ["sensor_id"], size)


# ---------------------------------------------------------------- lateness

LATENESS_AUDIT_SQL = _with_readings(
    """SELECT seq, sensor_id, event_time, watermark,
      coalesce(event_time < watermark, false) AS is_late
    FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING) - INTERVAL 2 SECOND
                    AS watermark FROM readings)""")


def lateness_audit(spark: SparkSession, data_dir: str, delay: float = 2.0) -> DataFrame:
    """Each reading with the watermark in force at its arrival and whether it was late."""
    return lateness.lateness_audit(*ordered_readings(spark, data_dir, seq_chunks),
                                   delay).select("seq", "sensor_id", "event_time", "watermark",
                                                 "is_late")


MARKER_LATENESS_AUDIT_SQL = _with_readings(
    """SELECT seq, sensor_id, event_time, watermark,
      coalesce(event_time < watermark, false) AS is_late
    FROM (SELECT *, max(pub) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING) AS watermark
          FROM (SELECT *, CASE WHEN sensor_id = 'sensor_3' THEN max(event_time) OVER (
                  ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                  - INTERVAL 2 SECOND END AS pub FROM readings))""")


def marker_lateness_audit(spark: SparkSession, data_dir: str, marker: str = "sensor_3",
                          delay: float = 2.0) -> DataFrame:
    """Lateness against a watermark that only the marker sensor's readings advance."""
    return lateness.marker_lateness_audit(
        *ordered_readings(spark, data_dir, seq_chunks), marker, delay).select(
        "seq", "sensor_id", "event_time", "watermark", "is_late")


LATE_READINGS_SIDE_OUTPUT_SQL = _with_readings(
    """SELECT seq, sensor_id, "timestamp", temperature,
      CASE WHEN coalesce(event_time < watermark, false) THEN 'late' ELSE 'on_time' END AS output
    FROM (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING) - INTERVAL 2 SECOND
                    AS watermark FROM readings)""")


def late_readings_side_output(spark: SparkSession, data_dir: str,
                              delay: float = 2.0) -> DataFrame:
    """Each reading goes to the late output or to the on-time output."""
    audited = lateness.lateness_audit(*ordered_readings(spark, data_dir, seq_chunks),
                                      delay)
    return written_apart(routing.side_output(audited, F.col("is_late"), main="on_time", side="late")
                         .select(*READING_FIELDS, "output"), "late-readings")
