"""Stream jobs: landed files and topics read as streams, run to the end of available input.

Each job keeps its progress, state and output in ``run_dir`` and returns the output read back as
a table. Called again with the same folder, it reads only files that landed since and returns the
complete result. The session setting ``eventlens.runFolder`` does the same for all jobs; without
either, every call starts anew in a folder below ``spark.checkpoint.dir``. Arrival-order jobs carry a small table from batch to batch
(``eventlens.streaming.carried``); watermark jobs land the rows their per-row watermark
keeps (``eventlens.streaming.lateness``) and compute windows, sessions and patterns over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import epoch_seconds_to_time
from eventlens.operators import aggregates, alerts, patterns, users, windows
from eventlens.operators.ordered import plan_chunks
from eventlens.plans.logins import DEFAULT_AS_OF
from eventlens.plans.sensors import READINGS_SQL
from eventlens.session import job_folder
from eventlens.sinks.jdbc import Database, latest_per_key, upsert_jdbc
from eventlens.sinks.topics import json_value, round_robin
from eventlens.sources.landed import stream_lines
from eventlens.sources.parse import (
    READING_COLUMNS,
    parse_logins,
    parse_readings,
    reading_quarantine,
    with_login_fields,
)
from eventlens.sources.topics import (
    complete_json_readings,
    decode_json_readings,
    stream_topic,
    value_text,
    with_reading_text_fields,
)
from eventlens.streaming import carried, stateful
from eventlens.streaming.lateness import land_on_time, not_emitted, read_landed_stream
from eventlens.streaming.runner import batch_path, run_batches, run_to_folder, write_batch


def stream_readings(spark: SparkSession, data_dir: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Landed reading files as a stream of typed readings."""
    return parse_readings(stream_lines(spark, data_dir, "sensor_lines", files_per_batch))


def stream_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_logins(stream_lines(spark, data_dir, "login_lines"))


# ---------------------------------------------------------------- ingestion

def ingest_text_topic(spark: SparkSession, data_dir: str, topic: str = "sensor-text", run_dir: str | None = None) -> DataFrame:
    """Land one topic's messages as text, resuming from the stored position."""
    run = run_dir or job_folder(spark, "ingest_text_topic", data_dir, topic)
    messages = stream_topic(spark, data_dir, topic).select(
        "topic", "partition", "offset", "timestamp", value_text().alias("value"))
    run_to_folder(messages, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def ingest_readings_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Parse a stream of landed lines; land valid readings and quarantined lines per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(parse_readings(batch), f"{out_dir}/readings", batch_id)
        write_batch(reading_quarantine(batch), f"{out_dir}/quarantine", batch_id)

    run_batches(stream, handle, checkpoint)


# What a stopped ingestion repeats at most.
INGEST_BYTES_PER_BATCH = 1 << 30


def resume_after_stop(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Checkpointed ingestion of landed reading files; restarts neither lose nor repeat rows."""
    run = run_dir or job_folder(spark, "resume_after_stop", data_dir)
    ingest_readings_stream(stream_lines(spark, data_dir, "sensor_lines", bytes_per_batch=INGEST_BYTES_PER_BATCH),
                           run, f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/readings").select(*READING_COLUMNS)


def sensor_text_topic_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Parse text-form sensor messages into readings; quarantine those that do not parse."""
    run = run_dir or job_folder(spark, "sensor_text_topic_ingest", data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = with_reading_text_fields(batch).persist()
        write_batch(parsed.filter("valid").select("partition", "offset", "sensor_id",
                                                  "timestamp", "temperature"),
                    f"{run}/readings", batch_id)
        write_batch(parsed.filter(~F.col("valid")).select(
            "partition", "offset", value_text().alias("value")), f"{run}/quarantine", batch_id)
        parsed.unpersist()

    run_batches(stream_topic(spark, data_dir, "sensor-text"), handle, f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/readings").select(
        "partition", "offset", "sensor_id", "timestamp", "temperature")


def json_topic_filter_copy(spark: SparkSession, data_dir: str, sensor: str = "sensor_3",
                           partitions: int = 4, run_dir: str | None = None) -> DataFrame:
    """Copy one sensor's JSON readings to an output topic, spread round-robin over its
    ``partitions``; the rotation continues across micro-batches."""
    run = run_dir or job_folder(spark, "json_topic_filter_copy", data_dir, sensor, partitions)
    out, sent = f"{run}/topic", f"{run}/_sent"
    decoded = decode_json_readings(stream_topic(spark, data_dir, "sensor-json")).filter(
        F.col("SensorId") == F.lit(sensor))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        base = 0
        if batch_id > 0:
            base = session.read.parquet(batch_path(sent, batch_id - 1)).first()["sent"]
        rows = batch.select(F.col("partition").alias("src_partition"),
                            F.col("offset").alias("src_offset"), "SensorId", "Timestamp",
                            "Temperature").withColumn(
            "value", json_value(["SensorId", "Timestamp", "Temperature"])).persist()
        chunking = plan_chunks(rows, "src_offset")
        placed = round_robin(rows, partitions, chunking, ["src_offset", "src_partition"], base)
        write_batch(placed, out, batch_id)
        write_batch(session.createDataFrame([(base + rows.count(),)], "sent bigint"), sent,
                    batch_id)
        rows.unpersist()

    run_batches(decoded, handle, f"{run}/checkpoint")
    return spark.read.parquet(out).select("src_partition", "src_offset", "SensorId",
                                          "Timestamp", "Temperature", "value")


def _hourly_users(logins: DataFrame, run: str) -> DataFrame:
    """The stream lands distinct (hour, user) pairs per batch; the count per hour runs over them."""
    pairs = logins.select(F.window("event_time", "3600 seconds").end.alias("window_end"), "id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.distinct(), f"{run}/pairs", batch_id)

    run_batches(pairs, handle, f"{run}/checkpoint")
    return (logins.sparkSession.read.parquet(f"{run}/pairs").groupBy("window_end")
            .agg(F.count_distinct("id").alias("users")))


def login_topic_hourly_users(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct users per hour from login lines carried by a topic, whose times are epoch seconds."""
    lines = stream_topic(spark, data_dir, "login-lines").withColumn("line", value_text())
    logins = with_login_fields(lines).filter("valid").withColumn("event_time", epoch_seconds_to_time(F.col("time")))
    return _hourly_users(logins,
                         run_dir or job_folder(spark, "login_topic_hourly_users", data_dir))


def login_file_hourly_users(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct users per hour from landed login files, read as a stream."""
    return _hourly_users(stream_logins(spark, data_dir),
                         run_dir or job_folder(spark, "login_file_hourly_users", data_dir))


# ---------------------------------------------------------------- per-key state

def stream_jump_alert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts from a stream of landed readings, carrying each sensor's last reading."""
    run = run_dir or job_folder(spark, "stream_jump_alert", data_dir)
    fold = carried.recalling_fold(lambda rows: alerts.jump_alert(rows, plan_chunks(rows, "seq")),
                                  [carried.last_reading])
    return carried.run_folded(stream_readings(spark, data_dir), fold, run)[0]


def stream_running_minimum(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each sensor's running minimum, one row per arriving reading."""
    run = run_dir or job_folder(spark, "stream_running_minimum", data_dir)
    fold = carried.recalling_fold(lambda rows: aggregates.running_minimum(rows, plan_chunks(rows, "seq")),
                                  [carried.lowest_reading])
    return carried.run_folded(stream_readings(spark, data_dir), fold, run)[0]


def stream_running_minimum_with_times(spark: SparkSession, data_dir: str,
                                      run_dir: str | None = None) -> DataFrame:
    """Per arriving reading: its sensor's minimum so far, the minimum's timestamp and the first one."""
    run = run_dir or job_folder(spark, "stream_running_minimum_with_times", data_dir)
    fold = carried.recalling_fold(
        lambda rows: aggregates.running_minimum_with_times(rows, plan_chunks(rows, "seq")),
        [carried.first_reading, carried.lowest_reading])
    return carried.run_folded(stream_readings(spark, data_dir), fold, run)[0]


def stream_running_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """For each word occurrence, as its line arrives, that word's count so far."""
    run = run_dir or job_folder(spark, "stream_running_word_count", data_dir)
    return carried.run_folded(stream_lines(spark, data_dir, "text_lines"), carried.word_count_fold, run)[0]


def stream_table_select(spark: SparkSession, data_dir: str, sensor: str = "sensor_1",
                        view: str = "readings_stream", run_dir: str | None = None) -> DataFrame:
    """A stream of readings registered as a view, queried in SQL, its rows appended as they arrive."""
    run = run_dir or job_folder(spark, "stream_table_select", data_dir, sensor)
    stream_readings(spark, data_dir).createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT seq, sensor_id, temperature FROM {view} WHERE sensor_id = :sensor",
                         args={"sensor": sensor})
    run_to_folder(selected, f"{run}/out", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out")


def stream_count_window_minimum(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The ten-reading minimum of each sensor, emitted as every tenth reading arrives."""
    run = run_dir or job_folder(spark, "stream_count_window_minimum", data_dir)
    return carried.run_folded(stream_readings(spark, data_dir), carried.count_window_fold(10, 10), run)[0]


def stream_sensor_row_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-sensor counts kept by a streaming aggregate; changed sensors are emitted per batch
    and the final state is each sensor's last emitted count."""
    run = run_dir or job_folder(spark, "stream_sensor_row_counts", data_dir)
    counts = stream_readings(spark, data_dir).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("cnt"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{run}/updates", batch_id)

    run_batches(counts, handle, f"{run}/checkpoint", output_mode="update")
    updates = spark.read.parquet(f"{run}/updates")
    return updates.groupBy("sensor_id").agg(F.max_by("cnt", "batch").alias("cnt"))


def topic_jump_alerts_to_topic(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Jump alerts from the JSON sensor topic, published as JSON messages."""
    run = run_dir or job_folder(spark, "topic_jump_alerts_to_topic", data_dir)
    decoded = complete_json_readings(decode_json_readings(
        stream_topic(spark, data_dir, "sensor-json"))).select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        F.unix_micros("append_time").alias("arrived"), F.col("SensorId").alias("sensor_id"),
        F.col("Temperature").alias("temperature"))
    find = carried.message_jump_fold(["arrived", "src_partition", "src_offset"])

    def publish(batch: DataFrame, last: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        found, left = find(batch, last)
        return found.drop("arrived").withColumn("value", json_value(["sensor_id", "previous", "current"])), left

    return carried.run_folded(decoded, publish, run)[0]


def stream_latest_temperatures(spark: SparkSession, data_dir: str, database: Database, table: str = "temperatures",
                               run_dir: str | None = None, files_per_batch: int | None = None) -> None:
    """Keep the caller's database table at each sensor's last reading as files land.

    Each micro-batch is merged once: its number is stored in the same transaction, so a batch that
    is repeated after a restart does not undo a newer one.
    """
    run = run_dir or job_folder(spark, "stream_latest_temperatures", data_dir, database.url, table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_jdbc(latest_per_key(batch, "sensor_id", "temperature", F.col("seq")), database, table, batch_id=batch_id)

    run_batches(stream_readings(spark, data_dir, files_per_batch), handle, f"{run}/checkpoint")


# ---------------------------------------------------------------- watermarks

READINGS_SCHEMA = ("seq bigint, sensor_id string, timestamp bigint, temperature double, "
                   "event_time timestamp")


def _window_counts(stream: DataFrame, run: str, delay: float, size: int = 5) -> DataFrame:
    """Count, minimum and maximum per sensor and window, from totals carried for open windows.

    Every window is written once, when the watermark reaches its end; at the end of the input the
    open ones are added from the carried totals.
    """
    closed, left, _ = carried.run_event_time(stream, carried.correction_fold(size, 0), run, delay)
    rows = closed.select("sensor_id", "start", "cnt", "low", "high").unionByName(
        left.select("sensor_id", "start", "cnt", "low", "high"))
    return rows.select("sensor_id", F.timestamp_seconds("start").alias("window_start"),
                       F.timestamp_seconds(F.col("start") + size).alias("window_end"), "cnt",
                       F.col("low").alias("min_temperature"), F.col("high").alias("max_temperature"))


def stream_tumbling_window_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Five-second window counts of readings kept by a 2 s watermark, each window emitted once."""
    return _window_counts(stream_readings(spark, data_dir),
                          run_dir or job_folder(spark, "stream_tumbling_window_counts", data_dir), 2.0)


def stream_ascending_window_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Five-second window counts with a watermark that assumes ordered input (no delay)."""
    return _window_counts(stream_readings(spark, data_dir),
                          run_dir or job_folder(spark, "stream_ascending_window_counts", data_dir), 0.0)


def stream_window_contents(spark: SparkSession, data_dir: str, size: int = 5,
                           run_dir: str | None = None) -> DataFrame:
    """Each sensor's kept readings per window, bounds as clock times."""
    def contents(rows: DataFrame) -> DataFrame:
        return windows.window_contents(rows, ["sensor_id"], size)

    run = run_dir or job_folder(spark, "stream_window_contents", data_dir, size)
    closed, left, _ = carried.run_event_time(stream_readings(spark, data_dir),
                                             carried.window_fold(size, contents), run, 2.0)
    return closed.unionByName(contents(left))


def stream_session_window_stats(spark: SparkSession, data_dir: str, gap: int = 5,
                                run_dir: str | None = None) -> DataFrame:
    """Sessions of readings not behind a 2 s watermark, each emitted once it can no longer grow."""
    stats = windows.temperature_stats(with_sum=False)
    run = run_dir or job_folder(spark, "stream_session_window_stats", data_dir, gap)
    closed, left, _ = carried.run_event_time(stream_readings(spark, data_dir),
                                             carried.session_fold(gap, stats), run, 2.0)
    return closed.unionByName(windows.session_window_stats(left, ["sensor_id"], gap, aggs=stats))


def stream_sustained_rise_alert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Sustained-rise alerts over readings not behind a 2 s watermark.

    A second stream keeps per-sensor state and event-time timers over the kept readings and
    emits each alert once the watermark passes its timer. At the end of the input the timers
    still pending (and readings the watermark has not reached) are settled from the kept rows.
    """
    run = run_dir or job_folder(spark, "stream_sustained_rise_alert", data_dir)
    kept_dir = land_on_time(spark, stream_readings(spark, data_dir), run, f"{run}/checkpoint",
                            delay=2.0)
    fired = stateful.sustained_rise_alerts(
        read_landed_stream(spark, kept_dir, READINGS_SCHEMA), 2, 2.0)
    run_to_folder(fired, f"{run}/alerts", f"{run}/checkpoint-alerts")
    emitted = spark.read.parquet(f"{run}/alerts")
    kept = spark.read.parquet(kept_dir)
    complete = alerts.sustained_rise_alert(kept, plan_chunks(kept, "timestamp"), 2)
    return emitted.unionByName(
        not_emitted(complete, emitted, ["sensor_id", "alert_time"]))


def stream_rising_sequence(spark: SparkSession, data_dir: str, within: int = 2,
                           run_dir: str | None = None) -> DataFrame:
    """The unkeyed rising triple over readings not behind a 2 s watermark."""
    run = run_dir or job_folder(spark, "stream_rising_sequence", data_dir, within)
    found, left, watermark = carried.run_event_time(stream_readings(spark, data_dir),
                                                    carried.rising_fold(within), run, 2.0)
    last = patterns.rising_sequence(left, plan_chunks(left, "timestamp"), within)
    return found.unionByName(last.filter(F.col("timestamp") >= F.lit(watermark)))


def stream_repeat_login(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        run_dir: str | None = None) -> DataFrame:
    """Repeat logins over logins not behind a 2 s watermark."""
    run = run_dir or job_folder(spark, "stream_repeat_login", data_dir, as_of)
    paired, left, watermark = carried.run_event_time(stream_logins(spark, data_dir),
                                                     carried.repeat_login_fold(as_of), run, 2.0)
    last = patterns.login_pairs(left, as_of).filter(F.unix_micros("next_event") / 1_000_000 >= F.lit(watermark))
    return paired.unionByName(patterns.in_seconds(last))


def stream_hourly_distinct_users(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Distinct users per hour over logins whose hour had not closed at arrival.

    Only distinct users of open hours are carried from batch to batch.
    """
    def user_hours(logins: DataFrame) -> DataFrame:
        return logins.select("id", F.window("event_time", "3600 seconds").start.alias("event_time")).distinct()

    run = run_dir or job_folder(spark, "stream_hourly_distinct_users", data_dir)
    closed, left, _ = carried.run_event_time(
        stream_logins(spark, data_dir), carried.window_fold(3600, users.distinct_users, user_hours), run, 2.0)
    return closed.unionByName(users.distinct_users(left))


_WATERMARKED_SQL = f"""WITH arrived AS (
  SELECT *, max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm
  FROM ({READINGS_SQL}) WHERE event_time IS NOT NULL)"""

SENSOR_SILENCE_ALERT_SQL = _WATERMARKED_SQL + """
SELECT sensor_id, last_time, last_time + INTERVAL 10 MINUTE AS alert_time
FROM (SELECT *, lead(last_time) OVER (PARTITION BY sensor_id ORDER BY last_time) AS following
      FROM (SELECT DISTINCT sensor_id, event_time AS last_time FROM arrived
            WHERE wm IS NULL OR "timestamp" >= wm))
WHERE coalesce(following, (SELECT max(event_time) - INTERVAL 2 SECOND FROM arrived))
      > last_time + INTERVAL 10 MINUTE"""

LATE_WINDOW_CORRECTIONS_SQL = _WATERMARKED_SQL + """,
placed AS (SELECT *, "timestamp" // 5 * 5 AS start FROM arrived),
closed AS (SELECT sensor_id, start, count(*) AS cnt, min(temperature) AS low, max(temperature) AS high
           FROM placed WHERE wm IS NULL OR start + 5 > wm GROUP BY ALL),
late AS (SELECT sensor_id, start, seq, count(*) OVER w AS n, min(temperature) OVER w AS low,
           max(temperature) OVER w AS high
         FROM placed WHERE start + 5 <= wm AND wm < start + 65
         WINDOW w AS (PARTITION BY sensor_id, start ORDER BY seq))
SELECT sensor_id, make_timestamp(start * 1000000) AS window_start,
  make_timestamp((start + 5) * 1000000) AS window_end, revision, late_seq, cnt,
  low AS min_temperature, high AS max_temperature
FROM (SELECT sensor_id, start, 0 AS revision, NULL::BIGINT AS late_seq, cnt, low, high FROM closed
      UNION ALL
      SELECT l.sensor_id, l.start, n - CASE WHEN c.cnt IS NULL THEN 1 ELSE 0 END, seq,
        n + coalesce(c.cnt, 0), least(l.low, c.low), greatest(l.high, c.high)
      FROM late l LEFT JOIN closed c ON l.sensor_id = c.sensor_id AND l.start = c.start)"""


def sensor_silence_alert(spark: SparkSession, data_dir: str, timeout: int = 600,
                         run_dir: str | None = None) -> DataFrame:
    """Sensors that sent no reading for longer than ``timeout`` seconds, on a 2 s watermark.

    An alert is written once the watermark passes the timeout, also for a sensor that never reports
    again. Silences that a reading of the last two seconds ended are added from the carried table.
    """
    run = run_dir or job_folder(spark, "sensor_silence_alert", data_dir, timeout)
    alerted, left, _ = carried.run_event_time(stream_readings(spark, data_dir), carried.silence_fold(timeout),
                                           run, 2.0)
    ended = left.filter(F.col("following") - F.col("last") > timeout).select("sensor_id", "last")
    return alerted.unionByName(ended).select(
        "sensor_id", F.timestamp_seconds("last").alias("last_time"),
        F.timestamp_seconds(F.col("last") + timeout).alias("alert_time"))


def late_window_corrections(spark: SparkSession, data_dir: str, size: int = 5, lateness: int = 60,
                            run_dir: str | None = None) -> DataFrame:
    """Counts per sensor and window, emitted when it closes and again for each reading that is late
    by less than ``lateness`` seconds. Windows still open at the end of the input close then."""
    run = run_dir or job_folder(spark, "late_window_corrections", data_dir, size, lateness)
    emitted, left, _ = carried.run_event_time(stream_readings(spark, data_dir),
                                           carried.correction_fold(size, lateness), run, 2.0)
    still_open = left.filter("revisions = 0").select(
        "sensor_id", "start", F.lit(0).cast("bigint").alias("revision"),
        F.lit(None).cast("bigint").alias("late_seq"), "cnt", "low", "high")
    return emitted.unionByName(still_open).select(
        "sensor_id", F.timestamp_seconds("start").alias("window_start"),
        F.timestamp_seconds(F.col("start") + size).alias("window_end"), "revision", "late_seq", "cnt",
        F.col("low").alias("min_temperature"), F.col("high").alias("max_temperature"))
