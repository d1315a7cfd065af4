"""A key holding a third of all rows is spread over many chunks, and results stay exact."""

from pyspark.sql import functions as F

from eventlens.operators import windows
from eventlens.operators.ordered import plan_chunks, with_chunk
from tests.generator import generate_readings
from eventlens.sources.topics import kafka_source_options
from tests.helpers import spark_rows

ROWS, PER_CHUNK = 30_000, 1_000


def skewed(spark):
    """Generated readings where sensor_hot holds a third of the rows (made up for the test)."""
    base = generate_readings(spark, ROWS, seed=5, keys=50, interval_ms=1000)
    hot = F.when(F.col("seq") % 3 == 0, F.lit("sensor_hot")).otherwise(F.col("sensor_id"))
    return (base.withColumn("sensor_id", hot)
            .withColumn("timestamp", (F.col("timestamp") / 1000).cast("bigint"))
            .withColumn("event_time", F.timestamp_seconds("timestamp")))


def test_hot_key_is_split_into_bounded_groups(spark):
    r = skewed(spark)
    chunking = plan_chunks(r, "seq", PER_CHUNK)
    sizes = with_chunk(r, chunking).groupBy("sensor_id", "_chunk").count()
    hot = sizes.filter("sensor_id = 'sensor_hot'")
    assert hot.count() >= ROWS // PER_CHUNK // 2
    assert sizes.agg(F.max("count")).first()[0] <= PER_CHUNK


def test_kafka_options():
    opts = kafka_source_options("broker:9092", "sensor-json", group_id="g1")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sensor-json",
                    "startingOffsets": "latest", "kafka.group.id": "g1"}


def test_sessions_of_a_hot_key_are_exact(spark):
    r = skewed(spark).cache()
    split = plan_chunks(r, "timestamp", PER_CHUNK)
    assert split.count > 10
    native = r.groupBy("sensor_id", F.session_window("event_time", "5 seconds").alias("w")).agg(
        F.count("*").alias("cnt"), F.max("temperature").alias("hot"))
    want = spark_rows(native.select("sensor_id", "w.start", "cnt", "hot"))
    got = windows.session_window_stats(r, ["sensor_id"], 5, chunking=split)
    assert spark_rows(got.select("sensor_id", F.col("window_start").alias("start"), "cnt",
                                 F.col("max_temperature").alias("hot"))) == want
