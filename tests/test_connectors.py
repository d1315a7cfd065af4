"""Topic payloads and the database upsert."""

import json
import math
import random
import uuid

import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import decimal_text
from eventlens.plans import sensors
from eventlens.sinks.jdbc import Database, latest_per_key, merge_latest
from eventlens.sinks.topics import reading_text_messages
from eventlens.sources.topics import decode_json_readings, read_topic, with_reading_text_fields

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def python_decode(raw: bytes):
    """Plain-Python decoding by the declared schema, field by field."""
    try:
        obj = json.loads(raw.decode("utf-8", errors="replace"))
    except ValueError:
        return (None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None)
    sid = obj.get("SensorId")
    ts = obj.get("Timestamp")
    temp = obj.get("Temperature")
    sid = sid if isinstance(sid, str) else None
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) else None
    temp = float(temp) if isinstance(temp, (int, float)) and not isinstance(temp, bool) else None
    return (sid, ts, temp)


def test_json_decoding_matches_plain_python(spark, data_root):
    for folder in ("sf0.001", "odd"):
        messages = read_topic(spark, f"{data_root}/{folder}", "sensor-json")
        raw = {(r["partition"], r["offset"]): python_decode(bytes(r["value"]))
               for r in messages.select("partition", "offset", "value").collect()}
        got = {(r["partition"], r["offset"]): (r["SensorId"], r["Timestamp"], r["Temperature"])
               for r in decode_json_readings(messages).collect()}
        assert got.keys() == raw.keys()
        diff = [k for k in raw if got[k] != raw[k]
                and not (raw[k][2] is not None and got[k][2] is not None
                         and math.isclose(raw[k][2], got[k][2]) and raw[k][:2] == got[k][:2])]
        assert diff == []


def test_text_form_round_trip(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    messages = reading_text_messages(sensors.readings(spark, data_dir))
    back = with_reading_text_fields(messages.select(
        "seq", F.col("value").cast("binary").alias("value"),
        F.current_timestamp().alias("timestamp")))
    assert back.filter(~F.col("valid")).count() == 0
    joined = back.join(sensors.readings(spark, data_dir).withColumnRenamed(
        "temperature", "t0").withColumnRenamed("timestamp", "ts0").withColumnRenamed(
        "sensor_id", "s0"), "seq")
    assert joined.filter((F.col("t0") != F.col("temperature")) | (F.col("ts0") != F.col(
        "timestamp")) | (F.col("s0") != F.col("sensor_id"))).count() == 0
    sample = {r["value"] for r in messages.select("value").collect()}
    assert any(v.endswith(".0)") for v in sample)


def test_merge_latest_small(spark):
    # a stored table and readings made up for the test
    table = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 7.0), (None, 5.0)],
                                  "sensor string, temps double")
    rows = spark.createDataFrame([(1, "b", 9.0), (2, "c", 4.0), (3, "b", 3.0)],
                                 "seq bigint, sensor_id string, temperature double")
    latest = latest_per_key(rows, "sensor_id", "temperature", F.col("seq"))
    got = sorted(map(repr, (tuple(r) for r in merge_latest(table, latest).collect())))
    assert got == sorted(map(repr, [("a", 1.0), ("b", 3.0), ("b", 3.0), (None, 5.0),
                                    ("c", 4.0)]))


@pytest.fixture
def database(spark):
    """An in-memory database with a table of temperatures, made up for the test."""
    url = f"jdbc:derby:memory:upsert_{uuid.uuid4().hex[:8]};create=true"

    def execute(statements):
        # The caller owns the connection; this test opens one through the JVM's JDBC API.
        conn = spark._jvm.java.sql.DriverManager.getConnection(url)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        finally:
            conn.close()

    made = Database(url, {"driver": DERBY}, execute)
    spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 7.0)], "sensor string, temps double").write \
        .option("createTableColumnTypes", "sensor VARCHAR(64), temps DOUBLE").jdbc(url, "TEMPS", properties=made.properties)
    return made


def last(spark, rows):
    return latest_per_key(spark.createDataFrame(rows, "seq bigint, sensor_id string, temperature double"),
                          "sensor_id", "temperature", F.col("seq"))


def digits(number):
    """Significant digits of a written number; at least two are written."""
    return max(2, len(number.lower().partition("e")[0].replace(".", "").replace("-", "").strip("0")))


def test_shortest_decimals(spark):
    """Each text is the one with the fewest digits that reads back; Python writes the same digits."""
    rng = random.Random(4)
    values = [2e23, -2e23, 30.0, -0.0, 0.0, 0.001, 1e7, 9999999.999999998, 2e-3, 1e22, 5e-324, 1.7976931348623157e308, 8.41e21, 27.14]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-25, 25) for _ in range(500)]
    values += [float(f"{rng.randint(1, 99)}e{rng.randint(-300, 300)}") for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", decimal_text(F.col("v")).alias("t")).collect()
    for v, t in rows:
        assert float(t) == v and "." in t and ("E" in t) == (v != 0 and not 1e-3 <= abs(v) < 1e7)
        assert digits(t) == digits(repr(v)), (t, repr(v))
