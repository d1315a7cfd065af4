"""JSON readings whose fields have other types than declared, made up for the test."""

import pytest
from pyspark.sql import functions as F

from eventlens.sources.topics import JSON_READING_SCHEMA, decode_json_readings, read_topic

CASES = [
    ('{"SensorId":"a","Timestamp":5,"Temperature":1.5}', ("a", 5, 1.5)),
    ('{"Temperature":3, "SensorId":"\\u0061", "Meta":{"SensorId":"b"}, "Timestamp":-7}', ("a", -7, 3.0)),
    ('{"SensorId":5,"Timestamp":"5","Temperature":"NaN"}', (None, None, None)),
    ('{"SensorId":{"x":1},"Timestamp":5.5,"Temperature":1e2}', (None, None, 100.0)),
    ('{"sensorid":"a","Timestamp":null}', (None, None, None)),
    ('{"SensorId":"a","Timestamp":5,"Temperature":1.5} tail', (None, None, None)),
    ('{"SensorId":"a"},{"SensorId":"b"}', (None, None, None)),
    ('{"SensorId":"a"', (None, None, None)), ("", (None, None, None)), ("[1]", (None, None, None)), (None, (None, None, None)),
]


def test_wrong_types_are_null(spark):
    rows = [(0, i, text) for i, (text, _) in enumerate(CASES)]
    messages = spark.createDataFrame(rows, "partition int, offset long, text string").select(
        "partition", "offset", F.col("text").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"))
    found = {r.offset: (r.SensorId, r.Timestamp, r.Temperature) for r in decode_json_readings(messages).collect()}
    assert [found[i] for i in range(len(CASES))] == [want for _, want in CASES]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_well_typed_messages_decode_as_declared(spark, data_root, folder):
    messages = read_topic(spark, f"{data_root}/{folder}", "sensor-json")
    plain = messages.select("partition", "offset", F.from_json(F.col("value").cast("string"), JSON_READING_SCHEMA).alias("j"))
    both = decode_json_readings(messages).join(plain, ["partition", "offset"])
    differ = both.where("not (SensorId <=> j.SensorId and Timestamp <=> j.Timestamp and Temperature <=> j.Temperature)")
    assert differ.count() == 0
