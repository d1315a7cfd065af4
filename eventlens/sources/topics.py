"""Message topics: Kafka-shaped rows (key, value, topic, partition, offset, timestamp).

The same functions serve a live Kafka source (``kafka_source_options``) and a landed copy of a
topic in parquet, because both expose these columns. Payload decoding is plain column work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.numbers import strict_decimal, strict_long
from eventlens.sources.landed import stream_path, table_path

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp")
# The declared schema of JSON sensor messages. Field names match case-sensitively.
JSON_READING_SCHEMA = "SensorId string, Timestamp bigint, Temperature double"
# The text form of a reading: SensorReading(<id>,<timestamp>,<temperature>).
READING_TEXT_PATTERN = r"^SensorReading\(([^,()]*),([^,()]*),([^,()]*)\)\z"


def kafka_source_options(bootstrap_servers: str, topic: str, group_id: str | None = None,
                         starting_offsets: str = "latest") -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading one topic from its latest offset."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if group_id:
        opts["kafka.group.id"] = group_id
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A live topic as a stream (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def read_topic(spark: SparkSession, data_dir: str, topic: str,
               table: str = "topic_messages") -> DataFrame:
    """Messages of one topic from a landed topic table (batch)."""
    return spark.read.parquet(table_path(data_dir, table)).filter(F.col("topic") == topic)


def stream_topic(spark: SparkSession, data_dir: str, topic: str,
                 table: str = "topic_messages") -> DataFrame:
    """Messages of one topic from a landed topic table, read as a stream of files."""
    return (spark.readStream.schema(TOPIC_SCHEMA).parquet(stream_path(data_dir, table))
            .filter(F.col("topic") == topic))


def value_text(value: str = "value") -> Column:
    """A binary payload as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string"))


def decode_json_readings(messages: DataFrame) -> DataFrame:
    """JSON sensor payloads decoded by the declared schema.

    A missing field, a JSON null or a value of the wrong type gives null for that field only;
    a payload that is not one JSON object and nothing else gives nulls in all three. Keeps partition, offset and
    the message's append time as ``append_time`` (column names resolve case-insensitively, so
    it cannot keep the name ``timestamp`` next to the payload's ``Timestamp``).
    """
    # As an array's only element, an object with text after it does not parse.
    parsed = F.try_parse_json(F.concat(F.lit("["), value_text(), F.lit("]")))
    rows = messages.select("partition", "offset", F.col("timestamp").alias("append_time"),
                           parsed.alias("j"))
    alone = F.try_variant_get("j", "$[1]", "variant").isNull()

    def field(name: str, kind: str, json_types: str) -> Column:
        found = F.schema_of_variant(F.try_variant_get("j", f"$[0].{name}", "variant"))
        return F.when(alone & found.rlike(json_types),
                      F.try_variant_get("j", f"$[0].{name}", kind)).alias(name)

    return rows.select("partition", "offset", "append_time",
                       field("SensorId", "string", "^STRING$"),
                       field("Timestamp", "bigint", "^BIGINT$"),
                       field("Temperature", "double", "^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"))


def complete_json_readings(decoded: DataFrame) -> DataFrame:
    """Decoded readings with all three fields present."""
    return decoded.filter(F.col("SensorId").isNotNull() & F.col("Timestamp").isNotNull()
                          & F.col("Temperature").isNotNull())


def with_reading_text_fields(messages: DataFrame) -> DataFrame:
    """Add sensor_id, timestamp, temperature and ``valid`` parsed from text-form payloads.

    A payload parses when it is exactly ``SensorReading(id,timestamp,temperature)`` with an id
    free of commas and parentheses, a signed 64-bit integer timestamp and a finite decimal.
    The message's own append time is kept as ``append_time``.
    """
    messages = messages.withColumnRenamed("timestamp", "append_time")
    text = value_text()
    ts = strict_long(F.regexp_extract(text, READING_TEXT_PATTERN, 2))
    temp = strict_decimal(F.regexp_extract(text, READING_TEXT_PATTERN, 3))
    matched = text.rlike(READING_TEXT_PATTERN)
    out = messages.select("*", F.when(matched, F.regexp_extract(text, READING_TEXT_PATTERN, 1))
                          .alias("sensor_id"),
                          F.when(matched, ts).alias("timestamp"),
                          F.when(matched, temp).alias("temperature"))
    return out.withColumn("valid", F.col("sensor_id").isNotNull()
                          & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull())
