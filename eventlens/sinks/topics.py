"""Topic sinks: records as text or JSON message values, optionally spread round-robin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import reading_text
from eventlens.operators.ordered import Chunking, Running, with_running


def reading_text_messages(readings: DataFrame) -> DataFrame:
    """One keyless message per reading whose value is its text form."""
    return readings.select("seq", F.lit(None).cast("binary").alias("key"),
                           reading_text(F.col("sensor_id"), F.col("timestamp"),
                                        F.col("temperature")).alias("value"))


def json_value(columns: Sequence[str]) -> F.Column:
    """The named columns as one JSON object; nulls are written as null, not left out."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def round_robin(messages: DataFrame, partitions: int, chunking: Chunking,
                order: Sequence[str], base: int = 0, column: str = "partition") -> DataFrame:
    """Assign target partitions in turn along ``order``, so counts differ by at most one.

    The position of each message is a running count (chunked, so no single task numbers all
    messages); ``base`` continues the rotation from messages sent earlier.
    """
    ranked = with_running(messages, [], list(order), chunking,
                          [Running("_position", F.lit(1), "count")])
    return ranked.withColumn(
        column, F.pmod(F.col("_position") - 1 + F.lit(base), F.lit(partitions)).cast("int")
    ).drop("_position")


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``writeStream.format("kafka")`` publishing to one topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def write_kafka(messages: DataFrame, options: dict[str, str]) -> None:
    """Publish a batch of messages (``value`` and optional ``key``/``partition``) to Kafka."""
    messages.write.format("kafka").options(**options).save()


def write_kafka_stream(messages: DataFrame, options: dict[str, str], checkpoint: str):
    """Publish a stream of messages to Kafka with its progress kept in ``checkpoint``."""
    return (messages.writeStream.format("kafka").options(**options)
            .option("checkpointLocation", checkpoint).start())
