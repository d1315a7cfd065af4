"""The chunked (skew-safe) forms of ordered operators equal their one-chunk forms.

Tiny chunk sizes force every key, including the hot ones, to span many chunks, so carries
between chunks are exercised on real rows.
"""

import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators import aggregates
from eventlens.operators.ordered import plan_chunks, single_chunk, with_chunk
from eventlens.plans import sensors, text
from eventlens.sinks.topics import round_robin
from tests.helpers import spark_rows

SMALL = 97  # rows per chunk


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def readings(spark, data_root, request):
    return sensors.readings(spark, f"{data_root}/{request.param}").cache()


def test_running_word_count_chunked(spark, data_root):
    lines = text.text_lines(spark, f"{data_root}/sf0.001")
    occurrences = aggregates.word_occurrences(lines)
    chunked = plan_chunks(occurrences, "seq", 500)
    assert chunked.count > 5
    assert (spark_rows(aggregates.running_word_count(lines, chunked))
            == spark_rows(aggregates.running_word_count(lines, single_chunk("seq"))))


def test_round_robin_counts_differ_by_at_most_one(readings):
    placed = round_robin(readings, 4, plan_chunks(readings, "seq", SMALL), ["seq"])
    counts = [r["n"] for r in placed.groupBy("partition").agg(F.count("*").alias("n")).collect()]
    assert len(counts) == 4 and max(counts) - min(counts) <= 1


def test_far_outliers_do_not_fill_chunks(spark):
    """One percent of the values lie far from the rest; no chunk exceeds twice its target."""
    rows = spark.range(100_000).withColumn(
        "t", F.when(F.col("id") % 100 == 0, F.col("id") * 10**13).otherwise(F.col("id") % 20_000))
    sizes = with_chunk(rows, plan_chunks(rows, "t", 1_000)).groupBy("_chunk").count()
    assert sizes.agg(F.max("count")).first()[0] <= 2_000


@pytest.mark.parametrize("job", [sensors.jump_alert, sensors.session_window_stats, sensors.rising_sequence,
                                 sensors.marker_lateness_audit, sensors.sustained_rise_alert,
                                 text.running_word_count], ids=lambda j: j.__name__)
def test_jobs_over_many_chunks(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    whole = spark_rows(job(spark, data_dir))
    spark.conf.set("eventlens.rowsPerChunk", "400")
    try:
        assert spark_rows(job(spark, data_dir)) == whole
    finally:
        spark.conf.unset("eventlens.rowsPerChunk")
