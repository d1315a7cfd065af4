"""Streams cut into several micro-batches, and stopped and restarted, equal the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.operators import  windows
from eventlens.operators.ordered import single_chunk
from eventlens.plans import sensors, streams
from eventlens.sources.landed import stream_lines
from eventlens.streaming import carried
from eventlens.streaming.runner import run_to_folder
from tests.helpers import spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def landed(spark, data_root):
    """sensor_lines of sf0.001 split by seq into four files written one after another."""
    folder = tempfile.mkdtemp(prefix="eventlens-landed-")
    lines = spark.read.parquet(f"{data_root}/sf0.001/sensor_lines.parquet")
    bounds = lines.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    for i in range(PARTS):
        part = lines
        if edges[i] is not None:
            part = part.filter(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("seq") <= edges[i + 1])
        part.coalesce(1).toPandas().to_parquet(f"{folder}/sensor_lines-{i}.parquet")
    return folder, lines


def readings_stream(spark, folder):
    lines = stream_lines(spark, folder, "sensor_lines", files_per_batch=1)
    from eventlens.sources.parse import READING_COLUMNS, with_reading_fields
    return with_reading_fields(lines).filter("valid").select(*READING_COLUMNS)


def run(stream):
    out = tempfile.mkdtemp(prefix="eventlens-out-")
    run_to_folder(stream, f"{out}/rows", f"{out}/ckpt")
    return stream.sparkSession.read.parquet(f"{out}/rows")


@pytest.mark.parametrize("size,slide", [(10, 10), (5, 2), (3, 7), (1, 1)])
def test_count_windows_across_batches(spark, landed, tmp_path, size, slide):
    folder, _ = landed
    r = sensors.parse_readings(spark.read.parquet(folder))
    found = carried.run_folded(readings_stream(spark, folder), carried.count_window_fold(size, slide), str(tmp_path))[0]
    assert spark_rows(found) == spark_rows(windows.count_window_minimum(r, single_chunk("seq"), size, slide))


def test_topic_jump_alerts_across_batches(spark, data_root, tmp_path):
    """Messages land in files one after another; alerts equal those of the whole topic."""
    messages = spark.read.parquet(f"{data_root}/sf0.001/topic_messages.parquet").toPandas()
    messages = messages.sort_values(["timestamp", "partition", "offset"])
    step = len(messages) // PARTS + 1
    whole = spark_rows(streams.topic_jump_alerts_to_topic(spark, f"{data_root}/sf0.001"))
    (tmp_path / "source").mkdir()
    for i in range(PARTS):
        (tmp_path / "source" / f"topic_messages-{i}.parquet").write_bytes(
            messages.iloc[i * step:(i + 1) * step].to_parquet(coerce_timestamps="us"))
        got = spark_rows(streams.topic_jump_alerts_to_topic(spark, f"{tmp_path}/source", run_dir=f"{tmp_path}/run"))
    assert got and got == whole


def test_resume_after_stop(spark, landed):
    folder, lines = landed
    source = tempfile.mkdtemp(prefix="eventlens-resume-src-")
    out = tempfile.mkdtemp(prefix="eventlens-resume-")
    names = sorted(os.listdir(folder))
    for step in range(PARTS):
        # land one more file, then run the stream until it has nothing new
        with open(f"{folder}/{names[step]}", "rb") as src, \
                open(f"{source}/{names[step]}", "wb") as dst:
            dst.write(src.read())
        streams.ingest_readings_stream(stream_lines(spark, source, "sensor_lines"), out,
                                       f"{out}/ckpt")
    got = spark.read.parquet(f"{out}/readings").select(*sensors.READING_FIELDS, "event_time")
    assert spark_rows(got) == spark_rows(sensors.parse_readings(lines))
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() + got.count() == lines.count()


def test_stream_row_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert spark_rows(streams.stream_sensor_row_counts(spark, data_dir)) == \
        spark_rows(sensors.sensor_row_counts(spark, data_dir))


def test_rows_get_their_watermark_once_per_batch(spark, data_root, tmp_path):
    """A step that reads its rows several times reads what was written, without ordering them again."""
    read = []

    def fold(batch, earlier, before, watermark):
        read.extend(batch.inputFiles())
        return batch.filter("is_late"), batch.filter("NOT is_late")

    late, on_time, _ = carried.run_event_time(
        streams.stream_readings(spark, f"{data_root}/sf0.001"), fold, str(tmp_path), 2.0)
    assert read and all(f"{tmp_path}/_arrived/" in name for name in read)
    assert late.count() and on_time.count()


EARLY_AS_OF = "2021-03-02 12:30:00"
