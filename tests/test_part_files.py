"""Tables stored as folders of part files, and timestamps at the edges of 64 bits."""

from eventlens.sources.landed import read_lines, stream_lines
from eventlens.sources.parse import parse_logins, parse_readings, reading_quarantine
from eventlens.sources.topics import read_topic, stream_topic


def streamed(spark, df, folder):
    """All rows of a stream, run to the end of its input."""
    df.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start(
        f"{folder}/out", format="parquet").awaitTermination()
    return sorted(map(tuple, spark.read.parquet(f"{folder}/out").collect()))


def test_streams_read_folders_and_single_files(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for table in ("sensor_lines", "topic_messages"):
        spark.read.parquet(f"{source}/{table}.parquet").limit(500).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    lines = sorted(map(tuple, read_lines(spark, str(tmp_path), "sensor_lines").collect()))
    assert len(lines) == 500
    assert streamed(spark, stream_lines(spark, str(tmp_path), "sensor_lines", files_per_batch=1), tmp_path / "a") == lines
    offsets = sorted(map(tuple, read_topic(spark, str(tmp_path), "sensor-json").select("partition", "offset").collect()))
    assert streamed(spark, stream_topic(spark, str(tmp_path), "sensor-json").select("partition", "offset"), tmp_path / "b") == offsets
    single = stream_lines(spark, source, "login_lines")
    assert len(streamed(spark, single, tmp_path / "c")) == read_lines(spark, source, "login_lines").count()


def test_every_64_bit_timestamp_is_kept(spark):
    # Readings and a login made up for the test.
    stamps = [1614556865, 1614556865000000, -(1 << 63), (1 << 63) - 1]
    lines = spark.createDataFrame([(i, "f", f"a,{t},1.5") for i, t in enumerate(stamps)] + [(9, "f", f"a,{1 << 63},1.5")],
                                  "seq long, path string, line string")
    kept = {r.seq: r for r in parse_readings(lines).selectExpr("seq", "timestamp", "event_time is null as beyond").collect()}
    assert [kept[i].timestamp for i in range(4)] == stamps
    assert [kept[i].beyond for i in range(4)] == [False, True, True, True]
    assert [r.seq for r in reading_quarantine(lines).collect()] == [9]
    login = spark.createDataFrame([(1, "f", f"u1 ann web {stamps[1]}")], lines.schema)
    assert parse_logins(login).select("time").first().time == stamps[1]
