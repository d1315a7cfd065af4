"""Text-file scans, the reading generator, labelled outputs and landing writers."""

import os
import tempfile

from pyspark.sql import functions as F

from eventlens.operators import patterns
from eventlens.sinks.files import write_labelled
from eventlens.plans import logins, sensors
from tests.generator import generate_readings, readings_from_ids
from eventlens.sources.landed import read_text_files


def test_text_files_keep_line_order(spark):
    folder = tempfile.mkdtemp(prefix="eventlens-text-")
    # text files made up for the test
    for name, lines in {"b.txt": ["b1", "b2", "b3"], "a.txt": ["a1", "", "a3 x"]}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    rows = read_text_files(spark, folder).orderBy("seq").collect()
    assert [r["line"] for r in rows] == ["a1", "", "a3 x", "b1", "b2", "b3"]
    assert len({r["seq"] for r in rows}) == 6


def test_generator_is_deterministic(spark):
    one = generate_readings(spark, 5000, seed=3, keys=6, mean=40.0, sd=20.0)
    # the same ids spread over other partitions give the same readings
    two = readings_from_ids(spark.range(5000).repartition(7), seed=3, keys=6, mean=40.0, sd=20.0)
    assert sorted(one.collect()) == sorted(two.collect())
    stats = one.agg(F.avg("temperature"), F.stddev("temperature"),
                    F.countDistinct("sensor_id")).first()
    assert abs(stats[0] - 40.0) < 1.5 and abs(stats[1] - 20.0) < 1.5 and stats[2] == 6
    late = generate_readings(spark, 2000, seed=1, max_disorder_s=4)
    gaps = late.select((F.col("seq") * 1000 + F.lit(1_614_556_800_000) - F.col("timestamp"))
                       .alias("back")).agg(F.min("back"), F.max("back")).first()
    assert gaps[0] == 0 and gaps[1] == 4000


def test_labelled_outputs_and_ingest_files(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="eventlens-routes-") + "/out"
    sensors.write_routes(spark, data_dir, out)
    written = spark.read.parquet(out)
    readings = sensors.readings(spark, data_dir)
    assert written.filter("label = 'all'").count() == readings.count()
    assert written.filter("label = 'high'").count() == readings.filter("temperature > 30").count()
    landed = sensors.ingest_sensor_files(spark, data_dir, tempfile.mkdtemp(prefix="ingest-"))
    total = sensors.sensor_lines(spark, data_dir).count()
    assert (spark.read.parquet(landed["readings"]).count()
            + spark.read.parquet(landed["quarantine"]).count()) == total
    landed = logins.ingest_login_files(spark, data_dir, tempfile.mkdtemp(prefix="ingest-"))
    total = logins.login_lines(spark, data_dir).count()
    assert (spark.read.parquet(landed["logins"]).count()
            + spark.read.parquet(landed["quarantine"]).count()) == total


def test_match_messages(spark):
    pairs = spark.createDataFrame([("u1", 1, 14460, 18000)],
                                  "id string, first_seq bigint, first_time bigint, next_time bigint")
    assert patterns.describe_repeat_login(pairs).first()["message"] == \
        "u1 logged in at 14460 and again at 18000"


def test_landing_a_table_holds_nothing_in_memory(spark, data_root, monkeypatch):
    def refuse(*_):
        raise AssertionError("the table is kept")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    data_dir = f"{data_root}/sf0.001"
    landed = sensors.ingest_sensor_files(spark, data_dir, tempfile.mkdtemp(prefix="ingest-"))
    assert sum(spark.read.parquet(path).count() for path in landed.values()) == sensors.sensor_lines(spark, data_dir).count()


def test_labelled_rows_are_written_without_a_sort(spark, monkeypatch):
    """Made up for the test: labels alternate; each task may keep a file open for every label."""
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS label")
    writer, seen = type(rows.write), []
    save = writer.save

    def recorded(self, *args, **options):
        seen.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        save(self, *args, **options)

    monkeypatch.setattr(writer, "save", recorded)
    folder = tempfile.mkdtemp(prefix="labels-")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_labelled(rows, f"{folder}/out")
    assert seen[0] >= 2 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/out").collect())) == sorted(map(tuple, rows.collect()))
