"""Audits, login patterns and forecasts against SQL statements and brute-force results."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans import audits, logins, sensors
from tests.helpers import duck, spark_rows, sql_rows

CASES = [
    (audits.landed_file_audit, audits.LANDED_FILE_AUDIT_SQL),
    (audits.stored_temperature_audit, audits.STORED_TEMPERATURE_AUDIT_SQL),
    (logins.channel_switch_sequence, logins.CHANNEL_SWITCH_SEQUENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    assert got and got == sql_rows(duck(data_dir), sql)


def test_channel_switches_across_chunks(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    whole = spark_rows(logins.channel_switch_sequence(spark, data_dir))
    spark.conf.set("eventlens.rowsPerChunk", "50")
    try:
        assert whole and spark_rows(logins.channel_switch_sequence(spark, data_dir)) == whole
    finally:
        spark.conf.unset("eventlens.rowsPerChunk")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_login_retention(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    days = {}
    for r in logins.logins(spark, data_dir).filter("event_time is not null").select("id", "time").collect():
        days.setdefault(r.id, set()).add((r.time if abs(r.time) < 10 ** 11 else r.time // 1000) // 86400)
    want = {}
    for seen in days.values():
        for day in seen:
            want[min(seen), day] = want.get((min(seen), day), 0) + 1
    got = logins.login_retention(spark, data_dir).select(
        F.unix_date("first_day"), F.unix_date("login_day"), "cohort_users", "users").collect()
    assert sorted(map(tuple, got)) == sorted((a, b, want[a, a], n) for (a, b), n in want.items())


def test_reading_history_counts_every_delivery(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    history = audits.reading_history(spark, data_dir)
    total = history.agg(F.sum("file_copies"), F.sum("text_copies"), F.sum("json_copies")).first()
    assert total[0] == sensors.readings(spark, data_dir).count() and total[1] > 0 and total[2] > 0
    assert history.select("sensor_id", "event_ms", "temperature").distinct().count() == history.count()


def test_deliveries_in_seconds_and_milliseconds_merge(spark):
    # Readings made up for the test.
    schema = "sensor_id string, timestamp bigint, temperature double"
    merged = audits.audits.merge_deliveries({
        "file": spark.createDataFrame([("a", 1614556865, -0.0), ("a", 1614556865, 0.0), ("A", 5, 1.0)], schema),
        "json": spark.createDataFrame([("a", 1614556865000, 0.0), ("b", -(1 << 63), 2.0)], schema)})
    assert sorted(map(tuple, merged.collect())) == [
        ("A", 5000, 1.0, 1, 0), ("a", 1614556865000, 0.0, 2, 1), ("b", -(1 << 63), 2.0, 0, 1)]


def test_forecast_beats_each_sensors_mean(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    found = audits.hourly_temperature_forecast(spark, data_dir)
    earlier = (sensors.readings(spark, data_dir).filter("timestamp < 1614729600")
               .groupBy("sensor_id").agg(F.avg("temperature").alias("level")))
    errors = found.join(earlier, "sensor_id").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(F.col("level") - F.col("actual")))).first()
    assert errors[0] <= 0.4 * errors[1]
    assert found.filter("predicted is null or isnan(predicted)").count() == 0
    assert found.select("sensor_id", "hour_start").distinct().count() == found.count() > 100
