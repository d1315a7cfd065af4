"""Stream jobs called again after more files landed: no row lost, none repeated."""

import os
import shutil

import pytest

from eventlens.plans import logins, sensors, streams, text
from tests.helpers import duck, spark_rows, sql_rows

PARTS = 3
TABLES = {"sensor_lines": "seq", "login_lines": "seq", "text_lines": "seq"}


@pytest.fixture(scope="module")
def parts(data_root, tmp_path_factory):
    """The tables of a data folder, each split by arrival order into files."""
    folder = tmp_path_factory.mktemp("parts")
    con = duck(f"{data_root}/sf0.001")
    for table, order in TABLES.items():
        con.execute(f"COPY (SELECT *, ntile({PARTS}) OVER (ORDER BY {order}) AS part FROM {table}) TO "
                    f"'{folder}/{table}' (FORMAT parquet, PARTITION_BY (part))")
    return str(folder)


def land(parts, data_dir, part):
    for table in TABLES:
        os.makedirs(f"{data_dir}/{table}.parquet", exist_ok=True)
        for name in os.listdir(f"{parts}/{table}/part={part}"):
            shutil.copy(f"{parts}/{table}/part={part}/{name}", f"{data_dir}/{table}.parquet/{part}-{name}")


JOBS = [
    (streams.resume_after_stop, sensors.INGEST_SENSOR_LINES_SQL),
    (streams.stream_jump_alert, sensors.JUMP_ALERT_SQL),
    (streams.stream_running_minimum, sensors.RUNNING_MINIMUM_SQL),
    (streams.stream_running_minimum_with_times, sensors.SENSOR_RUNNING_MINIMUM_SQL),
    (streams.stream_count_window_minimum, sensors.COUNT_WINDOW_MINIMUM_SQL),
    (streams.stream_running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (streams.stream_table_select, sensors.SENSOR_TABLE_SELECT_SQL),
    (streams.stream_sensor_row_counts, sensors.SENSOR_ROW_COUNTS_SQL),
    (streams.login_file_hourly_users, logins.HOURLY_DISTINCT_USERS_SQL),
    (streams.sensor_silence_alert, streams.SENSOR_SILENCE_ALERT_SQL),
    (streams.late_window_corrections, streams.LATE_WINDOW_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_called_again_after_each_landed_file(spark, data_root, parts, tmp_path, job, sql):
    want = sql_rows(duck(f"{data_root}/sf0.001"), sql)
    source = str(tmp_path / "source")
    spark.conf.set("eventlens.runFolder", str(tmp_path / "runs"))
    try:
        for part in range(1, PARTS + 1):
            land(parts, source, part)
            got = spark_rows(job(spark, source))
        assert got and got == want
        assert spark_rows(job(spark, source)) == got
        assert len(os.listdir(tmp_path / "runs" / os.listdir(tmp_path / "runs")[0])) == 1
    finally:
        spark.conf.unset("eventlens.runFolder")


def test_small_files_are_ingested_together(spark, parts, tmp_path):
    """Files that landed since the last run go into one micro-batch, not one each."""
    for part in range(1, PARTS + 1):
        land(parts, str(tmp_path / "source"), part)
    streams.resume_after_stop(spark, str(tmp_path / "source"), run_dir=str(tmp_path / "run"))
    assert [name for name in os.listdir(tmp_path / "run" / "readings") if name.startswith("batch=")] == ["batch=0"]


def test_calls_without_a_run_folder_start_anew(spark, parts, tmp_path):
    """A table replaced in place, under the same file name, gives the new rows."""
    data_dir = str(tmp_path)
    counts = []
    for part in (1, 2):
        name = os.listdir(f"{parts}/sensor_lines/part={part}")[0]
        shutil.copy(f"{parts}/sensor_lines/part={part}/{name}", f"{data_dir}/sensor_lines.parquet")
        counts.append(spark_rows(streams.stream_jump_alert(spark, data_dir)))
        assert counts[-1] == spark_rows(sensors.jump_alert(spark, data_dir))
    assert counts[0] != counts[1]


@pytest.mark.parametrize("job,sql", JOBS[-2:], ids=[j[0].__name__ for j in JOBS[-2:]])
def test_odd_rows(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    assert spark_rows(job(spark, data_dir)) == sql_rows(duck(data_dir), sql)
