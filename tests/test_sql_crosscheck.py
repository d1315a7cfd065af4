"""Each job against the same result stated in SQL (DuckDB) over the raw tables."""

import pytest

from eventlens.plans import logins, sensors, text
from tests.helpers import duck, spark_rows, sql_rows

CASES = [
    (sensors.ingest_sensor_lines, sensors.INGEST_SENSOR_LINES_SQL),
    (sensors.filter_one_sensor, sensors.FILTER_ONE_SENSOR_SQL),
    (sensors.sensor_table_select, sensors.SENSOR_TABLE_SELECT_SQL),
    (sensors.route_by_temperature, sensors.ROUTE_BY_TEMPERATURE_SQL),
    (sensors.union_routes, sensors.UNION_ROUTES_SQL),
    (sensors.connect_routes, sensors.CONNECT_ROUTES_SQL),
    (sensors.freezing_side_output, sensors.FREEZING_SIDE_OUTPUT_SQL),
    (sensors.sensor_row_counts, sensors.SENSOR_ROW_COUNTS_SQL),
    (sensors.sensor_count_upserts, sensors.SENSOR_COUNT_UPSERTS_SQL),
    (sensors.sensor_count_changelog, sensors.SENSOR_COUNT_CHANGELOG_SQL),
    (sensors.running_minimum, sensors.RUNNING_MINIMUM_SQL),
    (sensors.sensor_running_minimum, sensors.SENSOR_RUNNING_MINIMUM_SQL),
    (sensors.final_minimum_per_sensor, sensors.FINAL_MINIMUM_PER_SENSOR_SQL),
    (sensors.count_window_minimum, sensors.COUNT_WINDOW_MINIMUM_SQL),
    (sensors.jump_alert, sensors.JUMP_ALERT_SQL),
    (sensors.upward_jump_alert, sensors.UPWARD_JUMP_ALERT_SQL),
    (sensors.hourly_jump_alert_counts, sensors.HOURLY_JUMP_ALERT_COUNTS_SQL),
    (sensors.rising_sequence, sensors.RISING_SEQUENCE_SQL),
    (sensors.rising_sequence_by_sensor, sensors.RISING_SEQUENCE_BY_SENSOR_SQL),
    (sensors.tumbling_window_stats, sensors.TUMBLING_WINDOW_STATS_SQL),
    (sensors.sliding_window_stats, sensors.SLIDING_WINDOW_STATS_SQL),
    (sensors.session_window_stats, sensors.SESSION_WINDOW_STATS_SQL),
    (sensors.lateness_audit, sensors.LATENESS_AUDIT_SQL),
    (sensors.marker_lateness_audit, sensors.MARKER_LATENESS_AUDIT_SQL),
    (sensors.late_readings_side_output, sensors.LATE_READINGS_SIDE_OUTPUT_SQL),
    (logins.ingest_login_lines, logins.INGEST_LOGIN_LINES_SQL),
    (logins.hourly_distinct_users, logins.HOURLY_DISTINCT_USERS_SQL),
    (logins.hourly_distinct_users_by_channel, logins.HOURLY_DISTINCT_USERS_BY_CHANNEL_SQL),
    (logins.repeat_login, logins.REPEAT_LOGIN_SQL),
    (text.line_token_arrays, text.LINE_TOKEN_ARRAYS_SQL),
    (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    want = sql_rows(duck(data_dir), sql)
    assert got == want
