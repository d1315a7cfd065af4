"""Results do not depend on the session time zone."""

import pytest

from eventlens.plans import logins, sensors
from tests.helpers import spark_rows

JOBS = [sensors.window_contents, sensors.tumbling_window_stats, sensors.session_window_stats,
        sensors.lateness_audit, logins.repeat_login, logins.hourly_distinct_users]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_time_zone(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    utc = spark_rows(job(spark, data_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        assert spark_rows(job(spark, data_dir)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
