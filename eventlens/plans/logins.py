"""Login jobs over landed login logs (table ``login_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.session import run_folder
from eventlens.operators import patterns, users
from eventlens.operators.ordered import rows_per_chunk as session_rows_per_chunk
from eventlens.sources.landed import read_lines
from eventlens.sources.parse import login_quarantine, parse_logins

# The reference time of the repeat-login job when the caller gives none: midday of the last
# day of the three-day span the login data covers.
DEFAULT_AS_OF = "2021-03-03 12:30:00"


def login_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "login_lines")


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed logins of every landed line that parses."""
    return parse_logins(login_lines(spark, data_dir))


LOGINS_SQL = r"""
SELECT seq, parts[1] AS id, parts[2] AS username, parts[3] AS channel, t AS "time",
  CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ms * 1000) END AS event_time
FROM (SELECT *, CASE WHEN t BETWEEN -99999999999 AND 99999999999 THEN t * 1000 ELSE t END AS ms FROM (
      SELECT seq, parts, CASE WHEN regexp_full_match(parts[4], '[+-]?[0-9]+')
                              THEN TRY_CAST(parts[4] AS BIGINT) END AS t
      FROM (SELECT seq, string_split(line, ' ') AS parts FROM login_lines)
      WHERE len(parts) >= 4))
WHERE t IS NOT NULL
"""


def _with_logins(body: str) -> str:
    return f"WITH logins AS ({LOGINS_SQL})\n{body}"


INGEST_LOGIN_LINES_SQL = _with_logins("SELECT * FROM logins")


def ingest_login_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed logins: seq, id, username, channel, time, event_time.

    Logins and quarantined lines are landed as two tables of this run; the first is returned.
    """
    paths = ingest_login_files(spark, data_dir, run_folder(spark, "ingest-login-lines"))
    return spark.read.parquet(paths["logins"])


def ingest_login_files(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Land parsed logins and quarantined lines as two parquet tables under ``out_dir``."""
    paths = {"logins": f"{out_dir}/logins", "quarantine": f"{out_dir}/quarantine"}
    lines = login_lines(spark, data_dir)
    parse_logins(lines).write.parquet(paths["logins"])
    login_quarantine(lines).write.parquet(paths["quarantine"])
    return paths


HOURLY_DISTINCT_USERS_SQL = _with_logins(
    """SELECT time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
      count(DISTINCT id) AS users FROM logins GROUP BY 1""")


def hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per hour over all channels, labelled by window end."""
    return users.distinct_users(logins(spark, data_dir), 3600)


HOURLY_DISTINCT_USERS_BY_CHANNEL_SQL = _with_logins(
    """SELECT channel, time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
      count(DISTINCT id) AS users FROM logins GROUP BY 1, 2""")


def hourly_distinct_users_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per login channel and hour."""
    return users.distinct_users(logins(spark, data_dir), 3600, by=["channel"])


def approx_hourly_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hour from a fixed-size sketch per window."""
    return users.approx_distinct_users(logins(spark, data_dir), 3600)


REPEAT_LOGIN_SQL = _with_logins(
    f"""SELECT id, seq AS first_seq, epoch_us(event_time) // 1000000 AS first_time,
      epoch_us(next_event) // 1000000 AS next_time FROM (
      SELECT *, lead(event_time) OVER w AS next_event
      FROM logins
      WHERE event_time > date_trunc('hour', TIMESTAMP '{DEFAULT_AS_OF}') - INTERVAL 6 HOUR
      WINDOW w AS (PARTITION BY id ORDER BY event_time, seq))
    WHERE next_event < TIMESTAMP '{DEFAULT_AS_OF}'""")


def repeat_login(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 rows_per_chunk: int | None = None) -> DataFrame:
    """Each recent login paired with the same user's next login before ``as_of``."""
    return patterns.repeat_login(logins(spark, data_dir), as_of,
                                 rows_per_chunk or session_rows_per_chunk(spark))


CHANNEL_SWITCH_SEQUENCE_SQL = _with_logins(
    """SELECT id, first_seq, seq AS next_seq, first_channel, channel AS next_channel,
      first_time, event_time AS next_time
    FROM (SELECT *, lag(seq) OVER w AS first_seq, lag(channel) OVER w AS first_channel,
            lag(event_time) OVER w AS first_time
          FROM logins WINDOW w AS (PARTITION BY id ORDER BY event_time, seq))
    WHERE first_channel <> channel AND event_time - first_time < INTERVAL 5 MINUTE""")


def channel_switch_sequence(spark: SparkSession, data_dir: str, within: int = 300) -> DataFrame:
    """A user's consecutive logins through different channels, less than ``within`` seconds apart."""
    return patterns.channel_switches(logins(spark, data_dir), within, session_rows_per_chunk(spark),
                                     total_rows=login_lines(spark, data_dir).count())


def login_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first-login day come back on each later day."""
    return users.retention(logins(spark, data_dir))
