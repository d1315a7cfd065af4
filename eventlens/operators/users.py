"""Distinct users per time window, exact or estimated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventlens.operators.windows import seconds


def distinct_users(logins: DataFrame, size: int = 3600, by: Sequence[str] = (),
                   user: str = "id", time_col: str = "event_time") -> DataFrame:
    """Exact distinct users per window (and per ``by`` columns), labelled by window end.

    Written as two aggregates: distinct (window, user) pairs, then a count per window. Both
    aggregate partially before their shuffles, so no window's users are gathered in one place.
    """
    win = F.window(time_col, seconds(size)).alias("window")
    pairs = logins.select(*by, win, user).distinct()
    counts = pairs.groupBy(*by, "window").agg(F.count(F.lit(1)).alias("users"))
    return counts.select(*by, F.col("window.end").alias("window_end"), "users")


def approx_distinct_users(logins: DataFrame, size: int = 3600, rsd: float = 0.01,
                          user: str = "id", time_col: str = "event_time") -> DataFrame:
    """Estimated distinct users per window with a HyperLogLog++ sketch of fixed size.

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps 95% of windows
    within about 2% and small windows (linear counting) essentially exact.
    """
    win = F.window(time_col, seconds(size)).alias("window")
    return (logins.groupBy(win)
            .agg(F.approx_count_distinct(user, rsd).alias("users_approx"))
            .select(F.col("window.end").alias("window_end"), "users_approx"))


def retention(logins: DataFrame, user: str = "id", time_col: str = "event_time") -> DataFrame:
    """Users of each first-login day who logged in on each later day (UTC days).

    Logins shrink to distinct (user, day) pairs first, so what one busy user brings to a task is
    bounded by the number of days. Rows without an event time take no part.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time_col) / 86400).cast("int"))
    days = (logins.filter(F.col(time_col).isNotNull())
            .select(user, day.alias("login_day")).distinct())
    cohorts = days.withColumn("first_day", F.min("login_day").over(Window.partitionBy(user)))
    counts = cohorts.groupBy("first_day", "login_day").agg(F.count(F.lit(1)).alias("users"))
    start = F.when(F.col("login_day") == F.col("first_day"), F.col("users"))
    return counts.select("first_day", "login_day",
                         F.max(start).over(Window.partitionBy("first_day")).alias("cohort_users"),
                         "users")
