"""Keeping a database table of each sensor's latest temperature current.

Per reading the table is updated where the sensor matches, else a row is inserted. Only the
last reading per sensor decides the end state, so a batch is first reduced to one row per
sensor (a partial aggregate), then merged set-wise: matched rows take the new value, unmatched
sensors get one new row. Running the same batch again leaves the table as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str, value: str, order: Column) -> DataFrame:
    """The value of each key's last row in ``order``: columns ``_key``, ``_value``."""
    return rows.groupBy(F.col(key).alias("_key")).agg(F.max_by(value, order).alias("_value"))


def merge_latest(table: DataFrame, latest: DataFrame, key: str = "sensor",
                 value: str = "temps") -> DataFrame:
    """The table after applying ``latest`` (columns ``_key``, ``_value``).

    Every row whose key equals a latest key exactly takes its value (duplicates included);
    rows with other or null keys stay; each latest key without a row adds one row. One full
    outer join does both the updates and the inserts, so each input is read once.
    """
    rows = table.select(F.col(key), F.col(value), F.lit(True).alias("_stored"))
    merged = rows.join(latest, rows[key] == latest["_key"], "full_outer")
    stored = F.col("_stored").isNotNull()
    return merged.select(
        F.when(stored, F.col(key)).otherwise(F.col("_key")).alias(key),
        F.when(stored & F.col("_key").isNull(), F.col(value))
        .otherwise(F.col("_value")).alias(value))


class Database(NamedTuple):
    """The caller's database: address and credentials for Spark's JDBC source, a function that runs
    statements in one transaction on the caller's own connection, and the sign around column names
    (a backtick on MySQL)."""

    url: str
    properties: dict[str, str]
    execute: Callable[[Sequence[str]], None]
    quote: str = '"'


def upsert_statements(table: str, staging: str, key: str = "sensor", value: str = "temps",
                      quote: str = '"', applied: str | None = None, batch_id: int = 0) -> list[str]:
    """Set-based update-else-insert from a staging table, in portable SQL.

    With ``applied``, a table that holds the number of the last batch, nothing changes unless
    ``batch_id`` is higher; the last statement moves that number on.
    """
    k, v, number = (f"{quote}{name}{quote}" for name in (key, value, "batch"))
    new = f" AND EXISTS (SELECT 1 FROM {applied} a WHERE a.{number} < {batch_id})" if applied else ""
    found = [
        f"UPDATE {table} SET {v} = (SELECT s.{v} FROM {staging} s WHERE s.{k} = {table}.{k}) "
        f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.{k} = {table}.{k}){new}",
        f"INSERT INTO {table} ({k}, {v}) SELECT s.{k}, s.{v} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{k} = s.{k}){new}",
    ]
    return [*found, f"UPDATE {applied} SET {number} = {batch_id} WHERE {number} < {batch_id}"] if applied else found


def upsert_jdbc(latest: DataFrame, database: Database, table: str, key: str = "sensor",
                value: str = "temps", batch_id: int | None = None) -> None:
    """Write one row per key to a staging table beside ``table``, then merge it into ``table``.

    The staging write replaces the staging table, so a batch that is run again at once changes
    nothing. With a ``batch_id`` the merge also notes that number in ``<table>_applied``, in the
    same transaction, and a batch that is not newer than the noted one changes nothing either.
    """
    staging, applied = f"{table}_staging", None
    rows = latest.select(F.col("_key").alias(key), F.col("_value").alias(value)).persist()
    longest = rows.agg(F.max(F.length(key))).first()[0] or 1
    (rows.write.mode("overwrite").option("createTableColumnTypes", f"{key} VARCHAR({max(longest, 1)})")
     .jdbc(database.url, staging, properties=database.properties))
    rows.unpersist()
    if batch_id is not None:
        applied = f"{table}_applied"
        latest.sparkSession.createDataFrame([(-1,)], "batch bigint").write.mode("ignore").jdbc(
            database.url, applied, properties=database.properties)
    database.execute(upsert_statements(table, staging, key, value, database.quote, applied, batch_id or 0))
