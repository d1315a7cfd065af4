"""Comparison helpers: rows as sorted tuples, timestamps as epoch microseconds."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["sensor_lines", "login_lines", "text_lines", "topic_messages", "temperatures"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df: DataFrame) -> list[str]:
    """Rows of a DataFrame with timestamps as epoch microseconds, sorted."""
    cols = [F.unix_micros(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.typeName() == "timestamp" else F.col(f"`{f.name}`")
            for f in df.schema.fields]
    return sorted(repr(tuple(_norm(x) for x in r)) for r in df.select(*cols).collect())


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    rel = con.sql(sql)
    cols = [f'epoch_us("{n}") AS "{n}"' if str(t).startswith("TIMESTAMP") else f'"{n}"'
            for n, t in zip(rel.columns, rel.types)]
    rel = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})")
    return sorted(repr(tuple(_norm(x) for x in r)) for r in rel.fetchall())
