"""Projections, filters and routing of readings into labelled selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_key(df: DataFrame, value: str, key: str = "sensor_id") -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly (case and spaces matter)."""
    return df.filter(F.col(key) == F.lit(value))


def tag_routes(df: DataFrame, threshold: float = 30.0, value: str = "temperature",
               high: str = "high", low: str = "low") -> DataFrame:
    """Add ``route`` (high above ``threshold``, else low) and ``tags``, the list of routes."""
    route = F.when(F.col(value) > F.lit(threshold), F.lit(high)).otherwise(F.lit(low))
    return df.withColumn("route", route).withColumn("tags", F.array(F.col("route")))


def select_routes(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose ``tags`` include any of ``names``."""
    wanted = F.array(*[F.lit(n) for n in names])
    return df.filter(F.arrays_overlap(F.col("tags"), wanted))


def side_output(df: DataFrame, divert: Column, column: str = "output",
                main: str = "main", side: str = "side") -> DataFrame:
    """Mark each row for the side output when ``divert`` holds, else for the main output.

    A null condition counts as false, so every row goes to exactly one output.
    """
    return df.withColumn(
        column, F.when(F.coalesce(divert, F.lit(False)), F.lit(side)).otherwise(F.lit(main)))


def fan_out(df: DataFrame, selections: dict[str, Column], column: str = "side") -> DataFrame:
    """One output row per selection a row belongs to, marked with the selection's name.

    The same result as the tagged union of ``df.filter(condition)`` per selection, in a single
    pass over ``df``: each row carries the list of names whose condition holds and is exploded
    over it, so the input is read and parsed once however many selections there are.
    """
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in selections.items()])
    return df.select(F.explode(F.array_compact(names)).alias(column), "*")


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of the same columns, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def connect_tagged(sides: dict[str, DataFrame], column: str = "side") -> DataFrame:
    """Carry several frames together, remembering each row's side in ``column``.

    Frames may differ in columns; missing ones become null.
    """
    tagged = [df.select(F.lit(name).alias(column), "*") for name, df in sides.items()]
    out = tagged[0]
    for f in tagged[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
