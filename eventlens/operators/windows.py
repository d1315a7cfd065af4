"""Event-time, processing-time, session and count windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import clock_hms
from eventlens.operators.ordered import Chunking, Running, single_chunk, with_predecessors, with_running


def seconds(n: float) -> str:
    """A duration string Spark's window functions accept."""
    return f"{int(n)} seconds" if float(n).is_integer() else f"{int(n * 1000)} milliseconds"


def temperature_stats(value: str = "temperature", with_sum: bool = True) -> list[Column]:
    """cnt, min, max (and sum) of a value: the summary most window jobs report."""
    cols = [F.count(F.lit(1)).alias("cnt"), F.min(value).alias("min_temperature"),
            F.max(value).alias("max_temperature")]
    if with_sum:
        cols.append(F.sum(value).alias("sum_temperature"))
    return cols


def _bounds(keys: Sequence[str], aggs: Sequence[str]) -> list[Column]:
    return [*[F.col(k) for k in keys], F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"), *[F.col(a) for a in aggs]]


def time_window_stats(df: DataFrame, keys: Sequence[str], size: float,
                      slide: float | None = None, time_col: str = "event_time",
                      aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate each key's rows per tumbling (or sliding) window, half-open and epoch aligned.

    ``aggs`` are aggregate columns from the caller (default: cnt, min, max, sum of
    temperature). Spark aggregates partially before the shuffle, so hot keys are cheap.
    """
    aggs = list(aggs) if aggs is not None else temperature_stats()
    win = (F.window(time_col, seconds(size)) if slide is None
           else F.window(time_col, seconds(size), seconds(slide)))
    out = df.groupBy(*keys, win.alias("window")).agg(*aggs)
    names = [c for c in out.columns if c not in (*keys, "window")]
    return out.select(*_bounds(keys, names))


def with_session_start(df: DataFrame, keys: Sequence[str], gap: float, time_col: str = "event_time",
                       chunking: Chunking | None = None) -> DataFrame:
    """Name each row's session by the session's first event time (``window_start``).

    A row that follows its key's previous row by more than ``gap`` seconds starts a session; the
    latest start so far names the session of every row. Both steps run per key and chunk of
    ``timestamp`` (``chunking``, default: one chunk), so a busy key is spread over tasks.
    """
    chunking = chunking or single_chunk("timestamp")
    order = ["timestamp", "seq"]
    d = with_predecessors(df.filter(F.col(time_col).isNotNull()), list(keys), order, chunking, [time_col], 1)
    before = F.unix_micros(F.col("prev1")[time_col])
    apart = F.unix_micros(time_col) - before > int(round(gap * 1_000_000))
    d = d.withColumn("_start", F.when(before.isNull() | apart, F.col(time_col))).drop("prev1")
    return with_running(d, list(keys), order, chunking,
                        [Running("window_start", F.col("_start"), "max")]).drop("_start")


def session_window_stats(df: DataFrame, keys: Sequence[str], gap: float,
                         time_col: str = "event_time", aggs: Sequence[Column] | None = None,
                         chunking: Chunking | None = None) -> DataFrame:
    """Aggregate each key's bursts: rows at most ``gap`` after the session's latest row join it.

    ``window_end`` is the last event time plus the gap.
    """
    return session_totals(with_session_start(df, keys, gap, time_col, chunking), keys, gap, time_col, aggs)


def session_totals(named: DataFrame, keys: Sequence[str], gap: float, time_col: str = "event_time",
                   aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate rows that carry their session's ``window_start``."""
    aggs = list(aggs) if aggs is not None else temperature_stats()
    end = F.timestamp_micros(F.max(F.unix_micros(time_col)) + int(round(gap * 1_000_000)))
    return named.groupBy(*keys, "window_start").agg(end.alias("window_end"), *aggs)


def window_contents(df: DataFrame, keys: Sequence[str], size: float,
                    time_col: str = "event_time",
                    fields: Sequence[str] = ("seq", "timestamp", "temperature")) -> DataFrame:
    """Each key's rows per tumbling window, listed in seq order, with clock-time bounds.

    The list is the output itself, so its length is that of the window's rows.
    """
    out = (df.groupBy(*keys, F.window(time_col, seconds(size)).alias("window"))
           .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("readings")))
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"),
                      clock_hms(F.col("window.start")).alias("start_hms"),
                      clock_hms(F.col("window.end")).alias("end_hms"), "readings")


def count_window_minimum(readings: DataFrame, chunking: Chunking, size: int = 10,
                         slide: int = 10, key: str = "sensor_id",
                         value: str = "temperature") -> DataFrame:
    """Every ``slide`` rows of a key, the minimum over its last ``size`` rows.

    Each row's rank within its key comes from a chunked running count; a row then belongs to
    the windows ``k`` with ``k*slide - size < rank <= k*slide``. Grouping by ``(key, k)`` is an
    ordinary aggregate over at most ``size`` rows per group, kept only where the window's last
    row (rank ``k*slide``) exists. Rows after a key's last full slide emit nothing.
    """
    return ranked_window_minimum(with_rank(readings, chunking, key), size, slide, key, value)


def with_rank(readings: DataFrame, chunking: Chunking, key: str = "sensor_id") -> DataFrame:
    """Add ``_rank``, each row's number (from 1) among its key's rows in seq order."""
    return with_running(readings, [key], ["seq"], chunking, [Running("_rank", F.lit(1), "count")])


def ranked_window_minimum(ranked: DataFrame, size: int, slide: int, key: str = "sensor_id",
                          value: str = "temperature") -> DataFrame:
    """``count_window_minimum`` of rows that know their ``_rank``."""
    first_k = F.expr(f"cast((_rank + {slide} - 1) div {slide} as bigint)")
    last_k = F.expr(f"cast((_rank + {size} - 1) div {slide} as bigint)")
    windows = ranked.select(key, "seq", value, "_rank",
                            F.explode(F.sequence(first_k, F.greatest(first_k, last_k)))
                            .alias("window_index"))
    windows = windows.filter(
        (F.col("window_index") * slide - size < F.col("_rank"))
        & (F.col("_rank") <= F.col("window_index") * slide))
    out = (windows.groupBy(key, "window_index")
           .agg(F.max("_rank").alias("_last_rank"), F.max_by("seq", "_rank").alias("last_seq"),
                F.min(value).alias("min_temperature")))
    return (out.filter(F.col("_last_rank") == F.col("window_index") * slide)
            .select(key, "window_index", "last_seq", "min_temperature"))
