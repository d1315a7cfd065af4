"""Caller-supplied functions, for logic that built-in column expressions cannot state.

All of these move rows in Arrow batches. Functions of whole columns get pandas frames; functions of one
group at a time get its rows as plain tuples, since groups are often so small that a frame for each would
cost far more than the work on it. Prefer column expressions where they suffice: they stay inside the JVM.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ordered import CHUNK, Chunking, with_chunk
from eventlens.operators.windows import seconds
from eventlens.session import ship_code


Pieces = Iterator[pd.DataFrame]
"""One group's rows in order, in frames of at most Spark's Arrow batch size."""


def _pieces(batches: Pieces, by: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Cut sorted batches where the group changes; each piece comes with its group's key."""
    for batch in batches:
        keys = batch[by]
        before = keys.shift()
        changed = ((keys != before) & ~(keys.isna() & before.isna())).any(axis=1).to_numpy()
        starts = [0, *(np.flatnonzero(changed[1:]) + 1).tolist()] if len(batch) else []
        named = keys.iloc[starts].astype(object)
        for key, start, stop in zip(named.where(named.notna(), None).itertuples(index=False, name=None),
                                    starts, [*starts[1:], len(batch)]):
            yield key, batch.iloc[start:stop]


def _joined(frames: Pieces, rows: int = 5000) -> Pieces:
    """Small frames put together, as each one sent to Spark has a fixed cost."""
    held, count = [], 0
    for frame in frames:
        held.append(frame)
        count += len(frame)
        if count >= rows:
            yield pd.concat(held, ignore_index=True)
            held, count = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def grouped_apply(df: DataFrame, by: Sequence[str], fn: Callable[[Pieces], Iterable[pd.DataFrame]],
                  schema: str, order: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to each group of ``by``, whose rows it reads in ``order``, piece by piece.

    Spark spreads and sorts the groups; a task then reads one after the other. No frame holds more
    than an Arrow batch, however large a group is, and small groups share one. ``fn`` returns the
    group's output frames, or yields them as it reads.
    """
    ship_code(df.sparkSession)
    keys = list(by)

    def run(batches: Pieces) -> Pieces:
        groups = groupby(_pieces(batches, keys), key=itemgetter(0))
        yield from _joined(frame for _, group in groups for frame in fn(piece for _, piece in group))

    # With a stated number of partitions, adaptive execution does not merge a small shuffle into one
    # task that would run all Python work serially.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


Rows = Iterator[tuple]
"""One group's rows in order, as named tuples."""
ROWS_AT_ONCE = 10_000


def _values(column: pa.Array) -> list:
    """A column as plain Python values; a timestamp as whole microseconds, which hold every Spark time."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())
    flat = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if column.null_count or not (flat or pa.types.is_string(column.type)):
        return column.to_pylist()
    values = column.to_numpy(zero_copy_only=False)
    # One object for all NaN, so that they are equal as keys.
    return [np.nan if v != v else v for v in values.tolist()] if flat and np.isnan(values).any() else values.tolist()


def grouped_rows(df: DataFrame, by: Sequence[str], fn: Callable[[Rows], Iterable[tuple]], schema: str,
                 order: Sequence[str | Column] = ()) -> DataFrame:
    """Apply ``fn`` to each group of ``by``; it reads the group's rows in ``order`` and gives output tuples.

    Spark spreads and sorts the groups; a task then reads one after the other, and never holds more
    than an Arrow batch of rows. Timestamps are whole microseconds since 1970, in and out.
    """
    ship_code(df.sparkSession)
    names, places = df.columns, [df.columns.index(k) for k in by]
    types = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = namedtuple("Row", names, rename=True)._make
        rows = chain.from_iterable(map(row, zip(*map(_values, batch.columns))) for batch in batches)
        found = chain.from_iterable(fn(group) for _, group in groupby(rows, key=itemgetter(*places)))
        while part := list(islice(found, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, t) for values, t in zip(zip(*part), types.types)], schema=types)

    # With a stated number of partitions, adaptive execution does not merge a small shuffle into one
    # task that would run all Python work serially.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *by).sortWithinPartitions(*by, *order).mapInArrow(run, schema)


def map_column(fn: Callable[..., pd.Series], return_type: str, *cols: str | Column) -> Column:
    """A scalar function over whole column batches (a pandas UDF), as a new column.

    Call ``eventlens.session.ship_code`` first when ``fn`` lives in an installed module that
    executors cannot import.
    """
    return F.pandas_udf(fn, return_type)(*cols)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row; ``fn`` maps each batch to its output rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    ship_code(df.sparkSession)
    return df.mapInPandas(run, schema)


def register_table_function(spark: SparkSession, name: str, fn: Callable[..., Iterable[tuple]], schema: str) -> None:
    """Make ``fn``, which gives zero or more rows for its arguments, a table function in SQL.

    ``SELECT ... FROM lines, LATERAL name(line)`` then joins every line with its rows. Values travel
    in Arrow batches; the function itself is called once per row.
    """
    class Rows:
        def eval(self, *values):
            yield from fn(*values)

    ship_code(spark)
    spark.udtf.register(name, F.udtf(Rows, returnType=schema, useArrow=True))


def filter_with_setup(df: DataFrame, open_fn: Callable[[], object],
                      predicate: Callable[[object, pd.DataFrame], pd.Series],
                      close_fn: Callable[[object], None] | None = None) -> DataFrame:
    """Keep rows where ``predicate(resource, batch)`` holds.

    ``open_fn`` runs once per task before the first batch (to load a lookup table or open a
    client) and ``close_fn`` once after the last, also when the task fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for batch in batches:
                yield batch[predicate(resource, batch).fillna(False).astype(bool)]
        finally:
            if close_fn is not None:
                close_fn(resource)

    ship_code(df.sparkSession)
    return df.mapInPandas(run, df.schema)


def reduce_by_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  fn: Callable[[tuple, tuple], tuple], chunking: Chunking) -> DataFrame:
    """Fold each key's rows pairwise with ``fn(acc, row) -> acc`` in ``order``.

    ``fn`` must be associative, as an incremental reduce assumes. The fold runs in two levels:
    per (key, chunk of the order) in parallel, then per key over the chunk results in chunk
    order, so a hot key is reduced by many tasks and its final fold sees one row per chunk.
    Output: the key and the reduced ``values``.
    """
    dtypes, width = dict(df.dtypes), len(values)
    schema = ", ".join([f"{key} {dtypes[key]}", f"{CHUNK} bigint",
                        *[f"{v} {dtypes[v]}" for v in values]])

    def fold(rows: Rows) -> Rows:
        first = next(rows)
        acc = first[-width:]
        for row in rows:
            acc = fn(acc, row[-width:])
        yield (*first[:2], *acc)

    needed = [key, CHUNK, *[c for c in order if c not in values], *values]
    partial = grouped_rows(with_chunk(df, chunking).select(*needed), [key, CHUNK], fold, schema, order)
    return grouped_rows(partial, [key], fold, schema, [CHUNK]).drop(CHUNK)


def window_apply(df: DataFrame, keys: Sequence[str], size: float,
                 fn: Callable[[Rows], Iterable[tuple]], schema: str,
                 time_col: str = "event_time", order: Sequence[str] = ("seq",)) -> DataFrame:
    """Apply ``fn`` to all rows of each keyed (or, with no keys, global) tumbling window.

    ``fn`` reads one window's rows in ``order`` (see ``grouped_rows``), with ``window_start`` and
    ``window_end`` added.
    """
    win = F.window(time_col, seconds(size))
    framed = df.withColumn("window_start", win.start).withColumn("window_end", win.end)
    return grouped_rows(framed, [*keys, "window_start"], fn, schema, order)
