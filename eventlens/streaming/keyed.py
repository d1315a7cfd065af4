"""Caller-supplied logic per key with stored state and event-time timers.

Each micro-batch joins its rows with what earlier ones left: every key's state and timers, and the rows
that the watermark had not reached. Spark spreads the keys and sorts each key's rows, so the logic sees
them in event-time order however they arrived, and a timer fires when the watermark passes it, whether
or not the key sends another row.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.custom import Rows, grouped_rows
from eventlens.streaming.runner import batch_path, run_batches, write_batch
from eventlens.streaming.stateful import capped_time


class Context:
    """What the logic may use: the key, a dict that is stored as JSON, and timers in epoch seconds."""

    def __init__(self, key: object, state: dict, timers: Iterable[int]):
        self.key, self.state, self.timers = key, state, set(timers)

    def set_timer(self, time: int) -> None:
        self.timers.add(int(time))

    def clear_timers(self) -> None:
        self.timers.clear()


class KeyedProcess:
    """Logic for one key at a time. Both methods return or yield output rows as tuples."""

    def on_row(self, row: tuple, context: Context) -> Iterable[tuple] | None:
        """Called with a named tuple for every row, in event-time order."""

    def on_timer(self, time: int, context: Context) -> Iterable[tuple] | None:
        """Called once for each timer, before any row later than it."""


def _fire(logic: KeyedProcess, context: Context, before: float) -> Iterable[tuple]:
    while context.timers and (time := min(context.timers)) < before:
        context.timers.remove(time)
        yield from logic.on_timer(time, context) or ()


def keyed_process(stream: DataFrame, key: str, logic: KeyedProcess, output_schema: str, folder: str,
                  delay: float = 2.0, time: str = "timestamp",
                  order: Sequence[str] = ("timestamp", "seq")) -> DataFrame:
    """Run ``logic`` for every key of a stream, to the end of its input; returns all rows it has given.

    The watermark is ``delay`` seconds behind the highest ``event_time``; ``time`` holds epoch seconds.
    Rows behind the watermark of the micro-batch before are dropped. Progress is kept in ``folder``:
    timers and rows that the last watermark has not passed are handled when later input, also of a
    restarted stream, moves the watermark on.
    """
    steps, progress = f"{folder}/steps", f"{folder}/_progress"
    columns = list(dict.fromkeys([key, time, *order, *[c for c in stream.columns if c != "event_time"]]))
    at, clock = columns.index(key), columns.index(time)
    # A step leaves three kinds of rows: waiting input, a key's memory, and output.
    no_columns = (None,) * len(columns)
    arrived = F.unix_millis(capped_time("event_time"))

    def logic_until(watermark: float):
        def run(rows: Rows) -> Rows:
            first = next(rows)
            if first[-1] is None:
                memory, rows = {"state": {}, "timers": []}, chain([first], rows)
            else:
                memory = json.loads(first[-1])
            context = Context(first[at], memory["state"], memory["timers"])
            for row in rows:
                if row[clock] >= watermark:
                    yield (*row, None)
                    continue
                for found in _fire(logic, context, row[clock]):
                    yield (*no_columns, None, found)
                for found in logic.on_row(row, context) or ():
                    yield (*no_columns, None, found)
            for found in _fire(logic, context, watermark):
                yield (*no_columns, None, found)
            if context.state or context.timers:
                memory = json.dumps({"state": context.state, "timers": sorted(context.timers)})
                yield (*no_columns[:at], context.key, *no_columns[at + 1:], memory, None)

        return run

    def handle(batch: DataFrame, batch_id: int) -> None:
        session, before = batch.sparkSession, 0
        if batch_id > 0:
            before = session.read.parquet(batch_path(progress, batch_id - 1)).first()["watermark"]
        highest = batch.agg(F.max(arrived)).first()[0]
        watermark = before if highest is None else max(before, highest - int(delay * 1000))
        rows = batch.filter(F.coalesce(arrived > before, F.lit(True))).select(
            *columns, F.lit(None).cast("string").alias("_memory"))
        if batch_id > 0:
            left = session.read.parquet(batch_path(steps, batch_id - 1)).filter("_output IS NULL")
            rows = rows.unionByName(left.drop("_output"))
        schema = ", ".join([*[f"`{name}` {kind}" for name, kind in rows.dtypes], f"_output struct<{output_schema}>"])
        write_batch(grouped_rows(rows, [key], logic_until(watermark / 1000), schema,
                                 [F.desc_nulls_last("_memory"), *order]), steps, batch_id)
        write_batch(session.createDataFrame([(watermark,)], "watermark bigint"), progress, batch_id)

    run_batches(stream, handle, f"{folder}/checkpoint")
    return stream.sparkSession.read.parquet(steps).filter("_output IS NOT NULL").select("_output.*")
