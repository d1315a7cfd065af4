"""Caller-supplied functions against independent computations."""

from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from eventlens.operators import custom, windows
from eventlens.operators.ordered import plan_chunks, single_chunk
from eventlens.plans import sensors
from eventlens.plans.custom import (
    WINDOW_SUMMARY_SCHEMA,
    custom_keyed_process,
    hottest,
    window_summary,
)
from eventlens.session import session_setting
from eventlens.streaming.keyed import KeyedProcess, keyed_process


def test_timer_of_a_silent_sensor_fires_after_a_restart(spark, tmp_path):
    """Made up for the test: sensor a rises and falls silent; only b reports later."""
    def land(name, rows):
        lines = [(seq, "f", f"{sensor},{time},{value}") for seq, sensor, time, value in rows]
        spark.createDataFrame(lines, "seq bigint, path string, line string").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/data/sensor_lines.parquet")
        found = custom_keyed_process(spark, f"{tmp_path}/data", duration=5, run_dir=f"{tmp_path}/run")
        return sorted(tuple(r) for r in found.collect())

    assert land("first", [(1, "a", 101, 2.0), (2, "a", 100, 1.0), (3, "b", 100, 9.0), (4, "b", 103, 8.0)]) == []
    assert land("second", [(5, "b", 105, 8.5), (6, "b", 106, 8.0), (7, "b", 107, 7.0)]) == []
    assert land("third", [(8, "b", 120, 7.5)]) == [("a", 106)]
    assert land("fourth", [(9, "b", 140, 7.0)]) == [("a", 106), ("b", 125)]


def test_reduce_by_key_keeps_whole_numbers_beside_nulls(spark):
    """Made up for the test: a number above 2^53 must not turn into a float because another is null."""
    big = (1 << 60) + 1
    df = spark.createDataFrame([(1, "a", big), (2, "a", None), (3, "b", 5)], "seq long, k string, n long")
    found = custom.reduce_by_key(df, "k", ["seq"], ["n"], lambda a, b: (a[0] if b[0] is None else b[0],), single_chunk("seq"))
    assert sorted(map(tuple, found.collect())) == [("a", big), ("b", 5)]


class SeenRows(KeyedProcess):
    """Made up for the test: gives each row's number with how many rows of its key came before."""

    def on_row(self, row, context):
        context.state["seen"] = context.state.get("seen", 0) + 1
        yield context.key, row.seq, context.state["seen"] - 1


def test_keyed_process_of_many_small_keys_keeps_state_and_waiting_rows(spark, tmp_path):
    """Made up for the test: 5000 keys with two readings, the later one waits for the next file."""
    big = 1 << 60

    def land(rows):
        spark.createDataFrame(rows, "seq long, sensor_id string, timestamp long").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/rows")
        stream = spark.readStream.schema("seq long, sensor_id string, timestamp long").parquet(f"{tmp_path}/rows")
        found = keyed_process(stream.withColumn("event_time", F.timestamp_seconds("timestamp")), "sensor_id", SeenRows(),
                              "k string, seq long, before long", f"{tmp_path}/run")
        return sorted(tuple(r) for r in found.collect())

    first = land([(big + 2 * i + late, f"s{i:04}", 100 + 10 * late) for i in range(5000) for late in (0, 1)])
    assert first == [(f"s{i:04}", big + 2 * i, 0) for i in range(5000)]
    assert land([(1, "last", 200)]) == [(f"s{i:04}", big + 2 * i + j, j) for i in range(5000) for j in (0, 1)]


def test_reduce_by_key_matches_pandas(spark, data_root):
    r = sensors.readings(spark, f"{data_root}/sf0.001").select(
        "sensor_id", "seq", F.col("temperature").alias("fahrenheit"),
        F.lit(1).cast("bigint").alias("n"))
    got = {x["sensor_id"]: (x["fahrenheit"], x["seq"], x["n"]) for x in custom.reduce_by_key(
        r, "sensor_id", ["seq"], ["fahrenheit", "seq", "n"], hottest,
        plan_chunks(r, "seq", 50)).collect()}
    pdf = r.toPandas().sort_values(["sensor_id", "fahrenheit", "seq"],
                                   ascending=[True, False, True])
    want = {k: (g["fahrenheit"].iloc[0], g["seq"].iloc[0], len(g))
            for k, g in pdf.groupby("sensor_id")}
    assert got == want


def test_window_function_sees_whole_windows(spark, data_root):
    r = sensors.readings(spark, f"{data_root}/sf0.001")
    applied = custom.window_apply(r, ["sensor_id"], 5, window_summary, WINDOW_SUMMARY_SCHEMA)
    stats = windows.time_window_stats(r, ["sensor_id"], 5)
    joined = applied.join(stats, ["sensor_id", "window_start"])
    assert joined.count() == stats.count() == applied.count()
    assert joined.filter((F.col("readings") != F.col("cnt")) | (
        F.abs(F.col("spread") - (F.col("max_temperature") - F.col("min_temperature"))) > 1e-9)
    ).count() == 0


def test_window_function_gets_each_window_as_plain_rows(spark):
    """Made up for the test: thousands of windows of one reading, a null sensor, a time past the year 9999."""
    far = 300_000_000_000
    rows = [(i, f"s{i % 3000}", 100 + i % 3000 * 5, float(i)) for i in range(6000)] + [(6000, None, far, 1.5)]
    df = spark.createDataFrame(rows, "seq long, sensor_id string, timestamp long, temperature double").withColumn(
        "event_time", F.timestamp_seconds("timestamp"))

    def joined(window):
        window = list(window)
        assert all(isinstance(row, tuple) for row in window)
        yield window[0].sensor_id, window[0].window_start, [row.seq for row in window]

    found = custom.window_apply(df, ["sensor_id"], 5, joined, "k string, start timestamp, seqs array<long>")
    got = {r.k: (r.start, r.seqs) for r in found.select("k", F.unix_seconds("start").alias("start"), "seqs").collect()}
    assert got == {f"s{i}": (100 + i * 5, [i, i + 3000]) for i in range(3000)} | {None: (far, [6000])}


def test_groups_arrive_in_order_and_in_pieces(spark):
    """Made up for the test: one key holds most rows, another is null; frames stay small."""
    rows = [(i * 37 % 1000, "hot" if i % 5 else [None, "b", "c"][i // 5 % 3]) for i in range(1000)]
    df = spark.createDataFrame(rows, "n long, k string")

    def sizes(pieces):
        pieces = list(pieces)
        values = [n for piece in pieces for n in piece["n"]]
        yield pd.DataFrame({"k": [pieces[0]["k"].iloc[0]], "rows": len(values), "largest": max(map(len, pieces)),
                            "sorted": values == sorted(values)})

    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        found = custom.grouped_apply(df, ["k"], sizes, "k string, rows long, largest long, sorted boolean", ["n"]).collect()
    assert {r.k: r.rows for r in found} == {"hot": 800, None: 67, "b": 67, "c": 66}
    assert len(found) == 4 and all(r.sorted and r.largest <= 50 for r in found)


def test_filter_with_setup_and_flat_map(spark):
    # text lines made up for the test
    lines = spark.createDataFrame([(1, "Aa bb Cc"), (2, ""), (3, "dd")], "seq bigint, line string")
    opened = []

    def open_fn():
        opened.append(1)
        return {"Aa", "Cc"}

    words = custom.flat_map(
        lines, lambda b: b.assign(word=b["line"].str.split(" ")).explode("word")[["seq", "word"]],
        "seq bigint, word string")
    kept = custom.filter_with_setup(words, open_fn, lambda allowed, b: b["word"].isin(allowed))
    assert sorted(tuple(x) for x in kept.collect()) == [(1, "Aa"), (1, "Cc")]


def test_table_function_in_sql(spark):
    # readings per line made up for the test; a line without any gives no row
    lines = spark.createDataFrame([(1, "a=1;b=2.5"), (2, ""), (3, "c=-4")], "seq bigint, line string")

    def pairs(line):
        return [(name, float(value)) for name, _, value in (part.partition("=") for part in line.split(";") if part)]

    custom.register_table_function(spark, "line_pairs", pairs, "name string, value double")
    found = spark.sql("SELECT seq, p.name, p.value FROM {lines}, LATERAL line_pairs(line) AS p ORDER BY seq, name", lines=lines)
    assert [tuple(r) for r in found.collect()] == [(1, "a", 1.0), (1, "b", 2.5), (3, "c", -4.0)]
