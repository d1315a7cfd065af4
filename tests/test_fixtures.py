"""Small hand-checked inputs, built here, with their expected results."""

import pytest
from pyspark.sql import functions as F

from eventlens.operators import aggregates, patterns, routing, users, windows
from eventlens.operators.ordered import plan_chunks, single_chunk
from eventlens.sources.parse import parse_logins, parse_readings

EDGE = [  # made up for the test: seq, sensor, seconds, temperature with ties, zeros, negatives
    (1, "a", 100, 10.0), (2, "a", 100, 11.0), (3, "a", 101, 12.0), (4, "b", 101, 30.0),
    (5, "a", 101, 13.0), (6, "a", 102, 14.0), (7, "b", 103, 32.0), (8, "a", 103, 15.0),
    (9, "b", 104, 0.0), (10, "b", 105, 15.0), (11, "a", 108, 5.0), (12, "a", 114, 5.0),
    (13, "b", 115, -20.0),
]
JUMPS = [  # made up for the test: two devices whose every later reading jumps
    (1, "boiler", 7000, 61.0), (2, "valve", 7000, 3.0), (3, "boiler", 7030, 72.5),
    (4, "valve", 7090, -8.5), (5, "boiler", 7200, 60.0), (6, "valve", 7203, 2.5),
]


def frame(spark, rows):
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, timestamp bigint, "
                                     "temperature double")
    return df.withColumn("event_time", F.timestamp_seconds("timestamp"))


@pytest.fixture(params=["one", "many"])
def chunked(request):
    """Run each case with one chunk and with chunks of two rows."""
    def plan(df, column):
        return single_chunk(column) if request.param == "one" else plan_chunks(df, column, 2)
    return plan


def seqs(df, col="seq"):
    return sorted(r[0] for r in df.select(col).collect())


def test_routes(spark):
    r = routing.tag_routes(frame(spark, EDGE), 30.0)
    assert seqs(routing.select_routes(r, ["high"])) == [7]
    side = routing.side_output(r, F.col("temperature") > 32)
    assert seqs(side.filter("output = 'side'")) == []
    assert seqs(routing.union_all(routing.select_routes(r, ["high"]),
                                  routing.select_routes(r, ["low"]))) == list(range(1, 14))


def test_running_minimum_last_rows(spark, chunked):
    r = frame(spark, EDGE)
    out = aggregates.running_minimum_with_times(r, chunked(r, "seq"))
    last = {row["sensor_id"]: row for row in out.filter("seq in (12, 13)").collect()}
    assert (last["a"]["first_timestamp"], last["a"]["min_temperature"]) == (100, 5.0)
    assert last["a"]["min_timestamp"] == 108
    assert (last["b"]["first_timestamp"], last["b"]["min_temperature"],
            last["b"]["min_timestamp"]) == (101, -20.0, 115)


def test_final_minimum(spark):
    out = {r["sensor_id"]: tuple(r)[1:] for r in aggregates.final_minimum(
        frame(spark, EDGE)).collect()}
    assert out == {"a": (5.0, 100, 108), "b": (-20.0, 101, 115)}


def test_time_windows(spark):
    r = frame(spark, EDGE).filter("sensor_id = 'a'")

    def counts(df):
        return sorted((row["window_start"].second + 60 * row["window_start"].minute,
                       row["cnt"]) for row in df.collect())

    assert counts(windows.time_window_stats(r, ["sensor_id"], 5)) == [(100, 6), (105, 1),
                                                                      (110, 1)]
    assert counts(windows.time_window_stats(r, ["sensor_id"], 10, 5)) == [
        (95, 6), (100, 7), (105, 2), (110, 1)]
    sessions = windows.session_window_stats(r, ["sensor_id"], 5).collect()
    assert sorted((s["window_start"].second + 60 * s["window_start"].minute,
                   s["window_end"].second + 60 * s["window_end"].minute, s["cnt"])
                  for s in sessions) == [(100, 113, 7), (114, 119, 1)]


def test_count_window(spark, chunked):
    r = frame(spark, EDGE)
    out = windows.count_window_minimum(r, chunked(r, "seq"), 3, 3)
    assert sorted((x["sensor_id"], x["min_temperature"]) for x in out.collect()) == [
        ("a", 10.0), ("a", 13.0), ("b", 0.0)]


def test_rising_sequences(spark, chunked):
    r = frame(spark, EDGE)
    assert seqs(patterns.rising_sequence(r, chunked(r, "timestamp"), 2, "global"), "seq3") == [3]
    assert seqs(patterns.rising_sequence(r, chunked(r, "timestamp"), 2, "key"),
                "seq3") == [3, 5, 6]


def test_changelog(spark, chunked):
    r = frame(spark, JUMPS)
    feed = aggregates.count_changelog(r, chunked(r, "seq"))
    assert feed.count() == 10
    assert aggregates.count_changelog(r, chunked(r, "seq"), only_adds=True).count() == 6
    counts = {x["sensor_id"]: x["cnt"] for x in aggregates.group_count(r).collect()}
    assert counts == {"boiler": 3, "valve": 3}


# Login lines made up for the test.
LOGIN_LINES = ["u1 ann web 3600", "u1 ann web 14400", "u1 ann app 14460", "u2 bo web 14500",
               "u1 ann web 18000", "u1 ann web 20000", "u2 bo app 40000"]


def test_logins(spark):
    lines = spark.createDataFrame([(i + 1, "f", s) for i, s in enumerate(LOGIN_LINES)],
                                  "seq bigint, path string, line string")
    logins = parse_logins(lines)
    hourly = users.distinct_users(logins, 3600).collect()
    ends = sorted((int(r["window_end"].timestamp()), r["users"]) for r in hourly)
    assert ends == [(7200, 1), (18000, 2), (21600, 1), (43200, 1)]
    pairs = patterns.repeat_login(logins, "1970-01-01 10:30:00", rows_per_chunk=2)
    assert sorted(tuple(r)[::2][:1] + (r["first_time"], r["next_time"])
                  for r in pairs.collect()) == [("u1", 14460, 18000), ("u1", 18000, 20000)]


def test_login_times_in_seconds_and_milliseconds(spark):
    # made up for the test: the same clock in two units, and values at the edges of what a time holds
    times = ["1614557280", "1614557400500", "99999999999", "100000000000", "-100000000000", "253402300799999",
             "253402300800000", "9223372036854775807", "-9223372036854775808"]
    lines = spark.createDataFrame([(i, "f", f"u1 ann {'web' if i % 2 else 'app'} {t}") for i, t in enumerate(times)],
                                  "seq bigint, path string, line string")
    logins = parse_logins(lines)
    found = {r["seq"]: r["m"] for r in logins.select("seq", F.unix_micros("event_time").alias("m")).collect()}
    assert found == {0: 1614557280_000000, 1: 1614557400_500000, 2: 99999999999_000000, 3: 100000000_000000,
                     4: -100000000_000000, 5: 253402300799_999000, 6: None, 7: None, 8: None}
    pairs = patterns.repeat_login(logins, "2021-03-01 01:00:00").select("first_seq", "first_time", "next_time")
    assert [tuple(r) for r in pairs.collect()] == [(0, 1614557280, 1614557400)]
    switches = patterns.channel_switches(logins, 121).select("first_seq", "next_seq").collect()
    assert [tuple(r) for r in switches] == [(0, 1)]
    assert patterns.channel_switches(logins, 120).count() == 0
    hours = users.distinct_users(logins.filter("seq < 2"), 3600).select(F.unix_seconds("window_end"), "users").collect()
    assert [tuple(r) for r in hours] == [(1614560400, 1)]


LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def test_tokens_and_word_counts(spark):
    lines = spark.createDataFrame(
        [(1, "f", " a  b  "), (2, "f", ""), (3, "f", "   "), (4, "f", "x y x"), (5, "f", "X y")],
        "seq bigint, path string, line string")
    tokens = {r["seq"]: r["tokens"] for r in aggregates.line_tokens(lines).collect()}
    assert tokens == {1: ["", "a", "", "b"], 2: [""], 3: [], 4: ["x", "y", "x"],
                      5: ["X", "y"]}
    counts = {r["word"]: r["count"] for r in aggregates.word_count(lines.filter("seq > 3"))
              .collect()}
    assert counts == {"x": 2, "y": 2, "X": 1}
    running = aggregates.running_word_count(lines.filter("seq > 3"), single_chunk("seq"))
    assert [tuple(r) for r in running.orderBy("seq", "pos").select("word", "count")
            .collect()] == [("x", 1), ("y", 1), ("x", 2), ("X", 1), ("y", 2)]


def test_reading_parser(spark):
    # deliberately malformed lines, made up for the test
    lines = spark.createDataFrame(
        [(1, "f", " a , 100 , 1.5 ,extra"), (2, "f", "a,100"), (3, "f", "a,1.5,2"),
         (4, "f", "a,100,warm"), (5, "f", "a,100,NaN"), (6, "f", "a\t,-7,\r3e2\r"),
         (7, "f", "a,100,1e400"), (8, "f", "a;100;1.5"), (9, "f", "a ,5,+.5")],
        "seq bigint, path string, line string")
    got = {r["seq"]: (r["sensor_id"], r["timestamp"], r["temperature"])
           for r in parse_readings(lines).collect()}
    assert got == {1: ("a", 100, 1.5), 6: ("a", -7, 300.0), 9: ("a ", 5, 0.5)}


def test_login_parser(spark):
    # deliberately malformed login lines, made up for the test
    lines = spark.createDataFrame(
        [(1, "f", "u1 ann web 3600 "), (2, "f", "u1 ann web 3600\r"), (3, "f", "u1 ann  web 3"),
         (4, "f", "u1 ann web -"), (5, "f", "U1 ann web 1614557280000"), (6, "f", "u1 ann web")],
        "seq bigint, path string, line string")
    parsed = parse_logins(lines).select("seq", "id", "channel", "time")
    got = {r["seq"]: (r["id"], r["channel"], r["time"]) for r in parsed.collect()}
    assert got == {1: ("u1", "web", 3600), 5: ("U1", "web", 1614557280000)}
