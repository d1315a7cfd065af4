"""Jobs without a SQL statement, against plain-Python versions over the same tables."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlens.plans import logins, sensors, streams
from tests.helpers import duck

FOLDERS = ["sf0.001", "odd"]


def python_readings(data_dir):
    """Readings by the SQL statement of the parse: (seq, sensor_id, timestamp, temperature)."""
    rows = duck(data_dir).sql(
        f"SELECT seq, sensor_id, \"timestamp\", temperature FROM ({sensors.READINGS_SQL})"
    ).fetchall()
    return sorted(rows)


def rise_timers(rows, duration):
    """The rise-timer state machine, one reading at a time, per sensor in (time, seq) order."""
    by_key = defaultdict(list)
    for seq, key, ts, temp in rows:
        by_key[key].append((ts, seq, temp))
    alerts = set()
    for key, items in by_key.items():
        prev, timer = 0.0, None
        for ts, _, temp in sorted(items):
            if timer is not None and timer < ts:
                alerts.add((key, timer))
                timer = None
            if temp <= prev:
                timer = None
            elif timer is None and prev != 0:
                timer = ts + duration
            prev = temp
        if timer is not None:
            alerts.add((key, timer))
    return alerts


@pytest.mark.parametrize("folder", FOLDERS)
def test_sustained_rise_matches_state_machine(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {tuple(r) for r in sensors.sustained_rise_alert(spark, data_dir).collect()}
    assert got == rise_timers(python_readings(data_dir), 2)


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_contents(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = defaultdict(list)
    for seq, key, ts, temp in python_readings(data_dir):
        want[(key, ts - ts % 5)].append((seq, ts, temp))
    got = {}
    for r in sensors.window_contents(spark, data_dir).collect():
        start = int(r["window_start"].timestamp())
        assert int(r["window_end"].timestamp()) == start + 5
        assert r["start_hms"] == r["window_start"].strftime("%H:%M:%S")
        got[(r["sensor_id"], start)] = [tuple(x) for x in r["readings"]]
    assert got == {k: sorted(v) for k, v in want.items()}


def apply_upserts(table, updates):
    """Update every row of the key, else insert one row, per update in order."""
    rows = [list(r) for r in table]
    for key, value in updates:
        hit = False
        for row in rows:
            if row[0] is not None and row[0] == key:
                row[1] = value
                hit = True
        if not hit:
            rows.append([key, value])
    return sorted(map(repr, (tuple(r) for r in rows)))


def python_json_messages(data_dir):
    """Complete decoded JSON readings in arrival order: (time, partition, offset, id, ts, temp)."""
    from tests.test_connectors import python_decode
    con = duck(data_dir)
    rows = con.sql("SELECT epoch_us(\"timestamp\"), partition, \"offset\", value "
                   "FROM topic_messages WHERE topic = 'sensor-json'").fetchall()
    out = []
    for t, p, o, value in rows:
        sid, ts, temp = python_decode(bytes(value))
        out.append((t, p, o, sid, ts, temp))
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_jump_alerts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    last, want = {}, set()
    for _, p, o, sid, ts, temp in python_json_messages(data_dir):
        if sid is None or ts is None or temp is None:
            continue
        prev = last.get(sid)
        if prev is not None and prev != 0 and abs(prev - temp) > 10:
            want.add((p, o, sid, prev, temp))
        last[sid] = temp
    got = set()
    for r in streams.topic_jump_alerts_to_topic(spark, data_dir).collect():
        assert json.loads(r["value"]) == {"sensor_id": r["sensor_id"], "previous": r["previous"],
                                          "current": r["current"]}
        got.add((r["src_partition"], r["src_offset"], r["sensor_id"], r["previous"],
                 r["current"]))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_topic_filter_copy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    want = {(p, o, sid, ts, temp) for _, p, o, sid, ts, temp in python_json_messages(data_dir)
            if sid == "sensor_3"}
    out = streams.json_topic_filter_copy(spark, data_dir)
    got = set()
    for r in out.collect():
        decoded = json.loads(r["value"])
        assert decoded == {"SensorId": r["SensorId"], "Timestamp": r["Timestamp"],
                           "Temperature": r["Temperature"]}
        got.add((r["src_partition"], r["src_offset"], r["SensorId"], r["Timestamp"],
                 r["Temperature"]))
    assert got == want


TEXT_FORM = re.compile(r"SensorReading\(([^,()]*),([+-]?[0-9]+),([^,()]*)\)")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


@pytest.mark.parametrize("folder", FOLDERS)
def test_sensor_text_topic_ingest(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).sql("SELECT partition, \"offset\", value FROM topic_messages "
                              "WHERE topic = 'sensor-text'").fetchall()
    want = set()
    for p, o, value in rows:
        m = TEXT_FORM.fullmatch(bytes(value).decode("utf-8", errors="replace"))
        if not m or not DECIMAL.fullmatch(m.group(3)):
            continue
        ts, temp = int(m.group(2)), float(m.group(3))
        if -2**63 <= ts < 2**63 and abs(temp) != float("inf"):
            want.add((p, o, m.group(1), ts, temp))
    got = {tuple(r) for r in streams.sensor_text_topic_ingest(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_topic_hourly_users(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).sql("SELECT value FROM topic_messages "
                              "WHERE topic = 'login-lines'").fetchall()
    hours = defaultdict(set)
    for (value,) in rows:
        fields = bytes(value).decode("utf-8", errors="replace").split(" ")
        if len(fields) >= 4 and re.fullmatch(r"[+-]?[0-9]+", fields[3]):
            t = int(fields[3])
            hours[(t // 3600 + 1) * 3600].add(fields[0])
    want = {(end, len(ids)) for end, ids in hours.items()}
    got = streams.login_topic_hourly_users(spark, data_dir).select(
        F.unix_seconds("window_end").alias("end"), "users").collect()
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_hourly_users_accuracy(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r[0]: r[1] for r in logins.hourly_distinct_users(spark, data_dir).select(
        F.unix_seconds("window_end"), "users").collect()}
    approx = {r[0]: r[1] for r in logins.approx_hourly_distinct_users(spark, data_dir).select(
        F.unix_seconds("window_end"), "users_approx").collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_text_topic(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duck(data_dir).sql("SELECT partition, \"offset\", value FROM topic_messages "
                              "WHERE topic = 'sensor-text'").fetchall()
    want = sorted((p, o, bytes(v).decode("utf-8", errors="replace")) for p, o, v in rows)
    got = sorted(tuple(r) for r in streams.ingest_text_topic(spark, data_dir).select(
        "partition", "offset", "value").collect())
    assert got == want
