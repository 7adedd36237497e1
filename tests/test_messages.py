"""Payload decoding and validation against a plain-Python rendering of the rules."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridlake.schema import MEASURES, MESSAGES
from gridlake.session import configure
from gridlake.sources import messages as M
from tests.conftest import assert_same_rows, data_dir

ISO = re.compile(M.ISO_DATETIME)
NUM = re.compile(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|-?infinity))\s*$")


def _decode(payload: bytes):
    text = payload.decode("utf-8", errors="ignore")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _render(v):
    return str(v)


def _meter(obj):
    for key in ("meter_id", "id", "meter"):
        if obj.get(key):
            return _render(obj[key])
    return None


def _time(obj, received_at):
    chosen = obj.get("timestamp") or obj.get("time")
    if chosen is None:
        return received_at, True
    if not isinstance(chosen, str) or not ISO.match(chosen):
        return None, False
    try:
        t = datetime.fromisoformat(chosen)
    except ValueError:
        return None, False
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None), False


def _measure(v):
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        return float(v), True
    if isinstance(v, str) and NUM.match(v):
        f = float(v.strip())
        return f, True
    return None, False


def python_classify(rows):
    out = []
    for topic, payload, received_at in rows:
        obj = _decode(payload)
        if obj is None:
            out.append((topic, received_at, "invalid_json", None, None, *[None] * 5))
            continue
        meter = _meter(obj)
        if meter is None:
            out.append((topic, received_at, "missing_meter_id", None, None, *[None] * 5))
            continue
        ts, _ = _time(obj, received_at)
        vals = [_measure(obj.get(m)) for m in MEASURES]
        if ts is None or not all(ok for _, ok in vals):
            out.append((topic, received_at, "bad_value", None, None, *[None] * 5))
            continue
        out.append((topic, received_at, None, meter, ts, *[v for v, _ in vals]))
    return out


@pytest.fixture(scope="module", params=["sf0.01/meter_messages", "odd/meter_messages", "sf0.01/relay_messages", "odd/relay_messages"])
def msgs(request, spark):
    folder, table = request.param.split("/")
    configure(spark)
    df = M.read_messages(spark, f"{data_dir(folder)}/{table}.parquet")
    return df, [tuple(r) for r in df.collect()]


def test_classification_matches_python(msgs):
    df, rows = msgs
    got = M.classify_messages(df).select(
        "topic", "received_at", "reason",
        *[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in ["meter_id", "timestamp", *MEASURES]],
    )
    assert_same_rows(got, python_classify(rows))


def test_accepted_and_rejected_partition_the_input(msgs):
    df, rows = msgs
    assert M.validate_readings(df).count() + M.rejected_messages(df).count() == len(rows)


def test_resolve_meter_id_matches_python(msgs):
    df, rows = msgs
    expected = [(t, r, _meter(o)) for t, p, r in rows if (o := _decode(p)) is not None]
    assert_same_rows(M.resolve_meter_id(df).select("topic", "received_at", "meter_id"), expected)


def test_resolve_timestamp_matches_python(msgs):
    df, rows = msgs
    expected = [(t, r, *_time(o, r)) for t, p, r in rows if (o := _decode(p)) is not None]
    assert_same_rows(M.resolve_timestamp(df).select("topic", "received_at", "timestamp", "from_arrival"), expected)


def test_topic_selection(msgs):
    df, rows = msgs
    keep = [r for r in rows if r[0] == "energy/meters" or r[0].startswith("energy/meters/")]
    assert_same_rows(M.read_meter_topics(df), keep)


# Made-up payloads for the edge cases of the decoding rules.
T0 = "2024-01-01T00:00:00"
CASES = [
    (b'{"meter_id":"7","timestamp":"2024-01-01T00:00:00","power":1.5,"x":1}', None, "7", 1.5),
    (b'{"id":7,"time":"2024-01-01T00:00:00"}', None, "7", None),
    (b'{"meter":"7","time":"2024-01-01T00:00:00"}', None, "7", None),
    (b'{"meter_id":0,"id":"7"}', None, "7", None),
    (b'{"meter_id":"","id":"7"}', None, "7", None),
    (b'{"meter_id":"0"}', None, "0", None),
    (b'{"meter_id":7.0}', None, "7.0", None),
    (b'{"meter_id":true}', None, "True", None),
    (b'{"meter_id":"7","time":""}', "bad_value", None, None),
    (b'{"meter_id":"7","timestamp":"2024-01-01T02:00:00+02:00"}', None, "7", None),
    (b'{"meter_id":"7","timestamp":1704067200}', "bad_value", None, None),
    (b'{"meter_id":"7","timestamp":"junk"}', "bad_value", None, None),
    (b'{"meter_id":"7","power":"1.5"}', None, "7", 1.5),
    (b'{"meter_id":"7","power":-3}', None, "7", -3.0),
    (b'{"meter_id":"7","power":"abc"}', "bad_value", None, None),
    (b'{"meter_id":"7","power":true}', "bad_value", None, None),
    (b'{"meter_id":"7","power":""}', "bad_value", None, None),
    (b'{"meter_id":"7","power":[1.2]}', "bad_value", None, None),
    (b'{"meter_id":"a","meter_id":"b"}', None, "b", None),
    (b'{"power":1}', "missing_meter_id", None, None),
    (b'{"meter_id":0}', "missing_meter_id", None, None),
    (b"{bad", "invalid_json", None, None),
    (b"{'meter_id':'7'}", "invalid_json", None, None),
    (b'{"meter_id":"7"} x', "invalid_json", None, None),
    (b"[1]", "invalid_json", None, None),
    (b"null", "invalid_json", None, None),
    (b"", "invalid_json", None, None),
    (b'{"meter_id":"7\xff"}', None, "7", None),
    (b'{"meter_id":"7","power":NaN}', None, "7", float("nan")),
    (b'{"meter_id":"7","power":"nAN"}', None, "7", float("nan")),
    (b'{"meter_id":"7","power":"Infinity"}', None, "7", float("inf")),
    (b'{"meter_id":"7","power":"-INFINITY"}', None, "7", float("-inf")),
    (b'{"meter_id":"7","power":-Infinity}', None, "7", float("-inf")),
    (b'{"meter_id":"7","power":"infinite"}', "bad_value", None, None),
    (b'{"meter_id":"7","power":"\\"NaN\\""}', "bad_value", None, None),
    (b'{"meter_id":"7","power":"null"}', "bad_value", None, None),
    (b'{"meter_id":"7","power":null}', None, "7", None),
    (b'{"meter_id":"7","power":NaN,"x":{"y":[NaN,"}"]}} ', None, "7", float("nan")),
    (b'{"meter_id":"7"}{"meter_id":"8"}', "invalid_json", None, None),
    (b'{"meter_id":"7"},{"meter_id":"8"}', "invalid_json", None, None),
    (b'{"meter_id":"7"} junk}', "invalid_json", None, None),
    (b'{"meter_id":"7"}],[{}', "invalid_json", None, None),
    (b'{"meter_id":"7"},0],[{}', "invalid_json", None, None),
    (b'{"meter_id":12345678901234567890}', None, "12345678901234567890", None),
    ('{"meter_id":"a\ufffdb"}'.encode(), None, "a\ufffdb", None),
    ('{"meter_id":"a\ufffdb'.encode() + b'\xff"}', None, "a\ufffdb", None),
    (b'{"meter_id":"7","power":{"a":1,"a":2}}', "bad_value", None, None),
]


def test_payload_cases(spark):
    configure(spark)
    arrival = datetime(2024, 1, 2, 3, 4, 5)
    df = spark.createDataFrame([("energy/meters/9", p, arrival) for p, *_ in CASES], MESSAGES)
    got = {bytes(r["payload"]): r for r in M.classify_messages(df).collect()}
    for payload, reason, meter, power in CASES:
        r = got[payload]
        assert r["reason"] == reason, payload
        if reason is None:
            assert r["meter_id"] == meter, payload
            if power is None:
                assert r["power"] is None, payload
            elif math.isnan(power):
                assert math.isnan(r["power"]), payload
            else:
                assert r["power"] == power, payload
    assert got[CASES[9][0]]["timestamp"] == datetime(2024, 1, 1, 0, 0)
    assert got[b'{"meter_id":"0"}']["timestamp"] == arrival


def test_encode_then_validate_round_trip(spark):
    folder = data_dir("odd")
    r = spark.read.parquet(f"{folder}/energy_readings.parquet")
    wire = M.encode_messages(r).select("topic", F.col("payload").cast("binary").alias("payload"), F.current_timestamp().alias("received_at"))
    back = M.validate_readings(wire).select("meter_id", "timestamp", *MEASURES)
    expected = r.filter(F.col("meter_id") != "").select(
        "meter_id", "timestamp", *[F.round(m, d).alias(m) for m, d in zip(MEASURES, [4, 2, 3, 3, 6])]
    )
    assert_same_rows(back, expected)
    for row in M.encode_messages(r.limit(50)).collect():
        obj = json.loads(row["payload"])
        assert set(obj) == {"meter_id", "timestamp", *MEASURES}
        assert row["topic"] == "energy/meters/" + obj["meter_id"]


def test_decoding_stays_in_the_jvm(spark):
    df = M.read_messages(spark, f"{data_dir('sf0.01')}/meter_messages.parquet")
    plan = M.classify_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
