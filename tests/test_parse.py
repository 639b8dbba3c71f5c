"""Message decoding: hand cases, a plain Python statement of the rule over whole topics, and the
reference SQL."""

import json
import math
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from plantpulse.operators import parse
from plantpulse.plans import batch, batch_sql
from plantpulse.schemas import TOPIC_RECORD
from tests.conftest import assert_same_bag, duck_for, folder

BASE = {"machine_id": "M1", "machine_type": "CNC Mill", "location": "Plant A", "sensor_type": "temperature", "value": 73.2}


def topic(spark, bodies):
    rows = [
        (None, None if b is None else b.encode("utf-8"), "t", 0, i, datetime(2025, 1, 1, tzinfo=timezone.utc), 0)
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def decode(spark, bodies):
    return {r.offset: r for r in parse.decode_records(topic(spark, bodies)).collect()}


def msg(**changes):
    m = dict(BASE, timestamp="2025-12-07T10:23:12Z")
    for k, v in changes.items():
        if v is ...:
            m.pop(k)
        else:
            m[k] = v
    return json.dumps(m)


def test_timestamp_forms(spark):
    # Made-up messages for the test; the last nine carry bad timestamps on purpose.
    bodies = [
        msg(timestamp="2025-12-07T10:23:12Z"),
        msg(timestamp="2025-12-07T10:23:12.123"),
        msg(timestamp="2025-12-07T10:23:12+02:00"),
        msg(timestamp="2025-12-07"),
        msg(timestamp="2025-12-07 10:23"),
        msg(timestamp="2025-12-07T10:23:12.123999"),
        msg(timestamp="2025-12-07T10:23:12.1234567891-05:00"),
        msg(timestamp="garbage"),
        msg(timestamp="10:23:12"),
        msg(timestamp=None),
        msg(timestamp=...),
        msg(timestamp=1765102992),
        msg(timestamp="2025-02-30T10:00:00"),
        msg(timestamp="2025-12-07T10:23:12Z\n"),
        msg(timestamp="2025-12-07T24:00:00"),
        msg(timestamp="2025-12-07T10:23:60"),
    ]
    got = decode(spark, bodies)
    ms = [got[i].event_ms for i in range(len(bodies))]
    assert ms[:7] == [1765102992000, 1765102992123, 1765095792000, 1765065600000, 1765102980000, 1765102992123,
                      1765120992123]
    assert ms[7:] == [None] * 9
    assert [got[i].reason is None for i in range(7)] == [True] * 7
    assert all(got[i].reason for i in range(7, len(bodies)))
    assert got[1].ts == datetime(2025, 12, 7, 10, 23, 12, 123000)


def test_value_and_body_forms(spark):
    # Made-up message bodies for the test, broken on purpose where rejected.
    bodies = [
        msg(value="73.2"), msg(value=7), msg(value=1.5e3), msg(value="-1e2"),
        msg(value=None), msg(value=True), msg(value=...), msg(value="n/a"), msg(value=""), msg(value=[1]),
        "{bad", "[]", "", "null", None, '{"machine_id": "M1", "value": 1e400, "sensor_type": "x", "timestamp": "2025-01-01"}',
        msg(machine_id=None), msg(sensor_type=...), msg(machine_id=5),
        msg(machine_type=None, location=...), msg(extra="ignored", note="x" * 20000),
        msg(sensor_type="Temperature "),
    ]
    got = decode(spark, bodies)
    assert [got[i].value for i in range(4)] == [73.2, 7.0, 1500.0, -100.0]
    assert all(got[i].reason is None for i in range(4))
    assert all(got[i].reason is not None for i in range(4, 19)), [got[i].reason for i in range(4, 19)]
    assert got[14].reason == parse.TOMBSTONE
    assert got[12].reason == parse.NOT_JSON and got[11].reason == parse.NOT_OBJECT
    assert got[15].reason == parse.NON_FINITE_VALUE
    assert got[19].reason is None and got[19].machine_type is None and got[19].location is None
    assert got[20].reason is None
    assert got[21].sensor_type == "Temperature "


ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?")
NUM = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def accept(body: bytes | None):
    """Plain Python statement of the acceptance rule; returns the reading or None."""
    if body is None:
        return None
    try:
        m = json.loads(body.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(m, dict) or not isinstance(m.get("machine_id"), str) or not isinstance(m.get("sensor_type"), str):
        return None
    v = m.get("value")
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, str):
        if not NUM.fullmatch(v):
            return None
    elif not isinstance(v, (int, float)):
        return None
    v = float(v)
    if not math.isfinite(v):
        return None
    t = m.get("timestamp")
    g = ISO.fullmatch(t) if isinstance(t, str) else None
    if not g:
        return None
    try:
        y, mo, d = map(int, g.group(1).split("-"))
        hh, mi = map(int, (g.group(2) or "00:00").split(":"))
        frac = (g.group(4) or "")[:3].ljust(3, "0")
        at = datetime(y, mo, d, hh, mi, int(g.group(3) or 0), int(frac) * 1000, tzinfo=timezone.utc)
    except ValueError:
        return None
    z = g.group(5)
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        at -= sign * timedelta(hours=int(z[1:3]), minutes=int(z[4:6]))
    ms = (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(milliseconds=1)
    return (m["machine_id"], m.get("machine_type"), m.get("location"), m["sensor_type"], v, ms)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_topic_matches_python_rule(spark, scale):
    path = folder(scale)
    rows = pq.read_table(f"{path}/sensor_topic.parquet").to_pylist()
    want = {}
    for r in rows:
        j = accept(r["value"])
        if j is not None:
            want[(r["partition"], r["offset"])] = j
    decoded = parse.decode_records(batch.read_topic(spark, path)).collect()
    got = {(r.partition, r.offset): (r.machine_id, r.machine_type, r.location, r.sensor_type, r.value, r.event_ms)
           for r in decoded if r.reason is None}
    assert got == want
    assert len(decoded) == len(rows)
    assert all(r.reason for r in decoded if (r.partition, r.offset) not in want)


def test_accepted_and_rejected_cover_every_record(spark, sf001):
    decoded = parse.decode_records(batch.read_topic(spark, sf001))
    accepted = parse.accepted_readings(decoded).select("partition", "offset")
    rejected = parse.rejected_records(decoded).select("partition", "offset")
    total = batch.read_topic(spark, sf001).count()
    assert accepted.count() + rejected.count() == total
    assert accepted.union(rejected).distinct().count() == total
    assert rejected.where("reason IS NULL").count() == 0


def test_only_one_whole_object_is_a_message(spark):
    # Made-up bodies: text after the object, repeated keys and incomplete numbers, on purpose.
    after = [" garbage", "{}", msg(), "]", "}", ",", ",1", "]]", " ", "\n"]
    bodies = [msg() + x for x in after] + ["", "null", "[" + msg() + "]", '{"machine_id": "M0", ' + msg()[1:], msg(value=".5"), msg(value="5."), msg(value="5.5e1")]
    got = [decode(spark, bodies)[i].reason for i in range(len(bodies))]
    assert got == [parse.NOT_JSON] * 8 + [None] * 2 + [parse.NOT_JSON, parse.NOT_OBJECT, parse.NOT_OBJECT, parse.NOT_JSON, parse.BAD_VALUE, parse.BAD_VALUE, None]


def test_strict_mode_releases_no_row_of_a_dirty_topic(spark):
    dirty = topic(spark, [msg()] * 50 + ["made-up junk"]).repartition(10)
    with pytest.raises(Exception, match="rejected record at partition 0 offset 50"):
        parse.strict_readings(parse.decode_records(dirty)).take(1)


def test_strict_mode_fails_on_dirty_topic_and_passes_on_clean(spark, sf001):
    with pytest.raises(Exception, match="rejected record"):
        batch.parse_sensor_messages_strict(spark, sf001).collect()
    clean = topic(spark, [msg(), msg(value=1.0)])
    assert parse.strict_readings(parse.decode_records(clean)).count() == 2


@pytest.mark.parametrize(
    "job, sql",
    [
        (batch.parse_sensor_messages, batch_sql.ACCEPTED_READINGS),
        (batch.quarantine_rejected_messages, batch_sql.REJECTED_RECORDS),
        (batch.normalize_event_time, batch_sql.EVENT_TIMES),
        (batch.topic_records_as_text, batch_sql.TOPIC_RECORDS_TEXT),
        (batch.raw_readings_from_topic, batch_sql.RAW_READINGS_FROM_TOPIC),
        (batch.sql_view_aggregates, batch_sql.TOPIC_TUMBLING_AGGREGATES),
        (batch.backfill_aggregates_from_topic, batch_sql.TOPIC_AGGREGATE_TABLE_ROWS),
    ],
)
def test_topic_jobs_match_reference_sql(spark, sf001, job, sql):
    assert_same_bag(job(spark, sf001), duck_for(sf001).execute(sql).fetchall())
