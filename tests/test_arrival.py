"""Lateness, open windows and delay quantiles against plain Python over whole topics."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from plantpulse.operators import parse
from plantpulse.plans import batch
from tests.conftest import folder

MS = 1000
SIZE, SLIDE, DELAY = 60_000_000, 30_000_000, 5_000_000


def accepted(spark, path):
    rows = parse.decode_records(batch.read_topic(spark, path)).where("reason IS NULL").select(
        "partition", "offset", "timestamp", "machine_id", "sensor_type", "event_ms"
    ).collect()
    return [(r.timestamp, r.partition, r.offset, r.machine_id, r.sensor_type, r.event_ms * MS) for r in rows]


def windows_of(t):
    out = [("tumbling", (t // SIZE) * SIZE)]
    s = (t // SLIDE) * SLIDE
    out += [("hopping", s), ("hopping", s - SLIDE)]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_readings_match_python(spark, scale):
    path = folder(scale)
    recs = sorted(accepted(spark, path))
    want = Counter()
    best = None
    for ts, p, o, m, s, ev in recs:
        if best is not None:
            wm = best - DELAY
            for kind, start in windows_of(ev):
                if wm >= start + SIZE - MS:
                    want[(p, o, kind, start)] += 1
        best = ev if best is None else max(best, ev)
    got = Counter()
    epoch = datetime(1970, 1, 1)
    for r in batch.late_readings(spark, path).collect():
        start = (r.window_start - epoch) // timedelta(microseconds=1)
        got[(r.partition, r.offset, r.window_kind, start)] += 1
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pending_windows_match_python(spark, scale):
    path = folder(scale)
    recs = accepted(spark, path)
    final = max(r[5] for r in recs) - DELAY
    want = Counter()
    for *_, m, s, ev in recs:
        for kind, start in windows_of(ev):
            if start + SIZE - MS > final:
                want[(kind, start, m, s)] += 1
    epoch = datetime(1970, 1, 1)
    got = {}
    for r in batch.pending_windows(spark, path).collect():
        start = (r.window_start - epoch) // timedelta(microseconds=1)
        got[(r.window_kind, start, r.machine_id, r.sensor_type)] = r.reading_count
    assert got == dict(want)


def test_delay_quantiles_within_rank_tolerance(spark, sf001):
    recs = accepted(spark, sf001)
    delays = {}
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for ts, p, o, m, s, ev in recs:
        broker_ms = (ts.replace(tzinfo=ts.tzinfo or timezone.utc) - epoch) // timedelta(milliseconds=1)
        delays.setdefault(m, []).append(broker_ms - ev // MS)
    got = {r.machine_id: r for r in batch.arrival_delay_quantiles(spark, sf001).collect()}
    assert got.keys() == delays.keys()
    for m, ds in delays.items():
        ds.sort()
        n = len(ds)
        r = got[m]
        assert r.reading_count == n and r.max_delay_ms == ds[-1]
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            rank = max(1, math.ceil(q * n))
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert v in ds[lo - 1:hi], (m, q, v)
