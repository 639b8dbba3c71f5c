"""Level shifts against the sums taken reading by reading."""

import math
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from plantpulse import session
from plantpulse.operators.shifts import level_shifts
from plantpulse.schemas import RAW_COLUMNS


def reading_by_reading(rows):
    series = defaultdict(list)
    for r in {tuple(repr(r[c]) for c in RAW_COLUMNS): r for r in rows}.values():
        if math.isfinite(r["value"]):
            series[r["machine_id"], r["sensor_type"]].append((r["ts"], r["value"]))
    for key, readings in series.items():
        values = [v for _, v in readings]
        if min(values) == max(values):
            continue
        mean, sd = statistics.fmean(values), statistics.stdev(values)
        for direction, sign in (("up", 1), ("down", -1)):
            total, run = 0.0, []
            for position, (ts, value) in enumerate([*sorted(readings), (None, None)], 1):
                total = 0.0 if ts is None else max(0.0, total + sign * (value - mean) / sd - 0.5)
                if total > 1e-9:
                    run.append((position, ts, total))
                    continue
                over = [ts for _, ts, t in run if t > 5]
                if over:
                    yield (*key, direction, run[0][0], run[0][1], run[-1][1], over[0], len(run)), max(t for *_, t in run)
                run = []


def compare(frame, block):
    want = dict(reading_by_reading([r.asDict() for r in frame.collect()]))
    got = {tuple(r)[:-1]: r.peak for r in level_shifts(frame, block_readings=block).collect()}
    plain = lambda key: tuple(x.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(x, datetime) else x for x in key)
    want = {plain(k): peak for k, peak in want.items()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
    return want


def test_loggers(spark, odd):
    assert compare(spark.read.parquet(f"{odd}/logger_readings.parquet"), 1000)


def test_made_up_series(spark):
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    level = lambda i: 10.0 + (i * 7919 % 13) / 13 + (3 if 300 <= i < 360 else -3 if i >= 550 else 0)
    rows = [("m", None, "x", "s", level(i), start + timedelta(seconds=i // 2)) for i in range(600)]
    rows += rows[:50] + [("m", None, None, "s", math.nan, start), ("m", None, None, "s", math.inf, start), ("flat", None, None, "s", 0.1, start)]
    rows += [("flat", None, None, "s", 0.1, start + timedelta(seconds=i)) for i in range(20)]
    frame = spark.createDataFrame(rows, "machine_id string, machine_type string, location string, sensor_type string, value double, ts timestamp")
    shifts = compare(frame, 64)
    assert {key[2] for key in shifts} == {"up", "down"}
    assert level_shifts(frame.limit(0)).collect() == []


def test_readings_are_stored_once_for_both_sides(spark, tmp_path, monkeypatch):
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows = [("m", None, None, "s", float(i * 7919 % 13 + 10 * (i // 500)), start + timedelta(seconds=i)) for i in range(1000)]
    frame = spark.createDataFrame(rows, "machine_id string, machine_type string, location string, sensor_type string, value double, ts timestamp")
    monkeypatch.setattr(session, "shared_dir", lambda spark: str(tmp_path))
    assert {r.direction for r in level_shifts(frame, block_readings=100).collect()} == {"up", "down"}
    # the distinct readings, their entries and their sums, besides a row for each block and series
    assert sum(spark.read.parquet(str(folder)).count() for folder in tmp_path.iterdir()) == 3 * 1000 + 10 + 1
