"""Table forms of the series functions: block plan = frame plan = array form."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import arrays as A
from plantpulse.operators import series
from plantpulse.schemas import RAW_READING

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def readings(spark, n_series=3, n=500, seed=7):
    rnd = random.Random(seed)
    rows = []
    for s in range(n_series):
        for i in range(n):
            ts = T0 + timedelta(milliseconds=rnd.randrange(0, 400_000))  # many equal times
            v = float("nan") if rnd.random() < 0.02 else float(rnd.randrange(-50, 50))
            rows.append((f"M{s}", "t", "p", "temp" if s % 2 else "Temp ", v, ts))
        rows.extend(rows[-5:])  # exact repeats
    return spark.createDataFrame(rows, RAW_READING)


def rows_of(df, value_col):
    return sorted(
        (r.machine_id, r.sensor_type, r.position, "nan" if math.isnan(r[value_col]) else r[value_col])
        for r in df.collect()
    )


@pytest.mark.parametrize("k", [1, 2, 5, 60, 3600])
@pytest.mark.parametrize("kind", ["min", "max"])
def test_block_plan_equals_frame_plan(spark, k, kind):
    n = 4000 if k == 3600 else 300
    pos = series.number_readings(readings(spark, n=n)).cache()
    blocked = series.sliding_extremum(pos, k, kind)
    framed = series.sliding_extremum_frame(pos, k, kind)
    assert rows_of(blocked, f"sliding_{kind}") == rows_of(framed, f"sliding_{kind}")
    assert blocked.count() == sum(max(0, c - k + 1) for c in [r[0] for r in pos.groupBy("machine_id", "sensor_type").count().select("count").collect()])


def test_positions_are_one_to_n_in_series_order(spark):
    src = readings(spark, n=200)
    pos = series.number_readings(src).collect()
    by = {}
    for r in pos:
        by.setdefault((r.machine_id, r.sensor_type), []).append(r)
    for key, rs in by.items():
        rs.sort(key=lambda r: r.position)
        assert [r.position for r in rs] == list(range(1, len(rs) + 1))
        order = [(r.ts, (1, 0) if math.isnan(r.value) else (0, r.value)) for r in rs]
        assert order == sorted(order)


@pytest.mark.parametrize("copies_per_task", [1, 2, 3, 10])
def test_large_copy_groups_are_numbered_in_runs(spark, copies_per_task):
    rows = [("M", "t", "p", "s", float(i % 3), T0 + timedelta(seconds=i // 4)) for i in range(40)]
    rows += [("M", "t", "p", "s", 1.0, T0 + timedelta(seconds=3))] * 25
    rows += [("M", "t", "p", "s", float("nan"), T0 + timedelta(seconds=3))] * 7
    rows += [("M", "t", "p", "Temp ", 2.0, T0)] * 11
    src = spark.createDataFrame(rows, RAW_READING)

    def numbered(df):
        return sorted((r.sensor_type, r.ts, repr(r.value), r.position) for r in df.collect())

    got = numbered(series.number_readings(src, copies_per_task=copies_per_task))
    assert got == numbered(series.number_readings(src))
    for sensor, n in [("s", 72), ("Temp ", 11)]:
        assert sorted(p for s, _, _, p in got if s == sensor) == list(range(1, n + 1))


def test_table_form_equals_array_form(spark):
    pos = series.number_readings(readings(spark, n=400))
    arrays = pos.groupBy("machine_id", "sensor_type").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda x: x["value"]).alias("arr")
    )
    k = 7
    from_arrays = arrays.select("machine_id", "sensor_type", A.sliding_min("arr", str(k)).alias("m")).collect()
    table = rows_of(series.sliding_extremum(pos, k, "min"), "sliding_min")
    flat = sorted(
        (r.machine_id, r.sensor_type, i + k, "nan" if math.isnan(v) else v) for r in from_arrays for i, v in enumerate(r.m)
    )
    assert flat == table
    chunks = arrays.select("machine_id", "sensor_type", A.chunk_average("arr", "60").alias("c")).collect()
    flat_chunks = sorted((r.machine_id, r.sensor_type, j, round(v, 9)) for r in chunks for j, v in enumerate(r.c) if not math.isnan(v))
    table_chunks = sorted(
        (r.machine_id, r.sensor_type, r.chunk, round(r.avg_value, 9))
        for r in series.chunk_averages(pos, 60).collect() if not math.isnan(r.avg_value)
    )
    assert flat_chunks == table_chunks
