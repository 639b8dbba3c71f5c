"""Array functions: hand cases, and every stored series against a plain Python version."""

import math

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import arrays as A
from plantpulse.plans import batch


@pytest.fixture(scope="module")
def sql(spark):
    A.register_sql_functions(spark)

    def run(expr):
        return spark.sql(f"SELECT {expr} AS r").collect()[0][0]

    return run


def test_hand_cases(sql):
    assert sql("sliding_min(array(3D,1D,2D,5D,4D), 3)") == [1.0, 1.0, 2.0]
    assert sql("sliding_max(array(3D,1D,2D,5D,4D), 3)") == [3.0, 5.0, 5.0]
    assert sql("sliding_min(array(3D,1D))") == []
    assert sql("sliding_min(CAST(array() AS ARRAY<DOUBLE>), 3)") == []
    assert sql("sliding_min(array(3D,1D), 0)") == [3.0, 1.0]
    assert sql("sliding_min(CAST(NULL AS ARRAY<DOUBLE>), 3)") is None
    events = "array(named_struct('ts',1L,'value',1D),named_struct('ts',61L,'value',3D),named_struct('ts',59L,'value',2D),named_struct('ts',-1L,'value',9D))"
    assert sql(f"tumbling_average({events})") == {0: 1.5, 1: 3.0, -1: 9.0}
    assert sql("tumbling_average(CAST(array() AS ARRAY<STRUCT<ts: BIGINT, value: DOUBLE>>))") == {}
    assert sql("tumbling_average(CAST(NULL AS ARRAY<STRUCT<ts: BIGINT, value: DOUBLE>>))") is None
    assert sql("tumbling_count_average(array(1D,2D,3D,4D,5D), 2)") == [1.5, 3.5, 5.0]
    assert sql("tumbling_count_average(CAST(array() AS ARRAY<DOUBLE>), 2)") == []
    assert sql("tumbling_count_average(array(1D,2D), -1)") == []


@pytest.mark.parametrize(
    "expr",
    [
        "sliding_min(array(1D,NULL,2D), 2)",
        "tumbling_count_average(array(1D,2D), 0)",
        "tumbling_count_average(CAST(array() AS ARRAY<DOUBLE>), 0)",
        "tumbling_average(array(named_struct('ts',1L,'value',1D)), 0)",
    ],
)
def test_errors_raise(sql, expr):
    with pytest.raises(Exception):
        sql(expr)


def test_nan_orders_above_numbers(sql):
    r = sql("sliding_min(array(1D, double('NaN'), 0D, double('NaN'), double('NaN')), 2)")
    assert r[:3] == [1.0, 0.0, 0.0] and math.isnan(r[3])
    r = sql("sliding_max(array(1D, double('NaN'), 0D, 5D, 4D), 2)")
    assert math.isnan(r[0]) and math.isnan(r[1]) and r[2:] == [5.0, 5.0]


def _key(x):
    # NaN above every number, as the functions order values.
    return (1, 0.0) if math.isnan(x) else (0, x)


def py_sliding(arr, k, kind):
    if arr is None:
        return None, None
    if k <= 1:
        return list(arr), None
    if len(arr) >= 2 and any(x is None for x in arr):
        return None, "null element"
    pick = min if kind == "min" else max
    return [pick(arr[i:i + k], key=_key) for i in range(0, max(0, len(arr) - k + 1))], None


def py_chunks(arr, c):
    if arr is None:
        return None, None
    if c == 0:
        return None, "chunk size zero"
    if c < 0:
        return [], None
    if any(x is None for x in arr):
        return None, "null element"
    return [sum(arr[i:i + c]) / len(arr[i:i + c]) for i in range(0, len(arr), c)], None


def py_buckets(events, w):
    if events is None:
        return None, None
    if len(events) == 0:
        return {}, None
    if w == 0:
        return None, "window size zero"
    if any(e is None or e["ts"] is None or e["value"] is None for e in events):
        return None, "null field"
    groups = {}
    for e in events:
        groups.setdefault(e["ts"] // w, []).append(e["value"])
    return {b: sum(v) / len(v) for b, v in groups.items()}, None


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_arrays_match_python(spark, scale):
    from tests.conftest import folder

    path = folder(scale)
    src = {r.series_id: r for r in spark.read.parquet(f"{path}/value_series.parquet").collect()}
    for kind, fn in (("min", batch.sliding_min_arrays), ("max", batch.sliding_max_arrays)):
        for r in fn(spark, path).collect():
            s = src[r.series_id]
            want, err = py_sliding(s.readings, s.k, kind)
            assert r.error == err, (r.series_id, r.error, err)
            assert close(r[f"sliding_{kind}"], want), r.series_id
    for r in batch.chunk_average_arrays(spark, path).collect():
        s = src[r.series_id]
        want, err = py_chunks(s.readings, s.chunk_size)
        assert r.error == err and close(r.chunk_averages, want), r.series_id


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bucket_maps_match_python(spark, scale):
    from tests.conftest import folder

    path = folder(scale)
    src = {r.series_id: r for r in spark.read.parquet(f"{path}/timed_series.parquet").collect()}
    for r in batch.bucket_average_maps(spark, path).collect():
        s = src[r.series_id]
        events = None if s.events is None else [None if e is None else e.asDict() for e in s.events]
        want, err = py_buckets(events, s.window_size)
        assert r.error == err, (r.series_id, r.error, err)
        assert close(r.bucket_averages, want), r.series_id


def test_column_forms_on_a_table(spark):
    df = spark.createDataFrame([([4.0, 2.0, 3.0, 1.0], 2)], "arr array<double>, k int")
    row = df.select(A.sliding_min("arr", "k").alias("a"), A.sliding_max("arr", "k").alias("b"), A.chunk_average("arr", "k").alias("c")).first()
    assert row.a == [2.0, 2.0, 1.0] and row.b == [4.0, 3.0, 3.0] and row.c == [3.0, 2.0]
    assert df.select(F.size(A.sliding_min("arr", "10"))).first()[0] == 0
