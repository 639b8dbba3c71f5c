"""Array functions over one stored series per row.

* `sliding_min(arr, k)` / `sliding_max(arr, k)`: the extremum of every full run
  of k consecutive readings, length max(0, n - k + 1); k <= 1 returns the input.
* `chunk_average(values, c)`: the mean of each consecutive chunk of c readings,
  the partial last chunk included.
* `bucket_average(events, w)`: map from bucket number floor(ts / w) to the mean
  value of the bucket's events.

Each function is a SQL expression built from Spark's higher-order functions, so
it runs inside the JVM with no Python worker, and is also registered as a SQL
function (`register_sql_functions`). A series lives in one row, so work is
spread by rows; the table forms in `plantpulse.operators.series` handle series
that do not fit in one row.

Sliding extrema use a sparse table: level j holds the extremum of every run of
2^j readings, built from level j - 1 in one pass, and a run of k readings is
covered by two overlapping runs of 2^J (2^J <= k). Cost is O(n log k) per row.

NaN counts as greater than every number, as in Spark's ordering: a run's
minimum is NaN only when all of it is NaN, its maximum is NaN when any is.

Error rules: a null element (k >= 2 and n >= 2; c > 0; or a null event field),
chunk size 0, and window size 0 with events are errors. `*_error` functions
name the error; the value functions either raise it (`on_error="raise"`, the
SQL functions) or return null (`on_error="null"`).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NULL_ELEMENT = "null element"
CHUNK_SIZE_ZERO = "chunk size zero"
WINDOW_SIZE_ZERO = "window size zero"
NULL_FIELD = "null field"


def _fail(message: str, sql_type: str, on_error: str) -> str:
    if on_error == "raise":
        return f"CAST(raise_error('{message}') AS {sql_type})"
    return f"CAST(NULL AS {sql_type})"


def sliding_extremum_sql(arr: str, k: str, kind: str, on_error: str = "raise") -> str:
    """SQL text of the sliding minimum ('min') or maximum ('max') of `arr`."""
    op = {"min": "least", "max": "greatest"}[kind]
    levels = f"(length(bin({k})) - 1)"  # floor(log2 k), exact for integers
    table = (
        f"aggregate(sequence(1, {levels}), {arr}, (acc, j) -> "
        f"transform(sequence(0, size(acc) - 1 - shiftleft(1, j - 1)), "
        f"i -> {op}(acc[i], acc[i + shiftleft(1, j - 1)])))"
    )
    runs = (
        f"transform(array({table}), t -> transform(sequence(0, size({arr}) - {k}), "
        f"i -> {op}(t[i], t[i + {k} - shiftleft(1, {levels})])))[0]"
    )
    return (
        f"CASE WHEN {arr} IS NULL OR {k} IS NULL THEN CAST(NULL AS ARRAY<DOUBLE>) "
        f"WHEN {k} <= 1 THEN {arr} "
        f"WHEN size({arr}) >= 2 AND exists({arr}, x -> x IS NULL) "
        f"THEN {_fail(NULL_ELEMENT, 'ARRAY<DOUBLE>', on_error)} "
        f"WHEN size({arr}) < {k} THEN CAST(array() AS ARRAY<DOUBLE>) "
        f"ELSE {runs} END"
    )


def sliding_extremum_error_sql(arr: str, k: str) -> str:
    return (
        f"CASE WHEN {arr} IS NOT NULL AND {k} >= 2 AND size({arr}) >= 2 "
        f"AND exists({arr}, x -> x IS NULL) THEN '{NULL_ELEMENT}' END"
    )


def chunk_average_sql(values: str, c: str, on_error: str = "raise") -> str:
    """SQL text of the chunk means of `values` in chunks of `c`."""
    length = f"least({c}, size({values}) - j * {c})"
    mean = (
        f"aggregate(slice({values}, j * {c} + 1, {length}), CAST(0 AS DOUBLE), (a, x) -> a + x) "
        f"/ {length}"
    )
    return (
        f"CASE WHEN {values} IS NULL OR {c} IS NULL THEN CAST(NULL AS ARRAY<DOUBLE>) "
        f"WHEN {c} = 0 THEN {_fail(CHUNK_SIZE_ZERO, 'ARRAY<DOUBLE>', on_error)} "
        f"WHEN {c} < 0 OR size({values}) = 0 THEN CAST(array() AS ARRAY<DOUBLE>) "
        f"WHEN exists({values}, x -> x IS NULL) THEN {_fail(NULL_ELEMENT, 'ARRAY<DOUBLE>', on_error)} "
        f"ELSE transform(sequence(0, (size({values}) - 1) div {c}), j -> {mean}) END"
    )


def chunk_average_error_sql(values: str, c: str) -> str:
    return (
        f"CASE WHEN {values} IS NULL OR {c} IS NULL THEN NULL "
        f"WHEN {c} = 0 THEN '{CHUNK_SIZE_ZERO}' "
        f"WHEN {c} > 0 AND exists({values}, x -> x IS NULL) THEN '{NULL_ELEMENT}' END"
    )


def bucket_average_sql(events: str, w: str, on_error: str = "raise") -> str:
    """SQL text of the map bucket number -> mean value of `events`.

    Events are tagged with their bucket and original index and sorted, so each
    bucket is one contiguous slice whose values keep their original order; the
    slice starts are where the bucket number changes. O(n log n) per row.
    """
    bucket = (
        f"(CASE WHEN e.ts % {w} != 0 AND ((e.ts < 0) != ({w} < 0)) "
        f"THEN e.ts div {w} - 1 ELSE e.ts div {w} END)"
    )
    tagged = f"array_sort(transform({events}, (e, i) -> named_struct('b', {bucket}, 'i', i, 'v', e.value)))"
    starts = "filter(sequence(0, size(s) - 1), i -> i = 0 OR s[i].b != s[i - 1].b)"
    end = "CASE WHEN j + 1 < size(st) THEN st[j + 1] ELSE size(s) END"
    mean = f"aggregate(slice(s, a + 1, {end} - a), CAST(0 AS DOUBLE), (acc, x) -> acc + x.v) / ({end} - a)"
    body = (
        f"transform(array({tagged}), s -> transform(array({starts}), st -> "
        f"map_from_entries(transform(st, (a, j) -> struct(s[a].b, {mean}))))[0])[0]"
    )
    return (
        f"CASE WHEN {events} IS NULL OR {w} IS NULL THEN CAST(NULL AS MAP<BIGINT, DOUBLE>) "
        f"WHEN size({events}) = 0 THEN CAST(map() AS MAP<BIGINT, DOUBLE>) "
        f"WHEN {w} = 0 THEN {_fail(WINDOW_SIZE_ZERO, 'MAP<BIGINT, DOUBLE>', on_error)} "
        f"WHEN exists({events}, e -> e IS NULL OR e.ts IS NULL OR e.value IS NULL) "
        f"THEN {_fail(NULL_FIELD, 'MAP<BIGINT, DOUBLE>', on_error)} "
        f"ELSE {body} END"
    )


def bucket_average_error_sql(events: str, w: str) -> str:
    return (
        f"CASE WHEN {events} IS NULL OR {w} IS NULL OR size({events}) = 0 THEN NULL "
        f"WHEN {w} = 0 THEN '{WINDOW_SIZE_ZERO}' "
        f"WHEN exists({events}, e -> e IS NULL OR e.ts IS NULL OR e.value IS NULL) THEN '{NULL_FIELD}' END"
    )


# Column forms. Arguments are column names (or SQL expressions) as text.

def sliding_min(arr: str, k: str = "60", on_error: str = "raise") -> Column:
    return F.expr(sliding_extremum_sql(arr, k, "min", on_error))


def sliding_max(arr: str, k: str = "60", on_error: str = "raise") -> Column:
    return F.expr(sliding_extremum_sql(arr, k, "max", on_error))


def sliding_extremum_error(arr: str, k: str) -> Column:
    return F.expr(sliding_extremum_error_sql(arr, k))


def chunk_average(values: str, c: str = "60", on_error: str = "raise") -> Column:
    return F.expr(chunk_average_sql(values, c, on_error))


def chunk_average_error(values: str, c: str) -> Column:
    return F.expr(chunk_average_error_sql(values, c))


def bucket_average(events: str, w: str = "60", on_error: str = "raise") -> Column:
    return F.expr(bucket_average_sql(events, w, on_error))


def bucket_average_error(events: str, w: str) -> Column:
    return F.expr(bucket_average_error_sql(events, w))


def register_sql_functions(spark: SparkSession) -> None:
    """Register the four array functions as temporary SQL functions.

    SQL names: sliding_min, sliding_max (arr, k default 60), tumbling_average
    (events, window_size default 60) for bucket averages, and
    tumbling_count_average (values, window_size default 60) for chunk averages.
    They inline into the query plan; errors raise.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sliding_min(arr ARRAY<DOUBLE>, k INT DEFAULT 60) "
        f"RETURNS ARRAY<DOUBLE> RETURN {sliding_extremum_sql('arr', 'k', 'min')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sliding_max(arr ARRAY<DOUBLE>, k INT DEFAULT 60) "
        f"RETURNS ARRAY<DOUBLE> RETURN {sliding_extremum_sql('arr', 'k', 'max')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION tumbling_average("
        "events ARRAY<STRUCT<ts: BIGINT, value: DOUBLE>>, window_size BIGINT DEFAULT 60) "
        f"RETURNS MAP<BIGINT, DOUBLE> RETURN {bucket_average_sql('events', 'window_size')}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION tumbling_count_average("
        "`values` ARRAY<DOUBLE>, window_size INT DEFAULT 60) "
        f"RETURNS ARRAY<DOUBLE> RETURN {chunk_average_sql('`values`', 'window_size')}"
    )
