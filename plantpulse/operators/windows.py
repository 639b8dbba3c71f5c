"""Event-time window aggregates per machine and sensor.

Windows are epoch-aligned, start inclusive, end exclusive. Window starts are
computed from epoch microseconds, so results do not depend on the session time
zone; they are shown as UTC wall clock.

The same functions serve batch DataFrames and streams: for a stream pass
`streaming=True` after `withWatermark`, and Spark's `window` keeps per-window
state until the watermark closes it (append mode writes each window once).

Every reading is one row of a hash aggregate with partial aggregation before
the shuffle, so a hot machine or sensor is combined map-side and never lands in
one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div, instant_of_wall_clock, micros_to_wall_clock, utc_wall_clock
from plantpulse.schemas import AGGREGATE_COLUMNS, SERIES_KEYS

MICROS = 1_000_000
TUMBLING = "tumbling"
HOPPING = "hopping"


def window_measures(value: str = "value") -> list[Column]:
    """avg, min, max and count of a window; NaN sorts above every number."""
    return [
        F.avg(value).alias("avg_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count(F.lit(1)).alias("reading_count"),
    ]


def window_starts(ts: Column, size_seconds: int, slide_seconds: int) -> Column:
    """Array of the start times (epoch micros) of every window holding `ts`."""
    size, slide = size_seconds * MICROS, slide_seconds * MICROS
    micros = F.unix_micros(ts)
    first = floor_div(micros - F.lit(size), slide) + F.lit(1)
    last = floor_div(micros, slide)
    return F.transform(F.sequence(first, last), lambda i: i * F.lit(slide))


def _finish(grouped: DataFrame, size_seconds: int) -> DataFrame:
    size = size_seconds * MICROS
    return grouped.select(
        micros_to_wall_clock(F.col("_start")).alias("window_start"),
        micros_to_wall_clock(F.col("_start") + F.lit(size)).alias("window_end"),
        *SERIES_KEYS,
        "avg_value",
        "min_value",
        "max_value",
        "reading_count",
        "_start",
    )


def tumbling_aggregates(readings: DataFrame, size_seconds: int = 60, ts: str = "ts") -> DataFrame:
    """One row per (tumbling window, machine, sensor) holding a reading."""
    size = size_seconds * MICROS
    start = floor_div(F.unix_micros(F.col(ts)), size) * F.lit(size)
    grouped = readings.groupBy(start.alias("_start"), *SERIES_KEYS).agg(*window_measures())
    return _finish(grouped, size_seconds).drop("_start")


def hopping_aggregates(
    readings: DataFrame, size_seconds: int = 60, slide_seconds: int = 30, ts: str = "ts", keep_start: bool = False
) -> DataFrame:
    """One row per (hopping window, machine, sensor) holding a reading.

    Each reading is expanded to the ceil(size / slide) windows that hold it
    before the partial aggregate.
    """
    expanded = readings.select(*SERIES_KEYS, "value", F.explode(window_starts(F.col(ts), size_seconds, slide_seconds)).alias("_start"))
    grouped = expanded.groupBy("_start", *SERIES_KEYS).agg(*window_measures())
    out = _finish(grouped, size_seconds)
    return out if keep_start else out.drop("_start")


def aggregate_table_rows(
    readings: DataFrame, size_seconds: int = 60, slide_seconds: int = 30, ts: str = "ts", tagged: bool = False
) -> DataFrame:
    """Tumbling plus hopping rows, as the aggregate table is filled.

    When the size is a multiple of the slide, the tumbling window of a period is
    exactly the hopping window starting on a multiple of the size, so only the
    hopping windows are aggregated and each aligned row is emitted a second
    time as the tumbling row: one scan and one shuffle for both kinds. Without
    `tagged` the rows carry no kind and equal rows stay repeated (bag union).
    """
    if size_seconds % slide_seconds != 0:
        tumbling = tumbling_aggregates(readings, size_seconds, ts).withColumn("window_kind", F.lit(TUMBLING))
        hopping = hopping_aggregates(readings, size_seconds, slide_seconds, ts).withColumn("window_kind", F.lit(HOPPING))
        both = tumbling.unionByName(hopping)
    else:
        hop = hopping_aggregates(readings, size_seconds, slide_seconds, ts, keep_start=True)
        aligned = F.pmod(F.col("_start"), F.lit(size_seconds * MICROS)) == 0
        kinds = F.when(aligned, F.array(F.lit(HOPPING), F.lit(TUMBLING))).otherwise(F.array(F.lit(HOPPING)))
        both = hop.select(*AGGREGATE_COLUMNS, F.explode(kinds).alias("window_kind"))
    if tagged:
        return both.select("window_kind", *AGGREGATE_COLUMNS)
    return both.select(*AGGREGATE_COLUMNS)


def stream_window_aggregates(
    readings: DataFrame, size_seconds: int = 60, slide_seconds: int | None = None, event_time: str = "event_time"
) -> DataFrame:
    """Windowed aggregates of a watermarked stream (or batch) with Spark's `window`.

    `readings` must carry `event_time` (instant) and already have its watermark.
    """
    duration = f"{size_seconds} seconds"
    win = F.window(event_time, duration, f"{slide_seconds} seconds") if slide_seconds else F.window(event_time, duration)
    grouped = readings.groupBy(win.alias("w"), *SERIES_KEYS).agg(*window_measures())
    return grouped.select(
        utc_wall_clock(F.col("w.start")).alias("window_start"),
        utc_wall_clock(F.col("w.end")).alias("window_end"),
        *SERIES_KEYS,
        "avg_value",
        "min_value",
        "max_value",
        "reading_count",
    )


def stream_aggregate_table_rows(
    readings: DataFrame, size_seconds: int = 60, slide_seconds: int = 30, event_time: str = "event_time", tagged: bool = False
) -> DataFrame:
    """Streaming form of `aggregate_table_rows`: one stateful aggregate for both kinds.

    The hopping windows are the only state; aligned rows are doubled after the
    aggregate, which append mode allows.
    """
    if size_seconds % slide_seconds != 0:
        raise ValueError("streaming aggregate table needs a size that is a multiple of the slide")
    hop = stream_window_aggregates(readings, size_seconds, slide_seconds, event_time)
    aligned = F.pmod(F.unix_micros(instant_of_wall_clock(F.col("window_start"))), F.lit(size_seconds * MICROS)) == 0
    kinds = F.when(aligned, F.array(F.lit(HOPPING), F.lit(TUMBLING))).otherwise(F.array(F.lit(HOPPING)))
    both = hop.select(*AGGREGATE_COLUMNS, F.explode(kinds).alias("window_kind"))
    if tagged:
        return both.select("window_kind", *AGGREGATE_COLUMNS)
    return both.select(*AGGREGATE_COLUMNS)


def roll_up(aggregates: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Hourly, daily and monthly figures from the rows of the aggregate table alone.

    Windows that start on a multiple of their size cover each reading once.
    The table holds each of them twice, as a tumbling and as a hopping row, so
    counts and sums are halved. Days and months are summed up from hours.
    """
    start = F.col("window_start")
    second_of_day = F.hour(start) * 3600 + F.minute(start) * 60 + F.second(start).cast("int")
    figures = [F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")]
    period = lambda at, day, hour: F.make_timestamp_ntz(F.year(at), F.month(at), day, hour, F.lit(0), F.lit(0))
    hours = aggregates.where(second_of_day % size_seconds == 0).groupBy(period(start, F.day(start), F.hour(start)).alias("hour"), *SERIES_KEYS).agg(
        (F.sum(F.col("avg_value") * F.col("reading_count")) / 2).alias("total"), (F.sum("reading_count") / 2).cast("long").alias("n"), *figures
    )
    hour = F.col("hour")
    periods = {"hour": hour, "day": period(hour, F.day(hour), F.lit(0)), "month": period(hour, F.lit(1), F.lit(0))}
    levels = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), at.alias("period_start")) for level, at in periods.items()]))
    return hours.select("*", levels.alias("p")).groupBy("p.level", "p.period_start", *SERIES_KEYS).agg(
        (F.sum("total") / F.sum("n")).alias("avg_value"), *figures, F.sum("n").alias("reading_count")
    )
