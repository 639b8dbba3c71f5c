"""Arrival-time analysis of accepted readings: delays, lateness, open windows.

Arrival order is (broker timestamp, partition, offset). The watermark a record
meets is the greatest event time among accepted records before it, minus the
allowed delay. That running maximum over the whole topic is a multi-level
prefix over broker time (minutes, milliseconds, then records inside a
millisecond; see `plantpulse.operators.prefix`), so no window holds more than
one millisecond of the topic or more than one row per minute of its span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div, micros_to_wall_clock
from plantpulse.operators.prefix import LEVEL_SECONDS, exclusive_running, time_levels
from plantpulse.operators.windows import HOPPING, TUMBLING, window_starts
from plantpulse.schemas import SERIES_KEYS

MICROS = 1_000_000
MILLI = 1_000


def delay_quantiles(decoded_accepted: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per machine: count, max delay and approximate p50/p95/p99 delay in ms.

    `percentile_approx` keeps a mergeable sketch per machine (partial
    aggregation), with rank error at most 1/accuracy of the count.
    """
    delay = (F.unix_millis("timestamp") - F.col("event_ms")).alias("_delay")
    per_machine = decoded_accepted.select("machine_id", delay).groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.max("_delay").alias("max_delay_ms"),
        F.percentile_approx("_delay", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return per_machine.select(
        "machine_id",
        "reading_count",
        "max_delay_ms",
        F.col("_q")[0].alias("p50_ms"),
        F.col("_q")[1].alias("p95_ms"),
        F.col("_q")[2].alias("p99_ms"),
    )


def watermark_before(decoded_accepted: DataFrame, delay_seconds: int = 5, level_seconds: tuple[float, ...] = LEVEL_SECONDS) -> DataFrame:
    """Accepted records with `_wm_micros`: the watermark each record meets (null for the first)."""
    levels = [f"_arrival_bucket{i}" for i in range(len(level_seconds))]
    records = decoded_accepted.select(
        "partition", "offset", "timestamp", *SERIES_KEYS, "event_time",
        F.unix_micros("event_time").alias("_event"),
        *[c.alias(name) for c, name in zip(time_levels(F.col("timestamp"), level_seconds), levels)],
    )
    marked = exclusive_running(records, [], levels, ["timestamp", "partition", "offset"], "_event", "max", "_before")
    return marked.withColumn("_wm_micros", F.col("_before") - F.lit(delay_seconds * MICROS))


def _windows_of(ts_col, size_seconds: int, slide_seconds: int):
    """Array of (kind, start micros) for the tumbling window and the hopping windows of a reading."""
    size = size_seconds * MICROS
    tumbling = F.array(F.struct(F.lit(TUMBLING).alias("kind"), (floor_div(F.unix_micros(ts_col), size) * F.lit(size)).alias("start")))
    hopping = F.transform(
        window_starts(ts_col, size_seconds, slide_seconds), lambda s: F.struct(F.lit(HOPPING).alias("kind"), s.alias("start"))
    )
    return F.concat(tumbling, hopping)


def late_readings(
    decoded_accepted: DataFrame, delay_seconds: int = 5, size_seconds: int = 60, slide_seconds: int = 30
) -> DataFrame:
    """One row per (late reading, window it was late for)."""
    marked = watermark_before(decoded_accepted, delay_seconds)
    size = size_seconds * MICROS
    exploded = marked.where(F.col("_wm_micros").isNotNull()).select(
        "*", F.explode(_windows_of(F.col("event_time"), size_seconds, slide_seconds)).alias("_w")
    )
    late = exploded.where(F.col("_wm_micros") >= F.col("_w.start") + F.lit(size - MILLI))
    return late.select(
        "partition",
        "offset",
        *SERIES_KEYS,
        micros_to_wall_clock(F.col("_event")).alias("ts"),
        F.col("_w.kind").alias("window_kind"),
        micros_to_wall_clock(F.col("_w.start")).alias("window_start"),
        micros_to_wall_clock(F.col("_w.start") + F.lit(size)).alias("window_end"),
        micros_to_wall_clock(F.col("_wm_micros")).alias("watermark"),
    )


def pending_windows(
    decoded_accepted: DataFrame, delay_seconds: int = 5, size_seconds: int = 60, slide_seconds: int = 30
) -> DataFrame:
    """Windows still open when the topic ends: end - 1 ms after the final watermark.

    The final watermark is one scalar (a global max, run as a scalar subquery);
    only readings within one window size of it can sit in an open window, so
    the rest are filtered before the windows are expanded.
    """
    size = size_seconds * MICROS
    events = decoded_accepted.select(*SERIES_KEYS, "event_time", F.unix_micros("event_time").alias("_event"))
    final_wm = events.select(F.max("_event") - F.lit(delay_seconds * MICROS)).scalar()
    recent = events.where(F.col("_event") > final_wm - F.lit(size))
    exploded = recent.select("*", F.explode(_windows_of(F.col("event_time"), size_seconds, slide_seconds)).alias("_w"))
    still_open = exploded.where(F.col("_w.start") + F.lit(size - MILLI) > final_wm)
    grouped = still_open.groupBy(F.col("_w.kind").alias("window_kind"), F.col("_w.start").alias("_start"), *SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("reading_count")
    )
    return grouped.select(
        "window_kind",
        micros_to_wall_clock(F.col("_start")).alias("window_start"),
        micros_to_wall_clock(F.col("_start") + F.lit(size)).alias("window_end"),
        *SERIES_KEYS,
        "reading_count",
    )
