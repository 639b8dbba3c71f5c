"""Queries over the raw readings table: current state, history, duplicates."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div, utc_wall_clock
from plantpulse.schemas import AGGREGATE_COLUMNS, RAW_COLUMNS, SERIES_KEYS

DAY_MICROS = 86_400 * 1_000_000


def as_instant(value: str | datetime) -> datetime:
    """An ISO-8601 text or datetime as an aware UTC datetime (no zone means UTC)."""
    when = datetime.fromisoformat(value.replace("Z", "+00:00")) if isinstance(value, str) else value
    return when.astimezone(timezone.utc) if when.tzinfo else when.replace(tzinfo=timezone.utc)


def with_wall_clock(readings: DataFrame) -> DataFrame:
    """The raw table's six columns with `ts` as UTC wall clock."""
    return readings.select(*[c for c in RAW_COLUMNS if c != "ts"], utc_wall_clock(F.col("ts")).alias("ts"))


def latest_reading(readings: DataFrame) -> DataFrame:
    """Per (machine, sensor): the reading at the greatest ts and the row count.

    `max` over a struct led by ts is an ordinary partial aggregate, so the
    largest series is reduced map-side; among rows at the same ts the struct
    order (value, then type, location) picks one row whole.
    """
    latest = F.max(F.struct("ts", "value", "machine_type", "location")).alias("_latest")
    grouped = readings.groupBy(*SERIES_KEYS).agg(latest, F.count(F.lit(1)).alias("reading_count"))
    return grouped.select(
        *SERIES_KEYS,
        utc_wall_clock(F.col("_latest.ts")).alias("ts"),
        F.col("_latest.value").alias("value"),
        F.col("_latest.machine_type").alias("machine_type"),
        F.col("_latest.location").alias("location"),
        "reading_count",
    )


def machine_history(readings: DataFrame, machine: str, start, end) -> DataFrame:
    """One machine's readings with start <= ts < end, newest first.

    The machine and time predicates reach the Parquet scan as pushed filters.
    """
    lo, hi = as_instant(start), as_instant(end)
    picked = readings.where((F.col("machine_id") == machine) & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
    return picked.orderBy(F.col("ts").desc()).transform(with_wall_clock)


def top_recent_windows(aggregates: DataFrame, n: int = 10, day_micros: int = DAY_MICROS) -> DataFrame:
    """Per (machine, sensor), its n latest windows with `recency` 1..n.

    Two passes keep every window partition small: first the n latest per
    (series, day of window start), then the n latest among those per series,
    which holds at most n rows per active day.
    """
    start_micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("window_start"))
    day = floor_div(start_micros, day_micros)
    per_day = Window.partitionBy(*SERIES_KEYS, "_day").orderBy(F.col("window_start").desc())
    first_pass = (
        aggregates.withColumn("_day", day)
        .withColumn("_r", F.row_number().over(per_day))
        .where(F.col("_r") <= n)
    )
    per_series = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("window_start").desc())
    return (
        first_pass.withColumn("recency", F.row_number().over(per_series))
        .where(F.col("recency") <= n)
        .select(*AGGREGATE_COLUMNS, "recency")
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct six-column row; copies combine map-side."""
    return readings.select(*RAW_COLUMNS).distinct().transform(with_wall_clock)


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """(machine, sensor, ts) groups holding two or more distinct values.

    Values are first reduced per (machine, sensor, ts, value), which merges
    copies before the group shuffle; NaN is one value.
    """
    per_value = readings.groupBy(*SERIES_KEYS, "ts", "value").agg(F.count(F.lit(1)).alias("_n"))
    grouped = per_value.groupBy(*SERIES_KEYS, "ts").agg(
        F.sum("_n").alias("row_count"),
        F.count(F.lit(1)).alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return grouped.where(F.col("value_count") >= 2).select(
        *SERIES_KEYS, utc_wall_clock(F.col("ts")).alias("ts"), "row_count", "value_count", "min_value", "max_value"
    )
