"""Retention of the raw readings table.

Rows older than `now - 90 days` expire. Whole UTC days before the cutoff are
dropped as partitions (the catalog removes their files); the cutoff's own day
is rewritten with its remaining rows. Days
after the cutoff are not read at all. The aggregate table is not touched.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.readings import as_instant
from plantpulse.sinks.lake import keep_where, replace_day
from plantpulse.sinks.tables import DAY, utc_day
from plantpulse.functions.time import utc_wall_clock

RETENTION = timedelta(days=90)


def cutoff_of(now, retention: timedelta = RETENTION) -> datetime:
    return as_instant(now) - retention


def expired_rows(readings: DataFrame, now, retention: timedelta = RETENTION) -> DataFrame:
    """Rows the policy removes: ts before the cutoff."""
    return readings.where(F.col("ts") < F.lit(cutoff_of(now, retention)))


def kept_rows(readings: DataFrame, now, retention: timedelta = RETENTION) -> DataFrame:
    """Rows the policy keeps: ts at or after the cutoff."""
    return readings.where(F.col("ts") >= F.lit(cutoff_of(now, retention)))


def expired_days(readings: DataFrame, now, retention: timedelta = RETENTION) -> DataFrame:
    """UTC days whose readings all lie before the cutoff, with their row counts."""
    cutoff = cutoff_of(now, retention)
    per_day = readings.groupBy(utc_day(utc_wall_clock(F.col("ts"))).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.max("ts").alias("_last")
    )
    return per_day.where(F.col("_last") < F.lit(cutoff)).select("day", "reading_count")


def _table_days(spark: SparkSession, table: str) -> list[date]:
    """Day partitions of a table, read from the catalog (one small row per day)."""
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return [date.fromisoformat(r[0].split("=", 1)[1]) for r in rows]


def apply_retention(spark: SparkSession, table: str, now, retention: timedelta = RETENTION) -> None:
    """Apply the policy to a day-partitioned raw table; running it twice changes nothing.

    The files of a table that the catalog does not manage stay when a partition
    is dropped, so there the days are overwritten with nothing first.
    """
    cutoff = cutoff_of(now, retention)
    cutoff_day = cutoff.date()
    days = _table_days(spark, table)
    expired = [d for d in days if d < cutoff_day]
    if expired and spark.catalog.getTable(table).tableType == "EXTERNAL":
        nothing = spark.createDataFrame([], spark.table(table).schema)
        for day in expired:
            replace_day(spark, table, day, nothing)
        days, expired = _table_days(spark, table), []
    if expired:
        specs = ", ".join(f"PARTITION ({DAY} = DATE'{d.isoformat()}')" for d in expired)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    if cutoff_day in days and cutoff != datetime.combine(cutoff_day, datetime.min.time(), cutoff.tzinfo):
        keep_where(spark, table, cutoff_day, F.col("ts") >= F.lit(cutoff))
