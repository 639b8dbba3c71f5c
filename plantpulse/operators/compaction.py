"""Merge the small files that streams leave in the days of a table, and keep each machine's readings together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.sinks.lake import BATCH, NO_BATCH, Lake, settle
from plantpulse.sinks.tables import DAY, overwrite_partitions, stored

TARGET_BYTES = 128 << 20
ORDER = ["machine_id", "sensor_type", "ts"]


def days_to_merge(lake: Lake) -> DataFrame:
    """(day, bytes) of the closed days that a stream has written to since they were last merged.

    A day is closed once the table holds a reading of a later day. File sizes
    come with the files, so no readings are read but for their batch numbers.
    """
    files = lake.spark.table(lake.raw).groupBy(DAY, "_metadata.file_path").agg(F.max("_metadata.file_size").alias("size"), F.max(BATCH).alias(BATCH))
    days = files.groupBy(DAY).agg(F.sum("size").alias("bytes"), F.max(BATCH).alias(BATCH))
    return days.where((F.col(BATCH) > NO_BATCH) & (F.col(DAY) < days.agg(F.max(DAY)).scalar())).select(DAY, "bytes")


def merge_closed_days(lake: Lake, target_bytes: int = TARGET_BYTES) -> int:
    """Rewrite closed days of the raw table into files of `target_bytes`; returns how many days were due.

    Rows are ordered by machine, sensor and time, so a reader of one machine
    opens few files and skips most of their row groups. Late readings make their
    day due again. The rows are copied aside before the table changes, so that
    a run cut off in between can be completed from the copy.
    """
    settle(lake)
    days = {r[0]: r[1] for r in days_to_merge(lake).collect()}  # one small row for each day
    if not days:
        return 0
    table = lake.spark.table(lake.raw)
    rows = stored(table.where(F.col(DAY).isin(list(days))).withColumn(BATCH, F.lit(NO_BATCH).cast("long")), "days-to-merge")
    small = [day for day, size in days.items() if size <= target_bytes]
    if small:
        overwrite_partitions(rows.where(F.col(DAY).isin(small)).repartition(DAY).sortWithinPartitions(DAY, *ORDER), lake.raw)
    if large := days.keys() - set(small):  # all in one job, so that days don't wait for each other
        pieces = sum(-(-days[day] // target_bytes) for day in large)
        overwrite_partitions(rows.where(F.col(DAY).isin(list(large))).repartitionByRange(pieces, DAY, *ORDER).sortWithinPartitions(DAY, *ORDER), lake.raw)
    return len(days)


def machine_days(lake: Lake) -> DataFrame:
    """What the raw table holds for each day and machine, and in how many files."""
    return lake.spark.table(lake.raw).groupBy(DAY, "machine_id").agg(
        F.count("*").alias("reading_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count_distinct("_metadata.file_path").alias("file_count")
    )
