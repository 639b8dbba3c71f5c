"""Lasting tables that streams append to and batch jobs correct.

A lake is a folder with one Parquet table each for raw readings, window
aggregates and rejected records, laid out by UTC day. `open_lake` names the
tables in the session's catalog, so any later process that is given the same
folder finds them, with whatever catalog it runs.

Streams append numbered batches. Each row keeps the number of its batch, and
the lake notes the last batch that each stream finished. A batch that Spark
repeats after a crash is therefore skipped if it was finished, and otherwise
cleared before it is written again.

One process at a time may write to a table: a job that rewrites days runs
between two runs of the stream, not beside it.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.schemas import AGGREGATE_COLUMNS, NOT_NULL_RAW_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS
from plantpulse.sinks.tables import AGGREGATE_DDL, DAY, by_day, enforce_not_null, overwrite_partitions, stored, with_day

BATCH = "batch"
#: The number that rows of batch jobs carry; streams count from 0.
NO_BATCH = -1


#: What each stream of the ingest job writes to.
STREAMS = {"records": ("raw", "quarantine"), "windows": ("aggregates",)}


@dataclass(frozen=True)
class Lake:
    """Names of the tables, each with its columns, `batch` and the partition column `day`, and what those of the streams' progress begin with."""

    spark: SparkSession
    raw: str
    aggregates: str
    quarantine: str
    progress: str

    @property
    def tables(self) -> dict[str, str]:
        return {"raw": self.raw, "aggregate": self.aggregates, "quarantine": self.quarantine}


COLUMNS = {
    "machine_sensors": f"machine_id STRING, machine_type STRING, location STRING, sensor_type STRING, value DOUBLE, ts TIMESTAMP, {BATCH} BIGINT, {DAY} DATE",
    "sensor_aggregates": f"{AGGREGATE_DDL}, {BATCH} BIGINT, {DAY} DATE",
    "quarantine": f"partition INT, offset BIGINT, raw STRING, reason STRING, {BATCH} BIGINT, {DAY} DATE",
}


def database_name(folder: str) -> str:
    """A name for the database of a lake that depends on its folder alone."""
    return f"plantpulse_{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def open_lake(spark: SparkSession, folder: str, database: str | None = None) -> Lake:
    """The tables of the lake in `folder`, named in `database` (`database_name` by default); missing ones are made.

    A database that holds the names already must hold them for this folder.
    """
    database = database or database_name(folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    # streams write at the same time, so each has a table of its own for its progress
    for name, columns in [*COLUMNS.items(), *[(f"finished_{stream}", f"{BATCH} BIGINT, slot INT") for stream in STREAMS]]:
        by = DAY if name in COLUMNS else "slot"
        table, location = f"{database}.{name}", f"{folder.rstrip('/')}/{name}"
        if not spark.catalog.tableExists(table):
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({by}) LOCATION '{location}'")
            spark.table(table).limit(0).write.insertInto(table)  # makes the folder of a new lake
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        found = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location")
        if found.split(":", 1)[-1].lstrip("/") != location.split(":", 1)[-1].lstrip("/"):
            raise ValueError(f"{table} is a table at {found}, not at {location}")
        spark.catalog.refreshTable(table)
    return Lake(spark, *[f"{database}.{name}" for name in ("machine_sensors", "sensor_aggregates", "quarantine", "finished")])


def raw_rows(readings: DataFrame, batch: int = NO_BATCH) -> DataFrame:
    """Raw readings (ts as instant) as rows of the raw table; NOT NULL columns are enforced."""
    rows = with_day(enforce_not_null(readings.select(*RAW_COLUMNS), NOT_NULL_RAW_COLUMNS), "ts")
    return rows.select(*RAW_COLUMNS, F.lit(batch).cast("long").alias(BATCH), DAY)


def aggregate_rows(aggregates: DataFrame, batch: int = NO_BATCH) -> DataFrame:
    return with_day(aggregates, "window_start").select(*AGGREGATE_COLUMNS, F.lit(batch).cast("long").alias(BATCH), DAY)


def quarantine_rows(decoded: DataFrame, batch: int = NO_BATCH) -> DataFrame:
    """Rejected records by the UTC day of their broker time."""
    rejected = with_day(decoded.where(F.col("reason").isNotNull()), "timestamp")
    return rejected.select(*QUARANTINE_COLUMNS, F.lit(batch).cast("long").alias(BATCH), DAY)


def stored_days(table: DataFrame) -> list[date]:
    """The days for which a table has rows: one small value per day of its span."""
    return sorted(r[0] for r in table.select(DAY).distinct().collect())


def replace_day(spark: SparkSession, table: str, day: date, rows: DataFrame) -> None:
    """Make `rows`, which must not be read from the table itself, all that it holds for `day`."""
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({DAY} = DATE'{day.isoformat()}') SELECT * FROM {{rows}}", rows=rows.drop(DAY))


def keep_where(spark: SparkSession, table: str, day: date, condition: Column) -> None:
    """Delete the rows of a day for which `condition` does not hold."""
    rows = spark.table(table).where(F.col(DAY) == F.lit(day)).where(F.coalesce(condition, F.lit(False)))
    replace_day(spark, table, day, stored(rows, "kept-rows"))


def replace_contents(table: str, rows: DataFrame) -> None:
    """Make `rows` all that the table holds.

    The rows are computed in full before the table changes, and days change
    one after another: a run that is cut off leaves whole days, old or new,
    and the next run completes it.
    """
    spark = rows.sparkSession
    rows = stored(rows, "new-contents")
    fresh = set(stored_days(rows))
    overwrite_partitions(by_day(rows), table)
    for day in stored_days(spark.table(table)):
        if day not in fresh:
            replace_day(spark, table, day, rows.limit(0))


def last_finished(lake: Lake, stream: str) -> int:
    """The number of the last batch that a stream finished; -1 before the first."""
    return lake.spark.table(f"{lake.progress}_{stream}").agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


def settle(lake: Lake) -> None:
    """Delete what a crash left of unfinished batches; their stream writes them again when it resumes.

    To be run before stored rows are rewritten without the numbers of their batches.
    """
    for stream, tables in STREAMS.items():
        clear_after(lake, [getattr(lake, name) for name in tables], last_finished(lake, stream))


def clear_after(lake: Lake, tables: list[str], batch: int) -> None:
    for table in tables:
        for day in stored_days(lake.spark.table(table).where(F.col(BATCH) > batch)):
            keep_where(lake.spark, table, day, F.col(BATCH) <= batch)


class BatchAppender:
    """Appends each numbered batch of one stream to its tables of the lake exactly once."""

    def __init__(self, lake: Lake, stream: str):
        self.lake, self.stream, self.finished = lake, stream, None

    def append(self, batch: int, *rows: DataFrame) -> None:
        """`rows` are those of this batch for each of the stream's tables."""
        tables = [getattr(self.lake, name) for name in STREAMS[self.stream]]
        if self.finished is None:  # only the first batch after a start can be a repetition
            self.finished = last_finished(self.lake, self.stream)
            clear_after(self.lake, tables, self.finished)
        if batch <= self.finished:
            return
        for table, part in zip(tables, rows, strict=True):
            by_day(part).write.insertInto(table)
            self.lake.spark.catalog.refreshTable(table)  # batches are written by a session of their own
        # the note of the batch before stays until this one is written
        self.lake.spark.sql(f"INSERT OVERWRITE TABLE {self.lake.progress}_{self.stream} PARTITION (slot = {batch % 2}) SELECT CAST({batch} AS BIGINT)")
        self.finished = batch
