"""Tables the jobs write.

Raw and aggregate tables are Parquet tables partitioned by the UTC day of their
time column, so a day filter reads only its days (partition pruning) and
retention drops whole days. Catalog tables are managed tables: dropping a
partition is the catalog's own operation.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.time import utc_wall_clock
from plantpulse.schemas import AGGREGATE_COLUMNS, NOT_NULL_RAW_COLUMNS, RAW_COLUMNS
from plantpulse.session import run_dir

DAY = "day"


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions it writes.

    The session's previous mode is restored afterwards.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of `table` that `df` has rows for; others stay."""
    with dynamic_partition_overwrite(df.sparkSession):
        df.write.insertInto(table, overwrite=True)


def utc_day(col) -> F.Column:
    """UTC calendar date of an instant or of a UTC wall clock."""
    return F.to_date(col)


def with_day(df: DataFrame, time_col: str) -> DataFrame:
    """Add `day`: the UTC date of `time_col` (instant or UTC wall clock)."""
    dtype = dict(df.dtypes)[time_col]
    wall = utc_wall_clock(F.col(time_col)) if dtype == "timestamp" else F.col(time_col)
    return df.withColumn(DAY, utc_day(wall))


def enforce_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job on the first row with a null in `columns` (NaN is a value).

    Each checked column is replaced by itself-or-raise, so the check is part of
    the written values and cannot be pruned; it runs inside the write's own
    tasks, and a failed write job commits no files, so a batch with a
    violation appends nothing.
    """
    checked = {
        c: F.coalesce(F.col(c), F.raise_error(F.lit(f"NOT NULL violated in column {c}"))).alias(c) for c in columns
    }
    return df.select(*[checked.get(c, F.col(c)) for c in df.columns])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared folder and read it back.

    For intermediate rows that later steps read more than once: they are
    computed once, and a lost executor does not bring the earlier steps back.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_database(spark: SparkSession, prefix: str = "plantpulse") -> str:
    """A new database whose managed tables live under the shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir(spark, name)}'")
    return name


def list_tables(spark: SparkSession, database: str | None = None, include_temporary: bool = True) -> list[str]:
    """Names of the tables of a database (the current one by default), and temporary views."""
    return [t.name for t in spark.catalog.listTables(database) if include_temporary or not t.isTemporary]


def create_raw_table(spark: SparkSession, table: str) -> str:
    """Managed raw table partitioned by UTC day of `ts`."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (machine_id STRING, machine_type STRING, location STRING, "
        f"sensor_type STRING, value DOUBLE, ts TIMESTAMP, day DATE) USING parquet PARTITIONED BY (day)"
    )
    return table


def create_aggregate_table(spark: SparkSession, table: str) -> str:
    """Managed aggregate table partitioned by UTC day of `window_start`."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
        f"machine_id STRING, sensor_type STRING, avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE, "
        f"reading_count BIGINT, day DATE) USING parquet PARTITIONED BY (day)"
    )
    return table


def by_day(df: DataFrame) -> DataFrame:
    """Bring the rows of a day together before a write, so that files follow the data's size; a large day is split."""
    return df.hint("rebalance", DAY)


def append_raw(readings: DataFrame, table: str) -> None:
    """Append raw readings (ts as instant); NOT NULL columns are enforced."""
    rows = enforce_not_null(readings.select(*RAW_COLUMNS), NOT_NULL_RAW_COLUMNS)
    by_day(with_day(rows, "ts").select(*RAW_COLUMNS, DAY)).write.insertInto(table)


def append_aggregates(aggregates: DataFrame, table: str) -> None:
    """Append aggregate rows; rows are never merged."""
    rows = with_day(aggregates.select(*AGGREGATE_COLUMNS), "window_start").select(*AGGREGATE_COLUMNS, DAY)
    by_day(rows).write.insertInto(table)


def write_day_folder(df: DataFrame, path: str, time_col: str, mode: str = "append") -> None:
    """Write `df` plus `day` to a folder partitioned by day; appends leave other days untouched."""
    by_day(with_day(df, time_col)).write.mode(mode).partitionBy(DAY).parquet(path)


class BatchReplayTable:
    """A managed table whose rows belong to numbered batches.

    `write_batch` replaces the rows of that batch id only (dynamic partition
    overwrite on `batch_id`), so delivering a batch again after a failure
    leaves the table as if it had been written once; other batches and equal
    rows of other batches are untouched.
    """

    def __init__(self, spark: SparkSession, table: str, columns_ddl: str, columns: list[str]):
        self.spark = spark
        self.table = table
        self.columns = columns
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)"
        )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.columns).withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(rows, self.table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table).select(*self.columns)


AGGREGATE_DDL = (
    "window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, machine_id STRING, sensor_type STRING, "
    "avg_value DOUBLE, min_value DOUBLE, max_value DOUBLE, reading_count BIGINT"
)
