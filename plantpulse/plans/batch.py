"""Batch jobs over the stored tables.

Tables: `sensor_topic` (the readings topic as broker records),
`machine_readings` (the raw readings table), `value_series` (reading arrays)
and `timed_series` (timed reading arrays). Jobs that land data write managed
tables in a new database under the shared folder (`spark.checkpoint.dir`) and
return what they wrote, read back.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import broker_from_env, database_from_env, lake_from_env
from plantpulse.functions import arrays as A
from plantpulse.functions.time import utc_wall_clock
from plantpulse.operators import arrival, parse, readings as R, retention, series, shifts, states, windows
from plantpulse.operators.publish import readings_as_records
from plantpulse.schemas import AGGREGATE_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS
from plantpulse.session import run_dir, shared_dir
from plantpulse.sinks import tables as T
from plantpulse.sinks.jdbc import append_raw_jdbc
from plantpulse.sinks.lake import Lake, aggregate_rows, open_lake, quarantine_rows, raw_rows, replace_contents
from plantpulse.sources.tables import read_table, spread
from plantpulse.sources.topic import read_topic, records_as_text

READINGS = "machine_readings"
SLIDING_K = 60
SLIDING_K_HOUR = 3600
CHUNK = 60
RETENTION_NOW = "2026-10-01T00:00:00Z"
HISTORY_MACHINE = "STP-0001"
HISTORY_START = "2026-09-29T00:00:00"
HISTORY_END = "2026-09-30T00:00:00"
TOPIC = "plant-telemetry.readings"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, READINGS).select(*RAW_COLUMNS)


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return parse.decode_records(read_topic(spark, folder))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded(spark, folder).where(F.col("reason").isNull())


# Windows over the raw table.

def tumbling_1m_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute tumbling avg/min/max/count per machine and sensor."""
    return windows.tumbling_aggregates(_readings(spark, folder), 60)


def hopping_1m_30s_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute windows every 30 seconds, avg/min/max/count per machine and sensor."""
    return windows.hopping_aggregates(_readings(spark, folder), 60, 30)


def sensor_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate table as filled: tumbling and hopping rows, no discriminator.

    Rows are appended to a day-partitioned aggregate table and read back.
    """
    rows = windows.aggregate_table_rows(_readings(spark, folder), 60, 30)
    table = T.create_aggregate_table(spark, f"{T.new_database(spark)}.sensor_aggregates")
    T.append_aggregates(rows, table)
    return spark.table(table).select(*AGGREGATE_COLUMNS)


def sensor_aggregates_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rows with `window_kind` ('tumbling' or 'hopping')."""
    return windows.aggregate_table_rows(_readings(spark, folder), 60, 30, tagged=True)


# Series in table form.

def _positions(spark: SparkSession, folder: str) -> DataFrame:
    return series.number_readings(_readings(spark, folder))


def sliding_min_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding minimum over the last 60 readings per machine and sensor."""
    return series.sliding_extremum(_positions(spark, folder), SLIDING_K, "min")


def sliding_max_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding maximum over the last 60 readings per machine and sensor."""
    return series.sliding_extremum(_positions(spark, folder), SLIDING_K, "max")


def sliding_min_rows_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding minimum over runs of 3600 readings."""
    return series.sliding_extremum(_positions(spark, folder), SLIDING_K_HOUR, "min")


def sliding_max_rows_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding maximum over runs of 3600 readings."""
    return series.sliding_extremum(_positions(spark, folder), SLIDING_K_HOUR, "max")


def _logger_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "logger_readings").select(*RAW_COLUMNS)


def sliding_rows_long_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding minimum and maximum over runs of 3600 readings of the fast data loggers."""
    positions = series.number_readings(_logger_readings(spark, folder)).withColumn("ts", utc_wall_clock(F.col("ts")))
    return series.sliding_extremum(positions, SLIDING_K_HOUR, "min", "max")


def reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When each fast logger's sensor was reporting, and how long it was silent before."""
    return series.reporting_sessions(_logger_readings(spark, folder))


def machine_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each machine's sensors side by side: what all of them last reported, for every minute with a reading."""
    return states.state_history(_readings(spark, folder))


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When a fast logger's sensor moved away from its usual level and stayed there."""
    return shifts.level_shifts(_logger_readings(spark, folder))


def outlier_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings over four standard deviations from what their machine's sensor reports."""
    return series.outliers(_readings(spark, folder))


def aggregate_table_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly, daily and monthly figures from the aggregate table, which outlives the raw readings."""
    return windows.roll_up(windows.aggregate_table_rows(_readings(spark, folder), 60, 30))


def chunk_average_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Means of consecutive chunks of 60 readings per machine and sensor."""
    return series.chunk_averages(_positions(spark, folder), CHUNK)


def bucket_average_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Mean reading per bucket number floor(epoch seconds / 60)."""
    return series.bucket_averages(_readings(spark, folder), 60)


# Series stored as arrays.

def sliding_min_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series: sliding minimum with the series' own k, and any error."""
    vs = spread(read_table(spark, folder, "value_series"))
    return vs.select(
        "series_id",
        A.sliding_min("readings", "k", on_error="null").alias("sliding_min"),
        A.sliding_extremum_error("readings", "k").alias("error"),
    )


def sliding_max_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series: sliding maximum with the series' own k, and any error."""
    vs = spread(read_table(spark, folder, "value_series"))
    return vs.select(
        "series_id",
        A.sliding_max("readings", "k", on_error="null").alias("sliding_max"),
        A.sliding_extremum_error("readings", "k").alias("error"),
    )


def chunk_average_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series: chunk means with its own chunk size, and any error."""
    vs = spread(read_table(spark, folder, "value_series"))
    return vs.select(
        "series_id",
        A.chunk_average("readings", "chunk_size", on_error="null").alias("chunk_averages"),
        A.chunk_average_error("readings", "chunk_size").alias("error"),
    )


def bucket_average_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Per timed series: bucket number -> mean value, and any error."""
    ts = spread(read_table(spark, folder, "timed_series"))
    return ts.select(
        "series_id",
        A.bucket_average("events", "window_size", on_error="null").alias("bucket_averages"),
        A.bucket_average_error("events", "window_size").alias("error"),
    )


# Raw table queries.

def latest_reading_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent reading per machine and sensor, with the row count."""
    return R.latest_reading(_readings(spark, folder))


def machine_reading_history(
    spark: SparkSession, folder: str, machine: str = HISTORY_MACHINE, start: str = HISTORY_START, end: str = HISTORY_END
) -> DataFrame:
    """One machine's readings in [start, end), newest first."""
    return R.machine_history(_readings(spark, folder), machine, start, end)


def latest_windows_per_sensor(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n latest 1-minute tumbling windows per machine and sensor."""
    return R.top_recent_windows(tumbling_1m_aggregates(spark, folder), n)


def machine_window_history(
    spark: SparkSession, folder: str, machine: str = HISTORY_MACHINE, start: str = HISTORY_START, end: str = HISTORY_END
) -> DataFrame:
    """Aggregate-table rows of one machine with window_start in [start, end), newest first.

    Only readings that can fall in such windows are read: the machine filter
    and the range [start, end + 1 minute) reach the scan.
    """
    lo, hi = R.as_instant(start), R.as_instant(end)
    readings = _readings(spark, folder).where(
        (F.col("machine_id") == machine) & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi + timedelta(minutes=1)))
    )
    rows = windows.aggregate_table_rows(readings, 60, 30)
    lo_wall = F.to_timestamp_ntz(F.lit(lo.strftime("%Y-%m-%d %H:%M:%S.%f")))
    hi_wall = F.to_timestamp_ntz(F.lit(hi.strftime("%Y-%m-%d %H:%M:%S.%f")))
    picked = rows.where((F.col("window_start") >= lo_wall) & (F.col("window_start") < hi_wall))
    return picked.orderBy(F.col("window_start").desc())


def distinct_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table with exact copies removed."""
    return R.distinct_readings(_readings(spark, folder))


def conflicting_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(machine, sensor, ts) holding two or more distinct values."""
    return R.conflicting_readings(_readings(spark, folder))


# Retention and layout.

def expired_day_partitions(spark: SparkSession, folder: str, now: str = RETENTION_NOW) -> DataFrame:
    """UTC days wholly before the 90-day cutoff, with their row counts."""
    return retention.expired_days(_readings(spark, folder), now)


def retention_expired(spark: SparkSession, folder: str, now: str = RETENTION_NOW) -> DataFrame:
    """Raw rows the 90-day policy removes."""
    return retention.expired_rows(_readings(spark, folder), now)


def _raw_table(spark: SparkSession, folder: str) -> str:
    table = T.create_raw_table(spark, f"{T.new_database(spark)}.machine_sensors")
    T.append_raw(_readings(spark, folder), table)
    return table


def retention_purge(spark: SparkSession, folder: str, now: str = RETENTION_NOW) -> DataFrame:
    """Land the raw table by day, apply the 90-day policy, return what stays."""
    table = _raw_table(spark, folder)
    retention.apply_retention(spark, table, now)
    return spark.table(table).select(*RAW_COLUMNS)


def raw_readings_day_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Raw table laid out by UTC day of ts, read back with its `day` column."""
    table = _raw_table(spark, folder)
    return spark.table(table).select(*RAW_COLUMNS, T.DAY)


def raw_readings_day_range(
    spark: SparkSession, folder: str, first_day: str = "2026-09-28", last_day: str = "2026-09-30"
) -> DataFrame:
    """Rows of the day-laid-out raw table whose day is in [first_day, last_day]; only those partitions are read."""
    table = _raw_table(spark, folder)
    days = F.col(T.DAY).between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    return spark.table(table).where(days).select(*RAW_COLUMNS)


def raw_table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the readings to the raw table, NOT NULL enforced; returns the rows appended.

    With database settings in the environment the table is the database's
    (JDBC); otherwise a managed day-partitioned table.
    """
    rows = _readings(spark, folder)
    settings = database_from_env()
    if settings.url:
        append_raw_jdbc(rows, settings)
        return rows
    table = T.create_raw_table(spark, f"{T.new_database(spark)}.machine_sensors")
    T.append_raw(rows, table)
    return spark.table(table).select(*RAW_COLUMNS)


def aggregate_table_append_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rows delivered batch by batch (a month of window starts each), one from the middle delivered again.

    Each batch replaces its own earlier rows, so the replay leaves the table as
    written once; equal rows are never merged.
    """
    month = (F.year("window_start") * 12 + F.month("window_start")).alias("month")
    rows = T.stored(windows.aggregate_table_rows(_readings(spark, folder), 60, 30).select("*", month), "aggregate-batches")
    months = sorted(r.month for r in rows.select("month").distinct().collect())
    table = T.BatchReplayTable(spark, f"{T.new_database(spark)}.sensor_aggregates", T.AGGREGATE_DDL, AGGREGATE_COLUMNS)
    for m in months + months[len(months) // 2 :][:1]:
        table.write_batch(rows.where(F.col("month") == m), m)
    return table.read()


# Topic jobs.

def topic_records_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record from the earliest offsets, key and value as UTF-8 text."""
    return records_as_text(read_topic(spark, folder, broker_from_env()))


def parse_sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of the topic, keyed by partition and offset."""
    return parse.accepted_readings(_decoded(spark, folder))


def parse_sensor_messages_strict(spark: SparkSession, folder: str) -> DataFrame:
    """As parse_sensor_messages, but any rejected record fails the job."""
    return parse.strict_readings(_decoded(spark, folder))


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records with raw text and reason."""
    return parse.rejected_records(_decoded(spark, folder))


def normalize_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Timestamp text of each message as epoch ms and UTC wall clock."""
    return parse.event_times(_decoded(spark, folder))


def _land_topic(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Parse the topic once: accepted rows to the raw table, rejects to quarantine, in a new database."""
    database = T.new_database(spark)
    raw = T.create_raw_table(spark, f"{database}.machine_sensors")
    quarantine = f"{database}.quarantine"
    spark.sql(f"CREATE TABLE {quarantine} (partition INT, offset BIGINT, raw STRING, reason STRING) USING parquet")
    # only rejected records are needed as text; the rows are written as they come, since laying them out by outcome would sort them
    text = F.when(F.col("reason").isNotNull(), F.col("raw"))
    decoded = T.stored(_decoded(spark, folder).withColumn("raw", text).select(*QUARANTINE_COLUMNS, *RAW_COLUMNS[:-1], "event_time"), "decoded-topic")
    T.append_raw(parse.raw_rows(decoded), raw)
    parse.rejected_records(decoded).select(*QUARANTINE_COLUMNS).write.insertInto(quarantine)
    return database, raw, quarantine


def raw_readings_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Batch load of the topic into the raw table (rejects quarantined); the raw rows as UTC wall clock."""
    _, raw, _ = _land_topic(spark, folder)
    return spark.table(raw).select(*RAW_COLUMNS).transform(R.with_wall_clock)


def backfill_aggregates_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the whole topic: raw table, quarantine, and every aggregate row.

    The tables are `machine_sensors`, `quarantine` and `sensor_aggregates` of a
    new database. Aggregates are computed from the landed raw table, so the topic is parsed
    once and the aggregate stage starts from a written table.
    """
    database, raw, _ = _land_topic(spark, folder)
    aggregates = T.create_aggregate_table(spark, f"{database}.sensor_aggregates")
    T.append_aggregates(windows.aggregate_table_rows(spark.table(raw), 60, 30), aggregates)
    return spark.table(aggregates).select(*AGGREGATE_COLUMNS)


def backfill_lake(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Make the tables of a lake hold what the whole topic gives, however often this runs."""
    decoded = T.stored(_decoded(spark, folder), "decoded-topic")
    replace_contents(lake.raw, raw_rows(parse.raw_rows(decoded)))
    replace_contents(lake.quarantine, quarantine_rows(decoded))
    replace_contents(lake.aggregates, aggregate_rows(windows.aggregate_table_rows(spark.table(lake.raw), 60, 30)))


def backfill_persistent_tables(spark: SparkSession, folder: str, lake_folder: str | None = None) -> DataFrame:
    """Backfill the lasting tables of the lake that the settings name; rows per table and day."""
    lake = open_lake(spark, lake_folder or lake_from_env() or f"{shared_dir(spark)}/lake")
    backfill_lake(spark, folder, lake)
    counts = [spark.table(table).groupBy(F.lit(kind).alias("table_kind"), "day").agg(F.count("*").alias("row_count")) for kind, table in lake.tables.items()]
    return T.stored(reduce(DataFrame.unionByName, counts), "lake-counts")  # what this run left, should another follow


SENSOR_EVENTS_SQL = """
SELECT window.start AS window_start, window.end AS window_end, machine_id, sensor_type,
       AVG(value) AS avg_value, MIN(value) AS min_value, MAX(value) AS max_value,
       COUNT(*) AS reading_count
FROM (SELECT window(ts, '1 minute') AS window, machine_id, sensor_type, value FROM sensor_events)
GROUP BY window, machine_id, sensor_type
"""


def sql_view_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """1-minute tumbling aggregates as SQL text over the view `sensor_events` of parsed readings.

    `ts` in the view is UTC wall clock, so `window` on it is zone independent.
    """
    parse.accepted_readings(_decoded(spark, folder)).createOrReplaceTempView("sensor_events")
    return spark.sql(SENSOR_EVENTS_SQL)


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings in the columns arrival analysis needs, decoded once.

    The narrow projection is stored in the shared folder, since later stages
    read it several times.
    """
    narrow = _accepted(spark, folder).select(
        "partition", "offset", "timestamp", "machine_id", "sensor_type", "event_time", "event_ms"
    )
    return T.stored(narrow, "arrivals")


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings arriving after a window they belong to closed under the 5 s watermark."""
    return arrival.late_readings(_arrivals(spark, folder))


def pending_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows still open when the topic ends, with their counts."""
    return arrival.pending_windows(_arrivals(spark, folder))


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per machine: approximate p50/p95/p99 and exact max of broker delay in ms."""
    return arrival.delay_quantiles(_accepted(spark, folder))


def publish_readings_json(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Readings as JSON topic records, written to the topic.

    With broker settings the records go to Kafka; otherwise to a topic folder
    (Parquet) under the shared folder. Returns the records.
    """
    records = readings_as_records(_readings(spark, folder), topic)
    broker = broker_from_env()
    if broker.bootstrap_servers:
        records.write.format("kafka").options(**broker.kafka_options()).save()
        return records
    path = run_dir(spark, "topic")
    records.write.parquet(path)
    return spark.read.parquet(path)
