"""Streaming jobs run to completion over the stored topic.

Each function reads the topic folder as a stream (the broker's record schema),
drains it with an available-now trigger into sinks under a new folder in the
shared folder, and returns what the sinks hold. With a broker and a periodic
trigger the same queries run continuously. Given a `work` folder, a job keeps
its sinks and checkpoints there, and a later call resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.time import utc_wall_clock
from plantpulse.operators.arrival import late_readings
from plantpulse.operators.compaction import machine_days, merge_closed_days
from plantpulse.operators.corrections import complete_windows, correct_aggregates, places_of_readings
from plantpulse.operators.readings import with_wall_clock
from plantpulse.operators.retention import apply_retention
from plantpulse.schemas import AGGREGATE, AGGREGATE_COLUMNS, QUARANTINE, QUARANTINE_COLUMNS, RAW_COLUMNS, SERIES_KEYS
from plantpulse.session import run_dir
from plantpulse.sinks.lake import Lake, open_lake
from plantpulse.sinks.tables import DAY, stored
from plantpulse.sources.tables import read_table
from plantpulse.sources.topic import TOPIC_TABLE
from plantpulse.streaming import jobs

TOPIC = "plant-telemetry.readings"
#: Batches in which a stored topic is taken in before its days are merged; fewer if it has fewer files.
TOPIC_BATCHES = 8

_DAY = T.StructField(DAY, T.DateType())
AGGREGATE_FOLDER = T.StructType(AGGREGATE.fields + [_DAY])
RAW_FOLDER = T.StructType(
    [
        T.StructField("machine_id", T.StringType()),
        T.StructField("machine_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sensor_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("ts", T.TimestampNTZType()),
        _DAY,
    ]
)
RECORDS = T.StructType(
    [T.StructField("key", T.BinaryType()), T.StructField("value", T.StringType()), T.StructField("topic", T.StringType())]
)


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A sink folder read back with its schema, so an empty sink gives an empty result."""
    return spark.read.schema(schema).parquet(path)


def _aggregates_of(spark: SparkSession, folder: str, build, name: str) -> DataFrame:
    base = run_dir(spark, name)
    query = jobs.start_aggregate_sink(build(jobs.decoded_topic_stream(spark, folder)), f"{base}/out", f"{base}/checkpoint")
    jobs.drain([query])
    return read_folder(spark, f"{base}/out", AGGREGATE_FOLDER).select(*AGGREGATE_COLUMNS)


def stream_tumbling_1m(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 1-minute tumbling aggregates, each written when the watermark closes it."""
    return _aggregates_of(spark, folder, jobs.tumbling_stream, "stream-tumbling")


def stream_hopping_1m_30s(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming 1-minute/30-second hopping aggregates."""
    return _aggregates_of(spark, folder, jobs.hopping_stream, "stream-hopping")


def stream_window_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming aggregate sink: tumbling and hopping rows of closed windows."""
    return _aggregates_of(spark, folder, jobs.aggregate_table_stream, "stream-aggregates")


def sensor_ingest_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The ingest job over the whole topic; returns the aggregate sink's rows."""
    base = work or run_dir(spark, "ingest")
    paths = jobs.IngestPaths(f"{base}/raw", f"{base}/quarantine", f"{base}/aggregates", f"{base}/checkpoints")
    jobs.drain(jobs.start_ingest_job(spark, paths, folder))
    return read_folder(spark, paths.aggregates, AGGREGATE_FOLDER).select(*AGGREGATE_COLUMNS)


def ingest_raw_readings_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream accepted readings into the day-partitioned raw folder (rejects quarantined); the raw rows."""
    base = work or run_dir(spark, "ingest-raw")
    decoded = jobs.decoded_topic_stream(spark, folder)
    raw = jobs.start_raw_sink(decoded, f"{base}/raw", f"{base}/checkpoints/raw")
    quarantine = jobs.start_quarantine_sink(jobs.decoded_topic_stream(spark, folder), f"{base}/quarantine", f"{base}/checkpoints/quarantine")
    jobs.drain([raw, quarantine])
    return read_folder(spark, f"{base}/raw", RAW_FOLDER).select(*RAW_COLUMNS)


def stream_quarantine_messages(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Rejected records written as a stream; the quarantine folder's rows."""
    base = work or run_dir(spark, "stream-quarantine")
    jobs.drain([jobs.start_quarantine_sink(jobs.decoded_topic_stream(spark, folder), f"{base}/out", f"{base}/checkpoint")])
    return read_folder(spark, f"{base}/out", QUARANTINE).select(*QUARANTINE_COLUMNS)


def stream_raw_day_folder(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Accepted readings streamed into a folder partitioned by day; its rows with `day`."""
    base = work or run_dir(spark, "stream-raw")
    jobs.drain([jobs.start_raw_sink(jobs.decoded_topic_stream(spark, folder), f"{base}/out", f"{base}/checkpoint")])
    return read_folder(spark, f"{base}/out", RAW_FOLDER).select(*RAW_COLUMNS, DAY)


def publish_readings_stream(spark: SparkSession, folder: str, topic: str = TOPIC, work: str | None = None) -> DataFrame:
    """Raw readings streamed to the topic as JSON records; the records written."""
    base = work or run_dir(spark, "publish")
    jobs.drain([jobs.start_publish(spark, folder, topic, f"{base}/checkpoint", f"{base}/out")])
    return read_folder(spark, f"{base}/out", RECORDS)


def _ingested_lake(spark: SparkSession, folder: str, lake_folder: str, **limits: int) -> Lake:
    """The lake in `lake_folder` after the ingest job has taken in what is new in the topic."""
    lake = open_lake(spark, f"{lake_folder}/tables")
    jobs.drain(jobs.start_lake_ingest(spark, lake, f"{lake_folder}/progress", folder, **limits))
    return lake


def ingest_retention_job(spark: SparkSession, folder: str, now: str = "2026-12-26T12:00:00Z", work: str | None = None) -> DataFrame:
    """Ingest the topic into lasting tables, then delete raw readings older than 90 days; the raw table afterwards.

    Given the same `work` folder, a later run takes in new records only.
    """
    work = work or run_dir(spark, "ingest-retention")
    lake = _ingested_lake(spark, folder, work)
    apply_retention(spark, lake.raw, now)
    return with_wall_clock(spark.table(lake.raw).select(*RAW_COLUMNS))


def _accepted(spark: SparkSession, work: str) -> DataFrame:
    """The accepted readings that the ingest job has taken in so far."""
    return spark.read.parquet(f"{work}/progress/decoded").where("reason IS NULL")


def late_window_corrections(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the aggregates, then complete all windows that closed before some of their readings arrived; those windows."""
    work = work or run_dir(spark, "late-windows")
    lake = _ingested_lake(spark, folder, work)
    accepted = _accepted(spark, work)
    arrivals = accepted.select("partition", "offset", "timestamp", *SERIES_KEYS, "event_time", "event_ms")
    readings = accepted.select(*SERIES_KEYS, "value", F.col("event_time").alias("ts"))
    corrections = stored(complete_windows(readings, late_readings(arrivals)), "window-corrections")
    correct_aggregates(corrections, lake)
    return corrections


def readings_missing_from_aggregates(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """How many readings of each machine the streamed aggregates lack because their windows had closed."""
    work = work or run_dir(spark, "missing-readings")
    lake = _ingested_lake(spark, folder, work)
    return places_of_readings(_accepted(spark, work), spark.table(lake.aggregates))


def compact_raw_days(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ingest the topic in several batches, merge the files of closed days, and list what each day holds of each machine.

    A topic of more files has larger batches, not more of them, since each batch takes some seconds however small it is.
    """
    work = work or run_dir(spark, "compact-days")
    files = len(read_table(spark, folder, TOPIC_TABLE).inputFiles())
    lake = _ingested_lake(spark, folder, work, max_files_per_trigger=max(1, -(-files // TOPIC_BATCHES)))
    merge_closed_days(lake)
    days = machine_days(lake)
    return days.select("day", "machine_id", "reading_count", *[utc_wall_clock(F.col(c)).alias(c) for c in ("first_ts", "last_ts")], "file_count")
