"""The streaming ingest job and its parts.

The topic stream is decoded once, per record (no shuffle), into a folder that
the other queries read as a stream. Accepted readings go to
the raw sink with no watermark drop, rejected records to the quarantine sink,
and the windowed aggregates run under a 5-second watermark in append mode, so
each window is written once, when the watermark passes its end.

Sinks are Parquet folders partitioned by UTC day, written by Spark's file sink
(exactly once across restarts through its commit log), or, for the raw table,
a JDBC database through `foreachBatch`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plantpulse.config import BrokerSettings
from plantpulse.operators import parse, windows
from plantpulse.operators.publish import readings_as_records
from plantpulse.schemas import NOT_NULL_RAW_COLUMNS, QUARANTINE_COLUMNS, RAW_COLUMNS, RAW_READING
from plantpulse.sinks.lake import BatchAppender, Lake, aggregate_rows, quarantine_rows, raw_rows
from plantpulse.sinks.tables import DAY, enforce_not_null, utc_day
from plantpulse.sources.tables import read_table_stream
from plantpulse.sources.topic import read_topic_stream

WATERMARK = "5 seconds"


@dataclass
class Trigger:
    """How a query is driven: drain what is there (`available_now`) or run on an interval."""

    available_now: bool = True
    interval: str = "10 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def decoded_topic_stream(
    spark: SparkSession,
    folder: str | None = None,
    broker: BrokerSettings | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The decoded topic; the limits bound a micro-batch, by files of a stored topic or by records of a broker's."""
    return parse.decode_records(read_topic_stream(spark, folder, broker, max_files_per_trigger, max_offsets_per_trigger))


def start_landing(decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Decoded records, accepted or not, as they arrive, for any number of later streams to read."""
    return trigger.apply(decoded.writeStream.format("parquet").option("checkpointLocation", checkpoint)).start(path)


def landed_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records that `start_landing` wrote. Its commit log shows each batch as a whole or not at all.

    A limit on files takes batches apart, which suits sinks of single records but not windows.
    """
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader).parquet(path)


def raw_folder_rows(decoded: DataFrame) -> DataFrame:
    """Accepted readings with ts as UTC wall clock and their UTC day."""
    accepted = decoded.where(F.col("reason").isNull())
    return accepted.select(*[c for c in RAW_COLUMNS], utc_day(F.col("ts")).alias(DAY))


def start_raw_sink(decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Accepted readings into a day-partitioned Parquet folder; late rows are kept."""
    writer = (
        raw_folder_rows(decoded).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy(DAY)
    )
    return trigger.apply(writer).start(path)


def start_quarantine_sink(decoded: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Rejected records with raw text and reason, as they arrive."""
    writer = (
        parse.rejected_records(decoded).select(*QUARANTINE_COLUMNS).writeStream.format("parquet")
        .outputMode("append").option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start(path)


def start_raw_jdbc_sink(decoded: DataFrame, settings, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Accepted readings appended to the database raw table per micro-batch.

    A replayed micro-batch replaces its own rows, as in `start_aggregate_jdbc_sink`.
    """
    from plantpulse.sinks.jdbc import replace_batch_jdbc, run_of_batch

    rows = enforce_not_null(parse.raw_rows(decoded).select(*RAW_COLUMNS), NOT_NULL_RAW_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch_jdbc(batch, settings, settings.raw_table, run_of_batch(batch), batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_aggregate_jdbc_sink(aggregates: DataFrame, settings, checkpoint: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Closed windows appended to the database aggregate table per micro-batch.

    Rows carry the stream's id and the batch number; a replayed micro-batch first
    deletes its own earlier rows, so the table ends as if each batch was written once.
    """
    from plantpulse.sinks.jdbc import replace_batch_jdbc, run_of_batch

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_batch_jdbc(batch, settings, settings.aggregate_table, run_of_batch(batch), batch_id)

    writer = aggregates.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def start_console_sink(df: DataFrame, trigger: Trigger = Trigger(available_now=False), rows: int = 20) -> StreamingQuery:
    """Print a stream's rows per micro-batch, for debugging only (opt-in)."""
    writer = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    return trigger.apply(writer).start()


def watermarked_readings(decoded: DataFrame) -> DataFrame:
    """Accepted readings with the event-time watermark (declared once)."""
    accepted = decoded.where(F.col("reason").isNull())
    return accepted.select(*RAW_COLUMNS[:-1], "event_time").withWatermark("event_time", WATERMARK)


def start_aggregate_sink(
    aggregates: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger()
) -> StreamingQuery:
    """Closed windows appended to a folder partitioned by UTC day of window_start."""
    rows = aggregates.withColumn(DAY, F.to_date("window_start"))
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).partitionBy(DAY)
    )
    return trigger.apply(writer).start(path)


def tumbling_stream(decoded: DataFrame) -> DataFrame:
    return windows.stream_window_aggregates(watermarked_readings(decoded), 60)


def hopping_stream(decoded: DataFrame) -> DataFrame:
    return windows.stream_window_aggregates(watermarked_readings(decoded), 60, 30)


def aggregate_table_stream(decoded: DataFrame) -> DataFrame:
    """Tumbling and hopping rows from one stateful aggregate (see `windows`)."""
    return windows.stream_aggregate_table_rows(watermarked_readings(decoded), 60, 30)


@dataclass
class IngestPaths:
    raw: str
    quarantine: str
    aggregates: str
    checkpoints: str
    decoded: str | None = None

    def landing(self) -> str:
        return self.decoded or f"{self.checkpoints}/decoded"


def start_decoding(
    spark: SparkSession, path: str, checkpoint: str, folder: str | None, broker: BrokerSettings | None, trigger: Trigger,
    max_files_per_trigger: int | None = None, max_offsets_per_trigger: int | None = None,
) -> tuple[StreamingQuery, DataFrame]:
    """Start the one query that decodes the topic, and return it with the stream of what it lands.

    With an available-now trigger it has finished by then, so that the streams
    after it find everything.
    """
    decoded = decoded_topic_stream(spark, folder, broker, max_files_per_trigger, max_offsets_per_trigger)
    query = start_landing(decoded, path, checkpoint, trigger)
    if trigger.available_now:
        drain([query])
    return query, landed_stream(spark, path, decoded.schema)


def start_ingest_job(
    spark: SparkSession,
    paths: IngestPaths,
    folder: str | None = None,
    broker: BrokerSettings | None = None,
    trigger: Trigger = Trigger(),
    database=None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """The ingest job: the topic is decoded once; raw readings, quarantine and window aggregates follow from that.

    Each of the four queries keeps its own checkpoint; together they are the job. Returns
    the started queries (wait with `spark.streams.awaitAnyTermination()`).
    """
    landing, decoded = start_decoding(
        spark, paths.landing(), f"{paths.checkpoints}/landing", folder, broker, trigger, max_files_per_trigger, max_offsets_per_trigger
    )
    to_database = database is not None and bool(database.url)
    if to_database:
        raw = start_raw_jdbc_sink(decoded, database, f"{paths.checkpoints}/raw", trigger)
        aggregates = start_aggregate_jdbc_sink(aggregate_table_stream(decoded), database, f"{paths.checkpoints}/aggregates", trigger)
    else:
        raw = start_raw_sink(decoded, paths.raw, f"{paths.checkpoints}/raw", trigger)
        aggregates = start_aggregate_sink(aggregate_table_stream(decoded), paths.aggregates, f"{paths.checkpoints}/aggregates", trigger)
    quarantine = start_quarantine_sink(decoded, paths.quarantine, f"{paths.checkpoints}/quarantine", trigger)
    return [landing, raw, quarantine, aggregates]


def start_lake_ingest(
    spark: SparkSession,
    lake: Lake,
    work: str,
    folder: str | None = None,
    broker: BrokerSettings | None = None,
    trigger: Trigger = Trigger(),
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """The ingest job into the tables of a lake, which batch jobs may correct between two runs.

    `work` keeps the decoded records and the progress of the queries.
    """
    landing, decoded = start_decoding(
        spark, f"{work}/decoded", f"{work}/landing", folder, broker, trigger, max_files_per_trigger, max_offsets_per_trigger
    )
    records, windowed = BatchAppender(lake, "records"), BatchAppender(lake, "windows")

    def write_records(batch: DataFrame, number: int) -> None:
        records.append(number, raw_rows(parse.raw_rows(batch), number), quarantine_rows(batch, number))

    def write_windows(batch: DataFrame, number: int) -> None:
        windowed.append(number, aggregate_rows(batch, number))

    single = landed_stream(spark, f"{work}/decoded", decoded.schema, max_files_per_trigger)
    started = [landing]
    for rows, write, name in ((single, write_records, "records"), (aggregate_table_stream(decoded), write_windows, "windows")):
        writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", f"{work}/{name}")
        started.append(trigger.apply(writer).start())
    return started


def start_publish(
    spark: SparkSession,
    folder: str,
    topic: str,
    checkpoint: str,
    out_path: str | None = None,
    broker: BrokerSettings | None = None,
    trigger: Trigger = Trigger(),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream the raw readings table to the topic as JSON records.

    To Kafka with broker settings (at least once: a batch in flight at a stop
    may be sent again), else to a Parquet topic folder (exactly once).
    """
    readings = read_table_stream(spark, folder, "machine_readings", RAW_READING, max_files_per_trigger)
    records = readings_as_records(readings, topic)
    if broker is not None and broker.bootstrap_servers:
        writer = records.writeStream.format("kafka").options(**broker.kafka_options()).option("checkpointLocation", checkpoint)
        return trigger.apply(writer).start()
    if out_path is None:
        raise ValueError("a topic folder is needed without broker settings")
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start(out_path)


def drain(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise a failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
