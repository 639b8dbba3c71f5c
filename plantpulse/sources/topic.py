"""The readings topic.

With broker settings the topic is read by Spark's Kafka source from the
earliest offset of every partition. Without them it is read from a Parquet copy
of the topic with the same record schema (`key, value, topic, partition,
offset, timestamp, timestampType`), which is how stored topic dumps and tests
feed the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import BrokerSettings
from plantpulse.schemas import TOPIC_RECORD
from plantpulse.sources.tables import read_table, read_table_stream, spread

TOPIC_TABLE = "sensor_topic"


def read_topic(
    spark: SparkSession, folder: str | None = None, broker: BrokerSettings | None = None, min_partitions: int | None = None
) -> DataFrame:
    """All records of the topic, earliest to latest offset of every partition.

    Decoding is per record, so the read is split into at least
    `min_partitions` tasks (default: the cluster's cores).
    """
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if broker is not None and broker.bootstrap_servers:
        return (
            spark.read.format("kafka")
            .options(**broker.kafka_options())
            .option("subscribe", broker.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("minPartitions", str(wanted))
            .load()
        )
    if folder is None:
        raise ValueError("either a topic folder or broker settings are needed")
    return spread(read_table(spark, folder, TOPIC_TABLE).select(*TOPIC_RECORD.fieldNames()), wanted)


def read_topic_stream(
    spark: SparkSession,
    folder: str | None = None,
    broker: BrokerSettings | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic as a stream from the earliest offsets; progress lives in the query's checkpoint.

    From a broker, each micro-batch is split into at least `min_partitions`
    tasks (default: the cluster's cores), so a topic with few partitions is
    still decoded by every core.
    """
    if broker is not None and broker.bootstrap_servers:
        wanted = min_partitions or spark.sparkContext.defaultParallelism
        reader = (
            spark.readStream.format("kafka")
            .options(**broker.kafka_options())
            .option("subscribe", broker.topic)
            .option("startingOffsets", "earliest")
            .option("minPartitions", str(wanted))
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    if folder is None:
        raise ValueError("either a topic folder or broker settings are needed")
    return read_table_stream(spark, folder, TOPIC_TABLE, TOPIC_RECORD, max_files_per_trigger)


def utf8_text(binary_col) -> F.Column:
    """Bytes -> text, invalid UTF-8 sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(binary_col.cast("string"))


def records_as_text(records: DataFrame) -> DataFrame:
    """Each record with its key and value decoded as UTF-8 text, kept exactly."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("value_text"),
    )
