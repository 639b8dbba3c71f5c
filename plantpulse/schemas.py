"""Schemas of the project's records and tables, each declared once."""

from pyspark.sql import types as T

# Broker record as Spark's Kafka source exposes it.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One reading message as JSON. `value` may arrive as a number or as numeric
# text; `timestamp` is ISO-8601 text of the event time.
MESSAGE = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), False),
        T.StructField("machine_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sensor_type", T.StringType(), False),
        T.StructField("value", T.DoubleType(), False),
        T.StructField("timestamp", T.StringType(), False),
    ]
)

# Raw readings table: one row per accepted reading; `ts` is the event instant.
RAW_READING = T.StructType(
    [
        T.StructField("machine_id", T.StringType(), False),
        T.StructField("machine_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("sensor_type", T.StringType(), False),
        T.StructField("value", T.DoubleType(), False),
        T.StructField("ts", T.TimestampType(), False),
    ]
)

# Aggregate table: one row per (window, machine, sensor); times are UTC wall clock.
AGGREGATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType(), False),
        T.StructField("window_end", T.TimestampNTZType(), False),
        T.StructField("machine_id", T.StringType(), False),
        T.StructField("sensor_type", T.StringType(), False),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("reading_count", T.LongType()),
    ]
)

# Quarantine table: a rejected record, its text and the first failed check.
QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("raw", T.StringType()),
        T.StructField("reason", T.StringType(), False),
    ]
)

# Reading series stored as arrays, and timed series as arrays of (ts, value).
VALUE_SERIES_READINGS = T.ArrayType(T.DoubleType())
TIMED_EVENTS = T.ArrayType(
    T.StructType([T.StructField("ts", T.LongType()), T.StructField("value", T.DoubleType())])
)

RAW_COLUMNS = [f.name for f in RAW_READING.fields]
AGGREGATE_COLUMNS = [f.name for f in AGGREGATE.fields]
QUARANTINE_COLUMNS = [f.name for f in QUARANTINE.fields]
NOT_NULL_RAW_COLUMNS = [f.name for f in RAW_READING.fields if not f.nullable]
SERIES_KEYS = ["machine_id", "sensor_type"]
