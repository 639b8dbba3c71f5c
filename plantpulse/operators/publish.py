"""Readings as topic records in the message format the ingest job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import utc_wall_clock

TIMESTAMP_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def readings_as_records(readings: DataFrame, topic: str) -> DataFrame:
    """(key, value, topic) per reading: no key, JSON text value.

    The message holds machine_id, machine_type, location, sensor_type (null as
    JSON null), value rounded to 2 decimals half away from zero (null when not
    finite: JSON has no NaN) and timestamp as UTC wall clock to the millisecond.
    """
    value = F.col("value")
    rounded = F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None).cast("double")).otherwise(F.round(value, 2))
    message = F.struct(
        "machine_id",
        "machine_type",
        "location",
        "sensor_type",
        rounded.alias("value"),
        utc_wall_clock(F.col("ts")).alias("timestamp"),
    )
    return readings.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(message, {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_TEXT}).alias("value"),
        F.lit(topic).alias("topic"),
    )
