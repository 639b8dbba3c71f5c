"""Stored tables of a data folder: `<folder>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Rebalance a scan that yields fewer splits than there are cores.

    A file written as one row group is read by one task however large the
    cluster; for per-record work that is CPU heavy (JSON decoding, array
    functions) a round-robin repartition spreads it. Inputs with enough
    splits are returned unchanged, so large tables are never shuffled here.
    This plays the part of the Kafka source's `minPartitions`.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one table: the file `<name>.parquet`, or every part in the folder of that name, later parts included."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # the file source takes a plain path for a folder only; a pattern that matches just this name may be either
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
