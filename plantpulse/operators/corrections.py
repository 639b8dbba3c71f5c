"""Readings that came after their window had closed: how many the aggregate table lacks, and its correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import instant_of_wall_clock, micros_to_wall_clock
from plantpulse.operators.arrival import pending_windows
from plantpulse.operators.windows import HOPPING, MICROS, TUMBLING, window_measures, window_starts
from plantpulse.schemas import AGGREGATE_COLUMNS, SERIES_KEYS
from plantpulse.sinks.lake import Lake, aggregate_rows, settle
from plantpulse.sinks.tables import DAY, by_day, overwrite_partitions, stored

WINDOW = ["window_start", *SERIES_KEYS]


def complete_windows(readings: DataFrame, late: DataFrame, size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """The windows that miss late readings, with their values over all readings, late ones included.

    `readings` are (machine_id, sensor_type, value, ts), `late` the rows of
    `late_readings`. Only readings of these windows are aggregated.
    """
    affected = late.groupBy("window_kind", *WINDOW).agg(F.count("*").alias("late_count"))
    starts = F.explode(window_starts(F.col("ts"), size_seconds, slide_seconds)).alias("_start")
    placed = readings.select(*SERIES_KEYS, "value", starts).withColumn("window_start", micros_to_wall_clock(F.col("_start"))).drop("_start")
    whole = placed.join(affected.select(*WINDOW).distinct(), WINDOW, "left_semi").groupBy(*WINDOW).agg(*window_measures())
    window_end = micros_to_wall_clock(F.unix_micros(instant_of_wall_clock(F.col("window_start"))) + F.lit(size_seconds * MICROS))
    return affected.join(whole, WINDOW).select("window_kind", "window_start", window_end.alias("window_end"), *AGGREGATE_COLUMNS[2:], "late_count")


def correct_aggregates(corrections: DataFrame, lake: Lake) -> int:
    """Bring the aggregate table of a lake in line with `corrections`; returns how many windows were not.

    A window is right if the table has a row for each of its kinds, with all of
    its readings. Only days with a wrong window are written again, and in them
    all other rows stay as they are. Nothing changes in a second run.
    """
    settle(lake)
    spark, table = lake.spark, lake.aggregates
    wanted = corrections.groupBy(*WINDOW).agg(F.count("*").alias("kinds"), F.max("reading_count").alias("whole"))
    present = spark.table(table).groupBy(*WINDOW).agg(F.count("*").alias("rows"), F.min("reading_count").alias("least"))
    right = (F.col("rows") == F.col("kinds")) & (F.col("least") == F.col("whole"))
    wrong = stored(wanted.join(present, WINDOW, "left").where(~F.coalesce(right, F.lit(False))).select(*WINDOW, F.to_date("window_start").alias(DAY)), "wrong-windows")
    days = [r[0] for r in wrong.select(DAY).distinct().collect()]
    if not days:
        return 0
    others = spark.table(table).where(F.col(DAY).isin(days)).join(wrong.drop(DAY), WINDOW, "left_anti")
    repaired = aggregate_rows(corrections.join(wrong.drop(DAY), WINDOW, "left_semi"))
    overwrite_partitions(by_day(stored(others.select(*repaired.columns).unionByName(repaired), "repaired-days")), table)
    return wrong.count()


def places_of_readings(accepted: DataFrame, aggregates: DataFrame, size_seconds: int = 60, slide_seconds: int = 30) -> DataFrame:
    """Per kind of window and machine: how many places its readings have, and how many of them the aggregate table counts.

    `accepted` are all readings of the stream (machine_id, sensor_type,
    event_time), `aggregates` the rows that it wrote. A reading has one place
    in a tumbling window and `size` / `slide` in hopping ones. What is neither
    written nor in an open window was dropped, since its window had closed.
    """
    hops = size_seconds // slide_seconds
    kind = F.explode(F.array(F.struct(F.lit(TUMBLING).alias("kind"), F.lit(1).alias("places")), F.struct(F.lit(HOPPING).alias("kind"), F.lit(hops).alias("places")))).alias("k")
    placed = accepted.groupBy("machine_id").agg(F.count("*").alias("n")).select("machine_id", "n", kind)
    placed = placed.select(F.col("k.kind").alias("window_kind"), "machine_id", (F.col("n") * F.col("k.places")).alias("placed_count"))
    # a window that starts on a multiple of the size is stored twice, once for each kind
    aligned = F.pmod(F.unix_micros(instant_of_wall_clock(F.col("window_start"))), F.lit(size_seconds * MICROS)) == 0
    sums = aggregates.groupBy("machine_id").agg(F.sum("reading_count").alias("all"), F.sum(F.when(aligned, F.col("reading_count"))).alias("twice"))
    tumbling = F.coalesce(F.col("twice"), F.lit(0)) / 2
    still_open = pending_windows(accepted, size_seconds=size_seconds, slide_seconds=slide_seconds)
    still_open = still_open.groupBy("window_kind", "machine_id").agg(F.sum("reading_count").alias("open"))
    written = F.when(F.col("window_kind") == TUMBLING, tumbling).otherwise(F.col("all") - tumbling)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    found = placed.join(sums, "machine_id", "left").join(still_open, ["window_kind", "machine_id"], "left").select(
        "window_kind", "machine_id", "placed_count", count(written).alias("written_count"), count(F.col("open")).alias("open_count")
    )
    return found.withColumn("dropped_count", F.col("placed_count") - F.col("written_count") - F.col("open_count"))
