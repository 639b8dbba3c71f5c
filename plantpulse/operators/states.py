"""What all sensors of a machine last reported, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div, micros_to_wall_clock, utc_wall_clock

MINUTE_MICROS = 60_000_000
MINUTES_PER_DAY = 1440
#: Readings that one task fills in. Each minute is repeated for every sensor of its machine, and
#: such rows compress so well that partitions cut by their shuffled size would be too large for a task's memory.
READINGS_PER_TASK = 100_000


def known_by_day(seen: DataFrame, tasks: int) -> DataFrame:
    """(machine_id, day, sensor_type, before): each sensor known by the end of a day on which its machine reported, with its last reading before that day."""
    by_day = seen.groupBy("machine_id", "sensor_type", "day").agg(F.max("latest").alias("latest")).repartition(tasks, "machine_id")
    first = by_day.groupBy("machine_id", "sensor_type").agg(F.min("day").alias("first_day"))
    days = by_day.select("machine_id", "day").distinct().join(first, "machine_id").where("day >= first_day")
    earlier = Window.partitionBy("machine_id", "sensor_type").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    every = days.join(by_day, ["machine_id", "sensor_type", "day"], "left")
    return every.select("machine_id", "day", "sensor_type", F.max("latest").over(earlier).alias("before"))


def state_history(readings: DataFrame, readings_per_task: int = READINGS_PER_TASK) -> DataFrame:
    """(machine_id, minute_start, latest_values, latest_times) for each minute in which the machine has a reading.

    The maps hold every sensor that the machine has reported before the
    minute's end, however long ago: the time of its last reading, and the value
    read then, the greatest if there are several. NaN is greater than every number.

    Readings are first reduced to one for each sensor and minute. What was known
    at the start of a day comes from a table of days, so a machine's days are
    filled in apart from each other, and no task needs its whole history. The
    number of tasks follows that of the readings.
    """
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // readings_per_task))
    minute = floor_div(F.unix_micros("ts"), MINUTE_MICROS)
    seen = readings.groupBy("machine_id", "sensor_type", minute.alias("minute")).agg(F.max(F.struct("ts", "value")).alias("latest"))
    seen = seen.withColumn("day", floor_div(F.col("minute"), MINUTES_PER_DAY))
    # all further steps work within a machine's day, so its rows are shuffled once
    own = F.map_from_entries(F.collect_list(F.struct("sensor_type", "latest")))
    minutes = seen.repartition(tasks, "machine_id", "day").groupBy("machine_id", "day", "minute").agg(own.alias("own"))
    every = minutes.join(known_by_day(seen, tasks), ["machine_id", "day"]).select(
        "machine_id", "day", "minute", "sensor_type", "before", F.try_element_at("own", F.col("sensor_type")).alias("now")
    )
    so_far = Window.partitionBy("machine_id", "day", "sensor_type").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    filled = every.select("machine_id", "day", "minute", "sensor_type", F.coalesce(F.max("now").over(so_far), "before").alias("latest"))
    by_sensor = lambda value: F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("sensor_type"), value))))
    states = filled.where("latest is not null").groupBy("machine_id", "day", "minute").agg(
        by_sensor(F.col("latest.value")).alias("latest_values"), by_sensor(utc_wall_clock(F.col("latest.ts"))).alias("latest_times")
    )
    return states.select("machine_id", micros_to_wall_clock(F.col("minute") * MINUTE_MICROS).alias("minute_start"), "latest_values", "latest_times")
