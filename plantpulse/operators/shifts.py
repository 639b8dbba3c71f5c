"""Find stretches in which a sensor stayed off its usual level (cumulative sum charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div, utc_wall_clock
from plantpulse.operators.series import number_readings
from plantpulse.schemas import RAW_COLUMNS, SERIES_KEYS
from plantpulse.sinks.tables import stored

#: Readings that one window partition puts in order.
BLOCK_READINGS = 4096
#: Readings are counted by so many seconds first. Loggers have about one reading a millisecond at
#: most, so finer counts would be as many as the readings and shuffled as often.
NUMBERED_SECONDS = 60
#: The two sums of a series, and the sign that a reading's distance from the mean has in each.
SIDES = {"up": 1.0, "down": -1.0}


def level_shifts(readings: DataFrame, slack: float = 0.5, limit: float = 5.0, block_readings: int = BLOCK_READINGS) -> DataFrame:
    """One row per shift of a series: a longest run of readings with a positive sum that somewhere exceeds `limit`.

    The upward sum grows by each reading's distance from the series' mean, in
    standard deviations, less `slack`, and never falls below 0; the downward sum
    is the same for the other side. Exact repeated rows count once, values that
    are not finite don't count. A series without spread has no shifts.

    Such a sum is how far the plain running total lies above its lowest point so
    far. Both are taken within blocks of readings first, each block counting from
    0; where a block starts and what was lowest before it comes from a table of
    blocks. So no task reads a whole series, and the readings are put in order
    once for both sides; a run is what shares a lowest point.
    """
    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    rows = stored(readings.select(*RAW_COLUMNS).where(finite).distinct().select(*SERIES_KEYS, "ts", "value"), "shift-readings")
    usual = rows.groupBy(*SERIES_KEYS).agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"), (F.min("value") < F.max("value")).alias("varies"))
    # small tables are stored, so that Spark knows their size and needn't shuffle the readings to join them
    usual = stored(usual.where("varies").drop("varies"), "shift-levels")
    z = (F.col("value") - F.col("mean")) / F.col("sd")
    block = floor_div(F.col("position") - 1, block_readings)
    scored = number_readings(rows, (NUMBERED_SECONDS,)).join(usual, SERIES_KEYS).select(*SERIES_KEYS, "ts", "position", block.alias("block"), z.alias("z"))

    so_far = Window.partitionBy(*SERIES_KEYS, "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("block") * block_readings
    path = {name: F.lit(sign) * F.col("total") - F.lit(slack) * (F.col("position") - first) for name, sign in SIDES.items()}
    inside = scored.withColumn("total", F.sum("z").over(so_far)).drop("z")
    inside = stored(inside.select("*", *[F.min(path[name]).over(so_far).alias(f"{name}_low") for name in SIDES]), "shift-paths")

    earlier = Window.partitionBy(*SERIES_KEYS).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = inside.groupBy(*SERIES_KEYS, "block").agg(F.max_by("total", "position").alias("total"), *[F.min(f"{name}_low").alias(f"{name}_low") for name in SIDES])
    start = F.coalesce(F.sum("total").over(earlier), F.lit(0.0))
    blocks = blocks.select("*", *[(F.lit(sign) * start - F.lit(slack) * first).alias(f"{name}_start") for name, sign in SIDES.items()])
    before = [F.min(F.col(f"{name}_start") + F.col(f"{name}_low")).over(earlier).alias(f"{name}_before") for name in SIDES]
    blocks = stored(blocks.select(*SERIES_KEYS, "block", *[f"{name}_start" for name in SIDES], *before), "shift-blocks")

    # rounding keeps order, so a lowest point is the same to the last bit for all readings that share it
    lowest = {name: F.least(F.lit(0.0), f"{name}_before", F.col(f"{name}_start") + F.col(f"{name}_low")) for name in SIDES}
    side = lambda name: F.struct(F.lit(name).alias("direction"), lowest[name].alias("lowest"), (F.col(f"{name}_start") + path[name] - lowest[name]).alias("sum"))
    sums = inside.join(blocks, [*SERIES_KEYS, "block"]).select(*SERIES_KEYS, "ts", "position", F.inline(F.array(*map(side, SIDES)))).where("sum > 0")
    shifts = sums.groupBy(*SERIES_KEYS, "direction", "lowest").agg(
        F.min("position").alias("start_position"),
        utc_wall_clock(F.min("ts")).alias("shift_start"), utc_wall_clock(F.max("ts")).alias("shift_end"),
        utc_wall_clock(F.min(F.when(F.col("sum") > limit, F.col("ts")))).alias("alarm_ts"),
        F.count("*").alias("reading_count"), F.max("sum").alias("peak"),
    )
    return shifts.where(F.col("peak") > limit).drop("lowest")
