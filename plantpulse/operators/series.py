"""Table forms of the series functions, for series of any length.

A series is the readings of one (machine_id, sensor_type) in time order, ties
by value ascending with NaN last; exact repeated rows are separate readings.

Numbering (`number_readings`) is a distributed prefix sum, so no series is ever
sorted in one task:

1. Exact repeats collapse to one entry with a multiplicity (partial aggregate,
   so a burst of copies is combined map-side). The entries are stored in the
   shared folder, so the readings are scanned once.
2. The count of readings before each entry is a multi-level running sum
   (`plantpulse.operators.prefix`): per series over minutes, per minute
   over milliseconds, then over (ts, value); its copies take consecutive
   positions after it.
3. Every entry becomes runs of at most `copies_per_task` positions (one run
   for all but very large copy groups), and the runs are hash-partitioned by
   series and first position before they are expanded, so a group of copies
   holding a large share of the table is expanded by many tasks. This costs
   one shuffle of the entries, not of the expanded rows.

Sliding extrema (`sliding_extremum`) use the van Herk / Gil-Werman block
method: positions are cut into blocks of k; the extremum of the run ending at p
is the block-prefix extremum at p combined with the block-suffix extremum of
the previous block at p - k + 1. Each row is copied to its own block and the
next, so every block is one window partition of 2k rows and all three window
passes are running (O(1) per row) frames: O(n) work spread over n / k tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div, utc_wall_clock
from plantpulse.operators.prefix import LEVEL_SECONDS, exclusive_running, time_levels
from plantpulse.schemas import SERIES_KEYS
from plantpulse.sinks.tables import stored

MICROS = 1_000_000
# Most positions one task expands from a group of exact copies.
COPIES_PER_TASK = 1_000_000


def number_readings(
    readings: DataFrame,
    level_seconds: tuple[float, ...] = LEVEL_SECONDS,
    keys: list[str] | None = None,
    copies_per_task: int = COPIES_PER_TASK,
) -> DataFrame:
    """(keys..., ts, value, position): each reading with its 1-based position in its series."""
    if copies_per_task < 1:
        raise ValueError("copies_per_task must be at least 1")
    keys = keys or SERIES_KEYS
    levels = [f"_level_bucket{i}" for i in range(len(level_seconds))]
    bucketed = readings.select(*keys, "ts", "value", *[
        c.alias(name) for c, name in zip(time_levels(F.col("ts"), level_seconds), levels)
    ])
    entries = stored(bucketed.groupBy(*keys, *levels, "ts", "value").agg(F.count(F.lit(1)).alias("_n")), "series-entries")
    placed = exclusive_running(entries, keys, levels, ["ts", "value"], "_n", "sum", "_before").select(
        *keys, "ts", "value", (F.col("_before") + F.lit(1)).alias("_first"), (F.col("_before") + F.col("_n")).alias("_last")
    )
    # Runs of at most copies_per_task positions: a copy group of n rows gives
    # ceil(n / copies_per_task) runs, and the shuffle spreads their expansion.
    step = F.lit(copies_per_task).cast("long")
    runs = placed.select(
        *keys, "ts", "value", "_last", F.explode(F.sequence(F.col("_first"), F.col("_last"), step)).alias("_first")
    ).select(*keys, "ts", "value", "_first", F.least(F.col("_first") + step - F.lit(1), F.col("_last")).alias("_last"))
    return runs.repartition(*keys, "_first").select(
        *keys, "ts", "value", F.explode(F.sequence(F.col("_first"), F.col("_last"))).alias("position")
    )


def sliding_extremum(positions: DataFrame, k: int, *kinds: str, keys: list[str] | None = None) -> DataFrame:
    """(keys..., position, ts, sliding_<kind>...) for every position p >= k; kinds are "min" and "max"."""
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = keys or SERIES_KEYS
    agg, combine = {"min": F.min, "max": F.max}, {"min": F.least, "max": F.greatest}
    block = floor_div(F.col("position") - F.lit(1), k)
    copies = positions.select(
        *keys, "ts", "value", "position", block.alias("_own"),
    ).select("*", F.explode(F.array(F.col("_own"), F.col("_own") + F.lit(1))).alias("_block"))
    is_own = F.col("_block") == F.col("_own")
    part = Window.partitionBy(*keys, "_block")
    running = Window.unboundedPreceding, Window.currentRow
    later = part.orderBy(F.desc("position")).rowsBetween(*running)
    with_suffix = copies.select("*", *[agg[x](F.when(~is_own, F.col("value"))).over(later).alias(f"_suffix_{x}") for x in kinds])
    ordered = part.orderBy("position")
    with_prefix = with_suffix.select(
        "*",
        *[agg[x](F.when(is_own, F.col("value"))).over(ordered.rowsBetween(*running)).alias(f"_prefix_{x}") for x in kinds],
        *[F.lag(f"_suffix_{x}", k - 1).over(ordered).alias(f"_partner_{x}") for x in kinds],
    )
    whole_block = F.pmod(F.col("position"), F.lit(k)) == 0
    results = [
        F.when(whole_block, F.col(f"_prefix_{x}")).otherwise(combine[x](F.col(f"_partner_{x}"), F.col(f"_prefix_{x}"))).alias(f"sliding_{x}")
        for x in kinds
    ]
    return with_prefix.where(is_own & (F.col("position") >= k)).select(*keys, "position", "ts", *results)


def sliding_extremum_frame(positions: DataFrame, k: int, kind: str = "min", keys: list[str] | None = None) -> DataFrame:
    """Same result with a plain k-row frame per series: a check for the block plan.

    Each series is one window partition here, so it only suits small data.
    """
    keys = keys or SERIES_KEYS
    agg = {"min": F.min, "max": F.max}[kind]
    frame = Window.partitionBy(*keys).orderBy("position").rowsBetween(-(k - 1), Window.currentRow)
    return positions.select(*keys, "position", "ts", agg("value").over(frame).alias(f"sliding_{kind}")).where(
        F.col("position") >= k
    )


def chunk_averages(positions: DataFrame, chunk_size: int = 60, keys: list[str] | None = None) -> DataFrame:
    """(keys..., chunk, avg_value, reading_count): means of consecutive chunks of a series."""
    if chunk_size < 1:
        raise ValueError("chunk_size must be at least 1")
    keys = keys or SERIES_KEYS
    chunk = floor_div(F.col("position") - F.lit(1), chunk_size)
    return positions.groupBy(*keys, chunk.alias("chunk")).agg(
        F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("reading_count")
    )


def bucket_averages(readings: DataFrame, window_seconds: int = 60, keys: list[str] | None = None) -> DataFrame:
    """(keys..., window_id, avg_value): mean per bucket number floor(epoch seconds / w)."""
    keys = keys or SERIES_KEYS
    seconds = floor_div(F.unix_micros(F.col("ts")), MICROS)
    window_id = floor_div(seconds, window_seconds)
    return readings.groupBy(*keys, window_id.alias("window_id")).agg(F.avg("value").alias("avg_value"))


def reporting_sessions(readings: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """One row per uninterrupted stretch of a series: readings less than `pause_seconds` apart.

    Readings in the same interval of that length always belong together, so
    they are summed up first, and only one row per interval with readings is
    put in order. `silent_ms` is the time since the stretch before.
    """
    interval = floor_div(F.unix_micros("ts"), pause_seconds * MICROS)
    figures = [F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")]
    parts = readings.groupBy(*SERIES_KEYS, interval.alias("interval")).agg(*figures)
    ordered = Window.partitionBy(*SERIES_KEYS).orderBy("interval")
    silent = F.unix_micros("first") - F.unix_micros(F.lag("last").over(ordered))
    parts = parts.withColumn("silent", silent).withColumn("starts", F.coalesce(F.col("silent") >= pause_seconds * MICROS, F.lit(True)))
    parts = parts.withColumn("session", F.sum(F.col("starts").cast("long")).over(ordered))
    return parts.groupBy(*SERIES_KEYS, "session").agg(
        utc_wall_clock(F.min("first")).alias("session_start"), utc_wall_clock(F.max("last")).alias("session_end"),
        F.sum("n").alias("reading_count"), (F.sum("total") / F.sum("n")).alias("avg_value"), F.min("low").alias("min_value"), F.max("high").alias("max_value"),
        floor_div(F.max(F.when(F.col("starts"), F.col("silent"))), 1000).alias("silent_ms"),
    ).drop("session")


def outliers(readings: DataFrame, limit: float = 4.0) -> DataFrame:
    """Readings more than `limit` standard deviations from their series' mean; only finite values count."""
    finite = readings.where(~F.isnan("value") & (F.abs("value") < float("inf")))
    usual = finite.groupBy(*SERIES_KEYS).agg(F.avg("value").alias("series_mean"), F.stddev_samp("value").alias("series_sd")).where("series_sd > 0")
    score = ((F.col("value") - F.col("series_mean")) / F.col("series_sd")).alias("score")
    scored = finite.join(usual, SERIES_KEYS).select(*SERIES_KEYS, utc_wall_clock(F.col("ts")).alias("ts"), "value", "series_mean", "series_sd", score)
    return scored.where(F.abs("score") > limit)
