"""Distributed running aggregates over an ordered sequence.

`exclusive_running` gives every row the sum (or max) of a value over all rows
strictly before it in an order, within groups, without a window over a whole
group. The order is cut into nested levels (for time: minute, millisecond);
each level contributes one window per parent bucket over its child buckets, and
the last window runs inside the finest bucket. So no window holds more than one
row per minute of the whole span, 60 000 rows per minute, or the rows of one
millisecond; the per-level tables join back on their bucket keys. The input is read twice: pass a stored table, not a long plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.time import floor_div

MICROS = 1_000_000
LEVEL_SECONDS = (60, 0.001)


def time_levels(ts: Column, sizes_seconds: tuple[float, ...] = LEVEL_SECONDS) -> list[Column]:
    """Bucket numbers of a time at each level, coarse to fine."""
    micros = F.unix_micros(ts)
    return [floor_div(micros, round(size * MICROS)) for size in sizes_seconds]


def exclusive_running(
    df: DataFrame,
    keys: list[str],
    levels: list[str],
    order: list,
    value: str,
    kind: str = "sum",
    out: str = "_before",
) -> DataFrame:
    """Add `out`: the `kind` of `value` over rows strictly before each row.

    Rows are ordered within `keys` by the level columns (coarse to fine), then
    by `order`; `order` must refine the finest level. Null when nothing is
    before (for sum: 0).
    """
    agg = {"sum": F.sum, "max": F.max}[kind]
    combine = {"sum": lambda cols: sum((F.coalesce(c, F.lit(0)) for c in cols), F.lit(0)),
               "max": lambda cols: F.greatest(*cols) if len(cols) > 1 else cols[0]}[kind]
    # Bucket totals at the finest level, then each coarser level from the
    # next finer table, so `df` itself is read only twice.
    totals = [None] * len(levels)
    totals[-1] = df.groupBy(*keys, *levels).agg(agg(value).alias("_bucket_value"))
    for i in range(len(levels) - 2, -1, -1):
        totals[i] = totals[i + 1].groupBy(*keys, *levels[: i + 1]).agg(agg("_bucket_value").alias("_bucket_value"))
    # One small table per level: the aggregate over earlier buckets of the same
    # parent. Coarse levels are folded into finer ones on these small tables,
    # so the large input is joined once, on the finest bucket, whose
    # partitioning it already has from the last window.
    combined = None
    parents = list(keys)
    for i, level in enumerate(levels):
        group = parents + [level]
        spec = Window.partitionBy(*parents) if parents else Window
        earlier = spec.orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
        base = totals[i].select(*group, agg("_bucket_value").over(earlier).alias(f"_level{i}"))
        combined = base if combined is None else base.join(combined, parents)
        parents = group
    inside = Window.partitionBy(*parents).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    result = df.withColumn("_inside", agg(value).over(inside)).join(combined, parents)
    parts = [F.col(f"_level{i}") for i in range(len(levels))] + [F.col("_inside")]
    return result.withColumn(out, combine(parts)).drop("_inside", *[f"_level{i}" for i in range(len(levels))])
