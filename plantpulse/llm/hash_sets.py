"""Sets of hashes as bits in one row: a bound on their size, whatever the number of hashes, for a few false hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A hash is known by so many upper bits and its lower six; a set takes 2**(PLACES + 3) bytes, half a megabyte.
PLACES = 16


def hash_set(hashes: DataFrame, places: int = PLACES) -> DataFrame:
    """(hash) -> one row (bits), with a bit set for each hash given; null hashes are left out."""
    bits = hashes.groupBy(F.shiftrightunsigned("hash", 64 - places).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits"))
    every = hashes.sparkSession.range(1 << places).select(F.col("id").alias("place"))
    filled = every.join(bits, "place", "left").select(F.struct("place", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("b"))
    return filled.agg(F.transform(F.array_sort(F.collect_list("b")), lambda b: b["bits"]).alias("bits"))


def constant(bits: DataFrame) -> Column:
    """The bits of a `hash_set` as a constant, which functions inside lambdas can read without copying it for every row."""
    return F.split(F.lit(",".join(map(str, bits.first()["bits"]))), ",").cast("array<bigint>")


def in_set(bits: Column, hashed: Column, places: int = PLACES) -> Column:
    """False only for hashes that are not in the set."""
    # a shift looks at the lower six bits of its distance only
    return F.call_function("shiftright", F.get(bits, F.shiftrightunsigned(hashed, 64 - places).cast("int")), hashed.bitwiseAND(63).cast("int")).bitwiseAND(1) == 1
