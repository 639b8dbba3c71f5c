"""Column expressions and SQL functions: time handling and the array functions."""

from plantpulse.functions.arrays import (
    bucket_average,
    bucket_average_error,
    chunk_average,
    chunk_average_error,
    register_sql_functions,
    sliding_extremum_error,
    sliding_max,
    sliding_min,
)
from plantpulse.functions.time import (
    event_instant,
    floor_div,
    instant_of_wall_clock,
    utc_wall_clock,
)

__all__ = [
    "bucket_average",
    "bucket_average_error",
    "chunk_average",
    "chunk_average_error",
    "event_instant",
    "floor_div",
    "instant_of_wall_clock",
    "register_sql_functions",
    "sliding_extremum_error",
    "sliding_max",
    "sliding_min",
    "utc_wall_clock",
]
