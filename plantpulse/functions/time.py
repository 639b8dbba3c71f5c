"""Time handling that does not depend on the session time zone.

Event times are instants (Spark `timestamp`). Tables show them as UTC wall
clock (`timestamp_ntz`). Conversions here go through epoch microseconds, so a
session in any zone gives the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a date, or a date and time separated by T or one
# space, minutes required, optional seconds and fraction, optional Z or +HH:MM.
ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?\z"
)

MICROS_PER_SECOND = 1_000_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_wall_clock(instant: Column) -> Column:
    """Instant -> its UTC wall clock as `timestamp_ntz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def instant_of_wall_clock(wall_clock: Column) -> Column:
    """UTC wall clock (`timestamp_ntz`) -> the instant it names."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall_clock))


def micros_to_wall_clock(micros: Column) -> Column:
    """Epoch microseconds -> UTC wall clock."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def floor_div(numerator: Column, divisor) -> Column:
    """Integer division rounding toward minus infinity, for either sign.

    `%` keeps the sign of the numerator, so numerator - remainder is an exact
    multiple of the divisor; the quotient moves down by one when a remainder
    is left and the signs differ.
    """
    divisor = divisor if isinstance(divisor, Column) else F.lit(divisor)
    remainder = numerator % divisor
    truncated = ((numerator - remainder) / divisor).cast("long")
    return F.when((remainder != 0) & ((numerator < 0) != (divisor < 0)), truncated - 1).otherwise(truncated)


def event_instant(text: Column) -> Column:
    """Event-time text -> instant, or null when the text is not accepted.

    One regular expression validates the form; the text is then parsed once
    with optional pattern sections. No zone means UTC (an explicit +00:00 is
    appended), a date alone means midnight UTC, and fraction digits beyond the
    millisecond are cut before parsing. Impossible dates and times (Feb 30,
    hour 24, second 60) give null.
    """
    zoned = (F.length(text) > 10) & (text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"))
    with_zone = F.when(zoned, text).otherwise(F.concat(text, F.lit("+00:00")))
    to_millis = F.regexp_replace(F.translate(with_zone, " ", "T"), r"(\.\d{3})\d+", "$1")
    return F.when(
        text.rlike(ISO_TIMESTAMP),
        F.try_to_timestamp(to_millis, F.lit("yyyy-MM-dd['T'HH:mm[:ss][.SSS]]XXX")),
    )
