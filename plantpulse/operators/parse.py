"""Decoding and validation of reading messages.

A record is accepted when its value, read as UTF-8 text, is one JSON object in
which `machine_id` and `sensor_type` are JSON strings, `value` is a JSON number
or a string holding only a decimal number and gives a finite double, and
`timestamp` is accepted ISO-8601 text (see `plantpulse.functions.time`).
Everything else is rejected with the first failed check as the reason.

The text is parsed once into a Variant (`try_parse_json`), which keeps JSON
types, so numbers, numeric strings, booleans and nulls are told apart exactly;
all work stays in the JVM and is a per-record projection with no shuffle. The
parser stops after the first JSON value. The text is therefore parsed as the
first element of an array whose second element is a hash of the text: only if
the text is one whole value does the hash come next. An object with a repeated
key is not accepted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions.time import event_instant, utc_wall_clock
from plantpulse.schemas import MESSAGE, RAW_COLUMNS
from plantpulse.sources.topic import utf8_text

# Numeric text accepted for `value`: optional sign, digits, optional fraction
# and exponent; ".5" and "5." are no such text.
NUMERIC_TEXT = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"

# Reasons, in the order the checks are made.
TOMBSTONE = "tombstone"
NOT_JSON = "not json"
NOT_OBJECT = "not a json object"
BAD_MACHINE_ID = "machine_id missing or not a string"
BAD_SENSOR_TYPE = "sensor_type missing or not a string"
BAD_VALUE = "value missing or not a number"
NON_FINITE_VALUE = "value not finite"
BAD_TIMESTAMP_TYPE = "timestamp missing or not a string"
BAD_TIMESTAMP = "timestamp not iso-8601"

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

_FIELDS = MESSAGE.fieldNames()


def _field(parsed: Column, name: str) -> Column:
    return F.variant_get(parsed, f"$[0].{name}", "variant")


def _json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def decode_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and `reason` (null when accepted).

    Columns: partition, offset, timestamp (broker time), raw (the text),
    machine_id, machine_type, location, sensor_type, value, timestamp_text,
    event_time (instant), event_ms, ts (UTC wall clock), reason.
    """
    raw = utf8_text(F.col("value"))
    staged = records.select(
        "partition",
        "offset",
        "timestamp",
        raw.alias("raw"),
        F.xxhash64(raw).alias("_end"),
        F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]"))).alias("_parsed"),
    )
    msg = F.col("_parsed")
    typed = staged.select(
        "*",
        _json_type(F.variant_get(msg, "$[0]", "variant")).alias("_msg_type"),
        (F.try_variant_get(msg, "$[1]", "bigint") == F.col("_end")).alias("_whole"),
        _json_type(_field(msg, "machine_id")).alias("_id_type"),
        _json_type(_field(msg, "sensor_type")).alias("_sensor_type"),
        _json_type(_field(msg, "value")).alias("_value_type"),
        _json_type(_field(msg, "timestamp")).alias("_ts_type"),
        F.try_variant_get(msg, "$[0].value", "string").alias("_value_text"),
        F.when(
            _json_type(_field(msg, "timestamp")) == "STRING", F.try_variant_get(msg, "$[0].timestamp", "string")
        ).alias("timestamp_text"),
    )
    value_is_number = F.col("_value_type").rlike(_NUMBER_TYPES)
    value_is_numeric_text = (F.col("_value_type") == "STRING") & F.col("_value_text").rlike(NUMERIC_TEXT)
    value = F.when(value_is_number | value_is_numeric_text, F.try_variant_get(msg, "$[0].value", "double"))
    decoded = typed.select(
        "*",
        F.try_variant_get(msg, "$[0].machine_id", "string").alias("machine_id"),
        F.try_variant_get(msg, "$[0].machine_type", "string").alias("machine_type"),
        F.try_variant_get(msg, "$[0].location", "string").alias("location"),
        F.try_variant_get(msg, "$[0].sensor_type", "string").alias("sensor_type"),
        value.alias("value"),
        event_instant(F.col("timestamp_text")).alias("event_time"),
    )
    value_col = F.col("value")
    reason = (
        F.when(F.col("raw").isNull(), F.lit(TOMBSTONE))
        .when(~F.coalesce(F.col("_whole"), F.lit(False)), F.lit(NOT_JSON))
        .when(~F.col("_msg_type").startswith("OBJECT"), F.lit(NOT_OBJECT))
        .when(F.coalesce(F.col("_id_type") != "STRING", F.lit(True)), F.lit(BAD_MACHINE_ID))
        .when(F.coalesce(F.col("_sensor_type") != "STRING", F.lit(True)), F.lit(BAD_SENSOR_TYPE))
        .when(value_col.isNull(), F.lit(BAD_VALUE))
        .when(F.isnan(value_col) | (F.abs(value_col) == float("inf")), F.lit(NON_FINITE_VALUE))
        .when(F.coalesce(F.col("_ts_type") != "STRING", F.lit(True)), F.lit(BAD_TIMESTAMP_TYPE))
        .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
    )
    row = F.struct(
        "partition",
        "offset",
        "timestamp",
        "raw",
        *[c for c in _FIELDS if c != "timestamp"],
        "timestamp_text",
        "event_time",
        F.unix_millis("event_time").alias("event_ms"),
        utc_wall_clock(F.col("event_time")).alias("ts"),
        reason.alias("reason"),
    )
    # Emitting the decoded row through a generator keeps later filters on
    # `reason` above this point: pushed below it, the optimizer would inline
    # the JSON parse into the predicate once per reference.
    return decoded.select(F.inline(F.array(row)))


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Accepted records as typed readings, keyed by (partition, offset)."""
    return decoded.where(F.col("reason").isNull()).select(
        "partition", "offset", "machine_id", "machine_type", "location", "sensor_type", "value", "ts"
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Rejected records: partition, offset, raw text and reason."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "raw", "reason")


def raw_rows(decoded: DataFrame) -> DataFrame:
    """Accepted records in the raw table's six columns, `ts` as the event instant."""
    return decoded.where(F.col("reason").isNull()).select(
        *[c for c in RAW_COLUMNS if c != "ts"], F.col("event_time").alias("ts")
    )


def strict_readings(decoded: DataFrame) -> DataFrame:
    """Accepted readings, but the job fails if any record is rejected.

    The first rejected record of the whole input is looked up before any row is
    released, so a failing job has produced no rows for any sink.
    """
    first = decoded.where(F.col("reason").isNotNull()).agg(F.min(F.struct("partition", "offset", "reason")).alias("r"))
    problem = first.select(F.format_string("rejected record at partition %d offset %d: %s", "r.partition", "r.offset", "r.reason").alias("problem"), F.col("r").isNotNull().alias("found"))
    problem = problem.select(F.when(F.col("found"), F.col("problem"))).scalar()
    checked = decoded.select("*", F.when(problem.isNotNull(), F.raise_error(problem)).alias("_check"))
    return checked.where(F.col("_check").isNull()).drop("_check").transform(accepted_readings)


def event_times(decoded: DataFrame) -> DataFrame:
    """Records whose message is an object with a string timestamp, and its normalised time.

    event_ms and ts are null when the text is not accepted.
    """
    return decoded.where(F.col("timestamp_text").isNotNull()).select(
        "partition", "offset", "timestamp_text", "event_ms", "ts"
    )
