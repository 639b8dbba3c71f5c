"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant runs over the stored tables registered as views under their
table names and gives the rows the job of the same name should return. The
tests compare the Spark jobs with them. Times are epoch-microsecond
arithmetic, so the SQL does not depend on DuckDB's time zone.
"""

_AGG = (
    "avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, "
    "count(*) AS reading_count"
)

ONE_MINUTE_TUMBLING_AGGREGATES = f"""
SELECT make_timestamp(b * 60000000) AS window_start, make_timestamp((b + 1) * 60000000) AS window_end,
       machine_id, sensor_type, {_AGG}
FROM (SELECT *, epoch_us(ts) // 60000000 AS b FROM machine_readings)
GROUP BY b, machine_id, sensor_type
"""

ONE_MINUTE_HOPPING_AGGREGATES = f"""
SELECT make_timestamp(s * 30000000) AS window_start, make_timestamp(s * 30000000 + 60000000) AS window_end,
       machine_id, sensor_type, {_AGG}
FROM (SELECT *, unnest([epoch_us(ts) // 30000000, epoch_us(ts) // 30000000 - 1]) AS s FROM machine_readings)
GROUP BY s, machine_id, sensor_type
"""

AGGREGATE_TABLE_ROWS = f"""
{ONE_MINUTE_TUMBLING_AGGREGATES}
UNION ALL
{ONE_MINUTE_HOPPING_AGGREGATES}
"""

AGGREGATE_TABLE_ROWS_TAGGED = f"""
SELECT 'tumbling' AS window_kind, * FROM ({ONE_MINUTE_TUMBLING_AGGREGATES})
UNION ALL
SELECT 'hopping' AS window_kind, * FROM ({ONE_MINUTE_HOPPING_AGGREGATES})
"""


def sliding_extremum_rows(k: int, kind: str) -> str:
    return f"""
SELECT machine_id, sensor_type, position, ts, sliding_{kind} FROM (
  SELECT machine_id, sensor_type, ts,
         row_number() OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, value) AS position,
         {kind}(value) OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, value
                             ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW) AS sliding_{kind}
  FROM machine_readings)
WHERE position >= {k}
"""


SLIDING_MIN_60_ROWS = sliding_extremum_rows(60, "min")
SLIDING_MAX_60_ROWS = sliding_extremum_rows(60, "max")
SLIDING_MIN_3600_ROWS = sliding_extremum_rows(3600, "min")
SLIDING_MAX_3600_ROWS = sliding_extremum_rows(3600, "max")

CHUNK_60_AVERAGE_ROWS = """
SELECT machine_id, sensor_type, (position - 1) // 60 AS chunk, avg(value) AS avg_value, count(*) AS reading_count
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, value) AS position
      FROM machine_readings)
GROUP BY machine_id, sensor_type, chunk
"""

MINUTE_BUCKET_AVERAGE_ROWS = """
SELECT machine_id, sensor_type, (epoch_us(ts) // 1000000) // 60 AS window_id, avg(value) AS avg_value
FROM machine_readings GROUP BY ALL
"""

RAW_COLUMNS_WALL_CLOCK = "machine_id, machine_type, location, sensor_type, value, make_timestamp(epoch_us(ts)) AS ts"

ONE_MACHINE_DAY_HISTORY = f"""
SELECT {RAW_COLUMNS_WALL_CLOCK} FROM machine_readings
WHERE machine_id = 'STP-0001' AND epoch_us(ts) >= epoch_us(TIMESTAMPTZ '2026-09-29 00:00:00+00')
  AND epoch_us(ts) < epoch_us(TIMESTAMPTZ '2026-09-30 00:00:00+00')
ORDER BY ts DESC
"""

TEN_LATEST_WINDOWS = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY machine_id, sensor_type ORDER BY window_start DESC) AS INTEGER) AS recency
  FROM ({ONE_MINUTE_TUMBLING_AGGREGATES}))
WHERE recency <= 10
"""

ONE_MACHINE_DAY_WINDOWS = f"""
SELECT * FROM ({AGGREGATE_TABLE_ROWS})
WHERE machine_id = 'STP-0001' AND window_start >= TIMESTAMP '2026-09-29 00:00:00'
  AND window_start < TIMESTAMP '2026-09-30 00:00:00'
ORDER BY window_start DESC
"""

DISTINCT_READINGS = f"SELECT DISTINCT {RAW_COLUMNS_WALL_CLOCK} FROM machine_readings"

CONFLICTING_READINGS = """
SELECT machine_id, sensor_type, make_timestamp(epoch_us(ts)) AS ts, count(*) AS row_count,
       count(DISTINCT value) AS value_count, min(value) AS min_value, max(value) AS max_value
FROM machine_readings GROUP BY machine_id, sensor_type, ts HAVING count(DISTINCT value) >= 2
"""

# Cutoff of the 90-day policy for now = 2026-10-01T00:00:00Z.
_CUTOFF_US = "epoch_us(TIMESTAMPTZ '2026-07-03 00:00:00+00')"

EXPIRED_DAYS = f"""
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS reading_count
FROM machine_readings GROUP BY day HAVING max(epoch_us(ts)) < {_CUTOFF_US}
"""

EXPIRED_READINGS = f"SELECT * FROM machine_readings WHERE epoch_us(ts) < {_CUTOFF_US}"
RETAINED_READINGS = f"SELECT * FROM machine_readings WHERE epoch_us(ts) >= {_CUTOFF_US}"

READINGS_WITH_DAY = "SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM machine_readings"

READINGS_OF_DAY_RANGE = """
SELECT * FROM machine_readings
WHERE CAST(make_timestamp(epoch_us(ts)) AS DATE) BETWEEN DATE '2026-09-28' AND DATE '2026-09-30'
"""

ALL_READINGS = "SELECT * FROM machine_readings"

TOPIC_RECORDS_TEXT = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM sensor_topic
"""

# Message checks of the parser, in order; `reason` is null for accepted records.
DECODED_MESSAGES = r"""
WITH t AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS raw FROM sensor_topic
), j AS (
  SELECT *, CASE WHEN json_valid(raw) THEN json_type(raw) END AS msg_type FROM t
), f AS (
  SELECT *,
    CASE WHEN msg_type = 'OBJECT' THEN json_type(raw, '$.machine_id') END AS id_type,
    CASE WHEN msg_type = 'OBJECT' THEN json_type(raw, '$.sensor_type') END AS sensor_type_type,
    CASE WHEN msg_type = 'OBJECT' THEN json_type(raw, '$.value') END AS value_type,
    CASE WHEN msg_type = 'OBJECT' THEN json_type(raw, '$.timestamp') END AS ts_type,
    CASE WHEN msg_type = 'OBJECT' THEN raw ->> '$.value' END AS value_text,
    CASE WHEN msg_type = 'OBJECT' THEN raw ->> '$.timestamp' END AS ts_text
  FROM j
), v AS (
  SELECT *,
    CASE WHEN value_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
           OR (value_type = 'VARCHAR' AND regexp_full_match(value_text, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'))
         THEN TRY_CAST(value_text AS DOUBLE) END AS num,
    regexp_extract(ts_text, '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$',
                   ['d', 'hm', 's', 'f', 'z']) AS p
  FROM f
), e AS (
  SELECT *,
    CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?')
      THEN TRY_CAST(p.d || ' ' || coalesce(nullif(p.hm, ''), '00:00') || ':' || coalesce(nullif(p.s, ''), '00') || '.'
                    || rpad(left(p.f, 3), 3, '0')
                    || CASE WHEN p.z IN ('', 'Z') THEN '+00:00' ELSE p.z END AS TIMESTAMPTZ) END AS event_time
  FROM v
)
SELECT "partition", "offset", "timestamp", raw, ts_text, ts_type,
  raw ->> '$.machine_id' AS machine_id, raw ->> '$.machine_type' AS machine_type, raw ->> '$.location' AS location,
  raw ->> '$.sensor_type' AS sensor_type, num AS value, epoch_ms(event_time) AS event_ms,
  make_timestamp(epoch_ms(event_time) * 1000) AS ts,
  CASE WHEN raw IS NULL THEN 'tombstone'
       WHEN msg_type IS NULL THEN 'not json'
       WHEN msg_type <> 'OBJECT' THEN 'not a json object'
       WHEN id_type IS DISTINCT FROM 'VARCHAR' THEN 'machine_id missing or not a string'
       WHEN sensor_type_type IS DISTINCT FROM 'VARCHAR' THEN 'sensor_type missing or not a string'
       WHEN num IS NULL THEN 'value missing or not a number'
       WHEN NOT isfinite(num) THEN 'value not finite'
       WHEN ts_type IS DISTINCT FROM 'VARCHAR' THEN 'timestamp missing or not a string'
       WHEN event_time IS NULL THEN 'timestamp not iso-8601'
  END AS reason
FROM e
"""

ACCEPTED_READINGS = f"""
SELECT "partition", "offset", machine_id, machine_type, location, sensor_type, value, ts
FROM ({DECODED_MESSAGES}) WHERE reason IS NULL
"""

REJECTED_RECORDS = f"""
SELECT "partition", "offset", raw, reason FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL
"""

EVENT_TIMES = f"""
SELECT "partition", "offset", ts_text AS timestamp_text, event_ms, ts
FROM ({DECODED_MESSAGES}) WHERE ts_type = 'VARCHAR'
"""

RAW_READINGS_FROM_TOPIC = f"""
SELECT machine_id, machine_type, location, sensor_type, value, ts FROM ({ACCEPTED_READINGS})
"""

TOPIC_TUMBLING_AGGREGATES = f"""
SELECT make_timestamp(b * 60000000) AS window_start, make_timestamp((b + 1) * 60000000) AS window_end,
       machine_id, sensor_type, {_AGG}
FROM (SELECT *, epoch_us(ts) // 60000000 AS b FROM ({ACCEPTED_READINGS}))
GROUP BY b, machine_id, sensor_type
"""

TOPIC_AGGREGATE_TABLE_ROWS = f"""
{TOPIC_TUMBLING_AGGREGATES}
UNION ALL
SELECT make_timestamp(s * 30000000) AS window_start, make_timestamp(s * 30000000 + 60000000) AS window_end,
       machine_id, sensor_type, {_AGG}
FROM (SELECT *, unnest([epoch_us(ts) // 30000000, epoch_us(ts) // 30000000 - 1]) AS s FROM ({ACCEPTED_READINGS}))
GROUP BY s, machine_id, sensor_type
"""

RAW_READINGS_FROM_TOPIC_WITH_DAY = f"""
SELECT *, CAST(ts AS DATE) AS day FROM ({RAW_READINGS_FROM_TOPIC})
"""

LONG_SERIES_SLIDING_ROWS = """
SELECT machine_id, sensor_type, position, make_timestamp(epoch_us(ts)) AS ts, min(value) OVER run AS sliding_min, max(value) OVER run AS sliding_max
FROM (SELECT *, row_number() OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, value) AS position FROM logger_readings)
WINDOW run AS (PARTITION BY machine_id, sensor_type ORDER BY position ROWS BETWEEN 3599 PRECEDING AND CURRENT ROW)
QUALIFY position >= 3600
"""

REPORTING_STRETCHES = """
SELECT machine_id, sensor_type, make_timestamp(epoch_us(min(ts))) AS session_start, make_timestamp(epoch_us(max(ts))) AS session_end,
       count(*) AS reading_count, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       max(CASE WHEN starts THEN gap END) // 1000 AS silent_ms
FROM (SELECT *, sum(starts::int) OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, value ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT *, coalesce(gap >= 60000000, true) AS starts
            FROM (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, value) AS gap FROM logger_readings)))
GROUP BY machine_id, sensor_type, session
"""

READINGS_FAR_FROM_MEAN = """
SELECT machine_id, sensor_type, make_timestamp(epoch_us(ts)) AS ts, value, series_mean, series_sd, (value - series_mean) / series_sd AS score
FROM machine_readings JOIN (
    SELECT machine_id, sensor_type, avg(value) AS series_mean, stddev_samp(value) AS series_sd
    FROM machine_readings WHERE isfinite(value) GROUP BY ALL) USING (machine_id, sensor_type)
WHERE isfinite(value) AND series_sd > 0 AND abs(value - series_mean) > 4 * series_sd
"""

PERIOD_FIGURES = f"""
SELECT level, date_trunc(level, make_timestamp(epoch_us(ts))) AS period_start, machine_id, sensor_type, {_AGG}
FROM machine_readings, (VALUES ('hour'), ('day'), ('month')) AS levels(level)
GROUP BY ALL
"""

MACHINE_STATES = """
WITH seen AS (
  SELECT machine_id, sensor_type, date_trunc('minute', make_timestamp(epoch_us(ts))) AS minute_start,
    max({'ts': make_timestamp(epoch_us(ts)), 'value': value}) AS latest
  FROM machine_readings GROUP BY ALL),
wanted AS (
  SELECT * FROM (SELECT DISTINCT machine_id, minute_start FROM seen) JOIN (SELECT DISTINCT machine_id, sensor_type FROM seen) USING (machine_id))
SELECT w.machine_id, w.minute_start, map_from_entries(list({'k': w.sensor_type, 'v': s.latest.value})) AS latest_values,
  map_from_entries(list({'k': w.sensor_type, 'v': s.latest.ts})) AS latest_times
FROM wanted w ASOF JOIN seen s ON w.machine_id = s.machine_id AND w.sensor_type = s.sensor_type AND w.minute_start >= s.minute_start
GROUP BY ALL
"""
