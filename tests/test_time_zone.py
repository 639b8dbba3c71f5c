"""Results do not depend on the session time zone."""

import pytest

from plantpulse.operators.publish import readings_as_records
from plantpulse.plans import batch
from tests.conftest import bag

JOBS = [
    batch.tumbling_1m_aggregates,
    batch.sensor_aggregates_tagged,
    batch.parse_sensor_messages,
    batch.normalize_event_time,
    batch.expired_day_partitions,
    batch.bucket_average_rows,
    batch.publish_readings_json,
    batch.sql_view_aggregates,
    batch.late_readings,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_zone(spark, odd, job):
    utc = bag(job(spark, odd).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = bag(job(spark, odd).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_published_time_inside_a_clock_change(spark):
    reading = spark.sql("SELECT 'M1' AS machine_id, 't' AS machine_type, 'p' AS location, 's' AS sensor_type, 1D AS value, timestamp'2026-03-08T02:30:00Z' AS ts")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert '"timestamp":"2026-03-08T02:30:00.000"' in readings_as_records(reading, "t").first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
