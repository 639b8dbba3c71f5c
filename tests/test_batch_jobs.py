"""Jobs over the raw readings table against the reference SQL, on the regular
and the odd tables (nulls, NaN, repeated rows and keys)."""

import pytest

from plantpulse import session
from plantpulse.plans import batch, batch_sql
from tests.conftest import assert_same_bag, duck_for, folder

CASES = [
    (batch.tumbling_1m_aggregates, batch_sql.ONE_MINUTE_TUMBLING_AGGREGATES),
    (batch.hopping_1m_30s_aggregates, batch_sql.ONE_MINUTE_HOPPING_AGGREGATES),
    (batch.sensor_aggregates, batch_sql.AGGREGATE_TABLE_ROWS),
    (batch.sensor_aggregates_tagged, batch_sql.AGGREGATE_TABLE_ROWS_TAGGED),
    (batch.aggregate_table_append_replay, batch_sql.AGGREGATE_TABLE_ROWS),
    (batch.sliding_min_rows, batch_sql.SLIDING_MIN_60_ROWS),
    (batch.sliding_max_rows, batch_sql.SLIDING_MAX_60_ROWS),
    (batch.sliding_rows_long_series, batch_sql.LONG_SERIES_SLIDING_ROWS),
    (batch.reporting_sessions, batch_sql.REPORTING_STRETCHES),
    (batch.machine_state_history, batch_sql.MACHINE_STATES),
    (batch.outlier_readings, batch_sql.READINGS_FAR_FROM_MEAN),
    (batch.aggregate_table_rollup, batch_sql.PERIOD_FIGURES),
    (batch.chunk_average_rows, batch_sql.CHUNK_60_AVERAGE_ROWS),
    (batch.bucket_average_rows, batch_sql.MINUTE_BUCKET_AVERAGE_ROWS),
    (batch.machine_reading_history, batch_sql.ONE_MACHINE_DAY_HISTORY),
    (batch.latest_windows_per_sensor, batch_sql.TEN_LATEST_WINDOWS),
    (batch.machine_window_history, batch_sql.ONE_MACHINE_DAY_WINDOWS),
    (batch.distinct_raw_readings, batch_sql.DISTINCT_READINGS),
    (batch.conflicting_raw_readings, batch_sql.CONFLICTING_READINGS),
    (batch.expired_day_partitions, batch_sql.EXPIRED_DAYS),
    (batch.retention_expired, batch_sql.EXPIRED_READINGS),
    (batch.retention_purge, batch_sql.RETAINED_READINGS),
    (batch.raw_readings_day_layout, batch_sql.READINGS_WITH_DAY),
    (batch.raw_readings_day_range, batch_sql.READINGS_OF_DAY_RANGE),
    (batch.raw_table_append, batch_sql.ALL_READINGS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, scale, job, sql):
    path = folder(scale)
    assert_same_bag(job(spark, path), duck_for(path).execute(sql).fetchall())


def test_history_is_newest_first(spark, odd):
    rows = batch.machine_reading_history(spark, odd, "STP-0001", "2026-06-01T00:00:00", "2026-10-02T00:00:00").collect()
    assert rows and all(a.ts >= b.ts for a, b in zip(rows, rows[1:]))
    assert batch.machine_reading_history(spark, odd, "STP-0001", "2026-09-30", "2026-09-29").count() == 0


def test_latest_reading_takes_one_row_at_the_latest_time(spark, odd):
    got = batch.latest_reading_per_sensor(spark, odd).collect()
    con = duck_for(odd)
    want = {
        (m, s): (ts, n)
        for m, s, ts, n in con.execute(
            "SELECT machine_id, sensor_type, make_timestamp(max(epoch_us(ts))), count(*) FROM machine_readings GROUP BY ALL"
        ).fetchall()
    }
    rows_at = {}
    for m, mt, loc, s, v, ts in con.execute(
        "SELECT machine_id, machine_type, location, sensor_type, value, make_timestamp(epoch_us(ts)) FROM machine_readings"
    ).fetchall():
        rows_at.setdefault((m, s, ts), set()).add((repr(v), mt, loc))
    assert len(got) == len(want)
    for r in got:
        assert want[(r.machine_id, r.sensor_type)] == (r.ts, r.reading_count)
        assert (repr(r.value), r.machine_type, r.location) in rows_at[(r.machine_id, r.sensor_type, r.ts)]


def test_retention_purge_and_expired_split_the_input(spark, odd):
    kept = batch.retention_purge(spark, odd)
    gone = batch.retention_expired(spark, odd)
    total = spark.read.parquet(f"{odd}/machine_readings.parquet")
    assert kept.count() + gone.count() == total.count()
    assert kept.unionAll(gone).exceptAll(total).count() == 0


def test_landing_keeps_the_text_of_rejected_records_only(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda spark: str(tmp_path))
    landed = batch.raw_readings_from_topic(spark, sf001).count()
    (decoded,) = tmp_path.glob("decoded-topic-*")
    assert not list(decoded.glob("*="))  # a layout by outcome would sort all records
    records = spark.read.parquet(str(decoded))
    assert records.where("reason is null").count() == landed
    assert records.where("reason is null and raw is not null").count() == 0 < records.where("raw is not null").count()
