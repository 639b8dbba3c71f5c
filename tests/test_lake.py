"""Lasting tables: streams append each batch once, and jobs that delete, correct or merge leave the rest as it was."""

import os
import tempfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import corrections, parse, windows
from plantpulse.operators.compaction import machine_days, merge_closed_days
from plantpulse.plans import batch, streams
from plantpulse.schemas import AGGREGATE_COLUMNS, RAW_COLUMNS
from plantpulse.sinks.lake import BatchAppender, database_name, keep_where, open_lake, raw_rows, settle
from plantpulse.streaming import jobs
from tests.conftest import bag
from tests.test_streaming import TopicFolder, message


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="lake-", dir="/tmp")


def rows(spark, table, columns):
    spark.catalog.refreshTable(table)
    return bag(spark.table(table).select(*columns).collect())


def ingest(spark, topic, work, **limits):
    lake = open_lake(spark, f"{work}/tables")
    jobs.drain(jobs.start_lake_ingest(spark, lake, f"{work}/progress", topic.path, **limits))
    return lake


def values(spark, lake):
    return sorted(r.value for r in spark.table(lake.raw).collect())


def test_unfinished_batches_are_cleared_and_finished_ones_skipped(spark, work):
    lake = open_lake(spark, work)
    reading = lambda value, day: spark.createDataFrame([("M1", None, None, "t", value, f"2025-01-0{day} 10:00:00")], "machine_id string, machine_type string, location string, sensor_type string, value double, ts string").withColumn("ts", F.to_timestamp("ts"))
    nothing = spark.table(lake.quarantine).limit(0)
    appender = BatchAppender(lake, "records")
    appender.append(0, raw_rows(reading(1.0, 1), 0), nothing)
    appender.append(1, raw_rows(reading(2.0, 1), 1), nothing)
    raw_rows(reading(3.0, 1).union(reading(3.0, 2)), 2).write.insertInto(lake.raw)  # a crash after the rows, before the note
    again = BatchAppender(lake, "records")
    again.append(1, raw_rows(reading(2.0, 1), 1), nothing)
    assert values(spark, lake) == [1.0, 2.0]
    again.append(2, raw_rows(reading(3.0, 1), 2), nothing)
    assert values(spark, lake) == [1.0, 2.0, 3.0]
    raw_rows(reading(4.0, 3), 3).write.insertInto(lake.raw)
    settle(lake)
    assert values(spark, lake) == [1.0, 2.0, 3.0]
    keep_where(spark, lake.raw, date(2025, 1, 1), F.col("value") > 1)
    assert values(spark, lake) == [2.0, 3.0]


def test_removed_readings_stay_away_when_the_stream_resumes(spark, work):
    topic = TopicFolder()
    # Made-up records, one of them truncated on purpose.
    topic.add([message("2025-01-01T00:00:01", 1), message("2025-01-02T11:00:00", 2), message("2025-01-02T13:00:00", 3), b"{bad"])
    now = "2025-04-02T12:00:00Z"
    assert [r.value for r in streams.ingest_retention_job(spark, topic.path, now, work).collect()] == [3.0]
    lake = open_lake(spark, f"{work}/tables")
    windows_before, rejected = spark.table(lake.aggregates).count(), spark.table(lake.quarantine).count()
    assert rejected == 1 and windows_before > 0
    assert streams.ingest_retention_job(spark, topic.path, now, work).count() == 1
    topic.add([message("2025-01-02T12:00:00", 4), message("2025-01-05T00:00:00", 5), message("2024-12-01T00:00:00", 6)])
    assert sorted(r.value for r in streams.ingest_retention_job(spark, topic.path, now, work).collect()) == [3.0, 4.0, 5.0]
    assert spark.table(lake.quarantine).count() == 1 and spark.table(lake.aggregates).count() >= windows_before


def test_late_windows_are_completed_once(spark, work):
    topic = TopicFolder()
    topic.add([message("2025-01-01T00:00:01", 1), message("2025-01-01T00:01:05", 2)])
    topic.add([message("2025-01-01T00:10:00", 3)])
    topic.add([message("2025-01-01T00:00:55", 99), message("2025-01-01T00:05:00", 7, "M2"), message("2025-01-01T00:20:00", 5)])
    found = streams.late_window_corrections(spark, topic.path, work)
    got = {(r.window_kind[0], r.window_start.strftime("%M:%S"), r.machine_id): (r.avg_value, r.reading_count, r.late_count) for r in found.collect()}
    assert got == {
        ("t", "00:00", "M1"): (50.0, 2, 1), ("h", "00:00", "M1"): (50.0, 2, 1), ("h", "00:30", "M1"): (50.5, 2, 1),
        ("t", "05:00", "M2"): (7.0, 1, 1), ("h", "05:00", "M2"): (7.0, 1, 1), ("h", "04:30", "M2"): (7.0, 1, 1),
    }
    lake = open_lake(spark, f"{work}/tables")
    accepted = spark.read.parquet(f"{work}/progress/decoded").select("machine_id", "sensor_type", "value", F.col("event_time").alias("ts"))
    whole = windows.aggregate_table_rows(accepted).where("window_end <= timestamp_ntz'2025-01-01T00:19:55'")
    assert rows(spark, lake.aggregates, AGGREGATE_COLUMNS) == bag(whole.select(*AGGREGATE_COLUMNS).collect())
    assert corrections.correct_aggregates(found, lake) == 0
    assert bag(streams.late_window_corrections(spark, topic.path, work).collect()) == bag(found.collect())


def test_corrections_cover_all_late_readings(spark, sf001):
    late = Counter((r.window_kind, r.window_start, r.machine_id, r.sensor_type) for r in batch.late_readings(spark, sf001).collect())
    found = streams.late_window_corrections(spark, sf001).collect()
    assert late and {(r.window_kind, r.window_start, r.machine_id, r.sensor_type): r.late_count for r in found} == late
    assert all(r.reading_count >= r.late_count for r in found)


def test_places_of_readings_add_up(spark, work):
    topic = TopicFolder()
    for bodies in ([("00:00:01", 1), ("00:01:05", 2)], [("00:10:00", 3)], [("00:00:55", 99), ("00:10:20", 5)]):
        topic.add([message(f"2025-01-01T{ts}", v) for ts, v in bodies])
        found = streams.readings_missing_from_aggregates(spark, topic.path, work)  # a stop and a restart after each part
    got = {r.window_kind: tuple(r)[2:] for r in found.collect()}
    assert got == {"tumbling": (5, 2, 2, 1), "hopping": (10, 4, 4, 2)}


def test_merging_keeps_rows_and_is_done_once(spark, work):
    topic = TopicFolder()
    for k in range(4):
        topic.add([message(f"2025-01-0{day}T0{k}:00:00", 10 * day + k, machine) for day in (1, 2, 3) for machine in ("M1", "M2")])
    lake = ingest(spark, topic, work, max_files_per_trigger=1)
    before = rows(spark, lake.raw, RAW_COLUMNS)
    files = lambda: {(r.day.day, r.machine_id): r.file_count for r in machine_days(lake).collect()}
    assert set(files().values()) == {4}
    assert merge_closed_days(lake) == 2
    assert files() == {(1, "M1"): 1, (1, "M2"): 1, (2, "M1"): 1, (2, "M2"): 1, (3, "M1"): 4, (3, "M2"): 4}
    assert merge_closed_days(lake) == 0 and rows(spark, lake.raw, RAW_COLUMNS) == before
    topic.add([message("2025-01-01T09:00:00", 99)])  # late for its day
    ingest(spark, topic, work)
    assert merge_closed_days(lake, target_bytes=1) == 1  # more pieces than rows
    assert sum(rows(spark, lake.raw, RAW_COLUMNS).values()) == 25


def test_more_files_make_larger_batches(spark, work):
    topic = TopicFolder()
    for k in range(12):
        topic.add([message(f"2025-01-0{1 + k // 6}T0{k % 6}:00:00", k)])
    got = {r.day.day: (r.reading_count, r.file_count) for r in streams.compact_raw_days(spark, topic.path, work).collect()}
    assert got[1] == (6, 1) and got[2][0] == 6 and got[2][1] > 1
    batches = [name for name in os.listdir(f"{work}/progress/landing/commits") if name.isdigit()]
    assert len(batches) == 6


def test_days_of_several_files_are_merged(spark, work):
    topic = TopicFolder()
    topic.add([message(f"2025-01-0{day}T00:00:{i:02d}", i, f"M{i % 5}") for day in (1, 2, 3) for i in range(50)])
    lake = ingest(spark, topic, work)
    before = rows(spark, lake.raw, RAW_COLUMNS)
    assert merge_closed_days(lake, target_bytes=800) == 2
    assert rows(spark, lake.raw, RAW_COLUMNS) == before
    assert max(r.file_count for r in machine_days(lake).collect()) <= 2


def test_backfill_leaves_the_same_contents_for_a_new_process(spark, sf001, work):
    counts = batch.backfill_persistent_tables(spark, sf001, work)
    first = bag(counts.collect())
    decoded = parse.decode_records(batch.read_topic(spark, sf001))
    assert sum(r.row_count for r in counts.collect() if r.table_kind != "aggregate") == decoded.count()
    spark.sql(f"DROP DATABASE {database_name(work)} CASCADE")  # as if the session's catalog had ended
    lake = open_lake(spark, work)
    assert rows(spark, lake.raw, ["machine_id", "value"]) == bag(decoded.where("reason is null").select("machine_id", "value").collect())
    assert bag(batch.backfill_persistent_tables(spark, sf001, work).collect()) == first
    small = sf001.replace("sf0.01", "sf0.001")
    assert bag(batch.backfill_persistent_tables(spark, small, work).collect()) != first
    assert bag(batch.backfill_persistent_tables(spark, sf001, work).collect()) == first
    with pytest.raises(ValueError, match="is a table at"):
        open_lake(spark, f"{work}/elsewhere", database_name(work))
