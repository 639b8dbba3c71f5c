"""Streaming jobs: watermark timing on scripted micro-batches, restart from the
checkpoint without loss or repeats, and stream results equal to batch results."""

import json
import os
import tempfile
from collections import Counter
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plantpulse.operators import parse, windows
from plantpulse.plans import batch, streams
from plantpulse.sinks.jdbc import run_of_batch
from plantpulse.streaming import jobs
from tests.conftest import bag

SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def message(ts: str, value: float, machine="M1") -> bytes:
    return json.dumps({"machine_id": machine, "machine_type": "CNC Mill", "location": "Plant A",
                       "sensor_type": "temperature", "value": value, "timestamp": ts}).encode()


class TopicFolder:
    """A topic stored as a folder of parts, one part per micro-batch, with increasing file times, beside a table of a similar name."""

    def __init__(self):
        self.path = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
        self.files = 0
        self.offset = 0
        os.mkdir(os.path.join(self.path, "sensor_topic.parquet"))
        self.add([message("2025-01-01T00:00:02", 1000)], "sensor_topic_old.parquet")
        self.offset = 0

    def add(self, bodies, name=None):
        rows = []
        for b in bodies:
            rows.append({"key": None, "value": b, "topic": "t", "partition": 0, "offset": self.offset,
                         "timestamp": datetime(2025, 1, 1, tzinfo=timezone.utc), "timestampType": 0})
            self.offset += 1
        name = os.path.join(self.path, name or f"sensor_topic.parquet/part-{self.files:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, SCHEMA), name)
        os.utime(name, (1_700_000_000 + self.files * 10, 1_700_000_000 + self.files * 10))
        self.files += 1


def run_aggregates(spark, topic, build):
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    decoded = jobs.decoded_topic_stream(spark, topic.path, max_files_per_trigger=1)
    jobs.drain([jobs.start_aggregate_sink(build(decoded), f"{out}/rows", f"{out}/ckpt")])
    return Counter(
        (r.window_start.strftime("%H:%M:%S"), r.reading_count, round(r.avg_value, 6))
        for r in streams.read_folder(spark, f"{out}/rows", streams.AGGREGATE_FOLDER).collect()
    )


@pytest.fixture(scope="module")
def scripted():
    topic = TopicFolder()
    topic.add([message("2025-01-01T00:00:01", 1), message("2025-01-01T00:01:05", 2)])
    topic.add([message("2025-01-01T00:00:50", 50)])
    topic.add([message("2025-01-01T00:00:55", 99)])
    topic.add([message("2025-01-01T00:03:00", 5)])
    return topic


def test_tumbling_windows_close_on_watermark_and_drop_late_rows(spark, scripted):
    got = run_aggregates(spark, scripted, jobs.tumbling_stream)
    assert got == Counter([("00:00:00", 2, 25.5), ("00:01:00", 1, 2.0)])


def test_hopping_window_keeps_row_late_for_the_other_window(spark, scripted):
    got = run_aggregates(spark, scripted, jobs.hopping_stream)
    # The row at 00:00:55 is too late for [00:00:00, 00:01:00) but not for
    # [00:00:30, 00:01:30); windows holding 00:03:00 stay open.
    assert got == Counter([
        ("23:59:30", 1, 1.0),
        ("00:00:00", 2, 25.5),
        ("00:00:30", 3, round((50 + 2 + 99) / 3, 6)),
        ("00:01:00", 1, 2.0),
    ])


def test_boundary_of_window_close(spark):
    topic = TopicFolder()
    topic.add([message("2025-01-01T00:00:01", 1), message("2025-01-01T00:01:04.999", 2)])
    assert run_aggregates(spark, topic, jobs.tumbling_stream) == Counter()
    topic = TopicFolder()
    topic.add([message("2025-01-01T00:00:01", 1), message("2025-01-01T00:01:05.000", 2)])
    assert run_aggregates(spark, topic, jobs.tumbling_stream) == Counter([("00:00:00", 1, 1.0)])


def test_derived_aggregate_table_equals_plain_union(spark, scripted):
    derived = run_aggregates(spark, scripted, jobs.aggregate_table_stream)
    union = run_aggregates(spark, scripted, jobs.tumbling_stream) + run_aggregates(spark, scripted, jobs.hopping_stream)
    assert derived == union


def test_raw_and_quarantine_resume_without_loss_or_repeats(spark):
    topic = TopicFolder()
    # Made-up records: one truncated JSON body and one tombstone on purpose.
    topic.add([message("2025-01-01T00:00:01", 1), b"{bad", message("2025-01-01T00:00:02", 2)])
    topic.add([message("2025-01-01T00:00:03", 3), None])
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")

    def run():
        decoded = jobs.decoded_topic_stream(spark, topic.path, max_files_per_trigger=1)
        raw = jobs.start_raw_sink(decoded, f"{out}/raw", f"{out}/ckpt/raw")
        q = jobs.start_quarantine_sink(jobs.decoded_topic_stream(spark, topic.path, max_files_per_trigger=1),
                                       f"{out}/quarantine", f"{out}/ckpt/quarantine")
        jobs.drain([raw, q])

    run()
    topic.add([message("2025-01-01T00:00:04", 4), message("2024-12-31T23:00:00", 5)])  # the last one is very late
    run()
    raw = sorted(r.value for r in spark.read.parquet(f"{out}/raw").collect())
    assert raw == [1.0, 2.0, 3.0, 4.0, 5.0]
    bad = sorted((r.offset, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert bad == [(1, parse.NOT_JSON), (4, parse.TOMBSTONE)]


def test_stream_aggregates_equal_batch_on_closed_windows(spark, sf001):
    streamed = streams.stream_tumbling_1m(spark, sf001)
    accepted = parse.decode_records(batch.read_topic(spark, sf001)).where("reason IS NULL")
    final_wm = accepted.select(F.max("ts")).first()[0]
    from datetime import timedelta

    closed = windows.tumbling_aggregates(accepted.select("machine_id", "sensor_type", "value", F.col("event_time").alias("ts")))
    closed = closed.where(F.col("window_end") <= F.lit((final_wm - timedelta(seconds=5)).isoformat(sep=" ")).cast("timestamp_ntz"))
    assert bag(streamed.collect()) == bag(closed.select(*streamed.columns).collect())


def test_stream_folder_jobs_equal_batch(spark, sf001):
    raw = streams.stream_raw_day_folder(spark, sf001)
    assert bag(raw.drop("day").collect()) == bag(batch.raw_readings_from_topic(spark, sf001).collect())
    assert raw.where(F.col("day") != F.to_date("ts")).count() == 0
    assert bag(streams.stream_quarantine_messages(spark, sf001).collect()) == bag(batch.quarantine_rejected_messages(spark, sf001).collect())
    assert bag(streams.publish_readings_stream(spark, sf001).collect()) == bag(batch.publish_readings_json(spark, sf001).collect())


def test_jobs_resume_in_their_work_folder(spark):
    topic, work = TopicFolder(), tempfile.mkdtemp(prefix="work-", dir="/tmp")
    topic.add([message("2025-01-01T00:00:01", 1), b"no json"])
    assert streams.ingest_raw_readings_stream(spark, topic.path, work).count() == 1
    topic.add([message("2025-01-01T00:00:02", 2)])
    again = streams.ingest_raw_readings_stream(spark, topic.path, work)
    assert sorted(r.value for r in again.collect()) == [1, 2]


def test_batches_are_told_apart_by_stream(spark):
    """Database rows are replaced by (stream, batch): the stream's id lasts as long as its checkpoint."""
    topic, seen = TopicFolder(), []
    old, new = (tempfile.mkdtemp(prefix="ckpt-", dir="/tmp") for _ in range(2))
    for checkpoint in (old, old, new):
        topic.add([message("2025-01-01T00:00:01", 1)])
        rows = jobs.decoded_topic_stream(spark, topic.path).writeStream.trigger(availableNow=True)
        query = rows.foreachBatch(lambda b, i: seen.append((run_of_batch(b), i))).option("checkpointLocation", checkpoint).start()
        jobs.drain([query])
    assert [i for _, i in seen] == [0, 1, 0]
    assert seen[0][0] == seen[1][0] != seen[2][0]
