"""The command line: ingest runs to completion and resumes; backfill, retention and merging work on the same lasting tables."""

import os
import tempfile

import pytest

from plantpulse.__main__ import main
from plantpulse.sinks.lake import open_lake
from tests.conftest import folder


def test_ingest_drains_and_resumes(spark):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    path = folder("sf0.001")
    assert main(["ingest", "--topic-folder", path, "--out", out]) == 0
    raw = spark.read.parquet(os.path.join(out, "raw")).count()
    assert raw > 0
    assert main(["ingest", "--topic-folder", path, "--out", out]) == 0
    assert spark.read.parquet(os.path.join(out, "raw")).count() == raw
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_commands_work_on_one_lake(spark):
    lake, topic = tempfile.mkdtemp(prefix="lake-", dir="/tmp"), folder("sf0.001")
    assert main(["backfill", "--topic-folder", topic, "--lake", lake]) == 0
    tables = open_lake(spark, lake)
    raw = spark.table(tables.raw)
    before, windows = raw.count(), spark.table(tables.aggregates).count()
    # late on a day with readings, so that the day is cut and not dropped
    kept = raw.where("ts >= timestamp'2026-09-28T15:30:00Z'").count()
    assert 0 < kept < before
    assert main(["retention", "--lake", lake, "--now", "2026-12-27T15:30:00Z"]) == 0
    assert spark.table(tables.raw).count() == kept
    assert spark.table(tables.aggregates).count() == windows > 0
    # a second backfill brings back what the topic gives, once
    assert main(["backfill", "--topic-folder", topic, "--lake", lake]) == 0
    assert (spark.table(tables.raw).count(), spark.table(tables.aggregates).count()) == (before, windows)
    assert main(["compact", "--lake", lake]) == 0
    with pytest.raises(SystemExit):
        main(["compact"])


def test_ingest_into_a_lake_resumes(spark):
    lake, topic = tempfile.mkdtemp(prefix="lake-", dir="/tmp"), folder("sf0.001")
    counts = []
    for _ in range(2):
        assert main(["ingest", "--topic-folder", topic, "--lake", lake]) == 0
        counts.append([spark.table(t).count() for t in open_lake(spark, lake).tables.values()])
    assert counts[0] == counts[1] and all(counts[0])
