"""Sinks, settings and the published message format."""

import json
import math

import pytest
from pyspark.sql import functions as F

from plantpulse.config import broker_from_env, database_from_env
from plantpulse.operators import parse
from plantpulse.operators.publish import readings_as_records
from plantpulse.plans import batch
from plantpulse.schemas import AGGREGATE_COLUMNS, RAW_READING
from plantpulse.sinks import tables as T


def test_settings_come_from_the_environment_without_default_password():
    env = {"PLANTPULSE_DB_URL": "jdbc:postgresql://db/x", "PLANTPULSE_DB_USER": "ingest", "PLANTPULSE_TOPIC": "t1"}
    db = database_from_env(env)
    with pytest.raises(ValueError, match="PASSWORD"):
        db.jdbc_options()
    # Made-up credential for the test.
    env["PLANTPULSE_DB_PASSWORD"] = "not-a-real-secret"
    assert database_from_env(env).jdbc_options()["password"] == "not-a-real-secret"
    assert broker_from_env(env).topic == "t1"
    with pytest.raises(ValueError):
        broker_from_env(env).kafka_options()


def test_not_null_violation_fails_and_appends_nothing(spark, odd):
    table = T.create_raw_table(spark, f"{T.new_database(spark)}.machine_sensors")
    good = spark.read.parquet(f"{odd}/machine_readings.parquet").limit(10)
    bad = good.withColumn("value", F.when(F.monotonically_increasing_id() == 3, F.lit(None)).otherwise(F.col("value")))
    with pytest.raises(Exception, match="NOT NULL"):
        T.append_raw(bad, table)
    assert spark.table(table).count() == 0
    T.append_raw(good, table)
    T.append_raw(good, table)
    assert spark.table(table).count() == 20
    assert T.list_tables(spark, table.split(".")[0], include_temporary=False) == ["machine_sensors"]


def test_nan_is_a_value_not_a_null(spark):
    table = T.create_raw_table(spark, f"{T.new_database(spark)}.machine_sensors")
    from datetime import datetime, timezone

    rows = spark.createDataFrame([("M", None, None, "t", float("nan"), datetime(2026, 1, 1, tzinfo=timezone.utc))], RAW_READING)
    T.append_raw(rows, table)
    assert math.isnan(spark.table(table).first().value)


def test_replayed_batch_replaces_its_own_rows(spark, sf001):
    rows = batch.sensor_aggregates_tagged(spark, sf001).drop("window_kind")
    table = T.BatchReplayTable(spark, f"{T.new_database(spark)}.aggregates", T.AGGREGATE_DDL, AGGREGATE_COLUMNS)
    first, second = rows.where("machine_id < 'N'"), rows.where("machine_id >= 'N'")
    table.write_batch(first, 0)
    table.write_batch(second, 1)
    table.write_batch(first, 0)  # replay after a failure
    got = table.read()
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").upper() == "STATIC"
    assert got.count() == rows.count()
    assert got.exceptAll(rows).count() == 0 and rows.exceptAll(got).count() == 0


def test_published_messages_parse_back(spark, odd):
    readings = spark.read.parquet(f"{odd}/machine_readings.parquet")
    records = readings_as_records(readings, "plant-telemetry.readings")
    sample = records.limit(200).collect()
    for r in sample:
        m = json.loads(r.value)
        assert set(m) == {"machine_id", "machine_type", "location", "sensor_type", "value", "timestamp"}
        assert r.key is None and r.topic == "plant-telemetry.readings"
    as_topic = records.select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic",
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = parse.decode_records(as_topic)
    finite = readings.where(~F.isnan("value")).count()
    assert decoded.where("reason IS NULL").count() == finite
    back = decoded.where("reason IS NULL").select("machine_id", "sensor_type", "value", "ts")
    want = readings.where(~F.isnan("value")).select(
        "machine_id", "sensor_type", F.round("value", 2).alias("value"), F.col("ts").cast("timestamp_ntz").alias("ts")
    )
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
