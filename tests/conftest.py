import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["sensor_topic", "machine_readings", "value_series", "timed_series", "logger_readings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="plantpulse-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("plantpulse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return folder("odd")


def duck_for(path: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_df, duck_rows, columns=None):
    cols = columns or spark_df.columns
    got = bag(spark_df.select(*cols).collect())
    want = bag(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
