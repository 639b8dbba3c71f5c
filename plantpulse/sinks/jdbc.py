"""Database tables over JDBC.

Settings (url, user, password, driver) come from the environment; see
`plantpulse.config.database_from_env`. The database driver jar is supplied at
deploy time (`--jars` / `spark.jars.packages`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import DatabaseSettings
from plantpulse.schemas import NOT_NULL_RAW_COLUMNS, RAW_COLUMNS
from plantpulse.sinks.tables import enforce_not_null


def append_raw_jdbc(readings: DataFrame, settings: DatabaseSettings, batch_size: int = 10_000) -> None:
    """Append raw readings to the database raw table; a NOT NULL violation fails the batch.

    Each write task inserts its partition's rows over its own connection.
    """
    rows = enforce_not_null(readings.select(*RAW_COLUMNS), NOT_NULL_RAW_COLUMNS)
    (
        rows.write.format("jdbc")
        .options(**settings.jdbc_options())
        .option("dbtable", settings.raw_table)
        .option("batchsize", str(batch_size))
        .mode("append")
        .save()
    )


def batch_columns_ddl(table: str) -> list[str]:
    """Statements that add to a database table what `replace_batch_jdbc` needs."""
    name = table.replace(".", "_")
    return [
        f"ALTER TABLE {table} ADD COLUMN run_id VARCHAR(64)",
        f"ALTER TABLE {table} ADD COLUMN batch_id BIGINT",
        f"CREATE INDEX {name}_batch ON {table} (run_id, batch_id)",
    ]


def run_of_batch(batch: DataFrame) -> str:
    """The id of the stream that a micro-batch belongs to.

    It is stored in the stream's checkpoint: a restarted stream keeps it, a
    stream with a new checkpoint, whose batches count from 0 again, has another.
    """
    run = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not run:
        raise ValueError("not called for a micro-batch of a stream")
    return run


def replace_batch_jdbc(rows: DataFrame, settings: DatabaseSettings, table: str, run_id: str, batch_id: int) -> None:
    """Append one streaming batch so that a replayed batch replaces its own rows.

    The table carries the extra columns of `batch_columns_ddl`. Before the
    append, rows of this batch of this run are deleted in one statement issued
    from the driver, so a replay after a failure ends in the same contents.
    """
    opts = settings.jdbc_options()
    jvm = rows.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    props.setProperty("user", opts["user"])
    props.setProperty("password", opts["password"])
    if "driver" in opts:
        jvm.java.lang.Class.forName(opts["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(opts["url"], props)
    try:
        stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE run_id = ? AND batch_id = ?")
        stmt.setString(1, run_id)
        stmt.setLong(2, batch_id)
        stmt.executeUpdate()
        stmt.close()
    finally:
        conn.close()
    (
        rows.withColumns({"run_id": F.lit(run_id), "batch_id": F.lit(batch_id).cast("long")})
        .write.format("jdbc")
        .options(**opts)
        .option("dbtable", table)
        .mode("append")
        .save()
    )
