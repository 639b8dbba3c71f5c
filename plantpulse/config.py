"""Job settings taken from the environment.

Broker, topic and database settings come from environment variables so that one
build runs in every deployment. There is deliberately no default password: a
database sink without PLANTPULSE_DB_PASSWORD set refuses to start.
"""

from __future__ import annotations

import os
from dataclasses import dataclass


@dataclass(frozen=True)
class BrokerSettings:
    bootstrap_servers: str | None
    topic: str

    def kafka_options(self) -> dict[str, str]:
        """Options for Spark's Kafka source and sink."""
        if not self.bootstrap_servers:
            raise ValueError("PLANTPULSE_BOOTSTRAP_SERVERS is not set")
        return {"kafka.bootstrap.servers": self.bootstrap_servers}


@dataclass(frozen=True)
class DatabaseSettings:
    url: str | None
    user: str | None
    password: str | None = None
    driver: str | None = None
    raw_table: str = "machine_sensors"
    aggregate_table: str = "sensor_aggregates"

    def jdbc_options(self) -> dict[str, str]:
        """Options for Spark's JDBC source and sink; fails when incomplete."""
        if not self.url:
            raise ValueError("PLANTPULSE_DB_URL is not set")
        if self.user is None:
            raise ValueError("PLANTPULSE_DB_USER is not set")
        if self.password is None:
            raise ValueError("PLANTPULSE_DB_PASSWORD is not set (there is no default)")
        opts = {"url": self.url, "user": self.user, "password": self.password}
        if self.driver:
            opts["driver"] = self.driver
        return opts


DEFAULT_TOPIC = "machine-sensors"


def broker_from_env(env: dict[str, str] | None = None) -> BrokerSettings:
    env = os.environ if env is None else env
    return BrokerSettings(
        bootstrap_servers=env.get("PLANTPULSE_BOOTSTRAP_SERVERS"),
        topic=env.get("PLANTPULSE_TOPIC", DEFAULT_TOPIC),
    )


def database_from_env(env: dict[str, str] | None = None) -> DatabaseSettings:
    env = os.environ if env is None else env
    return DatabaseSettings(
        url=env.get("PLANTPULSE_DB_URL"),
        user=env.get("PLANTPULSE_DB_USER"),
        password=env.get("PLANTPULSE_DB_PASSWORD"),
        driver=env.get("PLANTPULSE_DB_DRIVER"),
        raw_table=env.get("PLANTPULSE_DB_RAW_TABLE", "machine_sensors"),
        aggregate_table=env.get("PLANTPULSE_DB_AGGREGATE_TABLE", "sensor_aggregates"),
    )


def lake_from_env(env: dict[str, str] | None = None) -> str | None:
    """The folder of the lasting tables."""
    return (os.environ if env is None else env).get("PLANTPULSE_LAKE")
