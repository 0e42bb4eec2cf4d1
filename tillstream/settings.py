"""Deployment settings, read from environment variables. Credentials have no defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tillstream.sources.commits import LANDING_GROUP
from tillstream.sources.topics import DEFAULT_TOPIC
from tillstream.streaming.runner import EVENT_TRIGGER
from tillstream.tables import Database

# Alternative sets of PostgreSQL connection variables. The first set that defines a host takes precedence.
_POSTGRESQL_VARIABLES = (
    ("JDBC_HOST", "JDBC_PORT", "JDBC_DATABASE", "JDBC_USER", "JDBC_PASSWORD"),
    ("DB_HOST", "DB_PORT", "DB_NAME", "DB_USER", "DB_PASSWORD"),
)


@dataclass(frozen=True)
class Settings:
    brokers: str
    topic: str
    consumer_group: str
    event_trigger: str
    checkpoint_root: str | None
    database: Database | None

    @classmethod
    def from_environment(cls, environment: Mapping[str, str]) -> Settings:
        return cls(
            brokers=environment.get("KAFKA_BOOTSTRAP_SERVERS", "localhost:9092"),
            topic=environment.get("KAFKA_TOPIC", DEFAULT_TOPIC),
            consumer_group=environment.get("KAFKA_CONSUMER_GROUP", LANDING_GROUP),
            event_trigger=environment.get("SPARK_BATCH_TRIGGER", EVENT_TRIGGER),
            checkpoint_root=environment.get("SPARK_CHECKPOINT_BASE"),
            database=_database_from_environment(environment),
        )


def _database_from_environment(environment: Mapping[str, str]) -> Database | None:
    """Return the database at ``JDBC_URL``, else PostgreSQL at ``JDBC_HOST`` or ``DB_HOST``, else ``None``."""
    if url := environment.get("JDBC_URL"):
        return Database(
            url, environment.get("JDBC_USER"), environment.get("JDBC_PASSWORD")
        )
    for variable_names in _POSTGRESQL_VARIABLES:
        host, port, database, user, password = map(environment.get, variable_names)
        if host:
            return Database(
                f"jdbc:postgresql://{host}:{port or 5432}/{database or ''}",
                user,
                password,
            )
    return None
