"""JDBC connections and SQL dialects for PostgreSQL and Derby."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillstream.session import is_local

SCRATCH_DATABASE_SETTING = "spark.tillstream.scratchDatabase.url"

# SQLSTATE codes for conflicts with a concurrent writer: unique violation, deadlock and lock timeout.
_WRITE_CONFLICT_SQLSTATES = ("23505", "40001", "40P01", "40XL1")


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL and capabilities. ``types`` maps Spark type names to SQL types where they differ."""

    jdbc_class: str
    types: Mapping[str, str]
    uuid: str
    staged_nullable_text: str
    now: str
    has_on_conflict: bool = False
    stores_nul_characters: bool = True
    longest_text: int | None = None


DIALECTS = {
    "postgresql": Dialect(
        "org.postgresql.Driver",
        {
            "string": "TEXT",
            "binary": "BYTEA",
            "timestamp": "TIMESTAMPTZ",
            "double": "DOUBLE PRECISION",
        },
        uuid="UUID",
        staged_nullable_text="TEXT",
        now="NOW()",
        has_on_conflict=True,
        stores_nul_characters=False,
    ),
    # Spark sends null strings to Derby as CLOBs, which a VARCHAR column rejects.
    "derby": Dialect(
        "org.apache.derby.iapi.jdbc.AutoloadedDriver",
        {"string": "VARCHAR(32672)", "binary": "BLOB"},
        uuid="VARCHAR(36)",
        staged_nullable_text="CLOB",
        now="CURRENT_TIMESTAMP",
        longest_text=32_672,
    ),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` is the maximum number of concurrent connections per read or write."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> Dialect:
        for name, dialect in DIALECTS.items():
            if self.url.startswith(f"jdbc:{name}:"):
                return dialect
        raise ValueError(
            f"The JDBC URL must name one of these databases: {', '.join(DIALECTS)}"
        )

    @property
    def login(self) -> dict[str, str]:
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    @property
    def properties(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer."""
        return {
            "driver": self.dialect.jdbc_class,
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.login,
        }

    def has_table(self, spark: SparkSession, name: str) -> bool:
        with self._transaction(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name.lower()
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def execute(
        self, spark: SparkSession, statements: Sequence[str], retries: int = 0
    ) -> list[int]:
        """Execute statements in one transaction and return the number of rows affected by each.

        A transaction that conflicts with a concurrent writer is retried up to ``retries`` times.
        """
        try:
            with self._transaction(spark) as connection, closing(
                connection.createStatement()
            ) as jdbc_statement:
                return [
                    jdbc_statement.executeLargeUpdate(statement)
                    for statement in statements
                ]
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_exception = is_instance_of(
                spark.sparkContext._gateway, cause, "java.sql.SQLException"
            )
            if not (
                retries
                and is_sql_exception
                and cause.getSQLState() in _WRITE_CONFLICT_SQLSTATES
            ):
                raise
        return self.execute(spark, statements, retries - 1)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a connection, committing on success and rolling back on error."""
        credentials = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.login.items():
            credentials.setProperty(name, value)
        with closing(
            getattr(spark._jvm, self.dialect.jdbc_class)().connect(
                self.url, credentials
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def scratch_database(spark: SparkSession) -> Database:
    """Return the database for trial runs: the one configured on the session, or else a new in-memory Derby database.

    An in-memory database is not shared with executors in other processes, so a cluster must configure a URL.
    """
    if url := spark.conf.get(SCRATCH_DATABASE_SETTING, None):
        return Database(url)
    if not is_local(spark):
        raise ValueError(
            f"Set {SCRATCH_DATABASE_SETTING} to a database that every executor can reach"
        )
    # Prevent Derby from creating a log file in the working directory.
    system_properties = getattr(spark._jvm, "java.lang.System").getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(f"jdbc:derby:memory:{uuid4().hex};create=true")
