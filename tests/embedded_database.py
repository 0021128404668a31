"""Embedded Derby database for the JDBC tests. Derby ships with Spark and runs in its JVM, so it needs no port."""

import uuid

from tillstream.sinks.jdbc import POSTGRES_TYPES, JdbcSettings


def embedded_database_settings(**overrides) -> JdbcSettings:
    return JdbcSettings(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        driver="org.apache.derby.jdbc.EmbeddedDriver",
        retry_wait_seconds=0,
        column_types=POSTGRES_TYPES | {"string": "VARCHAR(32672)"},
        **{"connections": 2, "retries": 1} | overrides,
    )
