"""JDBC connection settings for relational databases."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

JDBC_URL_CONF_KEY = "spark.bankweave.jdbc.url"
JDBC_CREDENTIAL_CONF_KEYS = {
    "user": "spark.bankweave.jdbc.user",
    "password": "spark.bankweave.jdbc.password",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and additional options for Spark's JDBC source, such as ``user`` and ``password``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table_options(self, table: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": table}


def get_database(spark: SparkSession, url: str) -> Database:
    """Return the database at ``url``, with credentials from the Spark session config."""
    credentials = {
        option: spark.conf.get(conf_key, None)
        for option, conf_key in JDBC_CREDENTIAL_CONF_KEYS.items()
    }
    return Database(
        url, {option: value for option, value in credentials.items() if value}
    )


def resolve_jdbc_table(spark: SparkSession, location: str) -> tuple[Database, str]:
    """Parse ``jdbc:<url>#<table>`` into a database and a table name."""
    url, _, table = location.rpartition("#")
    if not (url and table):
        raise ValueError("a database table is written as jdbc:<url>#<table>")
    return get_database(spark, url), table


def get_working_database(spark: SparkSession) -> Database:
    """Return the database configured in the session, falling back to an in-memory one visible only to this process."""
    if url := spark.conf.get(JDBC_URL_CONF_KEY, None):
        return get_database(spark, url)
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"executors cannot reach an in-process database; set {JDBC_URL_CONF_KEY}"
        )
    # Prevent embedded Derby from writing a log file to the working directory.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database("jdbc:derby:memory:bankweave;create=true")


def generate_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
