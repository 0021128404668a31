"""Connection settings for a deployment's broker, database and search server, loaded from TOML.

Each section is optional; an omitted server falls back to a folder store. To keep secrets out of the
file, any string value may reference environment variables, as in `password = "${DATABASE_PASSWORD}"`.
"""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Self

from pyspark.sql import SparkSession

from tillstream.sinks.jdbc import JdbcSettings, JdbcStore
from tillstream.sinks.kafka import KafkaSink
from tillstream.sinks.search import SearchSettings, SearchSink
from tillstream.sinks.targets import Targets
from tillstream.sources.kafka import SALES_TOPIC, KafkaSource

SERVERS_SETTING = "spark.tillstream.servers"


@dataclass(frozen=True)
class BrokerSettings:
    """Kafka connection settings. `options` are passed to Spark's connector; `names` overrides topic names."""

    servers: str
    names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source(self, spark: SparkSession) -> KafkaSource:
        return KafkaSource(
            spark, self.servers, self.names.get(SALES_TOPIC, SALES_TOPIC), self.options
        )

    def sink(self) -> KafkaSink:
        return KafkaSink(self.servers, self.names, self.options)


_SECTIONS = {
    "broker": BrokerSettings,
    "database": JdbcSettings,
    "search": SearchSettings,
}


@dataclass(frozen=True)
class Servers:
    broker: BrokerSettings | None = None
    database: JdbcSettings | None = None
    search: SearchSettings | None = None

    @classmethod
    def from_file(cls, path: str | None) -> Self:
        """Load the settings, rejecting unknown keys and unset environment variables. No path means no servers."""
        sections = (
            _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
            if path
            else {}
        )
        if unknown := sections.keys() - _SECTIONS.keys():
            raise ValueError(
                f"{path} has the unknown sections {sorted(unknown)}; known are {list(_SECTIONS)}"
            )
        try:
            return cls(
                **{name: _SECTIONS[name](**values) for name, values in sections.items()}
            )
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error

    @classmethod
    def of_session(cls, spark: SparkSession) -> Self:
        """Load the settings from the file configured in `spark.tillstream.servers`, if set."""
        return cls.from_file(spark.conf.get(SERVERS_SETTING, None))

    def targets(self, spark: SparkSession, folder: str | None = None) -> Targets:
        """Build the targets. `folder` stores rejects and reports, and is the fallback for unconfigured servers."""
        fallbacks = Targets.in_folder(spark, folder)
        return Targets(
            JdbcStore(spark, self.database) if self.database else fallbacks.database,
            SearchSink(self.search) if self.search else fallbacks.search,
            self.broker.sink() if self.broker else fallbacks.topics,
            fallbacks.files,
        )


def _expand_env_vars(value):
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    try:
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )
    except KeyError as error:
        raise ValueError(f"the environment variable {error} is not set") from None
