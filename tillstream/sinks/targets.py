"""Sink protocols and job output targets."""

import logging
from dataclasses import dataclass, fields
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import Table
from tillstream.session import in_parallel, new_shared_path
from tillstream.sinks.folder import FolderStore

log = logging.getLogger(__name__)


class Sink(Protocol):
    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Append or upsert rows according to the table definition, raising on failure.

        A batch replayed after a failure has the same `write_id` and the same rows.
        """


class Index(Sink, Protocol):
    def fill(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Insert only the rows whose key is not already in the table."""


class Store(Sink, Protocol):
    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""

    def replace(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Atomically overwrite the table with `df`, which must not contain duplicate keys."""

    def check(self, table: Table) -> None:
        """Raise if the table exists and its column names, order or types differ from the declared schema."""


@dataclass(frozen=True)
class Targets:
    """The sinks that jobs write to. `files` stores rejected records, archives, reports and models."""

    database: Store
    search: Index
    topics: Sink
    files: FolderStore

    @staticmethod
    def in_folder(spark: SparkSession, root: str | None = None) -> "FolderTargets":
        """Create folder-backed targets under `root`, which defaults to a new shared folder."""
        root = root or new_shared_path(spark)
        log.info("tables are kept in %s", root)
        return FolderTargets(
            *(FolderStore(spark, f"{root}/{target.name}") for target in fields(Targets))
        )


@dataclass(frozen=True)
class FolderTargets(Targets):
    """Folder-backed targets, all of which can be read back."""

    database: FolderStore
    search: FolderStore
    topics: FolderStore


def write_all(write_id: str | None, *writes: tuple[Sink, Table, DataFrame]) -> None:
    """Write to several tables in parallel so that a slow sink does not block the others."""
    spark = writes[0][2].sparkSession
    in_parallel(
        spark, *(partial(sink.write, table, df, write_id) for sink, table, df in writes)
    )
