"""Recorded tables in a data directory, each stored as a Parquet file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import (
    ARRIVAL,
    CATEGORY_WINDOWS,
    FIELDS,
    OVERALL_WINDOWS,
    PAYLOAD_FIELDS,
    RELATIONAL_FIELDS,
    TIME,
    Table,
)
from tillstream.sources.folder import FolderSource

MESSAGES = Table("topic_messages", {**ARRIVAL, **PAYLOAD_FIELDS})
ARCHIVE = Table(
    "topic_archive",
    {"log_offset": "bigint", "log_partition": "bigint", "arrived_at": TIME, **FIELDS},
)
OFFSET_COMMITS = Table(
    "offset_commits",
    {
        "consumer_group": "string",
        "log_partition": "bigint",
        "next_offset": "bigint",
        "committed_at": TIME,
    },
)
STORED_TRANSACTIONS = Table("stored_transactions", RELATIONAL_FIELDS)
INDEXED_TRANSACTIONS = Table("indexed_transactions", FIELDS)
STORED_CATEGORY_WINDOWS = Table("stored_category_windows", CATEGORY_WINDOWS.columns)
STORED_OVERALL_WINDOWS = Table("stored_overall_windows", OVERALL_WINDOWS.columns)


def recorded_source(spark: SparkSession, data_dir: str, table: Table) -> FolderSource:
    return FolderSource(spark, f"{data_dir}/{table.name}.parquet", table)


def read_recorded(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return recorded_source(spark, data_dir, table).read()
