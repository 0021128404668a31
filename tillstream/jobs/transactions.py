"""Load sales into the relational transaction table and the search index.

Each target deduplicates transactions by arrival order rather than batch order, so the result
does not depend on micro-batch boundaries or the number of restarts.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import (
    MONEY_OVERFLOW,
    NO_ID,
    filter_valid,
    rejected,
    validate_messages,
)
from tillstream.operators.project import to_relational_rows, with_default_arrival
from tillstream.schemas import (
    TRANSACTION_INDEX,
    TRANSACTION_TABLE,
    KeepPolicy,
    Table,
    reject_table,
)
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import (
    INDEXED_TRANSACTIONS,
    MESSAGES,
    STORED_TRANSACTIONS,
    read_recorded,
)
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream

MERGED_TABLE = replace(TRANSACTION_TABLE, keep=KeepPolicy.LAST_ARRIVAL)
TRANSACTION_REJECTS = reject_table("transaction_rejects")
MERGE_REJECTS = reject_table("table_merge_rejects")
UPSERT_REJECTS = reject_table("index_upsert_rejects")


def start_transaction_job(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Keep each transaction's first message in the table and its last in the index.

    The topic is read and decoded once for both targets. A sale whose monetary values overflow
    the table's columns is recorded as a reject, but is still written to the index.
    """

    def write_batch(batch: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (
                targets.database,
                TRANSACTION_TABLE,
                to_relational_rows(filter_valid(batch)),
            ),
            (
                targets.search,
                TRANSACTION_INDEX,
                batch.filter(f"reason IS NULL OR reason = '{MONEY_OVERFLOW}'"),
            ),
            (targets.files, TRANSACTION_REJECTS, rejected(batch)),
        )

    return start_stream(
        count_rejects(
            validate_messages(source.stream(consumer), NO_ID, MONEY_OVERFLOW)
        ),
        consumer,
        write_batch,
    )


def start_table_merge(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Merge sales into the table by transaction ID, so that a correction replaces the whole stored row."""

    def merge_batch(batch: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (targets.database, MERGED_TABLE, to_relational_rows(filter_valid(batch))),
            (targets.files, MERGE_REJECTS, rejected(batch)),
        )

    return start_stream(
        count_rejects(
            validate_messages(source.stream(consumer), NO_ID, MONEY_OVERFLOW)
        ),
        consumer,
        merge_batch,
    )


def start_index_upsert(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Upsert sales unchanged into the search index by transaction ID, keeping the latest arrival."""

    def upsert_batch(batch: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (targets.search, TRANSACTION_INDEX, filter_valid(batch)),
            (targets.files, UPSERT_REJECTS, rejected(batch)),
        )

    return start_stream(
        count_rejects(validate_messages(source.stream(consumer), NO_ID)),
        consumer,
        upsert_batch,
    )


def merge_outcomes(store: FolderStore, table: Table, before_df: DataFrame) -> DataFrame:
    """Return the rows of a merged table, labelled 'inserted', 'replaced' or 'kept' relative to `before_df`."""
    existing_keys = before_df.select(*table.key, F.lit(True).alias("known"))
    outcome = (
        F.when(F.isnull("known"), "inserted")
        .when(F.isnull("arrived_at"), "kept")
        .otherwise("replaced")
    )
    merged = store.read_with_origin(table).join(existing_keys, list(table.key), "left")
    return merged.select(*table.columns, outcome.alias("outcome"))


def transaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded topic into an empty table and index, and return the rows of both."""
    targets = run_backlog(
        start_transaction_job, spark, data_dir, MESSAGES, in_batches=True
    )
    index_df = targets.search.read(TRANSACTION_INDEX).selectExpr(
        "'index' AS target", "*"
    )
    table_df = targets.database.read(TRANSACTION_TABLE).selectExpr(
        "'table' AS target", "*"
    )
    return index_df.unionByName(table_df, allowMissingColumns=True)


def transaction_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the recorded topic into a copy of the stored table, and return each row with its outcome."""
    stored = read_recorded(spark, data_dir, STORED_TRANSACTIONS)
    targets = Targets.in_folder(spark)
    targets.database.replace(MERGED_TABLE, with_default_arrival(stored))
    run_backlog(start_table_merge, spark, data_dir, MESSAGES, targets, in_batches=True)
    return merge_outcomes(targets.database, MERGED_TABLE, stored)


def search_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recorded topic into a copy of the stored index, and return each row with its outcome."""
    indexed = read_recorded(spark, data_dir, INDEXED_TRANSACTIONS)
    targets = Targets.in_folder(spark)
    targets.search.replace(TRANSACTION_INDEX, with_default_arrival(indexed))
    run_backlog(start_index_upsert, spark, data_dir, MESSAGES, targets, in_batches=True)
    return merge_outcomes(targets.search, TRANSACTION_INDEX, indexed)
