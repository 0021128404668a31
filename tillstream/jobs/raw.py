"""Append every complete message as received to a raw table with no primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.printing import format_record_lines
from tillstream.operators.decode import (
    MISSING_FIELD,
    filter_valid,
    rejected,
    validate_messages,
)
from tillstream.operators.project import SNAKE_CASE_FIELDS, to_snake_case_rows
from tillstream.schemas import Table, reject_table
from tillstream.sinks.console import PRINTED_LINES
from tillstream.sinks.targets import Sink, Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream

RAW_TABLE = Table("transactions", SNAKE_CASE_FIELDS)
RAW_REJECTS = reject_table("raw_rejects")


def start_raw_job(
    source: Source, consumer: Consumer, targets: Targets, console: Sink | None = None
) -> StreamingQuery:
    """Append each message that has all twelve fields, including duplicates, with snake_case column names.

    The table should hold the whole topic, so the first run always starts from the earliest offset.
    By default, database writes run every second in batches of 200 rows, with five retries.
    """

    def insert_batch(batch: DataFrame, write_id: str) -> None:
        rows = to_snake_case_rows(filter_valid(batch))
        if console:
            console.write(PRINTED_LINES, format_record_lines(batch), write_id)
        write_all(
            write_id,
            (targets.database, RAW_TABLE, rows),
            (targets.files, RAW_REJECTS, rejected(batch)),
        )

    messages = source.stream(consumer.from_earliest())
    return start_stream(
        count_rejects(validate_messages(messages, MISSING_FIELD)),
        consumer,
        insert_batch,
    )


def raw_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded topic into an empty raw table, and return it."""
    targets = run_backlog(start_raw_job, spark, data_dir, MESSAGES, in_batches=True)
    return targets.database.read(RAW_TABLE)
