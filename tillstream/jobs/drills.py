"""Restart drills: replay recorded messages through a job with real restarts, then inspect its targets.

Messages are written unchanged, one time interval at a time, to a folder that simulates the topic.
After each interval the job resumes from its checkpoint, processes the backlog and terminates.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import timestamp_literal
from tillstream.jobs.aggregation import start_aggregation_job
from tillstream.jobs.intake import TYPED_SALES, start_typed_load
from tillstream.jobs.transactions import start_transaction_job
from tillstream.schemas import (
    CATEGORY_WINDOWS,
    POSITION,
    TRANSACTION_INDEX,
    TRANSACTION_TABLE,
)
from tillstream.session import new_shared_path
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import EARLIEST, LATEST, Consumer
from tillstream.sources.folder import FolderSource
from tillstream.sources.recorded import MESSAGES, read_recorded
from tillstream.streaming.runner import Job

# Default drill timestamps. STOP_AT falls in the middle of a window during a flash sale.
STOP_AT = datetime(2025, 3, 18, 12, 2, 30)
NEW_CONSUMER_START = datetime(2025, 3, 17, 12)
NEW_CONSUMER_STOP = datetime(2025, 3, 18)


def run_with_restarts(
    job: Job,
    messages: DataFrame,
    stop_times: Sequence[datetime],
    targets: Targets,
    starting_offsets: str = EARLIEST,
) -> Iterator[int]:
    """Run a job up to each stop time and then to completion, yielding the run number after each run."""
    spark = messages.sparkSession
    broker = FolderStore(spark, new_shared_path(spark))
    consumer = Consumer.for_backlog(spark, starting_offsets)
    topic = FolderSource(spark, broker.folder(MESSAGES), MESSAGES)
    arrived_at = F.col("arrived_at")
    for run, (start, end) in enumerate(
        pairwise([datetime.min, *stop_times, datetime.max]), 1
    ):
        broker.write(
            MESSAGES,
            messages.filter(
                (arrived_at >= timestamp_literal(start))
                & (arrived_at < timestamp_literal(end))
            ),
        )
        job(topic, consumer, targets).awaitTermination()
        yield run


def transaction_restart_drill(
    messages: DataFrame, stop_times: Sequence[datetime]
) -> DataFrame:
    """Return each transaction's final amount in the table and the index, and the run that wrote each."""
    targets = Targets.in_folder(messages.sparkSession)
    table_versions, index_versions = [], []
    for _ in run_with_restarts(start_transaction_job, messages, stop_times, targets):
        table_versions.append(targets.database.version(TRANSACTION_TABLE))
        index_versions.append(targets.search.version(TRANSACTION_INDEX))

    table_df = targets.database.read_with_origin(TRANSACTION_TABLE).select(
        "transactionid",
        _run_of_commit(table_versions).alias("table_run"),
        F.col("totalamount").alias("table_amount"),
    )
    index_df = targets.search.read_with_origin(TRANSACTION_INDEX).select(
        "transactionid",
        _run_of_commit(index_versions).alias("index_run"),
        F.col("totalamount").alias("index_amount"),
    )
    return table_df.join(index_df, "transactionid", "full")


def aggregation_restart_drill(
    messages: DataFrame, stop_times: Sequence[datetime]
) -> DataFrame:
    """Return the finalized category windows, each with the run that wrote it."""
    targets = Targets.in_folder(messages.sparkSession)
    runs = run_with_restarts(start_aggregation_job, messages, stop_times, targets)
    versions = [targets.database.version(CATEGORY_WINDOWS) for _ in runs]
    windows = targets.database.read_with_origin(CATEGORY_WINDOWS)
    return windows.select(
        *CATEGORY_WINDOWS.columns, _run_of_commit(versions).alias("written_in_run")
    )


def new_consumer_drill(
    messages: DataFrame, start_time: datetime, stop_times: Sequence[datetime]
) -> DataFrame:
    """Return the sales loaded by a new consumer that starts from the latest offsets at `start_time`."""
    targets = Targets.in_folder(messages.sparkSession)
    list(
        run_with_restarts(
            start_typed_load, messages, [start_time, *stop_times], targets, LATEST
        )
    )
    return targets.files.read(TYPED_SALES)


def _run_of_commit(versions: Sequence[str]) -> Column:
    """Map a row's commit to its run number, given the table version after each run."""
    return sum(
        ((F.col("commit") > version).cast("int") for version in versions), F.lit(1)
    )


def transaction_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the transaction job once while it loads the recorded topic."""
    return transaction_restart_drill(
        read_recorded(spark, data_dir, MESSAGES), [STOP_AT]
    )


def aggregation_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the aggregation job once, mid-window, while it loads the recorded topic."""
    return aggregation_restart_drill(
        read_recorded(spark, data_dir, MESSAGES), [STOP_AT]
    )


def start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the recorded topic from the latest offsets, stop and resume, and return the loaded sales."""
    sales = new_consumer_drill(
        read_recorded(spark, data_dir, MESSAGES),
        NEW_CONSUMER_START,
        [NEW_CONSUMER_STOP],
    )
    return sales.selectExpr(
        *POSITION, "transactionid", "event_time AS transactiondatetime", "totalamount"
    )
