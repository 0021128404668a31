"""Archive the topic to a folder before the broker's retention period expires."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import filter_valid, rejected, validate_messages
from tillstream.schemas import Table, reject_table
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE, MESSAGES
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream

DAILY_ARCHIVE = Table(
    "archive", {**ARCHIVE.columns, "event_day": "date"}, partition_by=("event_day",)
)
ARCHIVE_REJECTS = reject_table("archive_rejects")


def start_archive_job(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Archive each well-formed message once, partitioned by event day, however late it arrives.

    Sales that arrive on their event day are written without a shuffle. Only the rest, mainly late
    arrivals, are rebalanced, to avoid writing a small file per task to every older partition.
    """

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        sales_df = filter_valid(batch_df).withColumn(
            "event_day", F.col("event_time").cast("date")
        )
        is_same_day = F.col("event_day").eqNullSafe(F.col("arrived_at").cast("date"))
        late_df = sales_df.filter(~is_same_day).hint("rebalance", "event_day")
        write_all(
            write_id,
            (targets.files, DAILY_ARCHIVE, sales_df.filter(is_same_day).union(late_df)),
            (targets.files, ARCHIVE_REJECTS, rejected(batch_df)),
        )

    return start_stream(
        count_rejects(validate_messages(source.stream(consumer))), consumer, write_batch
    )


def summarize_archive_by_day(archive: DataFrame) -> DataFrame:
    """Summarize the archive by event day. Sales without a valid event time are grouped under null."""
    return archive.groupBy("event_day").agg(
        F.count("*").alias("messages"),
        F.count_distinct("transactionid").alias("transactions"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.sum("totalamount").alias("total_amount"),
    )


def archive_topic_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the recorded topic, and return a daily summary of the output."""
    targets = run_backlog(start_archive_job, spark, data_dir, MESSAGES, in_batches=True)
    return summarize_archive_by_day(targets.files.read(DAILY_ARCHIVE))
