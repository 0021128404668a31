"""Streaming deduplication of retried and replayed messages.

A duplicate may arrive weeks later, so these jobs never expire their state. The state is partitioned
by key across off-heap state stores, and each batch accesses only the entries for its own keys.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import interval, timestamp_literal
from tillstream.operators.decode import decode_timestamped_sales
from tillstream.operators.keyed import deduplicate_stream
from tillstream.operators.windows import WindowConfig, merged_totals, window_totals
from tillstream.schemas import ARRIVAL, CATEGORY_WINDOWS, FIELDS, TIME, Table
from tillstream.session import cached
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE, MESSAGES
from tillstream.streaming.runner import run_backlog, start_stream

DEDUPLICATED_MESSAGES = Table("distinct_sends", FIELDS)
MESSAGES_WITHOUT_ID = Table(
    "sends_without_id", {**ARRIVAL, **FIELDS}, seldom_written=True
)
DEDUPLICATED_WINDOWS = Table("deduplicated_windows", CATEGORY_WINDOWS.columns)
DISCARDED_DUPLICATES = Table(
    "discarded_repeats",
    {"transactionid": "string", "repeats": "bigint"},
    ("transactionid",),
    seldom_written=True,
)

_OPEN_WINDOWS = Table(
    "open_windows", {**CATEGORY_WINDOWS.columns, "newest_event": TIME}
)


def start_retry_filter(
    sales: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Drop exact duplicate messages. Corrections differ in at least one field, so they are retained."""
    # Rows without an ID are indistinguishable from retries, so their position is part of the deduplication key.
    arrival_columns = (
        F.when(F.isnull("transactionid"), F.col(name)).alias(name) for name in ARRIVAL
    )
    deduplicated = deduplicate_stream(
        sales.stream(consumer).select(*FIELDS, *arrival_columns)
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (
                targets.database,
                DEDUPLICATED_MESSAGES,
                batch.filter("transactionid IS NOT NULL"),
            ),
            (targets.files, MESSAGES_WITHOUT_ID, batch.filter("transactionid IS NULL")),
        )

    return start_stream(deduplicated, consumer, write_batch, "update")


def start_deduplicated_totals(
    messages: Source,
    consumer: Consumer,
    targets: Targets,
    windowing: WindowConfig = WindowConfig(),
) -> StreamingQuery:
    """Append category totals for closed windows, counting only the first message of each transaction.

    Selecting the first message requires an aggregation in update mode, and Spark does not allow a second
    aggregation after it. Open windows are therefore kept in a small table, overwritten last in each batch.
    """
    state = consumer.tables(messages.spark)
    closes_at = F.col("event_hour") + interval(windowing.size + windowing.delay)
    max_event_time = F.max("newest_event").alias("newest_event")
    measures = [
        F.count_if("is_new").alias("num_orders"),
        F.sum(F.when(F.col("is_new"), F.col("totalamount"))).alias("total_amount"),
        max_event_time,
    ]

    def update_windows(transactions: DataFrame, write_id: str) -> None:
        open_windows = state.read(_OPEN_WINDOWS)
        partial_totals = window_totals(
            transactions, ["productcategory"], measures, windowing.size
        ).union(open_windows)
        with cached(
            partial_totals.groupBy("event_hour", "productcategory").agg(
                *merged_totals(), max_event_time
            )
        ) as windows:
            previous_max_time = _get_latest_event_time(open_windows)
            current_max_time = _get_latest_event_time(windows)
            newly_closed = windows.filter(
                (previous_max_time < closes_at)
                & (closes_at <= current_max_time)
                & (F.col("num_orders") > 0)
            )
            write_all(
                write_id,
                (targets.database, DEDUPLICATED_WINDOWS, newly_closed),
                (
                    targets.files,
                    DISCARDED_DUPLICATES,
                    transactions.filter("repeats > 0"),
                ),
            )
            # Always retain the latest event time, which may come from a duplicate in a window that just closed.
            state.replace(
                _OPEN_WINDOWS,
                windows.filter(
                    (closes_at > current_max_time)
                    | (F.col("newest_event") == current_max_time)
                ),
                write_id,
            )

    sales = decode_timestamped_sales(
        messages.stream(consumer.closing_windows()),
        ["transactionid", "productcategory"],
    )
    return start_stream(
        _deduplicate_transactions(sales.filter("transactionid IS NOT NULL")),
        consumer,
        update_windows,
        "update",
    )


def _get_latest_event_time(windows: DataFrame) -> Column:
    latest_time = windows.agg(F.max("newest_event").cast("string")).first()[0]
    return timestamp_literal(
        datetime.fromisoformat(latest_time) if latest_time else datetime.min
    )


def _deduplicate_transactions(sales: DataFrame) -> DataFrame:
    """Return one row per transaction in the batch: its first message if new, otherwise its latest event time."""
    transactions = (
        sales.withColumn("batch_time", F.current_timestamp())
        .groupBy("transactionid")
        .agg(
            F.min(
                F.struct(
                    "batch_time",
                    *ARRIVAL,
                    "event_time",
                    "productcategory",
                    "totalamount"
                )
            ).alias("first"),
            F.max("batch_time").alias("batch_time"),
            F.max("event_time").alias("newest_event"),
            (F.count("*") - 1).alias("repeats"),
        )
    )
    return transactions.selectExpr(
        "transactionid",
        "repeats",
        "newest_event",
        "first.batch_time = batch_time AS is_new",
        "IF(is_new, first.event_time, newest_event) AS event_time",
        "first.productcategory",
        "first.totalamount",
    )


def drop_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages from the recorded archive."""
    targets = run_backlog(start_retry_filter, spark, data_dir, ARCHIVE, in_batches=True)
    return targets.database.read(DEDUPLICATED_MESSAGES)


def deduplicated_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed window totals for the recorded topic, counting each transaction once."""
    return run_backlog(
        start_deduplicated_totals, spark, data_dir, MESSAGES
    ).database.read(DEDUPLICATED_WINDOWS)
