"""Ingestion strategies for a topic with invalid messages: flag, skip, quarantine or halt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.routine import is_canonical_message
from tillstream.operators.decode import (
    BAD_TIME,
    MISSING_FIELD,
    MONEY_OVERFLOW,
    NO_ID,
    filter_valid,
    decode,
    message_text,
    count_by_reject_reason,
    rejected,
    validate_messages,
)
from tillstream.operators.skew import join_lookup
from tillstream.schemas import ARRIVAL, FIELDS, POSITION, TIME, Table, reject_table
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES, read_recorded
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream, make_batch_writer

TYPED_SALES = Table("sales", {**ARRIVAL, **FIELDS, "event_time": TIME})
CLEAN_SALES = Table("clean_sales", TYPED_SALES.columns)
STRICT_SALES = Table("strict_sales", TYPED_SALES.columns)
QUARANTINE = reject_table("quarantine")
QUARANTINE_COUNTS = Table(
    "quarantine_counts", {"reason": "string", "messages": "bigint"}, seldom_written=True
)
HALTS = Table(
    "halts",
    dict.fromkeys(
        ("log_partition", "halted_at_offset", "messages", "malformed"), "bigint"
    ),
)


def register_sales(messages: DataFrame, view_name: str = "sales") -> DataFrame:
    """Decode a batch or stream of messages, register it as a temp view, and return the view."""
    sales = decode(messages).selectExpr(
        *POSITION,
        "reason IS NULL AS well_formed",
        *FIELDS,
        "event_time AS transactiondatetime"
    )
    sales.createOrReplaceTempView(view_name)
    return messages.sparkSession.table(view_name)


def start_typed_load(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Append the well-formed messages as typed rows."""
    sales = filter_valid(decode(source.stream(consumer)))
    return start_stream(
        TYPED_SALES.conform(sales),
        consumer,
        make_batch_writer(targets.files, TYPED_SALES),
        single_pass=True,
    )


def start_quarantine_job(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Load messages valid for every delivery job, and quarantine the rest with reasons and per-batch counts."""

    def write_batch(batch: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (targets.files, CLEAN_SALES, filter_valid(batch)),
            (targets.files, QUARANTINE, rejected(batch)),
            (targets.files, QUARANTINE_COUNTS, count_by_reject_reason(batch)),
        )

    checks = (MISSING_FIELD, NO_ID, BAD_TIME, MONEY_OVERFLOW)
    return start_stream(
        count_rejects(validate_messages(source.stream(consumer), *checks)),
        consumer,
        write_batch,
    )


def load_until_malformed(messages: DataFrame, targets: Targets) -> DataFrame:
    """Load each log partition up to its first malformed message, and report where it halted.

    A first pass finds the halt offsets by aggregation, so no partition needs a sequential scan by one task.
    """
    malformed = rejected(
        decode(messages.filter(~is_canonical_message(message_text())), fields=())
    )
    malformed_stats = malformed.groupBy("log_partition").agg(
        F.min("log_offset").alias("halted_at_offset"), F.count("*").alias("malformed")
    )
    message_counts = messages.groupBy("log_partition").agg(
        F.count("*").alias("messages")
    )
    targets.files.replace(
        HALTS,
        message_counts.join(malformed_stats, "log_partition", "left").fillna(
            {"malformed": 0}
        ),
    )
    halt_offsets = targets.files.read(HALTS)

    joined = join_lookup(
        messages,
        halt_offsets.select("log_partition", "halted_at_offset"),
        ["log_partition"],
    )
    before_halt = joined.filter(
        "halted_at_offset IS NULL OR log_offset < halted_at_offset"
    )
    targets.files.replace(STRICT_SALES, decode(before_halt))

    load_stats = targets.files.read(STRICT_SALES).groupBy("log_partition")
    load_stats = load_stats.agg(
        F.count("*").alias("loaded"), F.sum("totalamount").alias("loaded_amount")
    )
    report = halt_offsets.join(load_stats, "log_partition", "left").fillna(
        {"loaded": 0}
    )
    return report.selectExpr(
        "log_partition",
        "halted_at_offset",
        "loaded",
        "messages - loaded AS waiting",
        "malformed",
        "loaded_amount",
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every recorded message with its decoded fields, and register them as the temp view `sales`."""
    return register_sales(read_recorded(spark, data_dir, MESSAGES))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the recorded topic, and return the quarantined messages."""
    targets = run_backlog(
        start_quarantine_job, spark, data_dir, MESSAGES, in_batches=True
    )
    return targets.files.read(QUARANTINE).drop("arrived_at")


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded topic in strict mode, and report loaded and pending messages per log partition."""
    return load_until_malformed(
        read_recorded(spark, data_dir, MESSAGES), Targets.in_folder(spark)
    )
