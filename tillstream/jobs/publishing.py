"""Publish sales to topics: typed records for downstream consumers, and backfills from the transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import filter_valid, rejected, validate_messages
from tillstream.operators.encode import encode_producer_messages, encode_record_messages
from tillstream.schemas import PAYLOAD_FIELDS, POSITION, Table, reject_table
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.kafka import SALES_TOPIC
from tillstream.sources.recorded import MESSAGES, STORED_TRANSACTIONS, read_recorded
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream

RECORD_TOPIC = Table("financial_transactions_sink", {**POSITION, **PAYLOAD_FIELDS})
REFILLED_TOPIC = Table(SALES_TOPIC, PAYLOAD_FIELDS)
REPUBLISH_REJECTS = reject_table("republish_rejects")


def start_republish_job(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Publish each well-formed message as a record with exactly twelve fields, keyed by transaction ID."""

    def publish_batch(batch: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (targets.topics, RECORD_TOPIC, encode_record_messages(filter_valid(batch))),
            (targets.files, REPUBLISH_REJECTS, rejected(batch)),
        )

    return start_stream(
        count_rejects(validate_messages(source.stream(consumer))),
        consumer,
        publish_batch,
    )


def refill_topic(transactions: DataFrame, targets: Targets) -> None:
    """Backfill the sales topic from the transaction table, using the producers' message format."""
    targets.topics.write(REFILLED_TOPIC, encode_producer_messages(transactions))


def republish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the recorded topic, and return the new messages with their parsed ID, datetime and amount."""
    targets = run_backlog(
        start_republish_job, spark, data_dir, MESSAGES, in_batches=True
    )
    published = targets.topics.read(RECORD_TOPIC)
    fields = F.json_tuple(
        "msg_value", "transactionId", "transactionDatetime", "totalAmount"
    )
    parsed = published.select(
        *POSITION,
        "msg_value",
        fields.alias("transactionid", "datetime_text", "totalamount")
    )
    return parsed.withColumn("totalamount", F.col("totalamount").cast("double"))


def publish_stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty topic from the stored table, and return the messages with their parsed date and amount."""
    targets = Targets.in_folder(spark)
    refill_topic(read_recorded(spark, data_dir, STORED_TRANSACTIONS), targets)
    fields = F.json_tuple("msg_value", "transactionDate", "totalAmount").alias(
        "transactiondate", "totalamount"
    )
    parsed = targets.topics.read(REFILLED_TOPIC).select("*", fields)
    return parsed.withColumn("totalamount", F.col("totalamount").cast("double"))
