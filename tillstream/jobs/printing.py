"""Print the stream for inspection without loading it into a table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.decode import MISSING_FIELD, filter_valid, validate_messages
from tillstream.schemas import FIELDS, JSON_FIELDS, Table, ddl
from tillstream.sinks.console import PRINTED_LINES, to_json_lines
from tillstream.sinks.targets import Sink, Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream

log = logging.getLogger(__name__)

PRINT_COUNTS = Table("print_counts", {"printed": "bigint", "rejected": "bigint"})


def format_record_lines(validated: DataFrame) -> DataFrame:
    """Format the twelve fields of each valid message as a JSON line."""
    return to_json_lines(filter_valid(validated).select(*FIELDS))


def start_print_job(
    source: Source, consumer: Consumer, targets: Targets, console: Sink | None = None
) -> StreamingQuery:
    """Print each message that has all twelve fields as one line, starting from the earliest offset.

    Without a console sink, the lines are written to text files. Each batch records its printed and rejected counts.
    """

    def print_batch(batch: DataFrame, write_id: str) -> None:
        counts = batch.selectExpr(
            "count_if(reason IS NULL) AS printed", "count(reason) AS rejected"
        )
        write_all(
            write_id,
            (console or targets.files, PRINTED_LINES, format_record_lines(batch)),
            (targets.files, PRINT_COUNTS, counts),
        )

    validated = validate_messages(
        source.stream(consumer.from_earliest()), MISSING_FIELD
    )
    return start_stream(
        count_rejects(validated.select(*FIELDS, "reason")), consumer, print_batch
    )


def print_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the recorded topic to text files, and return each line with its parsed fields."""
    files = run_backlog(
        start_print_job, spark, data_dir, MESSAGES, in_batches=True
    ).files
    log.info(
        "printed %d messages and rejected %d",
        *files.read(PRINT_COUNTS).groupBy().sum().fillna(0).first()
    )
    parsed = files.read(PRINTED_LINES).withColumn(
        "sale", F.from_json("line", ddl(JSON_FIELDS))
    )
    return parsed.select("line", "sale.*").toDF("line", *FIELDS)
