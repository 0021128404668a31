"""Five-minute order counts and revenue, per category and overall."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.columns import repartition_for_reuse
from tillstream.operators.decode import (
    BAD_TIME,
    FUTURE_TIME,
    filter_valid,
    decode_timestamped_sales,
    rejected,
    validate_messages,
)
from tillstream.operators.positions import offset_block
from tillstream.operators.windows import (
    WindowConfig,
    aggregate_closed_windows,
    id_placeholder,
    overall_totals,
    window_totals,
)
from tillstream.schemas import CATEGORY_WINDOWS, OVERALL_WINDOWS, Table, reject_table
from tillstream.sinks.targets import Store, Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES
from tillstream.streaming.monitoring import count_rejects
from tillstream.streaming.runner import run_backlog, start_stream, make_batch_writer

WINDOW_FIELDS = ("transactionid", "productcategory")
AGGREGATION_REJECTS = reject_table("aggregation_rejects")
WINDOW_INDEX = Table(
    "window_totals",
    {"document_id": "string", **CATEGORY_WINDOWS.columns},
    key=("document_id",),
)

# Adjacent offsets share windows, so keeping them in one task makes partial aggregation most effective.
_OFFSET_BLOCK_SIZE = 1024


def start_aggregation_job(
    source: Source,
    consumer: Consumer,
    targets: Targets,
    windowing: WindowConfig = WindowConfig(),
) -> StreamingQuery:
    """Append each window to both window tables once, when the watermark closes it.

    Messages that are malformed or lack a valid event time go to the reject table. Late sales for a
    closed window are dropped.
    """
    validated_df = validate_messages(
        source.stream(consumer.closing_windows()), BAD_TIME, fields=WINDOW_FIELDS
    )
    return _start_window_query(validated_df, consumer, targets, windowing)


def start_guarded_aggregation(
    source: Source,
    consumer: Consumer,
    targets: Targets,
    windowing: WindowConfig = WindowConfig(),
) -> StreamingQuery:
    """Run the aggregation job, also rejecting sales timestamped well after their arrival.

    A single future-dated sale would advance the watermark past wall-clock time, and all sales would
    be dropped as late until the clock caught up.
    """
    validated_df = validate_messages(
        source.stream(consumer.closing_windows()),
        BAD_TIME,
        FUTURE_TIME,
        fields=WINDOW_FIELDS,
    )
    return _start_window_query(validated_df, consumer, targets, windowing)


def _start_window_query(
    validated_df: DataFrame,
    consumer: Consumer,
    targets: Targets,
    windowing: WindowConfig,
) -> StreamingQuery:
    """Write closed windows and rejects from a single query, so that they share one checkpoint.

    An aggregation has no side output, so both branches reuse a shuffle of the few columns they need,
    and the topic is read and parsed once. All categories of a window close in the same batch, so the
    overall row is their sum and needs no state of its own.
    """
    reject_columns = (
        F.when(F.isnotnull("reason"), F.col(name)).alias(name)
        for name in AGGREGATION_REJECTS.columns
    )
    shuffle_key = F.hash("log_partition", offset_block(_OFFSET_BLOCK_SIZE)).alias("run")
    projected_df = validated_df.select(
        shuffle_key,
        *reject_columns,
        "event_time",
        "productcategory",
        id_placeholder(),
        "totalamount"
    )
    messages_df = repartition_for_reuse(projected_df, "run")
    windows_df = aggregate_closed_windows(
        filter_valid(messages_df), ["productcategory"], windowing=windowing
    )
    rejects_df = count_rejects(AGGREGATION_REJECTS.conform(rejected(messages_df)))

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        has_windows, has_rejects = batch_df.selectExpr(
            "any(reason IS NULL)", "any(reason IS NOT NULL)"
        ).first()
        if has_rejects:
            targets.files.write(AGGREGATION_REJECTS, rejected(batch_df), write_id)
        if has_windows:
            write_all(
                write_id,
                (targets.database, CATEGORY_WINDOWS, filter_valid(batch_df)),
                (
                    targets.database,
                    OVERALL_WINDOWS,
                    overall_totals(filter_valid(batch_df)),
                ),
            )

    return start_stream(
        windows_df.drop("window").unionByName(rejects_df, allowMissingColumns=True),
        consumer,
        write_batch,
    )


def start_window_index(
    source: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Upsert one search document per window and category, for live dashboards.

    Windows never close, so partial results are visible and late sales are counted. The state holds
    one row per document, and each batch rewrites only the documents it changed.
    """
    sales_df = decode_timestamped_sales(source.stream(consumer), WINDOW_FIELDS)
    documents_df = window_totals(sales_df, ["productcategory"]).withColumn(
        "document_id", _document_id()
    )
    return start_stream(
        documents_df,
        consumer,
        make_batch_writer(targets.search, WINDOW_INDEX),
        "update",
    )


def _document_id() -> Column:
    """Build a bounded-length ID from the window start and category hash. A null category has no hash."""
    window_start = F.translate(F.col("event_hour").cast("string"), " ", "T")
    return F.concat_ws("_", window_start, F.sha2("productcategory", 256))


def read_window_tables(database: Store) -> DataFrame:
    """Union both window tables, with the table name in `target`. Overall rows have a null category."""
    category_df, overall_df = (
        database.read(table).select(F.lit(table.name).alias("target"), "*")
        for table in (CATEGORY_WINDOWS, OVERALL_WINDOWS)
    )
    return category_df.unionByName(overall_df, allowMissingColumns=True)


def aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded topic into empty window tables, and return the closed windows of both."""
    return read_window_tables(
        run_backlog(start_aggregation_job, spark, data_dir, MESSAGES).database
    )


def guarded_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed windows of the recorded topic, excluding future-dated sales."""
    return read_window_tables(
        run_backlog(start_guarded_aggregation, spark, data_dir, MESSAGES).database
    )


def window_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded topic into an empty window index, and return its documents."""
    return run_backlog(start_window_index, spark, data_dir, MESSAGES).search.read(
        WINDOW_INDEX
    )
