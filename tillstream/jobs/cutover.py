"""Bootstrap the window aggregation from the archive, then cut over to the live topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.aggregation import WINDOW_FIELDS
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.decode import decode_timestamped_sales
from tillstream.operators.keyed import join_null_safe, deduplicate_archive
from tillstream.operators.positions import (
    end_offsets,
    except_positions,
    from_offsets,
    pack_positions,
)
from tillstream.operators.windows import (
    WindowConfig,
    aggregate_closed_windows,
    id_placeholder,
    merged_totals,
    window_totals,
)
from tillstream.schemas import CATEGORY_WINDOWS, ORDER_TOTALS, TIME, Table
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.folder import FolderSource
from tillstream.sources.recorded import ARCHIVE, MESSAGES, read_recorded
from tillstream.streaming.runner import run_backlog, start_stream

LIVE_ORDER_COUNTS = Table(
    "cutover_live_orders",
    {"event_hour": TIME, "productcategory": "string", "live_orders": "bigint"},
)

_HISTORY = Table(
    "history",
    {
        "event_time": TIME,
        "productcategory": "string",
        **ORDER_TOTALS,
        "live_orders": "bigint",
    },
)
_ARCHIVE_END_OFFSETS = Table(
    "archive_ends", {"log_partition": "bigint", "next_offset": "bigint"}
)


def start_cutover(
    source: Source,
    consumer: Consumer,
    targets: Targets,
    archive: DataFrame,
    windowing: WindowConfig = WindowConfig(),
) -> StreamingQuery:
    """Append closed windows over the archive and topic combined, counting each (partition, offset) once.

    The first run pre-aggregates the archive, plus any messages its export missed, into per-window
    totals. These are stored with the checkpoint and read in the stream's first batch. The stream
    resumes the topic at the archive's end offsets, so it needs no join and never rereads the archive.
    The archive must be an export of this topic, so its offsets cannot be ahead of the topic's.
    """
    checkpoint_tables = consumer.tables(source.spark)
    consumer = consumer.from_earliest().closing_windows()
    checkpoint_tables.replace(_ARCHIVE_END_OFFSETS, end_offsets(archive), "first-start")
    is_after_archive = from_offsets(
        dict(checkpoint_tables.read(_ARCHIVE_END_OFFSETS).collect())
    )
    aggregates = [*merged_totals(), F.sum("live_orders").alias("live_orders")]

    archived_df = deduplicate_archive(
        with_valid_event_time(archive),
        "event_time",
        "productcategory",
        id_placeholder(),
        "totalamount",
    )
    unarchived_df = except_positions(
        source.read().filter(~is_after_archive), pack_positions(archive)
    )
    backfill_df = _to_order_totals(archived_df, are_live=False).union(
        _to_order_totals(
            decode_timestamped_sales(unarchived_df, WINDOW_FIELDS), are_live=True
        )
    )
    max_event_time = F.max("event_time").alias("event_time")
    checkpoint_tables.write(
        _HISTORY,
        window_totals(
            backfill_df,
            ["productcategory"],
            [*aggregates, max_event_time],
            windowing.size,
        ),
        "first-start",
    )

    history_df = FolderSource(
        source.spark, checkpoint_tables.folder(_HISTORY), _HISTORY
    ).stream(consumer)
    live_df = decode_timestamped_sales(
        source.stream(consumer).filter(is_after_archive), WINDOW_FIELDS
    )
    combined_df = _to_order_totals(live_df, are_live=True).unionByName(history_df)

    def write_batch(batch_df: DataFrame, write_id: str) -> None:
        write_all(
            write_id,
            (targets.database, CATEGORY_WINDOWS, batch_df),
            (targets.files, LIVE_ORDER_COUNTS, batch_df),
        )

    return start_stream(
        aggregate_closed_windows(
            combined_df, ["productcategory"], aggregates, windowing
        ),
        consumer,
        write_batch,
    )


def _to_order_totals(sales_df: DataFrame, are_live: bool) -> DataFrame:
    """Convert each sale to a partial aggregate with the `_HISTORY` schema."""
    order_count = F.isnotnull("transactionid").cast("bigint")
    totals = {
        "num_orders": order_count,
        "total_amount": F.col("totalamount"),
        "live_orders": order_count * int(are_live),
    }
    return _HISTORY.conform(sales_df.withColumns(totals))


def archive_to_live_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut over from the recorded archive to the recorded topic, and return the written windows."""
    cutover_job = partial(
        start_cutover, archive=read_recorded(spark, data_dir, ARCHIVE)
    )
    targets = run_backlog(cutover_job, spark, data_dir, MESSAGES)
    windows_df = targets.database.read(CATEGORY_WINDOWS)
    live_counts_df = targets.files.read(LIVE_ORDER_COUNTS)
    return join_null_safe(windows_df, live_counts_df, ["event_hour", "productcategory"])
