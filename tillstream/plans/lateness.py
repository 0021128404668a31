"""Measure the data loss and latency caused by a watermark by replaying the archive in offset order.

A message is late if an earlier message in its log partition has already advanced the watermark to
or past the end of its window. The live job advances one global watermark once per batch, so the
data it drops also depends on batch timing; the replay does not.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import CLOCK_TOLERANCE, elapsed, floor_time, interval
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.positions import BLOCK_OFFSETS, offset_block
from tillstream.operators.skew import (
    fits_broadcast,
    repartition_by_block,
    with_running_aggregates,
)
from tillstream.operators.windows import (
    WATERMARK_DELAY,
    WINDOW_SIZE,
    id_placeholder,
    period_start,
)
from tillstream.schemas import POSITION, TIME, Table
from tillstream.session import materialize
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import ARCHIVE, read_recorded

CANDIDATE_DELAY_SECONDS = (0, 5, 15, 60, 300, 3600)

_MAX_RANGES = 500_000
_LATENESS_FIELDS = {
    "event_time": TIME,
    "event_hour": TIME,
    "watermark": TIME,
    "missed_by_ms": "bigint",
}
LATE_SALES = Table("late_sales", {**ARCHIVE.columns, **_LATENESS_FIELDS})


def replay_archive(
    archive: DataFrame, *columns: str | Column, block_offsets: int = BLOCK_OFFSETS
) -> DataFrame:
    """Return timestamped messages with their window and `newest_before`, the log partition's prior max event time."""
    messages = _deduplicate_timestamped_messages(archive, columns, block_offsets)
    aggregations = {"newest_before": (F.max, F.col("event_time"))}
    replayed = with_running_aggregates(
        messages, "log_partition", ["log_offset"], F.col("block"), aggregations
    )
    return replayed.withColumn("event_hour", period_start("event_time"))


def _deduplicate_timestamped_messages(
    archive: DataFrame, columns: Sequence[str | Column], block_offsets: int
) -> DataFrame:
    """Deduplicate messages with a valid event time, reusing the block partitioning to avoid an extra shuffle."""
    messages = with_valid_event_time(archive).select(*POSITION, "event_time", *columns)
    return repartition_by_block(
        messages, "log_partition", offset_block(block_offsets)
    ).distinct()


def late_sales(archive: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Return late messages with all their fields and how far the watermark was past their window end.

    Only log positions and timestamps are replayed; other fields are joined back for the late messages.
    """
    watermark = F.col("newest_before") - interval(delay)
    missed_by_ms = elapsed(F.col("event_hour") + interval(WINDOW_SIZE), watermark)
    late_messages = (
        replay_archive(archive)
        .filter(_is_late(delay))
        .withColumns({"watermark": watermark, "missed_by_ms": missed_by_ms})
    )
    late_messages = materialize(late_messages.select(*POSITION, *_LATENESS_FIELDS))
    if fits_broadcast(late_messages):
        return archive.join(F.broadcast(late_messages), list(POSITION)).distinct()
    return (
        _filter_late_candidates(archive, late_messages)
        .dropDuplicates(list(POSITION))
        .join(late_messages, list(POSITION))
    )


def _filter_late_candidates(archive: DataFrame, late_messages: DataFrame) -> DataFrame:
    """Reduce the shuffle by keeping only rows no newer than the latest late event in their offset range.

    Ranges are sized so that there are at most `_MAX_RANGES`, plus two per log partition.
    """
    offset_spans = late_messages.groupBy("log_partition").agg(
        (F.max("log_offset") - F.min("log_offset")).alias("offsets")
    )
    range_id = offset_block(
        1 + (offset_spans.agg(F.sum("offsets")).first()[0] or 0) // _MAX_RANGES
    ).alias("stretch")
    cutoffs = late_messages.groupBy("log_partition", range_id).agg(
        F.max("event_time").alias("newest_late")
    )
    candidates = (
        with_valid_event_time(archive)
        .select("*", range_id)
        .join(F.broadcast(cutoffs), ["log_partition", "stretch"])
    )
    return candidates.filter("event_time <= newest_late").select(*archive.columns)


def on_time_totals(archive: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Compute on-time and late totals for each window and category."""
    is_late = _is_late(delay)
    messages = replay_archive(
        archive, "productcategory", id_placeholder(), "totalamount"
    )
    return messages.groupBy("event_hour", "productcategory").agg(
        F.count(F.when(~is_late, F.col("transactionid"))).alias("num_orders"),
        F.sum(F.when(~is_late, F.col("totalamount"))).alias("total_amount"),
        F.count(F.when(is_late, F.col("transactionid"))).alias("late_orders"),
        F.sum(F.when(is_late, F.col("totalamount"))).alias("late_amount"),
    )


def compute_delay_losses(
    archive: DataFrame, delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Compute dropped messages, their revenue and affected windows for each candidate delay in one replay."""
    window_aggs = [F.count("*").alias("messages")]
    loss_structs = []
    for seconds in delay_seconds:
        is_late = _is_late(timedelta(seconds=seconds))
        count_column = f"count_{seconds}"
        amount_column = f"amount_{seconds}"
        window_aggs += [
            F.count_if(is_late).alias(count_column),
            F.sum(F.when(is_late, F.col("totalamount"))).alias(amount_column),
        ]
        losses = F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.zeroifnull(F.sum(count_column)).alias("late_messages"),
            (F.sum(count_column) / F.sum("messages")).alias("late_share"),
            F.sum(amount_column).alias("late_amount"),
            F.count_if(F.col(count_column) > 0).alias("windows_affected"),
        )
        loss_structs.append(losses)
    window_stats = (
        replay_archive(archive, "totalamount").groupBy("event_hour").agg(*window_aggs)
    )
    return window_stats.agg(F.array(*loss_structs).alias("losses")).select(
        F.inline("losses")
    )


def find_clock_skew(
    archive: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Find sales dated more than `CLOCK_TOLERANCE` after arrival and total the messages each made late.

    A single till with a fast clock advances the watermark and closes windows prematurely. If several
    sales share an event time, the loss is attributed to the one with the highest offset.
    """
    sale = F.struct("event_time", "log_offset", "arrived_at")
    messages = _deduplicate_timestamped_messages(
        archive, ["arrived_at", "totalamount"], BLOCK_OFFSETS
    )
    replayed = with_running_aggregates(
        messages,
        "log_partition",
        ["log_offset"],
        F.col("block"),
        {"holder": (F.max, sale)},
    )
    replayed = replayed.withColumns(
        {
            "event_hour": floor_time(F.col("event_time"), WINDOW_SIZE),
            "newest_before": F.col("holder.event_time"),
        }
    )
    # Emit two rows per message: one for itself and one for the sale that set its watermark.
    attributions = F.stack(
        F.lit(2), sale, F.lit(False), F.col("holder"), _is_late(delay)
    ).alias("sale", "is_loss")
    sales = replayed.select("log_partition", "totalamount", attributions).select(
        "*", "sale.*"
    )
    future_dated = sales.filter(
        F.col("event_time") > F.col("arrived_at") + interval(CLOCK_TOLERANCE)
    )
    clock_skew_ms = elapsed(F.col("arrived_at"), F.col("event_time")).alias(
        "ahead_by_ms"
    )
    return future_dated.groupBy(*POSITION, "arrived_at", clock_skew_ms).agg(
        F.count_if("is_loss").alias("late_messages"),
        F.sum(F.when(F.col("is_loss"), F.col("totalamount"))).alias("late_amount"),
    )


def compute_window_close_delays(
    archive: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute when each log partition's watermark closed each window, and the latency from the window end.

    This latency comes from the watermark delay. It is high in low-traffic partitions, negative when
    clock skew closed the window early, and null while the window is open.
    """
    event_time = F.col("event_time")
    window_start = floor_time(event_time, WINDOW_SIZE).alias("event_hour")
    watermark_window = floor_time(event_time - interval(delay), WINDOW_SIZE).alias(
        "reached"
    )
    first_arrivals = (
        with_valid_event_time(archive)
        .groupBy("log_partition", window_start, watermark_window)
        .agg(F.min("arrived_at").alias("arrived_at"))
    )
    window_events = first_arrivals.selectExpr(
        "log_partition",
        "stack(2, event_hour, true, NULL, reached, false, arrived_at) AS (event_hour, used, reached_at)",
    )
    windows = window_events.groupBy("log_partition", "event_hour").agg(
        F.max("used").alias("used"), F.min("reached_at").alias("reached_at")
    )
    later_windows = (
        Window.partitionBy("log_partition")
        .orderBy(F.desc("event_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    close_times = windows.withColumn(
        "closed_at", F.min("reached_at").over(later_windows)
    ).filter("used")
    wait_ms = elapsed(F.col("event_hour") + interval(WINDOW_SIZE), F.col("closed_at"))
    return close_times.select(
        "log_partition", "event_hour", "closed_at", wait_ms.alias("wait_ms")
    )


def _is_late(delay: timedelta) -> Column:
    close_threshold = F.col("event_hour") + interval(WINDOW_SIZE + delay)
    return F.isnotnull("newest_before") & (F.col("newest_before") >= close_threshold)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recorded archive's late messages to a side table and return their lateness details."""
    files = Targets.in_folder(spark).files
    files.replace(LATE_SALES, late_sales(read_recorded(spark, data_dir, ARCHIVE)))
    return files.read(LATE_SALES).select(
        *POSITION, "transactionid", "totalamount", *_LATENESS_FIELDS
    )


def on_time_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time and late totals for the recorded archive using the default watermark delay."""
    return on_time_totals(read_recorded(spark, data_dir, ARCHIVE))


def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data loss in the recorded archive for watermark delays from zero to one hour."""
    return compute_delay_losses(read_recorded(spark, data_dir, ARCHIVE))


def fast_clock_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find future-dated sales in the recorded archive and total the messages they made late."""
    return find_clock_skew(read_recorded(spark, data_dir, ARCHIVE))


def window_closing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long the watermark took to close each window in the recorded archive."""
    return compute_window_close_delays(read_recorded(spark, data_dir, ARCHIVE))
