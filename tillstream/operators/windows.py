"""Event-time windows, aligned to the epoch, with an inclusive start and exclusive end.

`window_totals` is for batches and for streams that never close a window. `aggregate_closed_windows`
emits each window of a stream once, when the watermark has passed its end, and then evicts its state.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import (
    MICROSECOND,
    format_duration,
    epoch_micros,
    from_epoch_micros,
)

WINDOW_SIZE = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(seconds=15)

# Spark's initial watermark is 1970, so even in a backlog it would drop sales from a till whose clock
# was reset to 1900. Streams therefore shift event time forward by exactly 2000 calendar years.
CLOCK_OFFSET = timedelta(days=730_485)


@dataclass(frozen=True)
class WindowConfig:
    """Window size and watermark delay (the allowed lateness relative to the latest event)."""

    size: timedelta = WINDOW_SIZE
    delay: timedelta = WATERMARK_DELAY


def order_totals() -> list[Column]:
    """Return aggregates for the order count (sales with an id) and total amount (null if there are no amounts)."""
    return [
        F.count("transactionid").alias("num_orders"),
        F.sum("totalamount").alias("total_amount"),
    ]


def merged_totals() -> list[Column]:
    """Return aggregates that roll up the results of `order_totals`."""
    return [
        F.sum("num_orders").alias("num_orders"),
        F.sum("total_amount").alias("total_amount"),
    ]


def id_placeholder() -> Column:
    """Return a placeholder for `transactionid` that preserves its count and is much cheaper to shuffle."""
    return F.when(F.isnotnull("transactionid"), True).alias("transactionid")


def period_start(time_column: str, size: timedelta = WINDOW_SIZE) -> Column:
    """Return the start of the window containing a timestamp. Selecting this drops rows with a null timestamp."""
    return F.window(time_column, format_duration(size))["start"]


def window_totals(
    sales: DataFrame,
    keys: Sequence[str] = (),
    measures: Sequence[Column] | None = None,
    size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Aggregate sales by tumbling window and `keys`, with the window start as `event_hour`. Omits empty windows."""
    windowed = sales.withColumn("event_hour", period_start("event_time", size))
    return windowed.groupBy("event_hour", *keys).agg(*(measures or order_totals()))


def overall_totals(category_windows: DataFrame) -> DataFrame:
    """Roll up each window's totals across all categories."""
    return category_windows.groupBy("event_hour").agg(*merged_totals())


def to_watermark_time(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to the instant used for watermarking, shifted by `CLOCK_OFFSET`."""
    return F.timestamp_micros(epoch_micros(timestamp) + CLOCK_OFFSET // MICROSECOND)


def from_watermark_time(watermark_time: Column) -> Column:
    """Invert `to_watermark_time`."""
    return from_epoch_micros(
        F.unix_micros(watermark_time) - CLOCK_OFFSET // MICROSECOND
    )


def with_watermark(sales: DataFrame, delay: timedelta = WATERMARK_DELAY) -> DataFrame:
    """Add `clock`, the shifted event time, with a watermark that trails the latest event by `delay`."""
    return sales.withColumn(
        "clock", to_watermark_time(F.col("event_time"))
    ).withWatermark("clock", format_duration(delay))


def aggregate_closed_windows(
    sales: DataFrame,
    keys: Sequence[str] = (),
    measures: Sequence[Column] | None = None,
    windowing: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Aggregate a stream like `window_totals`, but with a watermark. Run the result in append mode.

    Late sales for a closed window are dropped. The extra `window` column propagates the
    watermark to `sliding_windows` and `aggregate_closed_periods`.
    """
    window = F.window("clock", format_duration(windowing.size))
    totals = (
        with_watermark(sales, windowing.delay)
        .groupBy(window, *keys)
        .agg(*(measures or order_totals()))
    )
    return totals.withColumn("event_hour", from_watermark_time(F.col("window.start")))


def sliding_windows(
    windows: DataFrame,
    length: timedelta,
    slide: timedelta,
    keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Roll up `aggregate_closed_windows` output into sliding windows from `window_start` to `window_end`.

    Only the pre-aggregated totals are replicated across overlapping windows, never individual sales.
    """
    totals = windows.groupBy(
        F.window("window", format_duration(length), format_duration(slide)), *keys
    ).agg(*measures)
    bounds = {
        f"window_{bound}": from_watermark_time(F.col(f"window.{bound}"))
        for bound in ("start", "end")
    }
    return totals.withColumns(bounds)


def aggregate_closed_periods(
    windows: DataFrame,
    period_end: Column,
    keys: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Roll up `aggregate_closed_windows` output into variable-length periods.

    Each period is emitted once the watermark passes its end.
    """
    watermark_metadata = windows.select(F.window_time("window")).schema[0].metadata
    periods = windows.select(
        "*",
        to_watermark_time(period_end).alias("closes_at", metadata=watermark_metadata),
    )
    return (
        periods.drop("window")
        .groupBy("closes_at", *keys)
        .agg(*measures)
        .drop("closes_at")
    )
