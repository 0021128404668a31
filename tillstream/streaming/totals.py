"""Streaming settlement, sliding, rollup and day-to-date totals. Each row is written once, when it is final."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import cents, exact_sum, oversized
from tillstream.functions.times import DAY, HOUR, floor_time, interval
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.decode import decode_timestamped_sales
from tillstream.operators.keyed import last_per_key
from tillstream.operators.windows import (
    WINDOW_SIZE,
    aggregate_closed_periods,
    aggregate_closed_windows,
    merged_totals,
    sliding_windows,
)
from tillstream.schemas import MONEY_TOTAL, ORDER_TOTALS, TIME, Table
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE, MESSAGES
from tillstream.streaming.runner import run_backlog, start_stream, make_batch_writer

SETTLEMENT_WINDOWS = Table(
    "settlement_windows",
    {
        "event_hour": TIME,
        "currency": "string",
        "paymentmethod": "string",
        "num_orders": "bigint",
        "total_amount": MONEY_TOTAL,
        "oversized": "bigint",
    },
)
SLIDING_WINDOWS = Table(
    "sliding_windows",
    {
        "window_start": TIME,
        "window_end": TIME,
        "productcategory": "string",
        **ORDER_TOTALS,
    },
)
GRAINS = {"5min": WINDOW_SIZE, "hour": HOUR, "day": DAY}
ROLLUPS = {
    grain: Table(
        f"totals_by_{grain}",
        {
            "period_start": TIME,
            "productcategory": "string",
            **ORDER_TOTALS,
            "peak_orders": "bigint",
        },
    )
    for grain in GRAINS
}
DAY_TO_DATE = Table(
    "day_to_date",
    {
        "event_hour": TIME,
        "currency": "string",
        "orders_so_far": "bigint",
        "amount_so_far": "double",
    },
)


def start_settlement_totals(
    messages: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Aggregate revenue for settlement by window, currency and payment method, exact to the cent.

    Amounts too large to store are excluded from the sum and counted as `oversized`.
    """
    group_keys = ["currency", "paymentmethod"]
    sales = decode_timestamped_sales(
        messages.stream(consumer.closing_windows()), ["transactionid", *group_keys]
    )
    measures = [
        F.count("transactionid").alias("num_orders"),
        exact_sum(cents(F.col("totalamount"))).alias("total_amount"),
        F.count_if(oversized(F.col("totalamount"))).alias("oversized"),
    ]
    windows = aggregate_closed_windows(sales, group_keys, measures)
    return start_stream(
        windows, consumer, make_batch_writer(targets.database, SETTLEMENT_WINDOWS)
    )


def start_sliding_totals(
    sales: Source, consumer: Consumer, targets: Targets, length: timedelta = HOUR
) -> StreamingQuery:
    """Aggregate orders and revenue per category over windows of `length` that slide every five minutes."""
    windows = aggregate_closed_windows(
        with_valid_event_time(sales.stream(consumer.closing_windows())),
        ["productcategory"],
    )
    sliding_totals = sliding_windows(
        windows, length, WINDOW_SIZE, ["productcategory"], merged_totals()
    )
    return start_stream(
        sliding_totals, consumer, make_batch_writer(targets.database, SLIDING_WINDOWS)
    )


def start_rollups(
    sales: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Roll up category totals at 5-minute, hourly and daily grains, with each period's peak 5-minute order count.

    Coarser grains are derived from the closed 5-minute windows, so all three tables are consistent.
    """
    periods = []
    for grain, duration in GRAINS.items():
        start = floor_time(F.col("event_hour"), duration)
        end = start + interval(duration)
        periods.append(
            F.struct(
                F.lit(grain).alias("grain"),
                start.alias("period_start"),
                end.alias("period_end"),
            )
        )
    windows = aggregate_closed_windows(
        with_valid_event_time(sales.stream(consumer.closing_windows())),
        ["productcategory"],
    )
    rollups = aggregate_closed_periods(
        windows.select("*", F.inline(F.array(*periods))),
        F.col("period_end"),
        ["grain", "period_start", "productcategory"],
        [*merged_totals(), F.max("num_orders").alias("peak_orders")],
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        writes = (
            (targets.database, table, batch.filter(F.col("grain") == grain))
            for grain, table in ROLLUPS.items()
        )
        write_all(write_id, *writes)

    return start_stream(rollups, consumer, write_batch)


def start_day_to_date(
    sales: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Append cumulative sales since midnight per currency, as of the end of each window.

    Windows close in order, so each batch resumes the running totals from the last row written for the day.
    """
    day = F.col("event_hour").cast("date")
    running_window = Window.partitionBy("currency", day).orderBy("event_hour")
    running_totals = {
        "orders_so_far": F.sum("num_orders").over(running_window),
        "amount_so_far": F.sum("total_amount").over(running_window),
    }

    def write_batch(batch: DataFrame, write_id: str) -> None:
        first_day_start = F.lit(batch.agg(F.min(day).cast("string")).first()[0]).cast(
            TIME
        )
        existing_totals = targets.database.read(DAY_TO_DATE).filter(
            F.col("event_hour") >= first_day_start
        )
        latest_totals = last_per_key(
            existing_totals.withColumn("day", day), ["currency", "day"], ["event_hour"]
        )
        increments = batch.selectExpr(
            "event_hour", "currency", "num_orders", "total_amount", "true AS is_new"
        )
        increments = increments.union(
            latest_totals.selectExpr(*DAY_TO_DATE.columns, "false")
        )
        targets.database.write(
            DAY_TO_DATE,
            increments.withColumns(running_totals).filter("is_new"),
            write_id,
        )

    windows = aggregate_closed_windows(
        with_valid_event_time(sales.stream(consumer.closing_windows())), ["currency"]
    )
    return start_stream(windows, consumer, write_batch)


def currency_payment_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement totals for the recorded topic."""
    return run_backlog(
        start_settlement_totals, spark, data_dir, MESSAGES
    ).database.read(SETTLEMENT_WINDOWS)


def sliding_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding window totals for the recorded archive."""
    return run_backlog(start_sliding_totals, spark, data_dir, ARCHIVE).database.read(
        SLIDING_WINDOWS
    )


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three rollup tables for the recorded archive, labelled by `grain`."""
    database = run_backlog(start_rollups, spark, data_dir, ARCHIVE).database
    rollups = (
        database.read(table).select(F.lit(grain).alias("grain"), "*")
        for grain, table in ROLLUPS.items()
    )
    return reduce(DataFrame.union, rollups)


def day_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-to-date totals for the recorded archive."""
    return run_backlog(start_day_to_date, spark, data_dir, ARCHIVE).database.read(
        DAY_TO_DATE
    )
