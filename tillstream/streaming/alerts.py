"""Streaming alerts for order spikes per category and purchase bursts per customer."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    MICROSECOND,
    epoch_micros,
    from_epoch_micros,
    interval,
)
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.keyed import semi_join
from tillstream.operators.windows import (
    WINDOW_SIZE,
    aggregate_closed_windows,
    sliding_windows,
)
from tillstream.schemas import TIME, Table
from tillstream.session import cached
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.journal import Journal, day_number
from tillstream.streaming.runner import run_backlog, start_stream, make_batch_writer

BURST_WINDOW = timedelta(minutes=5)

ORDER_SPIKES = Table(
    "order_spikes",
    {
        "event_hour": TIME,
        "productcategory": "string",
        "num_orders": "bigint",
        "usual_orders": "double",
        "is_spike": "boolean",
    },
)
BURST_ALERTS = Table(
    "burst_alerts",
    {
        "customerid": "string",
        "alert_time": TIME,
        "purchases": "bigint",
        "burst_start": TIME,
    },
    key=("customerid", "alert_time"),
    seldom_written=True,
)

PURCHASES = Table(
    "purchases",
    {
        "customerid": "string",
        "transactionid": "string",
        "micros": "bigint",
        "day": "int",
    },
)


def start_spike_watch(
    sales: Source,
    consumer: Consumer,
    targets: Targets,
    lookback: int = 12,
    factor: int = 3,
    min_orders: int = 5,
) -> StreamingQuery:
    """Append each closed category window with the mean order count of the preceding `lookback` windows.

    A window is a spike if it has at least `min_orders` orders and more than `factor` times that mean.
    The window and its lookback period form one sliding window, so both close at the same time.
    """
    windows_df = aggregate_closed_windows(
        with_valid_event_time(sales.stream(consumer.closing_windows())),
        ["productcategory"],
    )
    aggregations = [
        F.max("event_hour").alias("event_hour"),
        F.max_by("num_orders", "event_hour").alias("num_orders"),
        F.sum("num_orders").alias("all_orders"),
    ]
    sliding_df = sliding_windows(
        windows_df,
        (lookback + 1) * WINDOW_SIZE,
        WINDOW_SIZE,
        ["productcategory"],
        aggregations,
    )
    orders = F.col("num_orders")
    prior_orders = F.col("all_orders") - F.col("num_orders")
    flagged_df = sliding_df.filter(
        F.col("event_hour") + interval(WINDOW_SIZE) == F.col("window_end")
    ).withColumns(
        {
            "usual_orders": prior_orders / lookback,
            "is_spike": (orders >= min_orders)
            & (orders * lookback > prior_orders * factor),
        }
    )
    return start_stream(
        ORDER_SPIKES.conform(flagged_df),
        consumer,
        make_batch_writer(targets.database, ORDER_SPIKES),
    )


def start_burst_watch(
    sales: Source,
    consumer: Consumer,
    targets: Targets,
    span: timedelta = BURST_WINDOW,
    min_purchases: int = 5,
) -> StreamingQuery:
    """Alert on each purchase that brings a customer to `min_purchases` or more within `span`.

    A late purchase can complete or extend a burst of any age, so all purchases are retained, partitioned
    by day. Each batch reads only the relevant days, recounts its customers' purchases around its event
    times, and upserts the affected alerts.
    """
    journal = Journal(sales.spark, consumer, PURCHASES)
    span_micros = span // MICROSECOND
    bucket = _time_bucket(span_micros)
    event_time = from_epoch_micros(F.col("micros"))
    days_in_range = F.sequence(
        day_number(event_time - interval(span)), day_number(event_time + interval(span))
    )

    def upsert_alerts(batch_df: DataFrame, write_id: str) -> None:
        history_df = journal.on_days(batch_df.select(F.explode(days_in_range)))
        journal.add(batch_df)
        buckets_df = batch_df.select(
            "customerid",
            F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("slot"),
        )
        nearby_df = semi_join(
            history_df.withColumn("slot", bucket), buckets_df, ["customerid", "slot"]
        ).drop("slot")
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
            nearby_df.withColumn("is_new", F.lit(False))
        )
        with cached(
            _count_trailing_purchases(combined_df, span_micros).filter(
                F.col("purchases") >= min_purchases
            )
        ) as alerts_df:
            targets.database.write(BURST_ALERTS, alerts_df, write_id)

    sales_df = with_valid_event_time(
        sales.stream(consumer).filter(
            "customerid IS NOT NULL AND transactionid IS NOT NULL"
        )
    )
    purchases_df = sales_df.withColumns(
        {
            "micros": epoch_micros(F.col("event_time")),
            "day": day_number(F.col("event_time")),
        }
    )
    return start_stream(PURCHASES.conform(purchases_df), consumer, upsert_alerts)


def _count_trailing_purchases(purchases_df: DataFrame, span_micros: int) -> DataFrame:
    """Return the purchase count and earliest timestamp of each trailing window containing a new purchase.

    Time is split into buckets of `span_micros`. Each window partition holds one customer's bucket and the
    preceding one, with one row per timestamp. This bounds its size even for a hot key such as a shared account.
    """
    deduplicated_df = purchases_df.groupBy(*PURCHASES.columns).agg(
        F.max("is_new").alias("is_new")
    )
    counts_df = deduplicated_df.groupBy("customerid", "micros").agg(
        F.count("*").alias("sold"), F.max("is_new").alias("is_new")
    )
    bucket = _time_bucket(span_micros)
    window_spec = Window.partitionBy("customerid", "slot").orderBy("micros")
    # Subtract two cumulative sums, because Spark recomputes a sliding frame for every row.
    cumulative_frame = window_spec.rangeBetween(Window.unboundedPreceding, 0)
    expired_frame = window_spec.rangeBetween(Window.unboundedPreceding, -span_micros)

    df = counts_df.withColumn("slot", F.explode(F.array(bucket, bucket + 1)))
    df = df.withColumn("next_micros", F.lead("micros").over(window_spec)).withColumns(
        {
            "purchases": F.sum("sold").over(cumulative_frame)
            - F.zeroifnull(F.sum("sold").over(expired_frame)),
            "first_micros": F.coalesce(
                F.max("next_micros").over(expired_frame),
                F.min("micros").over(cumulative_frame),
            ),
            "last_new": F.max(F.when(F.col("is_new"), F.col("micros"))).over(
                cumulative_frame
            ),
        }
    )
    affected_df = df.filter(
        (F.col("slot") == bucket) & (F.col("last_new") > F.col("micros") - span_micros)
    )
    return affected_df.withColumns(
        {
            "alert_time": from_epoch_micros(F.col("micros")),
            "burst_start": from_epoch_micros(F.col("first_micros")),
        }
    )


def _time_bucket(span_micros: int) -> Column:
    return F.expr(f"(micros - pmod(micros, {span_micros})) DIV {span_micros}")


def order_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded archive's closed category windows, flagging spikes relative to the preceding hour."""
    return run_backlog(start_spike_watch, spark, data_dir, ARCHIVE).database.read(
        ORDER_SPIKES
    )


def purchase_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customers with five or more purchases within five minutes in the recorded archive."""
    return run_backlog(
        start_burst_watch, spark, data_dir, ARCHIVE, in_batches=True
    ).database.read(BURST_ALERTS)
