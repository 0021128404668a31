"""Streaming customer aggregations: running profiles and shopping sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.money import cents, exact_sum
from tillstream.functions.times import format_duration
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.windows import id_placeholder, with_watermark
from tillstream.schemas import ARRIVAL, MONEY_TOTAL, POSITION, TIME, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.runner import run_backlog, start_stream, make_batch_writer

SESSION_GAP = timedelta(minutes=30)

PROFILES = Table(
    "customer_profiles",
    {
        "customerid": "string",
        "currency": "string",
        "num_orders": "bigint",
        "total_amount": MONEY_TOTAL,
        "first_purchase": TIME,
        "last_purchase": TIME,
        "last_paymentmethod": "string",
    },
    key=("customerid", "currency"),
)
SESSIONS = Table(
    "customer_sessions",
    {
        "customerid": "string",
        "first_purchase": TIME,
        "last_purchase": TIME,
        "num_orders": "bigint",
        "products": "bigint",
        "units": "bigint",
    },
)


def start_profiles(
    sales: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Maintain a profile per customer and currency, counting each message once regardless of lateness.

    Processed message positions and profiles are held in the stream's keyed state, so each batch
    accesses only the state for its own keys and upserts only the affected profiles.
    """
    valid_sales = with_valid_event_time(
        sales.stream(consumer).filter("customerid IS NOT NULL")
    )
    amount = cents(F.col("totalamount")).alias("amount")
    purchases = valid_sales.select(
        *ARRIVAL, *PROFILES.key, id_placeholder(), amount, "event_time", "paymentmethod"
    )
    profiles = (
        purchases.dropDuplicates(list(POSITION))
        .groupBy(F.struct(*PROFILES.key).alias("owner"))
        .agg(
            F.count("transactionid").alias("num_orders"),
            exact_sum(F.col("amount")).alias("total_amount"),
            F.min("event_time").alias("first_purchase"),
            F.max("event_time").alias("last_purchase"),
            F.max_by("paymentmethod", F.struct("event_time", *ARRIVAL)).alias(
                "last_paymentmethod"
            ),
        )
    )
    updated_profiles = PROFILES.conform(profiles.select("owner.*", "*"))
    return start_stream(
        updated_profiles,
        consumer,
        make_batch_writer(targets.database, PROFILES),
        "update",
    )


def start_sessions(
    sales: Source, consumer: Consumer, targets: Targets, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append each shopping session once the customer has been inactive for longer than `gap`.

    Each task merges its own rows into partial sessions before the shuffle. An open session stores
    its totals and distinct product IDs, so its state is bounded by catalogue size, not sales volume.
    """
    purchases = with_watermark(
        with_valid_event_time(
            sales.stream(consumer.closing_windows()).filter("customerid IS NOT NULL")
        )
    )
    sessions = purchases.groupBy(
        "customerid", F.session_window("clock", format_duration(gap))
    ).agg(
        F.min("event_time").alias("first_purchase"),
        F.max("event_time").alias("last_purchase"),
        F.count("transactionid").alias("num_orders"),
        F.size(F.collect_set("productid")).cast("bigint").alias("products"),
        F.sum("productquantity").alias("units"),
    )
    return start_stream(
        SESSIONS.conform(sessions),
        consumer,
        make_batch_writer(targets.database, SESSIONS),
    )


def customer_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer profiles after processing the full recorded archive."""
    return run_backlog(start_profiles, spark, data_dir, ARCHIVE).database.read(PROFILES)


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed shopping sessions for the recorded archive."""
    return run_backlog(start_sessions, spark, data_dir, ARCHIVE).database.read(SESSIONS)
