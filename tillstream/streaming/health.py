"""Health metrics for the live feed, aggregated by arrival time.

Windows are never finalized because topic partitions are consumed at different rates. The state is
one small row per window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sketches import approx_percentiles
from tillstream.functions.times import HOUR, MILLISECOND, elapsed, floor_time, interval
from tillstream.operators.decode import decode_timestamped_sales, decode
from tillstream.operators.windows import WATERMARK_DELAY, period_start
from tillstream.schemas import TIME, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES
from tillstream.streaming.runner import run_backlog, start_stream, make_batch_writer

_HEALTH_COUNTS = (
    "messages",
    "value_bytes",
    "malformed",
    "no_id",
    "no_time",
    "wrong_key",
    "delayed",
)
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

FEED_HEALTH = Table(
    "feed_health",
    {"arrival_window": TIME, **dict.fromkeys(_HEALTH_COUNTS, "bigint")},
    key=("arrival_window",),
)
ARRIVAL_DELAYS = Table(
    "arrival_delays",
    {
        "arrival_hour": TIME,
        "messages": "bigint",
        "max_delay_ms": "bigint",
        **dict.fromkeys(_PERCENTILES, "double"),
    },
    key=("arrival_hour",),
)


def start_feed_health(
    messages: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Track volume, malformed messages and quality issues in well-formed messages per 5-minute window."""
    quality_checks = {
        "no_id": F.isnull("transactionid"),
        "no_time": F.isnull("event_time"),
        "wrong_key": F.isnotnull("transactionid")
        & ~F.col("msg_key").eqNullSafe(F.col("transactionid")),
        "delayed": F.col("arrived_at")
        > F.col("event_time") + interval(WATERMARK_DELAY),
    }
    decoded = decode(messages.stream(consumer), fields=["transactionid"])
    metrics = (
        decoded.withColumn("arrival_window", period_start("arrived_at"))
        .groupBy("arrival_window")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
            F.count("reason").alias("malformed"),
            *(
                F.count_if(F.isnull("reason") & has_issue).alias(name)
                for name, has_issue in quality_checks.items()
            ),
        )
    )
    return start_stream(
        metrics, consumer, make_batch_writer(targets.database, FEED_HEALTH), "update"
    )


def start_arrival_delays(
    messages: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Track hourly latency from event time to topic arrival, to validate the watermark delay."""
    sales = decode_timestamped_sales(messages.stream(consumer), fields=())
    delay = elapsed(F.col("event_time"), floor_time(F.col("arrived_at"), MILLISECOND))
    delays = sales.select(
        period_start("arrived_at", HOUR).alias("arrival_hour"), delay.alias("delay")
    )
    hourly_stats = delays.groupBy("arrival_hour").agg(
        F.count("*").alias("messages"),
        F.max("delay").alias("max_delay_ms"),
        *approx_percentiles("delay", _PERCENTILES),
    )
    return start_stream(
        hourly_stats,
        consumer,
        make_batch_writer(targets.database, ARRIVAL_DELAYS),
        "update",
    )


def feed_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health metrics for the recorded topic."""
    return run_backlog(start_feed_health, spark, data_dir, MESSAGES).database.read(
        FEED_HEALTH
    )


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate hourly delay percentiles for the recorded topic."""
    return run_backlog(start_arrival_delays, spark, data_dir, MESSAGES).database.read(
        ARRIVAL_DELAYS
    )
