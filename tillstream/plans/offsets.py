"""Log health checks: offset gaps in the archive, consumer lag and partition skew."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import elapsed, floor_time
from tillstream.operators.positions import BLOCK_OFFSETS, offset_block
from tillstream.operators.skew import repartition_by_block, with_running_aggregates
from tillstream.schemas import POSITION
from tillstream.sources.recorded import ARCHIVE, MESSAGES, OFFSET_COMMITS, read_recorded

# Arrivals are aggregated to one row per microsecond, which bounds block size even during traffic spikes.
BLOCK_DURATION = timedelta(minutes=1)


def find_offset_gaps(
    archive: DataFrame, block_offsets: int = BLOCK_OFFSETS
) -> DataFrame:
    """Find the maximal contiguous offset ranges that an export skipped ('missing') or duplicated ('repeated')."""
    offset = F.col("log_offset")
    is_duplicate = F.col("copies") > 1
    partitioned = repartition_by_block(
        archive.select(*POSITION), "log_partition", offset_block(block_offsets)
    )
    positions = with_running_aggregates(
        partitioned.groupBy(*POSITION, "block").agg(F.count("*").alias("copies")),
        "log_partition",
        ["log_offset"],
        F.col("block"),
        {
            "previous": (F.max, offset),
            "repeated_before": (F.sum, is_duplicate.cast("bigint")),
        },
    )
    # Gaps and islands: offset minus the count of earlier duplicated offsets is constant within a run and identifies it.
    segments = positions.selectExpr(
        "log_partition",
        """stack(2,
            'missing', log_offset > previous + 1, previous, previous + 1, log_offset - 1, 0L,
            'repeated', copies > 1, log_offset - zeroifnull(repeated_before), log_offset, log_offset, copies - 1
        ) AS (kind, applies, run, first_offset, last_offset, extra_rows)""",
    )
    runs = (
        segments.filter("applies")
        .groupBy("log_partition", "kind", "run")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("extra_rows").alias("extra_rows"),
        )
    )
    run_length = "last_offset - first_offset + 1 AS offsets"
    return runs.selectExpr(
        "log_partition", "first_offset", "last_offset", "kind", run_length, "extra_rows"
    )


def compute_consumer_lag(
    commits: DataFrame, messages: DataFrame, block_duration: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Compute the offset lag and the age of the next unread message at each commit.

    Commits and arrivals are unioned into one timeline per log partition and the end offset is
    carried forward as a running maximum. This avoids joining each commit to all earlier messages.
    """
    commits = commits.distinct().withColumn("at", F.col("committed_at"))
    next_messages = messages.selectExpr(
        "log_partition", "log_offset AS next_offset", "arrived_at AS waiting_since"
    )
    commit_events = commits.join(
        next_messages, ["log_partition", "next_offset"], "left"
    )
    arrivals = messages.groupBy("log_partition", F.col("arrived_at").alias("at"))
    arrivals = arrivals.agg((F.max("log_offset") + 1).alias("reached"))
    events = commit_events.unionByName(arrivals, allowMissingColumns=True)
    # Arrivals have a null consumer_group and sort first, so a commit sees arrivals with the same timestamp.
    timeline = with_running_aggregates(
        repartition_by_block(
            events, "log_partition", floor_time(F.col("at"), block_duration)
        ),
        "log_partition",
        ["at", "consumer_group"],
        F.col("block"),
        {"end_offset": (F.max, F.col("reached"))},
    )
    return timeline.filter("committed_at IS NOT NULL").select(
        "consumer_group",
        "log_partition",
        "committed_at",
        "next_offset",
        "end_offset",
        (F.col("end_offset") - F.least("end_offset", "next_offset")).alias(
            "lag_offsets"
        ),
        elapsed(
            F.col("waiting_since"), F.greatest("waiting_since", "committed_at")
        ).alias("lag_ms"),
    )


def compute_partition_balance(messages: DataFrame) -> DataFrame:
    """Each log partition's load, the key that sends it most, and its keys that other partitions share.

    The broker keeps order only within a partition, so the messages of a shared key can overtake
    each other.
    """
    key_stats = messages.groupBy("log_partition", "msg_key").agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
    )
    key_stats = key_stats.withColumn(
        "is_shared", F.count("msg_key").over(Window.partitionBy("msg_key")) > 1
    )
    hottest_key = F.max(F.when(F.isnotnull("msg_key"), F.struct("messages", "msg_key")))
    return key_stats.groupBy("log_partition").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.count_if("is_shared").alias("shared_keys"),
        hottest_key["msg_key"].alias("busiest_key"),
        hottest_key["messages"].alias("busiest_key_messages"),
    )


def archive_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicated offset ranges in the recorded archive."""
    return find_offset_gaps(read_recorded(spark, data_dir, ARCHIVE))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on the recorded topic at every recorded commit."""
    return compute_consumer_lag(
        read_recorded(spark, data_dir, OFFSET_COMMITS),
        read_recorded(spark, data_dir, MESSAGES),
    )


def log_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of messages and keys across the recorded topic's log partitions."""
    return compute_partition_balance(read_recorded(spark, data_dir, MESSAGES))
