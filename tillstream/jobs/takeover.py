"""Resume consumption for existing consumer groups from the offsets they committed to the broker."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.keyed import last_per_key
from tillstream.operators.positions import end_offsets, from_offsets
from tillstream.operators.skew import fits_broadcast, join_lookup
from tillstream.schemas import ARRIVAL, PAYLOAD_FIELDS, POSITION, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES, OFFSET_COMMITS, read_recorded
from tillstream.streaming.runner import run_backlog, start_stream

_OFFSET_KEY = ("consumer_group", "log_partition")

GROUP_OFFSETS = Table(
    "group_offsets",
    {"consumer_group": "string", "log_partition": "bigint", "next_offset": "bigint"},
    _OFFSET_KEY,
)
GROUP_DELIVERIES = Table(
    "group_deliveries",
    {"consumer_group": "string", **ARRIVAL, **PAYLOAD_FIELDS, "output": "string"},
    partition_by=("output",),
)


def committed_positions(commits: DataFrame) -> DataFrame:
    """Return the most recently committed offset per group and log partition, even if it was a rewind."""
    return last_per_key(commits, _OFFSET_KEY, ["committed_at", "next_offset"]).select(
        *GROUP_OFFSETS.columns
    )


def start_group_takeover(
    source: Source, consumer: Consumer, targets: Targets, commits: DataFrame
) -> StreamingQuery:
    """Write each consumer group's unread messages to its own folder, and save its new offsets.

    The topic is read once for all groups. A group with no commit for a log partition starts at that
    partition's end offset as of the first run. Offsets saved by an earlier takeover are also honoured,
    so no message is redelivered.
    """
    state = consumer.tables(source.spark)
    if not state.version(GROUP_OFFSETS):
        committed = _merge_max_offsets(
            committed_positions(commits), targets.files.read(GROUP_OFFSETS)
        )
        defaults = _fan_out_to_groups(end_offsets(source.read()), committed).drop(
            "output"
        )
        state.replace(
            GROUP_OFFSETS,
            committed.unionByName(
                defaults.join(committed, list(_OFFSET_KEY), "left_anti")
            ),
        )
    start_offsets = state.read(GROUP_OFFSETS)
    can_broadcast = fits_broadcast(start_offsets)
    min_offsets = dict(
        start_offsets.groupBy("log_partition").min("next_offset").collect()
    )

    def deliver_batch(batch: DataFrame, write_id: str) -> None:
        joined = join_lookup(batch, start_offsets, _OFFSET_KEY, "left", can_broadcast)
        unread = joined.filter("next_offset IS NULL OR log_offset >= next_offset")
        targets.files.write(GROUP_DELIVERIES, unread, write_id)
        # Save offsets after writing the messages, so they never advance past undelivered data.
        delivered = targets.files.written_by(GROUP_DELIVERIES, write_id)
        new_offsets = delivered.selectExpr(
            *_OFFSET_KEY, "log_offset + 1 AS next_offset"
        ).union(start_offsets)
        targets.files.replace(
            GROUP_OFFSETS,
            _merge_max_offsets(new_offsets, targets.files.read(GROUP_OFFSETS)),
            write_id,
        )

    messages = source.stream(consumer.from_earliest()).filter(from_offsets(min_offsets))
    return start_stream(
        _fan_out_to_groups(messages, start_offsets),
        consumer,
        deliver_batch,
        single_pass=True,
    )


def _fan_out_to_groups(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replicate each row per `consumer_group`, adding its `output` folder. Assumes a topic has few groups."""
    outputs = offsets.select("consumer_group", _folder_name()).distinct().collect()
    folder_by_group = F.create_map(
        *(F.lit(name) for row in outputs for name in row)
    ).cast("map<string, string>")
    return df.select("*", F.explode(folder_by_group).alias("consumer_group", "output"))


def _folder_name() -> Column:
    """Build a filesystem-safe folder name from any group name; the hash suffix keeps it unique."""
    prefix = F.regexp_extract("consumer_group", r"[\w-]{1,64}", 0)
    return F.concat_ws("-", prefix, F.sha2("consumer_group", 224))


def _merge_max_offsets(offsets: DataFrame, other_offsets: DataFrame) -> DataFrame:
    return (
        offsets.unionByName(other_offsets)
        .groupBy(*_OFFSET_KEY)
        .agg(F.max("next_offset").alias("next_offset"))
    )


def resume_from_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the recorded consumer group offsets, and return the messages delivered to each group."""
    takeover_job = partial(
        start_group_takeover, commits=read_recorded(spark, data_dir, OFFSET_COMMITS)
    )
    delivered = run_backlog(takeover_job, spark, data_dir, MESSAGES).files.read(
        GROUP_DELIVERIES
    )
    return delivered.select("consumer_group", *POSITION, "arrived_at", "msg_key")
