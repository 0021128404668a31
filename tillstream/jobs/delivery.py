"""End-to-end acceptance test that replays recorded messages through a new deployment's servers."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs.publishing import REFILLED_TOPIC, start_republish_job
from tillstream.jobs.supervisor import DELIVERY_JOBS, Supervisor
from tillstream.schemas import Table
from tillstream.servers import Servers
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Sink
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES, recorded_source

DELIVERY_LOG = Table(
    "delivery_log",
    {
        "server": "string",
        "stand_in": "boolean",
        "target": "string",
        "rows_sent": "bigint",
    },
)


@dataclass(frozen=True)
class LoggedSink:
    """Sink wrapper that records the row count in `log` after each successful write."""

    server: str
    sink: Sink
    log: FolderStore

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        self.sink.write(table, df, write_id)
        log_entry_df = df.agg(
            F.lit(self.server).alias("server"),
            F.lit(isinstance(self.sink, FolderStore)).alias("stand_in"),
            F.lit(table.name).alias("target"),
            F.count("*").alias("rows_sent"),
        )
        self.log.write(
            DELIVERY_LOG,
            log_entry_df,
            f"{write_id or uuid.uuid4().hex}-{self.server}-{table.name}",
        )


def deliver_recording(recording: Source, servers: Servers) -> DataFrame:
    """Publish a recording to the sales topic, process the backlog, and report write counts per target.

    Written rows are not cleaned up, so use empty or renamed topics, tables and indexes.
    `rows_sent` includes duplicate keys, although a keyed target keeps only one row per key.
    """
    spark, source = recording.spark, recording
    targets = servers.targets(spark)
    if servers.broker:
        targets.topics.write(REFILLED_TOPIC, recording.read())
        source = servers.broker.source(spark)

    sinks = {
        "database": targets.database,
        "search": targets.search,
        "topics": targets.topics,
    }
    logged_targets = replace(
        targets,
        **{
            server: LoggedSink(server, sink, targets.files)
            for server, sink in sinks.items()
        },
    )
    supervisor = Supervisor(
        source,
        Consumer.for_backlog(spark),
        logged_targets,
        DELIVERY_JOBS | {"republish": start_republish_job},
    )
    supervisor.start()
    supervisor.wait()
    writes_by_target = (
        targets.files.read(DELIVERY_LOG)
        .filter("rows_sent > 0")
        .groupBy("server", "target", "stand_in")
    )
    return writes_by_target.agg(
        F.count("*").alias("batches"), F.sum("rows_sent").alias("rows_sent")
    )


def external_server_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the recorded topic through the session's configured servers, and report on each target.

    Writes for an unconfigured server fall back to a folder and are flagged in the `stand_in` column.
    """
    return deliver_recording(
        recorded_source(spark, data_dir, MESSAGES), Servers.of_session(spark)
    )
