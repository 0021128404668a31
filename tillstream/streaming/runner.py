"""Helpers for starting `foreachBatch` streaming queries and running jobs over recorded data."""

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.files import HadoopFileSystem
from tillstream.functions.times import format_duration
from tillstream.schemas import Table
from tillstream.session import cached, is_single_machine
from tillstream.sinks.targets import FolderTargets, Sink, Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import recorded_source

Job = Callable[[Source, Consumer, Targets], StreamingQuery]

BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Defaults, applied only if not already set on the session.
_STREAM_SETTINGS = {
    # Store state off-heap, and skip the extra lookup that row count tracking adds to each write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to avoid data skew from shared accounts.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Cached batches are too short-lived to be worth compressing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # With an isolated class loader, each stream would recompile the same decoding code.
    "spark.sql.artifact.isolation.enabled": "false",
}
# On a mounted file system a plain rename is atomic, and the default checkpoint file manager spawns
# several processes per rename.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_MIN_CLUSTER_CORES = 200
# Avoid small files when a few closed windows are spread across many state partitions.
_MIN_ROWS_PER_TASK = 4000
_query_start_lock = threading.Lock()


def start_stream(
    df: DataFrame,
    consumer: Consumer,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    single_pass: bool = False,
) -> StreamingQuery:
    """Start a query that calls `handler(batch, write_id)` for each non-empty batch. An error fails the query.

    The write ID is stable across replays of a batch and differs between checkpoints, so sinks can
    use it for exactly-once writes. Batches are fully materialized and cached first, which lets
    `handler` read them repeatedly and commits their state even if every sink skips them. A
    stateless stream whose `handler` reads the batch once can skip this step with `single_pass`.
    """
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_id = f"{query_id.result()}-{batch_id}"
        if single_pass:
            handler(batch, write_id)
            return
        with cached(batch):
            if row_count := batch.count():
                handler(
                    batch.coalesce(math.ceil(row_count / _MIN_ROWS_PER_TASK)), write_id
                )

    trigger = (
        {"availableNow": True}
        if consumer.interval is None
        else {"processingTime": format_duration(consumer.interval)}
    )
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with _temporary_session_defaults(
        df.sparkSession, _build_stream_settings(df.sparkSession, consumer)
    ):
        query = writer.start(
            outputMode=output_mode,
            queryName=consumer.name,
            checkpointLocation=consumer.checkpoint,
        )
    query_id.set_result(query.id)
    return query


def make_batch_writer(sink: Sink, table: Table) -> Callable[[DataFrame, str], None]:
    """Return a handler that writes each batch to `table` unchanged."""
    return partial(sink.write, table)


def run_backlog(
    job: Job,
    spark: SparkSession,
    data_dir: str,
    table: Table,
    targets: FolderTargets | None = None,
    in_batches: bool = False,
) -> FolderTargets:
    """Stream a recorded table through a job and return the targets, which default to new directories.

    The table is read as a single batch so that no row is late. Jobs unaffected by late data can set
    `in_batches` to read it in batches small enough for the cluster to cache.
    """
    source = recorded_source(spark, data_dir, table)
    targets = targets or Targets.in_folder(spark)
    if in_batches:
        source = replace(
            source, bytes_per_batch=BATCH_BYTES_PER_CORE * _estimate_cores(spark)
        )
    job(source, Consumer.for_backlog(spark), targets).awaitTermination()
    return targets


def _estimate_cores(spark: SparkSession) -> int:
    """Estimate the core count, with a lower bound for clusters because they may still be scaling up."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(cores, _MIN_CLUSTER_CORES)


def _build_stream_settings(spark: SparkSession, consumer: Consumer) -> dict[str, str]:
    settings = {
        **_STREAM_SETTINGS,
        "spark.sql.shuffle.partitions": str(_estimate_cores(spark)),
    }
    if HadoopFileSystem(spark, consumer.checkpoint).scheme == "file":
        settings |= _MOUNTED_CHECKPOINT_SETTINGS
    return settings


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset keys, which suffices because a query copies the session config on start."""
    with _query_start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
