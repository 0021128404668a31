"""Test that results are independent of micro-batch boundaries and that batch cost does not grow with job history."""

from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial
from importlib import import_module
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrame

from tests.builders import NOON, at, make_dataframe, sale, values
from tillstream import catalog
from tillstream.jobs.aggregation import (
    AGGREGATION_REJECTS,
    start_aggregation_job,
    start_guarded_aggregation,
)
from tillstream.jobs.cutover import start_cutover
from tillstream.jobs.supervisor import Supervisor
from tillstream.jobs.transactions import TRANSACTION_REJECTS, start_transaction_job
from tillstream.schemas import CATEGORY_WINDOWS
from tillstream.sources.consumer import Consumer
from tillstream.sources.folder import FolderSource
from tillstream.sources.kafka import KafkaSource
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.alerts import start_burst_watch
from tillstream.streaming.corrections import start_corrected_totals
from tillstream.streaming.customers import PROFILES, start_profiles
from tillstream.streaming.journal import Journal
from tillstream.streaming.monitoring import losses


@dataclass(frozen=True)
class SpySource(FolderSource):
    readers: list[Consumer] = field(default_factory=list)

    def stream(self, consumer: Consumer) -> DataFrame:
        self.readers.append(consumer)
        return super().stream(consumer)


def broker_options(consumer: Consumer) -> dict[str, str]:
    """Return the Kafka connector options used for a consumer when the source has a batch size limit."""
    mock_spark = MagicMock()
    KafkaSource(
        mock_spark, "broker.invalid:9092", options={"MaxOffsetsPerTrigger": "10"}
    ).stream(consumer)
    return mock_spark.readStream.format().options.call_args.kwargs


@pytest.mark.parametrize("from_archive", [False, True])
def test_batch_size_limit_does_not_drop_backlog_records(
    spark, topic, targets, from_archive
):
    for partition in range(8):
        topic.send(sale("early"), sale("closing", at(6)), partition=partition)
    topic.source = replace(topic.source, files_per_batch=1)
    topic.run(
        partial(start_cutover, archive=make_dataframe(spark, ARCHIVE, []))
        if from_archive
        else start_aggregation_job
    )
    assert values(targets.database.read(CATEGORY_WINDOWS)) == [
        (NOON, "kitchen", 8, 80.0)
    ]


@pytest.mark.parametrize(
    "name", sorted({*catalog.MESSAGE_JOBS, *catalog.SALES_JOBS} - {"scoring"})
)
def test_only_jobs_that_close_windows_ignore_batch_size_limits(
    spark, topic, archive, targets, monkeypatch, capsys, name
):
    job = (catalog.MESSAGE_JOBS | catalog.SALES_JOBS)[name]
    job_input = topic if name in catalog.MESSAGE_JOBS else archive
    source = SpySource(spark, job_input.source.path, job_input.source.table)
    monkeypatch.setattr(
        import_module(job.__module__), "start_stream", lambda df, *_, **__: df.explain()
    )
    job(source, job_input.consumer, targets)
    closes_windows = (
        "EventTimeWatermark" in capsys.readouterr().out or name == "deduplicated-totals"
    )
    assert [
        "MaxOffsetsPerTrigger" not in broker_options(consumer)
        for consumer in source.readers
    ] == [closes_windows]


def test_delivery_jobs_use_default_starting_offsets_and_separate_consumer_groups(
    spark, topic, targets
):
    source = SpySource(spark, topic.source.path, topic.source.table)
    supervisor = Supervisor(
        source, Consumer("shop", topic.consumer.checkpoint, interval=None), targets
    )
    supervisor.start()
    supervisor.wait()
    starting_offsets = {
        options["groupIdPrefix"]: options["startingOffsets"]
        for options in map(broker_options, source.readers)
    }
    assert starting_offsets == {
        "shop-transaction": "latest",
        "shop-aggregation": "latest",
        "shop-raw": "earliest",
    }


@pytest.mark.parametrize("job", [start_aggregation_job, start_guarded_aggregation])
def test_window_jobs_read_each_message_once(topic, targets, job):
    topic.send(sale("a"), "broken", sale("b"), sale(transactiondate="soon"))
    progress_updates = topic.run(job).recentProgress
    assert sum(progress.numInputRows for progress in progress_updates) == 4
    assert losses(progress_updates) == {"not_object": 1, "bad_time": 1}
    assert values(targets.files.read(AGGREGATION_REJECTS), "log_offset") == [1, 3]


def test_valid_batch_does_not_create_reject_table(topic, targets):
    topic.send(sale())
    topic.run(start_transaction_job)
    assert not Path(targets.files.folder(TRANSACTION_REJECTS)).exists()


@pytest.mark.parametrize(
    ("job", "rows_read"), [(start_corrected_totals, 6), (start_burst_watch, 5)]
)
def test_single_row_batch_reads_history_only_for_affected_day(
    archive, monkeypatch, job, rows_read
):
    archive.send(
        *(
            sale(f"t{day}-{n}", NOON - timedelta(days=day))
            for day in range(10)
            for n in range(5)
        )
    )
    archive.run(job)
    original_on_days, row_counts = Journal.on_days, []
    monkeypatch.setattr(
        Journal,
        "on_days",
        lambda *args: row_counts.append((df := original_on_days(*args)).count()) or df,
    )
    archive.send(sale("t3-0", NOON - timedelta(days=3), totalamount=1.0))
    archive.run(job)
    assert row_counts == [rows_read]


def test_single_row_batch_updates_one_position_and_one_profile(archive, targets):
    archive.send(*(sale(customerid=f"customer-{n}") for n in range(50)))
    archive.run(start_profiles)
    archive.send(sale())
    write_only_database = MagicMock(spec=["write"], write=targets.database.write)
    (progress,) = archive.run(
        start_profiles, database=write_only_database
    ).recentProgress
    assert [state.numRowsUpdated for state in progress.stateOperators] == [1, 1]
    assert values(
        targets.database.read(PROFILES).filter("num_orders = 2"), "customerid"
    ) == ["customer-1"]
