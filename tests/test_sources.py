import random
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    PipelineHarness,
    make_arrow_table,
    make_log_records,
    sale,
    values,
)
from tillstream.jobs.intake import TYPED_SALES, start_typed_load
from tillstream.sources.recorded import MESSAGES
from tillstream.streaming import runner


def has_shuffle(df, capsys) -> bool:
    df.explain()
    return "Exchange" in capsys.readouterr().out


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (20, False)])
def test_messages_are_shuffled_only_when_file_is_not_splittable(
    topic, capsys, row_groups, shuffled
):
    rng, row_count = random.Random(1), 2000
    random_messages = make_arrow_table(
        MESSAGES.columns,
        make_log_records(rng.randbytes(2500).hex() for _ in range(row_count)),
    )
    pq.write_table(
        random_messages,
        topic.folder / "noise.parquet",
        row_group_size=row_count // row_groups,
        compression=None,
    )
    assert has_shuffle(topic.source.read(), capsys) == shuffled
    assert has_shuffle(topic.source.stream(topic.consumer), capsys) == shuffled
    assert not has_shuffle(
        topic.source.stream(replace(topic.consumer, interval=timedelta(seconds=1))),
        capsys,
    )


def test_source_path_is_not_treated_as_glob(spark, tmp_path, targets):
    harness, other_harness = (
        PipelineHarness(spark, tmp_path / name, MESSAGES, targets)
        for name in ("sales [1]", "sales 1")
    )
    harness.consumer = replace(
        harness.consumer, checkpoint=str(tmp_path / "checkpoint")
    )
    harness.send(sale("wanted"))
    other_harness.send(sale("other"))
    harness.run(start_typed_load)
    assert values(targets.files.read(TYPED_SALES), "transactionid") == ["wanted"]


def test_files_per_batch_limits_batch_size(topic):
    topic.source = replace(topic.source, files_per_batch=2)
    for transaction_id in "abc":
        topic.send(sale(transaction_id))
    assert [
        progress.numInputRows for progress in topic.run(start_typed_load).recentProgress
    ] == [2, 1]


@pytest.mark.parametrize(("in_batches", "writes"), [(False, 1), (True, 3)])
def test_large_backlog_is_split_into_batches_only_when_requested(
    spark, topic, tmp_path, monkeypatch, in_batches, writes
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    for transaction_id in "abc":
        topic.send(sale(transaction_id))
    (tmp_path / f"{MESSAGES.name}.parquet").symlink_to(topic.folder)
    store = runner.run_backlog(
        start_typed_load, spark, str(tmp_path), MESSAGES, in_batches=in_batches
    ).files
    assert values(store.read(TYPED_SALES), "transactionid") == ["a", "b", "c"]
    assert len(store.current(TYPED_SALES)) == writes
