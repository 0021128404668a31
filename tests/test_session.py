from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import NOON, at, sale, values
from tillstream.jobs.aggregation import AGGREGATION_REJECTS, start_aggregation_job
from tillstream.schemas import OVERALL_WINDOWS
from tillstream.session import (
    SHARED_FOLDER_SETTING,
    in_parallel,
    materialize,
    shared_folder,
)
from tillstream.sources.consumer import Consumer


def test_materialize_writes_to_configured_shared_folder(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(folder.as_uri()) for file in files)


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_all_parallel_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_start_position_must_be_earliest_or_latest():
    with pytest.raises(ValueError, match="middle"):
        Consumer("reader", "checkpoint", "middle")


def test_job_recovers_from_task_failures_and_preserves_spark_conf(
    spark, topic, targets
):
    @F.udf("string")
    def fail_on_first_attempt(payload):
        if payload == "broken" and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("loss made up for the test")
        return payload

    source = topic.source
    original_conf = spark.conf.getAll
    topic.send(sale("a"), "broken", sale("b"), sale("c", at(6)))
    flaky_df = source.stream(topic.consumer).withColumn(
        "msg_value", fail_on_first_attempt("msg_value")
    )
    topic.source = SimpleNamespace(stream=lambda consumer: flaky_df)
    topic.run(start_aggregation_job)
    assert values(targets.database.read(OVERALL_WINDOWS)) == [(NOON, 2, 20.0)]
    assert targets.files.read(AGGREGATION_REJECTS).count() == 1
    assert spark.conf.getAll == original_conf
