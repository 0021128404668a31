import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import PipelineHarness
from tests.odd_shop import write_edge_case_dataset
from tillstream.session import SHARED_FOLDER_SETTING, build_session
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import ARCHIVE, MESSAGES


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a SparkSession with task retries, in a time zone that has a DST transition within the test dates."""
    temp_dir = tmp_path_factory.mktemp("spark")
    jit_option = "-XX:TieredStopAtLevel=1"
    settings = {
        SHARED_FOLDER_SETTING: str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} -XX:ReservedCodeCacheSize=512m {jit_option}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a setter for the session config and restore the original values after the test."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, _ in spark.conf.getAll.items() - original_conf.items():
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(samples, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest sample dataset with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd_shop")
    write_edge_case_dataset(samples / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def targets(spark, tmp_path) -> Targets:
    return Targets.in_folder(spark, str(tmp_path / "targets"))


@pytest.fixture
def topic(spark, tmp_path, targets) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path / "topic", MESSAGES, targets)


@pytest.fixture
def archive(spark, tmp_path, targets) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path / "archive", ARCHIVE, targets)
