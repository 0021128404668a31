"""Run multiple jobs concurrently as independent consumers of one source."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.aggregation import start_aggregation_job
from tillstream.jobs.raw import RAW_TABLE, start_raw_job
from tillstream.jobs.transactions import start_transaction_job
from tillstream.schemas import (
    CATEGORY_WINDOWS,
    OVERALL_WINDOWS,
    TRANSACTION_INDEX,
    TRANSACTION_TABLE,
)
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES, recorded_source
from tillstream.streaming.runner import Job

log = logging.getLogger(__name__)

DELIVERY_JOBS: dict[str, Job] = {
    "transaction": start_transaction_job,
    "aggregation": start_aggregation_job,
    "raw": start_raw_job,
}


class JobsFailed(RuntimeError):
    """Raised when one or more jobs fail; `errors` maps each failed job's name to its exception."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


class Supervisor:
    """Starts and stops jobs by name. A failure in one job does not affect the others.

    Each job inherits the settings of `consumer`, with its own consumer name and checkpoint.
    """

    def __init__(
        self,
        source: Source,
        consumer: Consumer,
        targets: Targets,
        jobs: Mapping[str, Job] = DELIVERY_JOBS,
    ):
        self.source = source
        self.consumer = consumer
        self.targets = targets
        self.jobs = jobs
        self.queries: dict[str, StreamingQuery] = {}
        self._start_errors: dict[str, Exception] = {}

    def start(self, *names: str) -> None:
        """Start the named jobs (all by default), resuming from any existing checkpoints."""
        if unknown := set(names) - set(self.jobs):
            raise ValueError(
                f"no job is called {sorted(unknown)}; there are {sorted(self.jobs)}"
            )
        for name in names or self.jobs:
            base = self.consumer
            job_consumer = replace(
                base, name=f"{base.name}-{name}", checkpoint=f"{base.checkpoint}/{name}"
            )
            self._start_errors.pop(name, None)
            try:
                self.queries[name] = self.jobs[name](
                    self.source, job_consumer, self.targets
                )
            except (PySparkException, Py4JJavaError, ValueError) as error:
                self._start_errors[name] = error

    def stop(self, *names: str) -> None:
        """Stop the named jobs (all by default)."""
        for name in names or self.queries:
            self.queries[name].stop()

    def failures(self) -> dict[str, Exception]:
        """Return runtime and startup errors, keyed by job name."""
        errors = {name: query.exception() for name, query in self.queries.items()}
        return {
            name: error for name, error in errors.items() if error
        } | self._start_errors

    def wait(self) -> None:
        """Block until all jobs terminate, logging failures as they occur, then raise `JobsFailed` if any failed."""
        logged_failures = set()
        while True:
            active = [query for query in self.queries.values() if query.isActive]
            failures = self.failures()
            for name in failures.keys() - logged_failures:
                log.error("%s failed: %s", name, failures[name])
            logged_failures |= failures.keys()
            if not active:
                break
            with suppress(StreamingQueryException):
                active[0].awaitTermination(timeout=1)
        if failures:
            raise JobsFailed(failures)


def target_counts(targets: Targets) -> DataFrame:
    """Return the row count for each target of the three delivery jobs."""
    tables = (TRANSACTION_TABLE, RAW_TABLE, CATEGORY_WINDOWS, OVERALL_WINDOWS)
    target_dfs = {table.name: targets.database.read(table) for table in tables}
    target_dfs["index"] = targets.search.read(TRANSACTION_INDEX)
    counts = (
        df.agg(F.lit(name).alias("target"), F.count("*").alias("row_count"))
        for name, df in target_dfs.items()
    )
    return reduce(DataFrame.union, counts)


def all_jobs_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three delivery jobs concurrently on the recorded topic, and return row counts per target."""
    targets = Targets.in_folder(spark)
    supervisor = Supervisor(
        recorded_source(spark, data_dir, MESSAGES), Consumer.for_backlog(spark), targets
    )
    supervisor.start()
    supervisor.wait()
    return target_counts(targets)
