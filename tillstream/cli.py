"""Run Tillstream's streaming jobs, maintenance tasks and queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import catalog
from tillstream.jobs.supervisor import DELIVERY_JOBS, JobsFailed, Supervisor
from tillstream.plans.upkeep import compact_folders
from tillstream.schemas import Table
from tillstream.servers import Servers
from tillstream.session import build_session
from tillstream.sinks.console import ConsoleSink, print_rows
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import (
    EARLIEST,
    FLUSH_INTERVAL,
    LATEST,
    Consumer,
    Source,
)
from tillstream.sources.decoded import decoded, strict
from tillstream.sources.folder import FolderSource
from tillstream.sources.lines import read_lines
from tillstream.sources.recorded import ARCHIVE, MESSAGES
from tillstream.streaming.monitoring import ProgressLogger
from tillstream.streaming.runner import Job


class UsageError(ValueError):
    """Raised for an invalid combination of command-line arguments."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a streaming job failed."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    try:
        options.run(options)
    except UsageError as error:
        parser.error(str(error))
    except JobsFailed:
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    targets_parser = argparse.ArgumentParser(add_help=False)
    targets_parser.add_argument(
        "--folder",
        required=True,
        help="shared folder for rejects, reports and absent servers",
    )
    targets_parser.add_argument(
        "--servers",
        type=_load_servers,
        default=Servers(),
        help="TOML file with servers and credentials",
    )

    parser = argparse.ArgumentParser("tillstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="show all jobs, tasks and queries").set_defaults(
        run=_run_list
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[targets_parser], help="run streaming jobs side by side"
    )
    stream_parser.add_argument(
        "jobs", nargs="*", metavar="JOB", help=f"default: {' '.join(DELIVERY_JOBS)}"
    )
    stream_parser.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which each job keeps its position",
    )
    stream_parser.add_argument(
        "--name",
        default="tillstream",
        help="prefix of the jobs' names and consumer groups",
    )
    stream_parser.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        default=LATEST,
        help="where a first start begins",
    )
    source_group = stream_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--messages", help="read this Parquet folder of messages instead of the broker"
    )
    source_group.add_argument(
        "--archive",
        help="read this Parquet folder of typed sales instead of the broker",
    )
    stream_parser.add_argument(
        "--input", help="the archive for cutover, or the offset commits for takeover"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="bound the batches of jobs that close no windows",
    )
    trigger_group = stream_parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=_parse_seconds,
        default=FLUSH_INTERVAL,
        help="seconds between batches",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="work off what is waiting, then stop"
    )
    stream_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed message instead of going on",
    )
    stream_parser.add_argument(
        "--print",
        action="store_true",
        help="let the raw and print jobs write to the console",
    )
    stream_parser.set_defaults(run=_run_stream)

    task_parser = subparsers.add_parser(
        "task", parents=[targets_parser], help="run a maintenance task on the targets"
    )
    task_parser.add_argument("task", choices=catalog.TASKS)
    task_parser.add_argument(
        "--input", required=True, help="the file or folder to work from"
    )
    task_parser.set_defaults(run=_run_task)

    compact_parser = subparsers.add_parser(
        "compact", help="merge the small files of all tables in a folder"
    )
    compact_parser.add_argument(
        "--folder", required=True, help="the shared folder that jobs and tasks write to"
    )
    compact_parser.set_defaults(run=_run_compact)

    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of recorded tables"
    )
    query_parser.add_argument("query", choices=catalog.queries(), metavar="QUERY")
    query_parser.add_argument(
        "--data", required=True, help="the folder of recorded tables"
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _load_servers(path: str) -> Servers:
    try:
        return Servers.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _run_list(options: argparse.Namespace) -> None:
    sections = {
        "Jobs on messages": catalog.MESSAGE_JOBS,
        "Jobs on messages or an archive": catalog.SALES_JOBS,
        "Jobs on messages that need --input": {
            name: job for name, (job, _) in catalog.HANDOVER_JOBS.items()
        },
        "Tasks": {name: task for name, (task, _) in catalog.TASKS.items()},
        "Queries": catalog.queries(),
    }
    for title, functions in sections.items():
        print(f"{title}:")
        for name, function in functions.items():
            print(f"  {name:32}{function.__doc__.splitlines()[0]}")


def _run_stream(options: argparse.Namespace) -> None:
    jobs = _build_jobs(options)
    job_names = options.jobs or DELIVERY_JOBS
    if unknown_jobs := set(job_names) - set(jobs):
        raise UsageError(
            f"these arguments allow no job {sorted(unknown_jobs)}; choose from {', '.join(jobs)}"
        )
    if not (options.messages or options.archive or options.servers.broker):
        raise UsageError(
            "name a source: --messages, --archive or a broker in --servers"
        )
    if options.strict and options.archive:
        raise UsageError("--strict applies to messages, not to an archive")

    spark = build_session()
    consumer = Consumer(
        options.name,
        options.checkpoint,
        options.start,
        None if options.once else options.interval,
    )
    source = _build_source(spark, options)
    targets = options.servers.targets(spark, options.folder)
    supervisor = Supervisor(
        strict(source) if options.strict else source, consumer, targets, jobs
    )
    progress_logger = ProgressLogger()
    spark.streams.addListener(progress_logger)
    try:
        supervisor.start(*job_names)
        supervisor.wait()
    finally:
        supervisor.stop()
        progress_logger.flush()
        spark.streams.removeListener(progress_logger)


def _build_jobs(options: argparse.Namespace) -> dict[str, Job]:
    if options.archive:
        return catalog.SALES_JOBS
    jobs = catalog.MESSAGE_JOBS | {
        name: _with_decoding(job) for name, job in catalog.SALES_JOBS.items()
    }
    if options.input:
        jobs |= {
            name: _with_static_input(job, options.input, table)
            for name, (job, table) in catalog.HANDOVER_JOBS.items()
        }
    if options.print:
        jobs |= {
            name: partial(jobs[name], console=ConsoleSink())
            for name in ("raw", "print")
        }
    return jobs


def _with_decoding(job: Job) -> Job:
    return lambda source, consumer, targets: job(decoded(source), consumer, targets)


def _with_static_input(
    job: Callable[..., StreamingQuery], path: str, table: Table
) -> Job:
    return lambda source, consumer, targets: job(
        source, consumer, targets, _read_input(source.spark, path, table)
    )


def _read_input(spark: SparkSession, path: str, table: Table | None) -> DataFrame:
    return FolderSource(spark, path, table).read() if table else read_lines(spark, path)


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.archive:
        return FolderSource(spark, options.archive, ARCHIVE, options.files_per_batch)
    if options.messages:
        return FolderSource(spark, options.messages, MESSAGES, options.files_per_batch)
    return options.servers.broker.source(spark)


def _run_task(options: argparse.Namespace) -> None:
    spark = build_session()
    task, table = catalog.TASKS[options.task]
    report_df = task(
        _read_input(spark, options.input, table),
        options.servers.targets(spark, options.folder),
    )
    if report_df is not None:
        print_rows(report_df)


def _run_compact(options: argparse.Namespace) -> None:
    print_rows(compact_folders(Targets.in_folder(build_session(), options.folder)))


def _run_query(options: argparse.Namespace) -> None:
    result_df = catalog.queries()[options.query](build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
