"""Test that streaming jobs produce the same tables after a stop or crash as in an uninterrupted run.

Each job receives its input in two parts and crashes while processing the second, so the restart
replays a batch that has already completed either all of its writes or only the first.
"""

import random
import sys
from datetime import datetime, timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_python
from tests.builders import PipelineHarness
from tests.comparison import assert_matches_sql, assert_same_rows
from tillstream.catalog import queries
from tillstream.definitions import sql_definition
from tillstream.schemas import ARRIVAL
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.streaming.runner import start_stream

# Chosen to fall inside a window, an hour, a day and a customer session.
SPLIT_TIME = datetime(2025, 3, 17, 12, 3)


def at_random(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    random.Random(1).shuffle(rows)
    return rows[::2], rows[1::2]


def by_event_time(
    rows: list[dict], cut: datetime = SPLIT_TIME
) -> tuple[list[dict], list[dict]]:
    """Split rows at an event-time cutoff so that the second part contains no late data."""
    parts = [], []
    for row in sorted(rows, key=itemgetter(*ARRIVAL)):
        payload = plain_python.parse_strict_object(row.get("msg_value")) or {}
        event_time = plain_python.event_time(
            row.get("transactiondate", payload.get("transactionDate"))
        )
        parts[bool(event_time and event_time > cut)].append(row)
    return parts


def log_ends_first(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split rows randomly, ensuring that the first run sees each log partition's highest offset."""
    last_by_partition = {
        row["log_partition"]: row for row in sorted(rows, key=itemgetter("log_offset"))
    }
    first, second = at_random(
        [row for row in rows if row is not last_by_partition[row["log_partition"]]]
    )
    return [*first, *last_by_partition.values()], second


def by_transaction_and_event_time(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split like `by_event_time`, dropping transactions that span both parts to avoid reordering their messages."""

    def get_transaction_id(row: dict) -> str:
        return str(
            (plain_python.parse_strict_object(row["msg_value"]) or {}).get(
                "transactionId"
            )
        )

    parts = by_event_time(rows)
    overlapping_ids = set(map(get_transaction_id, parts[0])) & set(
        map(get_transaction_id, parts[1])
    )
    return tuple(
        [row for row in part if get_transaction_id(row) not in overlapping_ids]
        for part in parts
    )


def beyond_the_archive(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split like `by_event_time`, with a cutoff late enough for the topic to have reached the end of the archive."""
    return by_event_time(rows, SPLIT_TIME + timedelta(days=1))


SPLIT_STRATEGIES = {
    "transaction_job": at_random,
    "transaction_table_merge": at_random,
    "search_index_upsert": at_random,
    "raw_insert_job": at_random,
    "quarantine_messages": at_random,
    "archive_topic_to_folder": at_random,
    "resume_from_group_offsets": log_ends_first,
    "republish_job": at_random,
    "print_parsed_records": at_random,
    "approx_arrival_delays": at_random,
    "window_index_upsert": at_random,
    "feed_health_windows": at_random,
    "drop_producer_retries": at_random,
    "corrected_window_totals": at_random,
    "customer_running_totals": at_random,
    "purchase_burst_alerts": at_random,
    "aggregation_job": by_event_time,
    "currency_payment_window_totals": by_event_time,
    "sliding_category_totals": by_event_time,
    "window_rollups": by_event_time,
    "day_to_date_totals": by_event_time,
    "top_products_per_hour": by_event_time,
    "customer_sessions": by_event_time,
    "order_spikes": by_event_time,
    "deduplicated_window_totals": by_transaction_and_event_time,
    "archive_to_live_cutover": beyond_the_archive,
}
# These are compared with an uninterrupted run over the same rows, the others with their SQL definitions.
RESTART_INVARIANT_QUERIES = (
    "republish_job",
    "print_parsed_records",
    "approx_arrival_delays",
    "deduplicated_window_totals",
)


def crash_after_batch(patch, module) -> None:
    def start_crashing_stream(rows, consumer, batch_handler, *args, **kwargs):
        return start_stream(
            rows, consumer, _with_crash_after(batch_handler), *args, **kwargs
        )

    patch.setattr(module, "start_stream", start_crashing_stream)


def crash_after_first_write(patch, module) -> None:
    patch.setattr(FolderStore, "write", _with_crash_after(FolderStore.write))


def _with_crash_after(func):
    def call_then_crash(*args):
        func(*args)
        raise RuntimeError("crash made up for the test")

    return call_then_crash


# These jobs write multiple tables sequentially.
MULTI_WRITE_QUERIES = (
    "aggregation_job",
    "corrected_window_totals",
    "customer_running_totals",
    "deduplicated_window_totals",
    "purchase_burst_alerts",
    "resume_from_group_offsets",
)
CRASH_CASES = [(name, crash_after_batch) for name in SPLIT_STRATEGIES] + [
    (name, crash_after_first_write) for name in MULTI_WRITE_QUERIES
]


@pytest.mark.parametrize(("name", "crash"), CRASH_CASES)
def test_restart_and_batch_replay_are_idempotent(
    spark, odd_shop, tmp_path, monkeypatch, name, crash
):
    query = queries()[name]
    module = sys.modules[query.__module__]

    def run_with_interruptions(
        job, spark, data_dir, table, targets=None, in_batches=False
    ):
        pipeline = PipelineHarness(
            spark, tmp_path, table, targets or Targets.in_folder(spark)
        )
        first, second = SPLIT_STRATEGIES[name](
            plain_python.read_table_rows(data_dir, table)
        )
        pipeline.add(first)
        pipeline.run(job)
        pipeline.add(second)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash made up"
        ):
            crash(patch, module)
            pipeline.run(job)
        pipeline.run(job)
        return pipeline.targets

    def run_without_interruptions(job, spark, data_dir, table, in_batches=False):
        pipeline = PipelineHarness(
            spark, tmp_path / "unbroken", table, Targets.in_folder(spark)
        )
        pipeline.add(
            [
                row
                for part in SPLIT_STRATEGIES[name](
                    plain_python.read_table_rows(data_dir, table)
                )
                for row in part
            ]
        )
        pipeline.run(job)
        return pipeline.targets

    monkeypatch.setattr(module, "run_backlog", run_with_interruptions)
    result_df = query(spark, odd_shop)
    if name in RESTART_INVARIANT_QUERIES:
        monkeypatch.setattr(module, "run_backlog", run_without_interruptions)
        expected = query(spark, odd_shop).collect()
        assert expected
        assert_same_rows(result_df.collect(), expected)
    else:
        assert_matches_sql(result_df, sql_definition(query), odd_shop)
