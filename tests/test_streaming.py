"""Tests for streaming analytics where later micro-batches update or retract earlier results."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from functools import partial
from types import SimpleNamespace

import pytest

from tests.builders import NOON, at, sale, values
from tests.embedded_database import embedded_database_settings
from tillstream.servers import Servers
from tillstream.sources.consumer import Consumer
from tillstream.streaming.alerts import BURST_ALERTS, start_burst_watch
from tillstream.streaming.corrections import CORRECTED_WINDOWS, start_corrected_totals
from tillstream.streaming.leaders import VALUE_COUNTERS, start_value_counters
from tillstream.streaming.repeats import (
    DEDUPLICATED_WINDOWS,
    DISCARDED_DUPLICATES,
    DEDUPLICATED_MESSAGES,
    MESSAGES_WITHOUT_ID,
    start_deduplicated_totals,
    start_retry_filter,
)
from tillstream.streaming.totals import DAY_TO_DATE, start_day_to_date


def test_correction_moves_sale_between_windows_without_rounding_error(archive, targets):
    archive.send(sale("moved", productcategory=None))
    archive.send(sale("mistyped", totalamount=1e20), sale("small", totalamount=0.1))
    archive.run(start_corrected_totals)
    archive.send(sale("moved", at(5)), sale("mistyped", transactiondate=None))
    archive.run(start_corrected_totals)
    assert values(targets.database.read(CORRECTED_WINDOWS)) == [
        (NOON, "kitchen", 1, 0.1),
        (at(5), "kitchen", 1, 10.0),
    ]


def test_corrections_scan_existing_days_once_and_skip_new_days(
    archive, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    scans = []

    def record_scans(table, df, write_id) -> None:
        df.collect()
        df.explain()
        plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        scans.append(
            (
                plan.count("FileScan"),
                len({path.rpartition("/")[0] for path in df.inputFiles()}),
            )
        )

    for sales in (
        [sale("a"), sale("b")],
        [sale("a", at(24 * 60)), sale("c", at(48 * 60))],
    ):
        archive.send(*sales)
        archive.run(
            start_corrected_totals, database=SimpleNamespace(write=record_scans)
        )
    assert scans == [(0, 0), (1, 1)]


def test_edge_case_sales_aggregate_consistently_on_new_and_corrected_days(
    archive, targets
):
    def make_edge_case_sales(transaction_id: str, event_time: datetime) -> list[dict]:
        sale_with_nulls = sale(
            f"{transaction_id}-blank",
            event_time,
            productcategory=None,
            totalamount=None,
        )
        return [
            sale_with_nulls,
            sale_with_nulls,
            sale(None, event_time),
            sale(transaction_id, event_time),
            sale(transaction_id, transactiondate=None),
        ]

    next_day = at(24 * 60)
    pre_epoch = datetime(1969, 12, 31)
    archive.send(
        *make_edge_case_sales("", NOON), sale("moved", pre_epoch), sale("stays", at(5))
    )
    archive.run(start_corrected_totals)
    stale_update = sale("stays", at(48 * 60), arrived_at=at(-1))
    archive.send(
        *make_edge_case_sales("a", NOON),
        *make_edge_case_sales("b", next_day),
        sale("moved", next_day),
        stale_update,
    )
    archive.run(start_corrected_totals)
    archive.send(sale("undated", transactiondate=None))
    archive.run(start_corrected_totals)
    assert values(targets.database.read(CORRECTED_WINDOWS)) == [
        (NOON, None, 2, None),
        (at(5), "kitchen", 1, 10.0),
        (next_day, None, 1, None),
        (next_day, "kitchen", 1, 10.0),
    ]


def test_late_purchase_triggers_burst_alert_after_restart(archive, targets):
    archive.send(*(sale(f"t{minute}", at(minute)) for minute in (3, 4, 6, 7, 7, 60)))
    archive.run(start_burst_watch)
    assert targets.database.read(BURST_ALERTS).isEmpty()
    archive.send(sale("late", at(2, 0.001)))
    archive.run(start_burst_watch)
    assert values(targets.database.read(BURST_ALERTS)) == [
        ("customer-1", at(7), 5, at(2, 0.001))
    ]


def test_retry_filter_drops_duplicates_and_quarantines_all_messages_without_id(
    archive, targets
):
    archive.send(sale("a"), sale("a"), sale("a", currency=None), sale(None), sale(None))
    archive.run(start_retry_filter)
    assert values(targets.database.read(DEDUPLICATED_MESSAGES), "currency") == [
        None,
        "EUR",
    ]
    assert values(targets.files.read(MESSAGES_WITHOUT_ID), "log_offset") == [3, 4]


def test_transactions_are_deduplicated_across_restarts(topic, targets):
    topic.send(sale("a"), sale("a", totalamount=99.0), sale("b", at(6)))
    topic.run(start_deduplicated_totals)
    topic.send(
        sale("a", at(7)), sale("c", at(8)), sale("late", at(1)), sale("b", at(10, 15))
    )
    topic.run(start_deduplicated_totals)
    windows = values(targets.database.read(DEDUPLICATED_WINDOWS))
    assert windows == [(NOON, "kitchen", 1, 10.0), (at(5), "kitchen", 2, 20.0)]
    assert values(targets.files.read(DISCARDED_DUPLICATES)) == [("a", 2), ("b", 1)]


def test_window_closed_by_duplicate_is_not_emitted_again(topic, targets):
    topic.send(sale("a"), sale("a", at(30)))
    topic.run(start_deduplicated_totals)
    topic.send(sale("late", at(1)), sale("b", at(31)))
    topic.run(start_deduplicated_totals)
    assert values(targets.database.read(DEDUPLICATED_WINDOWS)) == [
        (NOON, "kitchen", 1, 10.0)
    ]


def test_value_counters_respect_size_and_error_bounds_across_batches(archive, targets):
    rng, max_counters = random.Random(1), 20
    customers = sorted(f"c{int(rng.paretovariate(0.4))}" for _ in range(3000))
    archive.source = replace(archive.source, files_per_batch=1)
    for start in range(0, len(customers), 750):
        archive.send(
            *(sale(customerid=customer) for customer in customers[start : start + 750]),
            sale(customerid=None),
        )
        if start % 1500:
            archive.run(partial(start_value_counters, counters=max_counters))

    estimated_counts = dict(
        values(
            targets.files.read(VALUE_COUNTERS).filter("field_name = 'customerid'"),
            "field_value",
            "counted",
        )
    )
    assert (
        estimated_counts.pop(None) == len(customers)
        and len(estimated_counts) <= max_counters
    )
    for customer, count in Counter(customers).items():
        assert (
            0
            <= count - estimated_counts.get(customer, 0)
            <= len(customers) / (max_counters + 1)
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [(start_day_to_date, DAY_TO_DATE), (start_corrected_totals, CORRECTED_WINDOWS)],
)
def test_incremental_job_results_match_between_jdbc_and_folder_stores(
    spark, archive, targets, job, table
):
    jdbc_targets = Servers(database=embedded_database_settings()).targets(spark)
    consumer = Consumer.for_backlog(spark)
    for sales in (
        [sale("a"), sale("b", at(6), currency=None)],
        [sale("a", at(7)), sale("c", at(20), currency=None)],
    ):
        archive.send(*sales)
        archive.run(job)
        job(archive.source, consumer, jdbc_targets).awaitTermination()
    assert (
        values(jdbc_targets.database.read(table))
        == values(targets.database.read(table))
        != []
    )
