import json

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NOON,
    make_arrow_table,
    as_json,
    at,
    make_dataframe,
    make_log_records,
    sale,
    values,
)
from tillstream import catalog
from tillstream.cli import main
from tillstream.jobs.supervisor import target_counts
from tillstream.schemas import CATEGORY_WINDOWS, OVERALL_WINDOWS
from tillstream.streaming.customers import PROFILES


@pytest.fixture
def places(tmp_path) -> list[str]:
    return [
        "--folder",
        str(tmp_path / "targets"),
        "--checkpoint",
        str(tmp_path / "checkpoints"),
        "--once",
    ]


def test_list_shows_all_jobs_tasks_and_queries(capsys):
    assert main(["list"]) == 0
    listed_names = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed_names >= {
        *catalog.MESSAGE_JOBS,
        *catalog.SALES_JOBS,
        *catalog.TASKS,
        *catalog.queries(),
    }


def test_stream_runs_three_delivery_jobs_by_default(topic, targets, places, caplog):
    topic.send(sale("a"), sale("a"), sale("b", at(6)), None)
    assert (
        main(
            ["stream", "--messages", str(topic.folder), "--start", "earliest", *places]
        )
        == 0
    )
    expected_counts = {
        "transaction": 2,
        "index": 2,
        "transactions": 3,
        "order_by_product": 1,
        "order_by_window": 1,
    }
    assert dict(values(target_counts(targets))) == expected_counts
    assert caplog.text.count("unused {'no_value': 1}") == 3


def test_typed_sales_job_can_read_from_topic(topic, targets, places):
    topic.send(sale("a"), "broken", sale("b"))
    assert (
        main(
            [
                "stream",
                "profiles",
                "--messages",
                str(topic.folder),
                "--start",
                "earliest",
                *places,
            ]
        )
        == 0
    )
    assert values(targets.database.read(PROFILES), "num_orders") == [2]


def test_cutover_starts_from_input_archive(topic, archive, targets, places):
    archive.send(sale("archived"), partition=1)
    topic.send(sale("live"), sale("closing", at(6)))
    assert (
        main(
            [
                "stream",
                "cutover",
                "--messages",
                str(topic.folder),
                "--input",
                str(archive.folder),
                *places,
            ]
        )
        == 0
    )
    assert values(targets.database.read(CATEGORY_WINDOWS), "num_orders") == [2]


def test_failed_job_returns_nonzero_exit_code(topic, places, tmp_path, caplog):
    config_path = tmp_path / "servers.toml"
    config_path.write_text(
        '[database]\nurl = "jdbc:nothing"\ndriver = "no.such.Database"\nretries = 0'
    )
    topic.send(sale())
    assert (
        main(
            [
                "stream",
                "raw",
                "--messages",
                str(topic.folder),
                "--servers",
                str(config_path),
                *places,
            ]
        )
        == 1
    )
    assert "raw failed" in caplog.text


def test_scoring_fails_without_norms(topic, places, caplog):
    assert main(["stream", "scoring", "--messages", str(topic.folder), *places]) == 1
    assert "no norms" in caplog.text


def test_strict_mode_fails_on_malformed_message(topic, places, caplog):
    topic.send("broken")
    assert (
        main(["stream", "raw", "--strict", "--messages", str(topic.folder), *places])
        == 1
    )
    assert "not_object at partition 0, offset 0" in caplog.text


@pytest.mark.parametrize(
    "arguments", [["raw"], ["raw", "--archive", "sales"], ["--servers", "missing.toml"]]
)
def test_invalid_arguments_are_rejected(places, arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["stream", *arguments, *places])


def test_task_writes_to_targets(archive, targets, places):
    archive.send(sale())
    assert (
        main(["task", "backfill-windows", "--input", str(archive.folder), *places[:2]])
        == 0
    )
    assert values(targets.database.read(OVERALL_WINDOWS)) == [(NOON, 1, 10.0)]


@pytest.mark.parametrize("task", catalog.TASKS)
def test_every_task_can_read_its_input(task, places, tmp_path):
    _, input_schema = catalog.TASKS[task]
    if input_schema:
        pq.write_table(
            make_arrow_table(
                input_schema.columns, make_log_records([{"transactionid": "a"}])
            ),
            tmp_path / "input",
        )
    else:
        (tmp_path / "input").write_text(as_json(sale()))
    assert main(["task", task, "--input", str(tmp_path / "input"), *places[:2]]) == 0
    assert list((tmp_path / "targets").rglob("commit=*"))


def test_strict_load_reports_halt_offset_for_every_partition(topic, places, capsys):
    topic.add(
        [
            row
            for partition in range(30)
            for row in make_log_records([sale(), "broken"], partition=partition)
        ]
    )
    assert main(["task", "strict-load", "--input", str(topic.folder), *places[:2]]) == 0
    reports = map(json.loads, capsys.readouterr().out.splitlines())
    assert {
        report["log_partition"]: report["halted_at_offset"] for report in reports
    } == dict.fromkeys(range(30), 1)


def test_compact_runs_as_standalone_command(spark, targets, places, capsys):
    for minute in (0, 5):
        targets.database.write(
            OVERALL_WINDOWS,
            make_dataframe(spark, OVERALL_WINDOWS, [(at(minute), 1, 1.0)]),
        )
    assert main(["compact", *places[:2]]) == 0
    assert list(json.loads(capsys.readouterr().out).values()) == [
        "database/order_by_window",
        2,
        2,
        1,
        2,
    ]


def test_query_writes_full_result(spark, odd_shop, tmp_path):
    assert (
        main(
            [
                "query",
                "amount_histogram",
                "--data",
                odd_shop,
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    expected = catalog.queries()["amount_histogram"](spark, odd_shop)
    assert values(spark.read.parquet(str(tmp_path / "result"))) == values(expected)
