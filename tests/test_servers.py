"""Tests for server settings and end-to-end delivery from an in-process broker to an embedded database."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import NOON, at, sale, values
from tests.embedded_database import embedded_database_settings
from tests.file_broker import FileBroker, read_topic_records
from tillstream.jobs.delivery import deliver_recording, external_server_delivery
from tillstream.jobs.raw import RAW_TABLE
from tillstream.schemas import CATEGORY_WINDOWS, OVERALL_WINDOWS, TRANSACTION_TABLE
from tillstream.servers import BrokerSettings, Servers
from tillstream.sinks.jdbc import JdbcStore
from tillstream.sinks.kafka import KafkaSink
from tillstream.sinks.search import SearchSink

EXAMPLE_CONFIG_PATH = str(
    Path(__file__).resolve().parent.parent / "servers.example.toml"
)


def test_example_config_defines_all_servers(spark, monkeypatch):
    # These are dummy test passwords.
    monkeypatch.setenv("DATABASE_PASSWORD", "made-up-$1")
    monkeypatch.setenv("SEARCH_PASSWORD", "made-up-2")
    servers = Servers.from_file(EXAMPLE_CONFIG_PATH)
    targets = servers.targets(spark)
    assert (servers.database.password, servers.search.password) == (
        "made-up-$1",
        "made-up-2",
    )
    assert "made-up" not in repr(servers)
    assert servers.broker.source(spark).topic == "sales"
    assert tuple(map(type, (targets.database, targets.search, targets.topics))) == (
        JdbcStore,
        SearchSink,
        KafkaSink,
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('[databse]\nurl = "x"', "databse"),
        ('[database]\nurl = "x"\nbatchsize = 1', "batchsize"),
        ('[search]\nurl = "${NEVER_SET_ANYWHERE}"', "NEVER_SET_ANYWHERE"),
    ],
)
def test_config_error_identifies_invalid_entry(tmp_path, text, complaint):
    (tmp_path / "servers.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        Servers.from_file(str(tmp_path / "servers.toml"))


@pytest.fixture
def file_broker(spark, configure, monkeypatch):
    spark.dataSource.register(FileBroker)
    for package in ("sources", "sinks"):
        monkeypatch.setattr(f"tillstream.{package}.kafka.CONNECTOR", FileBroker.name())
    # Unlike the real connector, a Python data source needs a wrapper to support the AvailableNow trigger,
    # and Spark can only resolve it on the streaming query's own thread.
    configure("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    monkeypatch.setattr(
        "tillstream.sinks.targets.in_parallel",
        lambda _, *actions: [action() for action in actions],
    )


@pytest.mark.usefixtures("file_broker")
def test_delivers_recording_through_broker_to_database(spark, topic, tmp_path):
    broker = BrokerSettings(
        str(tmp_path),
        {"financial_transactions": "sales"},
        {"maxOffsetsPerTrigger": "100"},
    )
    servers = Servers(broker, embedded_database_settings())
    topic.send(
        sale("a", totalamount=1.005, msg_key="a"),
        "broken",
        sale("a", totalamount=2.0),
        sale("b", at(6)),
    )

    report_df = deliver_recording(topic.source, servers)

    assert values(report_df, "server", "target", "stand_in", "rows_sent") == [
        ("database", "order_by_product", False, 1),
        ("database", "order_by_window", False, 1),
        ("database", "transaction", False, 3),
        ("database", "transactions", False, 3),
        ("search", "transactions", True, 3),
        ("topics", "financial_transactions_sink", False, 3),
    ]
    database = servers.targets(spark).database
    assert values(
        database.read(TRANSACTION_TABLE),
        "transactionid",
        "transactiondatetime",
        "totalamount",
    ) == [
        ("a", NOON, Decimal("1.01")),
        ("b", at(6), Decimal(10)),
    ]
    assert values(database.read(RAW_TABLE), "total_amount") == [1.005, 2.0, 10.0]
    assert values(database.read(CATEGORY_WINDOWS)) == [(NOON, "kitchen", 2, 3.005)]
    assert values(database.read(OVERALL_WINDOWS)) == [(NOON, 2, 3.005)]

    assert values(broker.source(spark).read(), "log_offset", "arrived_at", "msg_key")[
        0
    ] == (0, NOON, "a")
    options_by_job = {
        file.stem.rpartition("-")[2]: json.loads(file.read_text())
        for file in tmp_path.glob("*.json")
    }
    assert {
        job: (options["startingoffsets"], options.get("maxoffsetspertrigger"))
        for job, options in options_by_job.items()
    } == {
        **dict.fromkeys(("transaction", "raw", "republish"), ("earliest", "100")),
        "aggregation": ("earliest", None),
    }
    last_record = read_topic_records(tmp_path, "financial_transactions_sink")[-1]
    assert (
        last_record["key"],
        json.loads(last_record["value"])["transactionDatetime"],
    ) == ("b", "2025-03-17 12:06:00.000")
    assert {"key": "log_offset", "value": b"3"} in last_record["headers"]


def test_delivery_report_flags_folder_fallbacks(spark, odd_shop):
    report_rows = external_server_delivery(spark, odd_shop).collect()
    assert len(report_rows) == 6 and all(
        row.stand_in and row.rows_sent for row in report_rows
    )
