"""Test that backfills retain rejected records and are idempotent."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    NOON,
    as_json,
    at,
    make_dataframe,
    make_log_records,
    sale,
    values,
)
from tests.embedded_database import embedded_database_settings
from tests.odd_shop import stored
from tillstream.plans import backfill
from tillstream.schemas import (
    CATEGORY_WINDOWS,
    OVERALL_WINDOWS,
    TRANSACTION_TABLE,
    SchemaMismatch,
    Table,
)
from tillstream.servers import Servers
from tillstream.sources.lines import read_lines
from tillstream.sources.recorded import ARCHIVE, MESSAGES


@pytest.fixture(params=["folder", "database"])
def either_targets(request, spark):
    return Servers(
        database=embedded_database_settings() if request.param == "database" else None
    ).targets(spark)


def test_only_missing_transactions_are_inserted(spark, either_targets):
    database = either_targets.database
    database.write(
        TRANSACTION_TABLE, make_dataframe(spark, TRANSACTION_TABLE, [stored("old")])
    )
    amounts = [("old", 1.0), ("new", 1e9), ("new", 2.0), ("new", 3.0), (None, 4.0)]
    archive = make_dataframe(
        spark,
        ARCHIVE,
        make_log_records(
            sale(transaction_id, totalamount=amount)
            for transaction_id, amount in amounts
        ),
    )
    for _ in range(2):
        backfill.backfill_transactions(archive, either_targets)
    assert values(database.read(TRANSACTION_TABLE), "transactionid", "totalamount") == [
        ("new", 2),
        ("old", 10),
    ]
    assert values(either_targets.files.read(backfill.BACKFILL_REJECTS), "reason") == [
        "money_overflow",
        "no_id",
    ]


def test_schema_mismatch_raises_and_inserts_nothing(spark, targets):
    mismatched_table = Table(TRANSACTION_TABLE.name, {"transactionid": "string"})
    targets.database.write(
        mismatched_table, make_dataframe(spark, mismatched_table, [sale("old")])
    )
    with pytest.raises(SchemaMismatch):
        backfill.backfill_transactions(
            make_dataframe(spark, ARCHIVE, make_log_records([sale("new")])), targets
        )
    assert values(targets.database.read(mismatched_table)) == ["old"]


def test_recomputed_windows_replace_all_their_stored_rows(spark, either_targets):
    database = either_targets.database
    existing_rows = [
        (NOON, "stale", 9, 9.0),
        (at(5), None, 1, None),
        (at(5), None, 1, -1.0),
    ]
    database.write(
        CATEGORY_WINDOWS, make_dataframe(spark, CATEGORY_WINDOWS, existing_rows)
    )
    archive = make_dataframe(
        spark,
        ARCHIVE,
        2 * make_log_records([sale("a"), sale("undated", transactiondate="")]),
    )
    for _ in range(2):
        backfill.backfill_windows(archive, either_targets)
    assert values(database.read(CATEGORY_WINDOWS)) == [
        (NOON, "kitchen", 1, 10.0),
        (at(5), None, 1, -1.0),
    ]
    assert values(database.read(OVERALL_WINDOWS)) == [(NOON, 1, 10.0)]
    assert values(either_targets.files.read(backfill.RECOMPUTED_WINDOWS)) == [
        (None, 1),
        (NOON, 1),
    ]


def test_index_rebuild_overwrites_bulk_files_with_action_document_pairs(spark, targets):
    for ids in (["stale"], ["a", "b", None]):
        backfill.rebuild_index_files(
            make_dataframe(spark, ARCHIVE, make_log_records(map(sale, ids))), targets
        )
    (folder,) = targets.files.current(backfill.BULK_FILES)
    lines = [
        json.loads(line)
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    pairs = [
        (action["index"]["_id"], document["transactionId"])
        for action, document in zip(lines[::2], lines[1::2])
    ]
    assert sorted(pairs) == [("a", "a"), ("b", "b")]
    assert values(targets.files.read(backfill.UNINDEXED_ROWS), "log_offset") == [2]


def test_replay_overwrites_only_windows_in_dump(spark, either_targets):
    database = either_targets.database
    database.write(
        OVERALL_WINDOWS,
        make_dataframe(spark, OVERALL_WINDOWS, [(at(-5), 7, 7.0), (NOON, 9, 9.0)]),
    )
    for _ in range(2):
        replayed = backfill.replay_lines(
            make_dataframe(spark, MESSAGES, make_log_records([sale()])).select(
                "msg_value"
            ),
            either_targets,
        )
    assert values(replayed) == [(NOON, 1, 10.0)]
    assert values(database.read(OVERALL_WINDOWS)) == [(at(-5), 7, 7.0), (NOON, 1, 10.0)]


def test_bom_prefixed_message_is_still_rejected_at_start_of_dump(spark, targets):
    messages = make_dataframe(
        spark,
        MESSAGES,
        make_log_records(["\ufeff" + as_json(sale()), as_json(sale()) + "\r\n", None]),
    )
    folder = backfill.dump_lines(messages.coalesce(1), targets).first().folder
    assert values(backfill.replay_lines(read_lines(spark, folder), targets)) == [
        (NOON, 1, 10.0)
    ]
    assert values(targets.files.read(backfill.REJECTED_LINES), "reason", "lines") == [
        ("not_object", 1)
    ]


def test_replay_stores_and_counts_rejected_lines(spark, targets, tmp_path):
    valid_line = as_json(sale())
    undated_line = as_json(sale(transactiondate=None))
    (tmp_path / "dump.jsonl").write_text(
        "\n".join([valid_line, "", f"[{valid_line}]", "", undated_line, valid_line])
    )
    windows = backfill.replay_lines(
        read_lines(spark, str(tmp_path / "dump.jsonl")), targets
    )
    assert values(windows) == [(NOON, 2, 20.0)]
    expected_rejects = [
        ("bad_time", undated_line, 1),
        ("not_object", "", 2),
        ("not_object", f"[{valid_line}]", 1),
    ]
    assert values(targets.files.read(backfill.REJECTED_LINES)) == expected_rejects
