"""Tests for writing, compacting and replaying long-lived folder tables."""

import re
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tests.builders import at, make_dataframe, make_log_records, sale, values
from tillstream.files import HadoopFileSystem
from tillstream.operators import keyed
from tillstream.plans.upkeep import compact_folders, simulate_compaction
from tillstream.schemas import TRANSACTION_INDEX, KeepPolicy, Table
from tillstream.sinks import folder as folder_sink
from tillstream.sources.consumer import EARLIEST, LATEST, Consumer
from tillstream.sources.folder import FolderSource
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.runner import start_stream


def add(
    store,
    *ids: str,
    table: Table = ARCHIVE,
    first_offset: int = 0,
    write_id: str | None = None,
) -> None:
    store.write(
        table,
        make_dataframe(
            store.spark, table, make_log_records(map(sale, ids), first_offset)
        ).coalesce(1),
        write_id,
    )


def collect_streamed_ids(source: FolderSource, consumer: Consumer) -> list[str]:
    ids = []
    query = start_stream(
        source.stream(consumer),
        consumer,
        lambda batch_df, _: ids.extend(values(batch_df, "transactionid")),
    )
    query.awaitTermination()
    return ids


def failing_rename(*_) -> None:
    raise OSError("crash made up for the test")


def shuffled_bytes(df: DataFrame, capsys) -> float:
    """Execute the query and sum the uncompressed shuffle sizes reported in its plan."""
    df.collect()
    df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(sizeInBytes=([\d.]+) (\w+)",
        capsys.readouterr().out,
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


def make_filler_rows(spark, table: Table, row_count: int) -> DataFrame:
    """Build rows with an amount of 0 and hashed IDs that compress poorly."""
    arrival_exprs = (
        "CAST(NULL AS timestamp_ntz) AS arrived_at",
        "0L AS log_partition",
        "0L AS log_offset",
    )
    filler_df = spark.range(row_count).selectExpr(
        "sha2(string(id), 256) AS id",
        "0L AS amount",
        "false AS deleted",
        *arrival_exprs,
    )
    return table.conform(filler_df)


def test_batch_and_stream_replays_read_each_row_once_across_compactions(spark, targets):
    store = targets.files
    source = FolderSource(spark, store.folder(ARCHIVE), ARCHIVE)
    existing_consumer, earliest_consumer, latest_consumer = (
        Consumer.for_backlog(spark, start) for start in (EARLIEST, EARLIEST, LATEST)
    )
    add(store, "a")
    assert collect_streamed_ids(source, existing_consumer) == ["a"]
    add(store, "b")
    store.compact(ARCHIVE)
    assert (
        collect_streamed_ids(source, earliest_consumer),
        collect_streamed_ids(source, latest_consumer),
    ) == (["a", "b"], [])
    add(store, "c")
    store.compact(ARCHIVE)
    assert [
        collect_streamed_ids(source, consumer)
        for consumer in (existing_consumer, earliest_consumer, latest_consumer)
    ] == [["b", "c"], ["c"], ["c"]]
    assert values(source.read(), "transactionid") == ["a", "b", "c"]


def test_compaction_uses_declared_keep_policy_and_is_idempotent(targets):
    tables_by_store = {
        targets.search: TRANSACTION_INDEX,
        targets.database: replace(TRANSACTION_INDEX, keep=KeepPolicy.FIRST_ARRIVAL),
    }
    for store, table in tables_by_store.items():
        add(store, "a", "b", table=table)
        add(store, "a", table=table, first_offset=2)

    assert values(compact_folders(targets)) == [
        (f"{store_name}/transactions", 2, 3, 1, 2)
        for store_name in ("database", "search")
    ]
    assert [
        values(store.stored_rows(table), "log_offset")
        for store, table in tables_by_store.items()
    ] == [[1, 2], [0, 1]]
    folders = targets.search.current(TRANSACTION_INDEX)
    compact_folders(targets)
    assert targets.search.current(TRANSACTION_INDEX) == folders


def test_write_or_compaction_failure_before_rename_leaves_table_unchanged(
    targets, monkeypatch
):
    store = targets.files
    add(store, "a")
    with monkeypatch.context() as patch:
        patch.setattr(HadoopFileSystem, "rename", failing_rename)
        for operation in (
            lambda: store.compact(ARCHIVE),
            lambda: add(store, "b", write_id="retried"),
        ):
            with pytest.raises(OSError, match="made up"):
                operation()
    assert values(store.read(ARCHIVE), "transactionid") == ["a"]
    for transaction_id, write_id in [
        ("c", None),
        ("d", None),
        ("b", "retried"),
        ("b", "retried"),
    ]:
        add(store, transaction_id, write_id=write_id)
    assert values(store.read(ARCHIVE), "transactionid") == ["a", "b", "c", "d"]


def test_write_after_many_commits_avoids_listing_and_limits_existence_checks(
    targets, monkeypatch
):
    folder = Path(targets.files.folder(ARCHIVE))
    commit_count = 100_000
    latest_commit = f"{commit_count - 1:010d}-add-last"
    (folder / f"commit={latest_commit}").mkdir(parents=True)
    (folder / "_numbers").mkdir()
    (folder / "_numbers" / str(commit_count - 1)).write_text(latest_commit)
    original_exists = HadoopFileSystem.exists
    checked_paths = []

    def fake_exists(fs: HadoopFileSystem, path: str) -> bool:
        checked_paths.append(path)
        parent, _, name = path.rpartition("/")
        return (
            parent.endswith("_numbers")
            and int(name) < commit_count
            or original_exists(fs, path)
        )

    monkeypatch.setattr(HadoopFileSystem, "exists", fake_exists)
    monkeypatch.delattr(HadoopFileSystem, "names")
    add(targets.files, "a", write_id="next")
    assert (folder / f"commit={commit_count:010d}-add-next").exists() and len(
        checked_paths
    ) < 45


def test_load_compact_and_read_shuffle_full_rows_only_once(
    spark, targets, monkeypatch, capsys
):
    sale_count, product_name = 300, "kettle " * 1000
    records = make_log_records(
        sale(f"t{n % 297}", productname=product_name, arrived_at=at(n // 100 * 24 * 60))
        for n in range(sale_count)
    )
    original_init = DataFrameWriter.__init__
    written_dfs = []

    def spy_init(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    monkeypatch.setattr(folder_sink, "FILE_BYTES", 4096)
    simulate_compaction(make_dataframe(spark, ARCHIVE, records + records[:2]), targets)
    archive_df = targets.files.read(ARCHIVE)
    index_df = targets.search.read_with_origin(TRANSACTION_INDEX)
    assert [
        values(stored_df, "log_offset") for stored_df in (archive_df, index_df)
    ] == [[*range(sale_count)], [*range(3, sale_count)]]
    total_shuffle_bytes = sum(
        shuffled_bytes(step_df, capsys)
        for step_df in [*written_dfs, archive_df, index_df]
    )
    assert 1 < total_shuffle_bytes / (sale_count * len(product_name)) < 1.5


@pytest.mark.parametrize("words", [1, keyed.FILTER_WORDS])
def test_bloom_filter_deduplication_matches_full_deduplication_at_any_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    ids = [None, None, "", *["hot"] * 50, *(f"t{n % 170}" for n in range(200))]
    df = make_dataframe(
        spark,
        ARCHIVE,
        make_log_records(
            sale(transaction_id, currency=None if n % 7 else "EUR")
            for n, transaction_id in enumerate(ids, 1)
        ),
    )
    key_columns = ["transactionid", "currency"]
    deduplicated_df = keyed.deduplicate_with_bloom_filter(
        df,
        key_columns,
        lambda candidates_df: keyed.last_per_key(candidates_df, key_columns),
    )
    assert values(deduplicated_df) == values(keyed.last_per_key(df, key_columns))


@pytest.mark.parametrize(
    ("keep", "kept"),
    [
        (KeepPolicy.LAST_WRITE, [3, 4, 6]),
        (KeepPolicy.FIRST_ARRIVAL, [2, 3, 4, 6]),
        (KeepPolicy.LAST_ARRIVAL, [1, 3, 6]),
    ],
)
def test_large_table_compaction_respects_keep_policy_and_deletes(
    spark, targets, monkeypatch, keep, kept
):
    monkeypatch.setattr(folder_sink, "FILE_BYTES", 1024)
    store = targets.database
    table = Table(
        "items", {"id": "string", "amount": "bigint"}, ("id",), keep, deletes=True
    )
    first_batch = [
        ("a", 1, False, at(2)),
        ("b", 2, False, at(1)),
        ("c", 3, False, at(1)),
    ]
    second_batch = [
        ("a", 4, False, at(1)),
        ("b", 5, True, at(2)),
        ("d", 6, False, at(2)),
        ("e", 7, True, at(2)),
    ]
    for rows in (first_batch, second_batch):
        records = (
            dict(zip(("id", "amount", "deleted", "arrived_at"), row)) for row in rows
        )
        store.write(table, make_dataframe(spark, table, records))
    assert values(store.read(table), "amount") == kept
    store.compact(table)
    assert values(store.stored_rows(table), "amount") == kept
    for amount, new_id in enumerate("fg", 8):
        backfill_records = (
            {"id": key, "amount": amount, "deleted": False} for key in ("c", new_id)
        )
        store.fill(table, make_dataframe(spark, table, backfill_records))
    assert values(store.read(table), "amount") == [*kept, 8, 9]


@pytest.mark.parametrize(
    ("keep", "kept"),
    [
        (KeepPolicy.LAST_WRITE, [4, 6, 7]),
        (KeepPolicy.FIRST_ARRIVAL, [2, 3, 4, 7]),
        (KeepPolicy.LAST_ARRIVAL, [1, 6, 7]),
    ],
)
def test_compacted_rows_are_not_rechecked_for_duplicate_keys(
    spark, targets, monkeypatch, capsys, keep, kept
):
    filler_count = 5000
    monkeypatch.setattr(folder_sink, "FILE_BYTES", 100_000)
    store = targets.database
    table = Table(
        "items", {"id": "string", "amount": "bigint"}, ("id",), keep, deletes=True
    )

    def write_rows(*rows: tuple) -> None:
        records = (
            dict(zip(("id", "amount", "deleted", "arrived_at"), row)) for row in rows
        )
        store.write(table, make_dataframe(spark, table, records))

    store.write(table, make_filler_rows(spark, table, filler_count))
    write_rows(("a", 1, False, at(2)), ("b", 2, False, at(1)), (None, 3, False, at(1)))
    store.compact(table)
    write_rows(
        ("a", 4, False, at(1)),
        ("b", 5, True, at(2)),
        (None, 6, False, at(2)),
        ("", 7, False, at(2)),
    )
    write_rows(("", 7, False, at(2)), ("", 7, False, at(2)))
    assert values(store.read(table), "amount") == [0] * filler_count + kept
    assert shuffled_bytes(store.read(table), capsys) < filler_count


def test_duplicate_key_in_first_write_is_deduplicated_after_compaction(
    spark, targets, monkeypatch
):
    monkeypatch.setattr(folder_sink, "FILE_BYTES", 100_000)
    store = targets.database
    table = Table("items", {"id": "string", "amount": "bigint"}, ("id",))
    store.write(
        table,
        make_filler_rows(spark, table, 5000).union(
            make_dataframe(spark, table, [("a", 1), ("a", 1)])
        ),
    )
    store.compact(table)
    store.write(table, make_dataframe(spark, table, [("b", 2)]))
    assert values(store.read(table).filter("amount > 0")) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize("days", [[], [-1, 9, 10]])
def test_days_are_loaded_chronologically_without_calling_collect(
    spark, targets, monkeypatch, days
):
    sales = (
        sale(transaction_id, arrived_at=datetime(1970, 1, 1) + timedelta(day))
        for day in days
        for transaction_id in ("a", None)
    )
    archive_df = make_dataframe(spark, ARCHIVE, make_log_records(sales)[::-1] * 2)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(archive_df),
            "collect",
            lambda _: pytest.fail("rows were read to list their days"),
        )
        simulate_compaction(archive_df, targets)
    commit_folders = sorted(Path(targets.files.folder(ARCHIVE)).glob("commit=*-add-*"))
    assert [int(folder.name.partition("-day-")[2]) for folder in commit_folders] == days
    assert values(targets.files.read(ARCHIVE), "log_offset") == [*range(2 * len(days))]
