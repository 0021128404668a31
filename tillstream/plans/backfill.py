"""Idempotent backfills that rebuild the targets from historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import floor_time
from tillstream.jobs.aggregation import read_window_tables
from tillstream.operators.columns import with_event_time
from tillstream.operators.decode import (
    BAD_TIME,
    MONEY_OVERFLOW,
    NO_ID,
    filter_valid,
    first_fault,
    rejected,
    validate_messages,
)
from tillstream.operators.encode import bulk_action, json_object
from tillstream.operators.keyed import first_per_key, last_per_key, deduplicate_archive
from tillstream.operators.project import to_relational_rows, with_default_arrival
from tillstream.operators.windows import (
    WINDOW_SIZE,
    id_placeholder,
    order_totals,
    overall_totals,
)
from tillstream.schemas import (
    CATEGORY_WINDOWS,
    FIELDS,
    ORDER_TOTALS,
    OVERALL_WINDOWS,
    POSITION,
    TIME,
    TRANSACTION_INDEX,
    TRANSACTION_TABLE,
    Table,
)
from tillstream.session import in_parallel, materialize
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.lines import message_lines, read_lines
from tillstream.sources.recorded import (
    ARCHIVE,
    INDEXED_TRANSACTIONS,
    MESSAGES,
    STORED_CATEGORY_WINDOWS,
    STORED_OVERALL_WINDOWS,
    STORED_TRANSACTIONS,
    read_recorded,
)

BULK_FILES = Table("bulk_files", {"lines": "string"}, file_format="text")
DUMP = Table("dump", {"line": "string"}, file_format="text")
UNINDEXED_ROWS = Table("unindexed_rows", ARCHIVE.columns)
BACKFILL_REJECTS = Table("backfill_rejects", {**ARCHIVE.columns, "reason": "string"})
REJECTED_LINES = Table(
    "rejected_lines", {"reason": "string", "line": "string", "lines": "bigint"}
)

# The row with a null event_hour counts the messages that have no event time.
RECOMPUTED_WINDOWS = Table(
    "recomputed_windows", {"event_hour": TIME, "messages": "bigint"}
)


def rebuild_index_files(
    archive: DataFrame, targets: Targets, index: str = TRANSACTION_INDEX.name
) -> DataFrame:
    """Write the latest record for each transaction to bulk-load files and return the lines by ID.

    Each action and its document are written as one value so they cannot be split across files.
    """
    latest = last_per_key(
        archive.filter("transactionid IS NOT NULL"), ["transactionid"]
    )
    action = bulk_action(index, F.col("transactionid"))
    document = json_object(FIELDS)
    entries = materialize(
        latest.select(
            "transactionid",
            *POSITION,
            action.alias("action_line"),
            document.alias("document_line")
        )
    )
    lines = entries.select(
        F.concat_ws("\n", "action_line", "document_line").alias("lines")
    )
    in_parallel(
        archive.sparkSession,
        lambda: targets.files.replace(BULK_FILES, lines),
        lambda: targets.files.replace(
            UNINDEXED_ROWS, archive.filter("transactionid IS NULL")
        ),
    )
    return entries


def backfill_transactions(
    archive: DataFrame, targets: Targets, write_id: str | None = None
) -> None:
    """Insert the first valid archive row for each transaction missing from the table."""
    targets.database.check(TRANSACTION_TABLE)
    validated = archive.withColumn("reason", first_fault(NO_ID, MONEY_OVERFLOW))
    earliest = first_per_key(filter_valid(validated).drop("reason"), ["transactionid"])
    missing = earliest.join(
        targets.database.read(TRANSACTION_TABLE), "transactionid", "left_anti"
    )
    in_parallel(
        archive.sparkSession,
        lambda: targets.database.write(
            TRANSACTION_TABLE, to_relational_rows(with_event_time(missing)), write_id
        ),
        lambda: targets.files.replace(BACKFILL_REJECTS, rejected(validated)),
    )


def backfill_index(
    archive: DataFrame, targets: Targets, write_id: str | None = None
) -> None:
    """Index the latest archive row for each missing transaction, leaving existing documents unchanged."""
    targets.search.fill(
        TRANSACTION_INDEX, archive.filter("transactionid IS NOT NULL"), write_id
    )


def backfill_windows(archive: DataFrame, targets: Targets) -> None:
    """Recompute every window covered by the archive and deduplicate the remaining windows.

    Both window tables are overwritten, so stop the aggregation job while this runs.
    """
    window_start = floor_time(F.col("event_time"), WINDOW_SIZE).alias("event_hour")
    sales = deduplicate_archive(
        with_event_time(archive),
        window_start,
        "productcategory",
        id_placeholder(),
        "totalamount",
    )
    aggregations = [*order_totals(), F.count("*").alias("messages")]
    totals = materialize(
        sales.groupBy("event_hour", "productcategory").agg(*aggregations)
    )
    window_counts = totals.groupBy("event_hour").agg(
        F.sum("messages").alias("messages")
    )
    category_totals = totals.filter("event_hour IS NOT NULL")

    def replace_windows(table: Table, recomputed: DataFrame) -> None:
        key_columns = [name for name in table.columns if name not in ORDER_TOTALS]
        other_windows = targets.database.read(table).join(
            totals, "event_hour", "left_anti"
        )
        targets.database.replace(
            table,
            table.conform(recomputed).unionByName(
                last_per_key(other_windows, key_columns, ORDER_TOTALS)
            ),
        )

    in_parallel(
        archive.sparkSession,
        lambda: replace_windows(CATEGORY_WINDOWS, category_totals),
        lambda: replace_windows(OVERALL_WINDOWS, overall_totals(category_totals)),
        lambda: targets.files.replace(RECOMPUTED_WINDOWS, window_counts),
    )


def dump_lines(messages: DataFrame, targets: Targets) -> DataFrame:
    """Write message values to text files, one per line, and return a row with the output folder."""
    targets.files.replace(DUMP, message_lines(messages))
    (folder,) = targets.files.current(DUMP)
    return messages.sparkSession.sql("SELECT :folder AS folder", {"folder": folder})


def replay_lines(lines: DataFrame, targets: Targets) -> DataFrame:
    """Replace and return the overall windows covered by a message dump, leaving other windows unchanged.

    Invalid lines are saved with their rejection reason and count. They form separate groups in the
    same aggregation, so the dump is parsed only once.
    """
    sales = validate_messages(lines, BAD_TIME, fields=["transactionid"])
    window_start = floor_time(F.col("event_time"), WINDOW_SIZE).alias("event_hour")
    grouped = sales.groupBy(window_start, "reason", F.col("msg_value").alias("line"))
    totals = materialize(grouped.agg(*order_totals(), F.count("*").alias("lines")))
    replayed = OVERALL_WINDOWS.conform(filter_valid(totals))
    other_windows = targets.database.read(OVERALL_WINDOWS).join(
        replayed, "event_hour", "left_anti"
    )
    in_parallel(
        lines.sparkSession,
        lambda: targets.database.replace(
            OVERALL_WINDOWS, replayed.unionByName(other_windows)
        ),
        lambda: targets.files.replace(REJECTED_LINES, rejected(totals)),
    )
    return targets.database.read(OVERALL_WINDOWS).join(
        replayed, "event_hour", "left_semi"
    )


def json_files_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the recorded topic, then build the overall window table using only the dump files."""
    targets = Targets.in_folder(spark)
    folder = (
        dump_lines(read_recorded(spark, data_dir, MESSAGES), targets).first().folder
    )
    return replay_lines(read_lines(spark, folder), targets)


def search_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bulk-load files for the recorded archive and return their lines."""
    return rebuild_index_files(
        read_recorded(spark, data_dir, ARCHIVE), Targets.in_folder(spark)
    )


def transaction_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored table from the recorded archive, and return the inserted rows."""
    targets = Targets.in_folder(spark)
    targets.database.replace(
        TRANSACTION_TABLE,
        with_default_arrival(read_recorded(spark, data_dir, STORED_TRANSACTIONS)),
    )
    backfill_transactions(
        read_recorded(spark, data_dir, ARCHIVE), targets, write_id="backfill"
    )
    return targets.database.written_by(TRANSACTION_TABLE, "backfill")


def search_index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the stored index from the recorded archive, and return the added documents."""
    targets = Targets.in_folder(spark)
    targets.search.replace(
        TRANSACTION_INDEX,
        with_default_arrival(read_recorded(spark, data_dir, INDEXED_TRANSACTIONS)),
    )
    backfill_index(
        read_recorded(spark, data_dir, ARCHIVE), targets, write_id="backfill"
    )
    return targets.search.written_by(TRANSACTION_INDEX, "backfill")


def window_tables_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill copies of the stored window tables from the recorded archive, and return the rows of both."""
    targets = Targets.in_folder(spark)
    write_all(
        None,
        (
            targets.database,
            CATEGORY_WINDOWS,
            read_recorded(spark, data_dir, STORED_CATEGORY_WINDOWS),
        ),
        (
            targets.database,
            OVERALL_WINDOWS,
            read_recorded(spark, data_dir, STORED_OVERALL_WINDOWS),
        ),
    )
    backfill_windows(read_recorded(spark, data_dir, ARCHIVE), targets)
    backfilled = read_window_tables(targets.database)
    with_counts = backfilled.join(
        targets.files.read(RECOMPUTED_WINDOWS), "event_hour", "left"
    )
    return with_counts.selectExpr(
        *backfilled.columns, "nvl2(messages, 'recomputed', 'stored') AS origin"
    )
