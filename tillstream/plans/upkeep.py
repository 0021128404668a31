"""Small-file compaction to keep reads from folder targets fast."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.keyed import deduplicate_with_bloom_filter
from tillstream.schemas import FIELDS, POSITION, TRANSACTION_INDEX, Table, ddl
from tillstream.session import materialize
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import FolderTargets, Targets, write_all
from tillstream.sources.recorded import ARCHIVE, read_recorded

log = logging.getLogger(__name__)

_SIZE_FIELDS = dict.fromkeys(
    ("files_before", "rows_before", "files_after", "rows_after"), "bigint"
)
COMPACTIONS = Table("compactions", {"target": "string", **_SIZE_FIELDS})

# Cap rows per file so that a day partition written by one task can still be read in parallel.
_STAGED_FILE_ROWS = 200_000


def compact_folders(targets: FolderTargets) -> DataFrame:
    """Compact every table in the folder targets, and report file and stored row counts before and after.

    Readers see the same rows throughout, so this is safe to run alongside jobs, interrupt or rerun.
    """
    report = []
    for store_name, store in vars(targets).items():
        for table in store.tables():
            counts_before = _count_files_and_rows(store, table)
            store.compact(table)
            report.append(
                (
                    f"{store_name}/{table.name}",
                    *counts_before,
                    *_count_files_and_rows(store, table),
                )
            )
            log.info("%s had %d files with %d rows, and has %d with %d", *report[-1])
    file_store = targets.files
    file_store.replace(
        COMPACTIONS,
        file_store.spark.createDataFrame(report, ddl(COMPACTIONS.columns)).coalesce(1),
    )
    return file_store.read(COMPACTIONS)


def _count_files_and_rows(store: FolderStore, table: Table) -> tuple[int, int]:
    df = store.stored_rows(table)
    return len(df.inputFiles()), df.count()


def simulate_compaction(archive: DataFrame, targets: FolderTargets) -> None:
    """Load the archive and index in one batch per arrival day, compacting both before the last batch."""
    messages_df = deduplicate_with_bloom_filter(
        archive, list(POSITION), lambda df: df.dropDuplicates(list(POSITION))
    )
    dated_df = messages_df.withColumn(
        "day", F.unix_date(F.col("arrived_at").cast("date"))
    )
    staged_df = materialize(
        dated_df, partition_by=["day"], maxRecordsPerFile=_STAGED_FILE_ROWS
    )
    days = _staged_days(staged_df)
    for day in days:
        if day == days[-1]:
            compact_folders(targets)
        batch_df = staged_df.filter(F.col("day") == day)
        write_all(
            f"day-{day}",
            (targets.files, ARCHIVE, batch_df),
            (targets.search, TRANSACTION_INDEX, _with_id(batch_df)),
        )


def _staged_days(staged_df: DataFrame) -> list[int | None]:
    """Return the sorted `day` partition values, parsed from the input file paths."""
    matches = (
        re.search(r"/day=(-?\d+)/[^/]+$", path) for path in staged_df.inputFiles()
    )
    return sorted({match and int(match[1]) for match in matches})


def _with_id(sales_df: DataFrame) -> DataFrame:
    return sales_df.filter("transactionid IS NOT NULL")


def compact_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded archive in daily batches with one compaction, and return the union of both targets."""
    targets = Targets.in_folder(spark)
    simulate_compaction(read_recorded(spark, data_dir, ARCHIVE), targets)
    columns = (*POSITION, "arrived_at", *FIELDS)
    archive = targets.files.read(ARCHIVE).selectExpr("'archive' AS target", *columns)
    return archive.union(
        targets.search.read_with_origin(TRANSACTION_INDEX).selectExpr(
            "'index'", *columns
        )
    )
