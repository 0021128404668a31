"""Tables stored as Parquet directories on shared storage.

Writes are atomic and idempotent: each is staged in a hidden directory and committed by a rename,
and an already committed write ID is skipped. Like Spark's own checkpoints, this requires a file
system with atomic renames.

Upserts are merge-on-read, so their cost scales with the batch rather than the table: a write only
adds a commit, and reads deduplicate by key. Files are never deleted; `superseded` lists what a
retention policy may remove. Only one store may write to a table at a time.
"""

import re
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillstream.commits import ADD, FULL, MERGED, Commit, CommitLog
from tillstream.files import HadoopFileSystem
from tillstream.operators.keyed import (
    deduplicate_with_bloom_filter,
    last_per_key,
    deduplicate_by_arrival,
)
from tillstream.schemas import SchemaMismatch, Table, ddl

FILE_BYTES = 32 * 1024 * 1024

_METADATA_FILE = "_table.json"
# Shuffling a full row costs about as much as shuffling this many key hashes.
_HASHES_PER_ROW = 16


class FolderStore:
    """A directory of tables that can be used in place of a database, search server or broker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark, root)
        self._publishing = threading.Lock()

    def folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def tables(self) -> list[Table]:
        """Return each stored table's definition from its latest commit."""
        logs = (
            CommitLog(self._files, f"{self.root}/{name}")
            for name in sorted(self._files.names(self.root))
        )
        latest_paths = (log.path(commit) for log in logs if (commit := log.newest()))
        return [
            Table.from_json(self._files.read_text(f"{path}/{_METADATA_FILE}"))
            for path in latest_paths
        ]

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Append or upsert rows, unless `write_id` has already been committed."""
        if not (table.seldom_written and df.isEmpty()):
            self._commit(
                table, ADD, write_id, deduplicate_by_arrival(table.conform(df), table)
            )

    def fill(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Insert only the rows whose key is not already in the table."""
        deduplicated_df = deduplicate_by_arrival(table.conform(df), table)
        self._commit(
            table,
            ADD,
            write_id,
            table.conform(
                deduplicated_df.join(self.read(table), list(table.key), "left_anti")
            ),
        )

    def replace(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table with `df`, which must have unique keys and may be derived from the table."""
        self._commit(table, FULL, write_id, table.conform(df))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot."""
        return self.read_with_origin(table).selectExpr(*table.columns)

    def read_with_origin(self, table: Table) -> DataFrame:
        """Read the current snapshot with `commit`, plus arrival columns if the table deduplicates by arrival."""
        return self._merge(table, self._log(table).live())

    def stored_rows(self, table: Table) -> DataFrame:
        """Return every row that a read must scan, including superseded and deleted rows."""
        return self._scan(table, self._log(table).live())

    def written_by(self, table: Table, write_id: str) -> DataFrame:
        """Return the rows committed under `write_id`."""
        commit = self._log(table).of_write(write_id)
        return self._merge(table, [commit] if commit else []).selectExpr(*table.columns)

    def version(self, table: Table) -> str:
        """Return the latest write as a chronologically sortable string, or an empty string if there is none."""
        return str(self._log(table).newest() or "")

    def check(self, table: Table) -> None:
        """Validate that the stored files have the declared column names, order and types."""
        if paths := self.current(table):
            actual_types = self.spark.read.parquet(paths[-1]).dtypes
            if actual_types != list(table.written_columns.items()):
                raise SchemaMismatch(
                    f"{self.folder(table)} holds {ddl(dict(actual_types))}"
                )

    def compact(self, table: Table) -> None:
        """Compact live commits into one with few files and no superseded rows. Safe during reads and writes."""
        log = self._log(table)
        commits = log.live()
        if commits and commits[-1].kind == ADD:
            df = table.conform(self._merge(table, commits))
            if table.partition_by:
                df = df.hint("rebalance", *table.partition_by)
            else:
                df = df.coalesce(self._files_needed(table, commits))
            self._files.rename(
                self._stage(table, df), log.path(commits[-1]._replace(kind=MERGED))
            )

    def current(self, table: Table) -> list[str]:
        """Return the commit directories in the table's current snapshot."""
        log = self._log(table)
        return list(map(log.path, log.live()))

    def superseded(self, table: Table) -> list[str]:
        """Return directories that new readers no longer use, except the last write, which a replay may need."""
        log = self._log(table)
        live_commits = log.live()
        return [
            log.path(commit)
            for commit in log.history()
            if commit < live_commits[0] and commit.number < live_commits[-1].number
        ]

    def _log(self, table: Table) -> CommitLog:
        return CommitLog(self._files, self.folder(table))

    def _scan(self, table: Table, commits: list[Commit]) -> DataFrame:
        columns = {**table.written_columns, "commit": "string"}
        if not commits:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        paths = list(map(self._log(table).path, commits))
        return self.spark.read.load(
            paths, table.file_format, ddl(columns), basePath=self.folder(table)
        )

    def _bytes(self, table: Table, commits: list[Commit]) -> int:
        return sum(map(self._files.size, map(self._log(table).path, commits)))

    def _files_needed(self, table: Table, commits: list[Commit]) -> int:
        """Return the number of files needed to hold the commits at the target file size."""
        return self._bytes(table, commits) // FILE_BYTES + 1

    def _since_compaction(
        self, table: Table, commits: list[Commit]
    ) -> DataFrame | None:
        """Return the delta since compaction, if small. Compacted keys are unique, so only delta keys can repeat."""
        base_commit, *delta_commits = commits
        # Compacting only the first write copies it without deduplicating.
        if base_commit.kind != MERGED or base_commit.number == 0:
            return None
        is_small_delta = self._bytes(table, delta_commits) < min(
            FILE_BYTES, self._bytes(table, [base_commit]) // _HASHES_PER_ROW
        )
        return self._scan(table, delta_commits) if is_small_delta else None

    def _merge(self, table: Table, commits: list[Commit]) -> DataFrame:
        def deduplicate(df: DataFrame) -> DataFrame:
            return (
                deduplicate_by_arrival(df, table)
                if table.by_arrival
                else last_per_key(df, table.key, ["commit"])
            )

        df = self._scan(table, commits)
        if table.key and len(commits) > 1:
            # For a small table, a full shuffle is faster than finding the duplicate keys first.
            if self._files_needed(table, commits) == 1:
                df = deduplicate(df)
            else:
                df = deduplicate_with_bloom_filter(
                    df, table.key, deduplicate, self._since_compaction(table, commits)
                )
        return df.filter("NOT deleted") if table.deletes else df

    def _commit(
        self, table: Table, kind: str, write_id: str | None, df: DataFrame
    ) -> None:
        write_id = write_id or uuid.uuid4().hex
        if not re.fullmatch(r"[\w-]+", write_id, re.ASCII):
            raise ValueError(
                f"a write id consists of letters, digits, _ and -, unlike {write_id!r}"
            )
        log = self._log(table)
        if not log.of_write(write_id):
            staging_path = self._stage(table, df)
            with self._publishing:
                log.publish(staging_path, kind, write_id)

    def _stage(self, table: Table, df: DataFrame) -> str:
        staging_path = f"{self.folder(table)}/_staged-{uuid.uuid4().hex}"
        df.write.partitionBy(*table.partition_by).save(staging_path, table.file_format)
        self._files.write_text(f"{staging_path}/{_METADATA_FILE}", table.to_json())
        return staging_path
