"""Parquet source for an archive, or for a folder used in place of a topic."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.commits import CommitLog, is_replayed_from
from tillstream.files import HadoopFileSystem
from tillstream.schemas import POSITION, Table, ddl
from tillstream.sources.consumer import LATEST, Consumer

_SKIPPED_FILES = Table("skipped_files", {"file_path": "string"})
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MAX_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 512 * 1024


@dataclass(frozen=True)
class FolderSource:
    """A source for a Parquet file, or a folder that receives complete files, with the schema of `table`.

    A stream reads all pending files in one batch, unless a batch size limit is set and the job has no
    watermark. When reading a `FolderStore` table, each row is read once regardless of compactions.
    """

    spark: SparkSession
    path: str
    table: Table
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self._spread(self._scan())

    def stream(self, consumer: Consumer) -> DataFrame:
        reader = self.spark.readStream.schema(ddl(self.table.columns))
        if self.files_per_batch and not consumer.takes_whole_backlog:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch and not consumer.takes_whole_backlog:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        df = self._from_start(
            reader.parquet(self._pattern(), recursiveFileLookup=True), consumer
        )
        # The current folder size does not predict the batch sizes of a long-running job.
        return self._spread(df) if consumer.interval is None else df

    def _scan(self) -> DataFrame:
        commit_log = CommitLog(HadoopFileSystem(self.spark, self.path), self.path)
        paths = [
            _escape_glob(commit_log.path(commit)) for commit in commit_log.live()
        ] or [self._pattern()]
        return self.spark.read.schema(ddl(self.table.columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition raw messages when there are too few input splits to parse them across the available cores."""
        if "msg_value" not in self.table.columns:
            return df
        size_bytes = HadoopFileSystem(self.spark, self.path).size(self.path)
        num_tasks = min(
            size_bytes // _MIN_BYTES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        if size_bytes >= num_tasks * _MAX_ROW_GROUP_BYTES:
            return df
        num_splits = (
            self._scan().select(F.spark_partition_id()).distinct().count()
            if size_bytes > _MIN_SPLIT_BYTES
            else 1
        )
        return (
            df.repartition(num_tasks, *POSITION) if num_tasks > 2 * num_splits else df
        )

    def _from_start(self, df: DataFrame, consumer: Consumer) -> DataFrame:
        """Filter out rows that precede the consumer's initial starting position."""
        checkpoint_fs = HadoopFileSystem(self.spark, consumer.checkpoint)
        tables = consumer.tables(self.spark)
        marker_path = f"{consumer.checkpoint}/first_commit/{self.table.name}"
        file_path = F.col("_metadata.file_path")
        if not (
            consumer.has_started(self.spark)
            or checkpoint_fs.exists(marker_path)
            or tables.version(_SKIPPED_FILES)
        ):
            live_commits = CommitLog(
                HadoopFileSystem(self.spark, self.path), self.path
            ).live()
            if live_commits and consumer.start == LATEST:
                checkpoint_fs.write_text(
                    marker_path, live_commits[-1].successor_prefix()
                )
            elif live_commits and live_commits[0].supersedes_others:
                checkpoint_fs.write_text(marker_path, str(live_commits[0]))
            elif consumer.start == LATEST:
                tables.replace(
                    _SKIPPED_FILES, self._scan().select(file_path).distinct()
                )

        df = df.filter(
            is_replayed_from(checkpoint_fs.read_text(marker_path), file_path)
        )
        if tables.version(_SKIPPED_FILES):
            return (
                df.select("*", file_path)
                .join(tables.read(_SKIPPED_FILES), "file_path", "anti")
                .drop("file_path")
            )
        return df

    def _pattern(self) -> str:
        """Return a glob matching only this path, since a stream accepts a single file only as a glob."""
        parent, separator, name = _escape_glob(self.path.rstrip("/")).rpartition("/")
        return f"{parent}{separator}{{{name}}}"


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
