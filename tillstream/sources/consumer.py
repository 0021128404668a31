"""Consumer configuration and the source protocol."""

from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from tillstream.files import HadoopFileSystem
from tillstream.session import new_shared_path
from tillstream.sinks.folder import FolderStore

EARLIEST, LATEST = "earliest", "latest"
FLUSH_INTERVAL = timedelta(seconds=1)


@dataclass(frozen=True)
class Consumer:
    """An independent consumer of a source.

    `start` applies only to the first run; later runs resume from `checkpoint`. A micro-batch is
    triggered every `interval`; if it is None, the job processes the available data and stops.
    If `takes_whole_backlog` is set, the source's batch size limits are ignored.
    """

    name: str
    checkpoint: str
    start: str = LATEST
    interval: timedelta | None = FLUSH_INTERVAL
    takes_whole_backlog: bool = False

    def __post_init__(self):
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST!r} or {LATEST!r}, not {self.start!r}"
            )

    @classmethod
    def for_backlog(cls, spark: SparkSession, start: str = EARLIEST) -> Self:
        """Create a consumer that stops once caught up, with a new checkpoint in the shared folder."""
        checkpoint = new_shared_path(spark)
        return cls(checkpoint.rpartition("/")[2], checkpoint, start, interval=None)

    def from_earliest(self) -> Self:
        return replace(self, start=EARLIEST)

    def closing_windows(self) -> Self:
        """Return a copy that reads the backlog in a single batch, for jobs with a watermark.

        Otherwise, one batch could advance the watermark past windows that the next still has data for.
        """
        return replace(self, takes_whole_backlog=True)

    def has_started(self, spark: SparkSession) -> bool:
        return HadoopFileSystem(spark, self.checkpoint).exists(
            f"{self.checkpoint}/metadata"
        )

    def tables(self, spark: SparkSession) -> FolderStore:
        """Return the store for this consumer's state tables, located under its checkpoint."""
        return FolderStore(spark, f"{self.checkpoint}/tables")


class Source(Protocol):
    spark: SparkSession

    def stream(self, consumer: Consumer) -> DataFrame:
        """Return a streaming DataFrame starting at the consumer's position."""

    def read(self) -> DataFrame:
        """Return the source's current rows as a batch DataFrame."""
