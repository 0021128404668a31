"""Progress logging and metrics for rejected and late data in streaming queries."""

import logging
import threading
from collections import Counter, defaultdict
from collections.abc import Iterable
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import (
    StreamingQueryListener,
    StreamingQueryProgress,
)

from tillstream.operators.decode import REASONS

log = logging.getLogger(__name__)

_REJECTS_METRIC = "rejects"


def count_rejects(df: DataFrame) -> DataFrame:
    """Add rejected message counts by reason to the query's observed metrics, without an extra pass."""
    return df.observe(
        _REJECTS_METRIC,
        *(F.expr(f"count_if(reason = '{reason}') AS {reason}") for reason in REASONS),
    )


def losses(progress_reports: Iterable[StreamingQueryProgress]) -> Counter:
    """Count rejected messages by reason, plus partial aggregates dropped by the watermark as `late`."""
    counts = Counter()
    for progress in progress_reports:
        if _REJECTS_METRIC in progress.observedMetrics:
            counts.update(progress.observedMetrics[_REJECTS_METRIC].asDict())
        counts["late"] += sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
    return +counts


class ProgressLogger(StreamingQueryListener):
    """Logs one line for each batch of every query in the session."""

    def __init__(self):
        self._ended: defaultdict[UUID, threading.Event] = defaultdict(threading.Event)

    def flush(self, timeout_seconds: float = 10) -> None:
        """Wait for stopped queries to log their final events, which Spark delivers asynchronously."""
        for terminated in list(self._ended.values()):
            terminated.wait(timeout_seconds)

    def onQueryStarted(self, event) -> None:
        self._ended[event.runId].clear()
        log.info("%s started", event.name)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        dropped_counts = dict(losses([progress]))
        log.info(
            "%s batch %d: read %d rows, unused %s",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            dropped_counts,
        )

    def onQueryTerminated(self, event) -> None:
        log.info("query %s ended", event.id)
        self._ended[event.runId].set()
