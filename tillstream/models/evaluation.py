"""Report model evaluation metrics on held-out data."""

import logging

from pyspark.sql import DataFrame

from tillstream.schemas import Table
from tillstream.sinks.folder import FolderStore

log = logging.getLogger(__name__)


def report_scores(model_store: FolderStore, table: Table, metrics: DataFrame) -> None:
    """Save a single row of metrics to the model store and log it."""
    model_store.replace(table, metrics)
    log.info("%s: %s", table.name, model_store.read(table).first().asDict())
