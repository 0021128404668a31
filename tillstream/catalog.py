"""Registry of the streaming jobs, maintenance tasks and queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import jobs, models, plans, streaming
from tillstream.jobs import (
    aggregation,
    archiving,
    cutover,
    intake,
    printing,
    publishing,
    repair,
    supervisor,
    takeover,
    transactions,
)
from tillstream.models import anomalies
from tillstream.plans import backfill
from tillstream.schemas import Table
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import (
    ARCHIVE,
    MESSAGES,
    OFFSET_COMMITS,
    STORED_TRANSACTIONS,
)
from tillstream.streaming import (
    alerts,
    corrections,
    customers,
    health,
    leaders,
    repeats,
    totals,
)
from tillstream.streaming.runner import Job

Query = Callable[[SparkSession, str], DataFrame]
Task = Callable[[DataFrame, Targets], DataFrame | None]

# Jobs that consume raw messages.
MESSAGE_JOBS: dict[str, Job] = {
    **supervisor.DELIVERY_JOBS,
    "print": printing.start_print_job,
    "republish": publishing.start_republish_job,
    "guarded-aggregation": aggregation.start_guarded_aggregation,
    "table-merge": transactions.start_table_merge,
    "index-upsert": transactions.start_index_upsert,
    "window-index": aggregation.start_window_index,
    "typed-load": intake.start_typed_load,
    "quarantine": intake.start_quarantine_job,
    "archive": archiving.start_archive_job,
    "settlement": totals.start_settlement_totals,
    "deduplicated-totals": repeats.start_deduplicated_totals,
    "feed-health": health.start_feed_health,
    "arrival-delays": health.start_arrival_delays,
    "scoring": anomalies.start_scoring,
}

# Jobs that consume typed sales records from an archive or the decoded topic.
SALES_JOBS: dict[str, Job] = {
    "retry-filter": repeats.start_retry_filter,
    "corrected-totals": corrections.start_corrected_totals,
    "sliding-totals": totals.start_sliding_totals,
    "rollups": totals.start_rollups,
    "day-to-date": totals.start_day_to_date,
    "leaderboard": leaders.start_leaderboard,
    "value-counters": leaders.start_value_counters,
    "profiles": customers.start_profiles,
    "sessions": customers.start_sessions,
    "burst-watch": alerts.start_burst_watch,
    "spike-watch": alerts.start_spike_watch,
}

# Message jobs that bootstrap from a Parquet table with the given schema.
HANDOVER_JOBS: dict[str, tuple[Callable[..., StreamingQuery], Table]] = {
    "cutover": (cutover.start_cutover, ARCHIVE),
    "takeover": (takeover.start_group_takeover, OFFSET_COMMITS),
}

# Batch tasks run against the targets, each paired with its Parquet input schema (None for text input).
TASKS: dict[str, tuple[Task, Table | None]] = {
    "backfill-transactions": (backfill.backfill_transactions, ARCHIVE),
    "backfill-windows": (backfill.backfill_windows, ARCHIVE),
    "backfill-index": (backfill.backfill_index, ARCHIVE),
    "rebuild-index": (backfill.rebuild_index_files, ARCHIVE),
    "dump-lines": (backfill.dump_lines, MESSAGES),
    "replay-lines": (backfill.replay_lines, None),
    "refill-topic": (publishing.refill_topic, STORED_TRANSACTIONS),
    "repair": (repair.repair_messages, intake.QUARANTINE),
    "strict-load": (intake.load_until_malformed, MESSAGES),
    "learn-norms": (anomalies.learn_norms, STORED_TRANSACTIONS),
}


def queries() -> dict[str, Query]:
    """Discover the `(spark, data_dir)` functions that run a job or report over recorded tables, keyed by name."""
    modules = (
        import_module(f"{package.__name__}.{module.name}")
        for package in (jobs, streaming, plans, models)
        for module in iter_modules(package.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
