"""Window totals that apply corrections to stay consistent with the upserted search index.

The streaming state holds each transaction's latest version and every event day it has had. Each new
version is appended to a ledger under all of those days, and the windows affected by a batch are recomputed
from their days only. Subtracting from the stored totals instead would permanently retain the
floating-point error from a very large, mistyped amount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import floor_time
from tillstream.operators.columns import repartition_for_reuse, with_event_time
from tillstream.operators.keyed import join_null_safe, last_per_key, semi_join
from tillstream.operators.windows import WINDOW_SIZE, order_totals
from tillstream.schemas import ARRIVAL, CATEGORY_WINDOWS, TIME, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.journal import Journal, day_number
from tillstream.streaming.runner import run_backlog, start_stream

_GROUP_KEYS = ("event_hour", "productcategory")
_VERSION_FIELDS = {
    **ARRIVAL,
    "event_hour": TIME,
    "productcategory": "string",
    "totalamount": "double",
}

LEDGER = Table("ledger", {"transactionid": "string", **_VERSION_FIELDS, "day": "int"})
CORRECTED_WINDOWS = Table(
    "corrected_windows", CATEGORY_WINDOWS.columns, _GROUP_KEYS, deletes=True
)


def start_corrected_totals(
    sales: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Maintain category window totals using only the latest version of each transaction by arrival order.

    A correction may move a sale to another window or category; groups left empty are deleted.
    """
    ledger = Journal(sales.spark, consumer, LEDGER)

    def apply_corrections(batch_df: DataFrame, write_id: str) -> None:
        entries_df = batch_df.select(
            "transactionid", "latest.*", F.explode("days").alias("day")
        )
        has_history = ledger.has_day()
        ledger.add(entries_df)
        existing_days_df = entries_df.filter(has_history)
        new_days_df = entries_df.filter(~has_history)
        # A new day contains only this batch's entries, one per transaction, so it needs no ledger read.
        totals_df = _recompute_affected_totals(
            ledger.on_days(existing_days_df.select("day")), existing_days_df
        ).unionByName(_aggregate_totals(new_days_df))
        targets.database.write(
            CORRECTED_WINDOWS,
            totals_df.withColumn("deleted", F.isnull("num_orders")),
            write_id,
        )

    sales_df = with_event_time(
        sales.stream(consumer).filter("transactionid IS NOT NULL")
    )
    versions_df = sales_df.withColumn(
        "event_hour", floor_time(F.col("event_time"), WINDOW_SIZE)
    )
    transactions_df = versions_df.groupBy("transactionid").agg(
        F.max(F.struct(*_VERSION_FIELDS)).alias("latest"),
        F.collect_set(day_number(F.col("event_hour"))).alias("days"),
    )
    return start_stream(transactions_df, consumer, apply_corrections, "update")


def _recompute_affected_totals(
    entries_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Recompute totals for every group that contains, or previously contained, a changed transaction."""
    # Filter explicitly: Spark would infer this only for the join branch, preventing scan and shuffle reuse.
    entries_df = repartition_for_reuse(
        entries_df.filter("transactionid IS NOT NULL"), "transactionid"
    )
    affected_df = (
        semi_join(_filter_same_day_entries(entries_df), changed_df, ["transactionid"])
        .select(*_GROUP_KEYS)
        .distinct()
    )
    return join_null_safe(
        affected_df,
        _aggregate_totals(last_per_key(entries_df, ["transactionid", "day"])),
        _GROUP_KEYS,
        "left",
    )


def _aggregate_totals(latest_df: DataFrame) -> DataFrame:
    """Aggregate totals by window and category. Expects at most one entry per transaction and day."""
    return (
        _filter_same_day_entries(latest_df).groupBy(*_GROUP_KEYS).agg(*order_totals())
    )


def _filter_same_day_entries(entries_df: DataFrame) -> DataFrame:
    """Keep entries whose event day matches their ledger `day`."""
    return entries_df.filter(day_number(F.col("event_hour")) == F.col("day"))


def corrected_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded archive's window totals with all corrections applied."""
    targets = run_backlog(
        start_corrected_totals, spark, data_dir, ARCHIVE, in_batches=True
    )
    return targets.database.read(CORRECTED_WINDOWS)
