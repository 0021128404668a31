"""Streaming top-N product rankings and heavy hitter detection for customers, products and brands."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import HOUR
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.keyed import top_n_per_key
from tillstream.operators.windows import WindowConfig, aggregate_closed_windows
from tillstream.schemas import TIME, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.runner import run_backlog, start_stream

HOURLY_LEADERS = Table(
    "hourly_leaders",
    {
        "hour_start": TIME,
        "productcategory": "string",
        "place": "int",
        "productid": "string",
        "units": "bigint",
        "num_orders": "bigint",
    },
)
WATCHED_FIELDS = ("customerid", "productid", "productbrand")

# The row with a null `field_value` holds the field's exact non-null row count.
VALUE_COUNTERS = Table(
    "value_counters",
    {"field_name": "string", "field_value": "string", "counted": "bigint"},
)


def start_leaderboard(
    sales: Source, consumer: Consumer, targets: Targets, places: int = 5
) -> StreamingQuery:
    """Append the top products by units sold, net of refunds, per closed hourly window and category."""
    valid_sales = with_valid_event_time(
        sales.stream(consumer.closing_windows()).dropna(
            subset=["productid", "productquantity"]
        )
    )
    measures = [
        F.sum("productquantity").alias("units"),
        F.count("transactionid").alias("num_orders"),
    ]
    hourly_totals = aggregate_closed_windows(
        valid_sales, ["productcategory", "productid"], measures, WindowConfig(size=HOUR)
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        top_products = top_n_per_key(
            batch,
            ["hour_start", "productcategory"],
            [F.desc("units"), "productid"],
            places,
        )
        targets.database.write(HOURLY_LEADERS, top_products, write_id)

    return start_stream(
        hourly_totals.withColumnRenamed("event_hour", "hour_start").drop("window"),
        consumer,
        write_batch,
    )


def start_value_counters(
    sales: Source, consumer: Consumer, targets: Targets, counters: int = 500
) -> StreamingQuery:
    """Maintain at most `counters` value counts per watched field, regardless of its cardinality.

    Uses the mergeable Misra-Gries summary: each batch's exact counts are added to the stored ones,
    then all are decremented by the largest evicted count. A count is therefore never overestimated,
    and is underestimated by at most the field's row count divided by `counters + 1`.
    """
    is_total = F.isnull("field_value")
    field_window = Window.partitionBy("field_name")

    def merge_batch(batch: DataFrame, write_id: str) -> None:
        values = batch.unpivot([], list(WATCHED_FIELDS), "field_name", "value").filter(
            "value IS NOT NULL"
        )
        increments = values.selectExpr(
            "field_name", "explode(array(value, NULL)) AS field_value", "1L AS counted"
        )
        counts = increments.union(targets.files.read(VALUE_COUNTERS)).groupBy(
            "field_name", "field_value"
        )
        counts = counts.agg(F.sum("counted").alias("counted"))
        # The total row ranks first, so the largest evicted count is at rank `counters + 2`.
        ranked = top_n_per_key(
            counts, ["field_name"], [F.desc("counted"), "field_value"], counters + 2
        )
        decrement = F.max(
            F.when(F.col("place") == counters + 2, F.col("counted")).otherwise(0)
        ).over(field_window)
        adjusted_counts = ranked.withColumn(
            "counted", F.col("counted") - F.when(is_total, 0).otherwise(decrement)
        )
        targets.files.replace(
            VALUE_COUNTERS, adjusted_counts.filter("counted > 0"), write_id
        )

    return start_stream(
        sales.stream(consumer).select(*WATCHED_FIELDS),
        consumer,
        merge_batch,
        single_pass=True,
    )


def find_heavy_hitters(counters: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the values guaranteed to account for at least `min_share` of their field's non-null rows."""
    with_totals = counters.withColumn(
        "field_rows", F.max("counted").over(Window.partitionBy("field_name"))
    )
    heavy_hitters = with_totals.filter(
        F.isnotnull("field_value")
        & (F.col("counted") >= min_share * F.col("field_rows"))
    )
    return heavy_hitters.withColumnRenamed("counted", "estimated_rows")


def top_products_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products per hour and category for the recorded archive."""
    return run_backlog(start_leaderboard, spark, data_dir, ARCHIVE).database.read(
        HOURLY_LEADERS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's frequent customers, products and brands: all with at least 1% of rows, none under 0.5%."""
    targets = run_backlog(
        start_value_counters, spark, data_dir, ARCHIVE, in_batches=True
    )
    return find_heavy_hitters(targets.files.read(VALUE_COUNTERS))
