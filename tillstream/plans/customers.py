"""Customer reports: distinct counts, cohort retention and product transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import HOUR, interval
from tillstream.operators.columns import sale_day, with_valid_event_time
from tillstream.operators.skew import ROWS_PER_RANGE, with_previous
from tillstream.operators.windows import window_totals
from tillstream.schemas import TIME, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import ARCHIVE, STORED_TRANSACTIONS, read_recorded

VISIT_GAP = timedelta(minutes=30)

# 2**14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
HOURLY_BUYERS = Table(
    "hourly_buyers",
    {
        "event_hour": TIME,
        "productcategory": "string",
        "messages": "bigint",
        "buyers": "binary",
    },
)


def retention(transactions: DataFrame) -> DataFrame:
    """Compute daily retention for customer cohorts defined by first purchase date."""
    valid_sales = transactions.filter(
        "customerid IS NOT NULL AND transactiondatetime IS NOT NULL"
    )
    daily_orders = valid_sales.groupBy("customerid", sale_day()).count()
    daily_orders = daily_orders.withColumn(
        "cohort_day", F.min("sale_day").over(Window.partitionBy("customerid"))
    )
    cohorts = daily_orders.groupBy(
        "cohort_day", F.datediff("sale_day", "cohort_day").alias("days_later")
    ).agg(F.count("*").alias("active_customers"), F.sum("count").alias("num_orders"))
    with_cohort_size = cohorts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_day"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("active_customers") / F.col("cohort_size")
    )


def count_product_transitions(
    transactions: DataFrame,
    session_gap: timedelta = VISIT_GAP,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Count occurrences and distinct customers for each pair of different products bought consecutively in a session."""
    sort_columns = ["transactiondatetime", "transactionid"]
    purchases = transactions.select("customerid", "productid", *sort_columns).dropna()
    pairs = with_previous(
        purchases,
        "customerid",
        sort_columns,
        ["productid", "transactiondatetime"],
        rows_per_range,
    )
    is_same_session = F.col("transactiondatetime") <= F.col(
        "previous.transactiondatetime"
    ) + interval(session_gap)
    transitions = pairs.filter(
        is_same_session & (F.col("productid") != F.col("previous.productid"))
    )
    transitions = transitions.selectExpr(
        "customerid", "previous.productid AS productid", "productid AS next_productid"
    )
    counts = transitions.groupBy("productid", "next_productid").agg(
        F.count("*").alias("times"), F.count_distinct("customerid").alias("customers")
    )
    return counts.withColumn(
        "share", F.col("times") / F.sum("times").over(Window.partitionBy("productid"))
    )


def hourly_buyers(archive: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each hour and category."""
    aggregations = [
        F.count("*").alias("messages"),
        F.hll_sketch_agg("customerid", SKETCH_BITS).alias("buyers"),
    ]
    return window_totals(
        with_valid_event_time(archive.filter("customerid != ''")),
        ["productcategory"],
        aggregations,
        HOUR,
    )


def estimate_distinct_buyers(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct customers per category by hour, by day and overall."""
    periods = f"""stack(3, 'hour', event_hour, 'day', CAST(date(event_hour) AS {TIME}), 'all', NULL)
        AS (grain, period_start)"""
    return (
        hourly_sketches.selectExpr("*", periods)
        .groupBy("grain", "period_start", "productcategory")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention from the stored transactions."""
    return retention(read_recorded(spark, data_dir, STORED_TRANSACTIONS))


def products_bought_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions in the stored transactions for cross-sell analysis."""
    return count_product_transitions(
        read_recorded(spark, data_dir, STORED_TRANSACTIONS)
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly customer sketches for the recorded archive and return approximate distinct counts."""
    files = Targets.in_folder(spark).files
    files.write(HOURLY_BUYERS, hourly_buyers(read_recorded(spark, data_dir, ARCHIVE)))
    return estimate_distinct_buyers(files.read(HOURLY_BUYERS))
