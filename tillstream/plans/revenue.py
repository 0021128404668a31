"""Revenue dashboard reports built from the relational table. All aggregates are per currency."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import exact_sum
from tillstream.functions.sketches import approx_percentiles
from tillstream.operators.columns import sale_day
from tillstream.sources.recorded import STORED_TRANSACTIONS, read_recorded

DIMENSIONS = ("sale_day", "productcategory", "productbrand", "paymentmethod")


def compute_revenue_cube(transactions_df: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue for every combination of dimensions.

    `rolled_up` is a bitmask of the rolled-up dimensions, with the day as the most significant bit.
    The 16 grouping sets are computed from the finest-grained aggregate rather than from raw sales.
    """
    base_agg_df = (
        transactions_df.select("*", sale_day())
        .groupBy("currency", *DIMENSIONS)
        .agg(
            F.count("*").alias("num_orders"),
            F.sum("productquantity").alias("units"),
            exact_sum(F.col("totalamount")).alias("revenue"),
        )
    )
    measures = ("num_orders", "units", "revenue")
    grouping_sets = [
        ("currency", *dims)
        for size in range(len(DIMENSIONS) + 1)
        for dims in combinations(DIMENSIONS, size)
    ]
    cube_df = base_agg_df.groupingSets(grouping_sets, "currency", *DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures)
    )
    return cube_df.select("currency", "rolled_up", *DIMENSIONS, *measures)


def category_trend(transactions_df: DataFrame) -> DataFrame:
    """Compute daily revenue per category, its share of the daily total, and prior-day and rolling 7-day revenue."""
    daily_df = _group_daily_amounts(transactions_df).agg(
        F.count("*").alias("num_orders"),
        exact_sum(F.col("totalamount")).alias("revenue"),
    )
    daily_total = F.sum("revenue").over(Window.partitionBy("sale_day", "currency"))
    category_window = Window.partitionBy("currency", "productcategory").orderBy(
        F.unix_date("sale_day")
    )
    return daily_df.select(
        "*",
        F.try_divide(F.col("revenue").cast("double"), daily_total.cast("double")).alias(
            "day_share"
        ),
        F.sum("revenue")
        .over(category_window.rangeBetween(-1, -1))
        .alias("previous_day_revenue"),
        F.sum("revenue")
        .over(category_window.rangeBetween(-6, 0))
        .alias("week_revenue"),
    )


def amount_percentiles(transactions_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order values per day and category. Percentiles are robust to outliers."""
    percentile_cols = approx_percentiles(
        "totalamount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return _group_daily_amounts(transactions_df).agg(
        F.count("*").alias("num_orders"), *percentile_cols
    )


def _group_daily_amounts(transactions_df: DataFrame):
    valid_df = transactions_df.filter(
        "transactiondatetime IS NOT NULL AND totalamount IS NOT NULL"
    )
    return valid_df.groupBy(sale_day(), "currency", "productcategory")


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue cube for the stored table."""
    return compute_revenue_cube(read_recorded(spark, data_dir, STORED_TRANSACTIONS))


def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily category trend for the stored table."""
    return category_trend(read_recorded(spark, data_dir, STORED_TRANSACTIONS))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value percentiles for the stored table."""
    return amount_percentiles(read_recorded(spark, data_dir, STORED_TRANSACTIONS))
