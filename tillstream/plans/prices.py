"""Sale price reports: daily statistics and outlier detection for mistyped prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.columns import sale_day
from tillstream.operators.skew import join_lookup
from tillstream.session import materialize
from tillstream.sources.recorded import STORED_TRANSACTIONS, read_recorded

_WIDE_DECIMAL = "decimal(38,0)"


def daily_prices(transactions: DataFrame) -> DataFrame:
    """Compute the first, last, low, high and quantity-weighted mean price per product, currency and day."""
    valid_sales = transactions.dropna(
        subset=["productid", "productprice", "transactiondatetime"]
    ).filter("productquantity > 0")
    sort_key = F.struct("transactiondatetime", "transactionid")
    revenue = F.sum(F.col("productprice") * F.col("productquantity"))
    return valid_sales.groupBy("productid", "currency", sale_day()).agg(
        F.min_by("productprice", sort_key).alias("first_price"),
        F.max_by("productprice", sort_key).alias("last_price"),
        F.min("productprice").alias("low_price"),
        F.max("productprice").alias("high_price"),
        F.sum("productquantity").alias("units"),
        _clamp_to_price_range(revenue.cast("double") / F.sum("productquantity")).alias(
            "mean_price"
        ),
    )


def _clamp_to_price_range(mean: Column) -> Column:
    """Clamp the mean to the group's price range to guard against floating-point rounding error."""
    return F.least(
        F.greatest(mean, F.min("productprice").cast("double")),
        F.max("productprice").cast("double"),
    )


def find_price_outliers(
    transactions: DataFrame, num_stddevs: int = 3, iterations: int = 5
) -> DataFrame:
    """Find sales priced more than `num_stddevs` standard deviations from the product's mean.

    Uses iterative sigma clipping so that one extreme outlier does not mask smaller ones. The inliers
    always form a contiguous price range, so each iteration works on counts per price and outputs one
    row per product. The sales are rescanned only for the final comparison with the ranges.
    """
    output_columns = ("transactionid", "productid", "currency", "productprice")
    sales = (
        transactions.select(*output_columns)
        .dropna(subset=["productid", "productprice"])
        .withColumns(
            {
                "product": F.struct("productid", "currency"),
                "cents": (F.col("productprice") * 100).cast("bigint"),
            }
        )
    )
    price_counts = materialize(
        sales.groupBy("product", "cents").agg(F.count("*").alias("sales"))
    )
    inlier_stats = _moments(
        price_counts.withColumn(
            "ranges", F.array().cast("array<struct<low: bigint, high: bigint>>")
        )
    )
    for _ in range(iterations):
        prices = join_lookup(price_counts, materialize(inlier_stats), ["product"])
        inlier_stats = _moments(
            prices.filter(
                _in_range(F.element_at("ranges", -1)) & ~_is_outlier(num_stddevs)
            )
        )

    # The first range covers all of a product's prices, and each iteration appends its inlier range.
    clipped_stats = inlier_stats.filter(
        F.element_at("ranges", 1) != F.element_at("ranges", -1)
    )
    return (
        join_lookup(sales, materialize(clipped_stats), ["product"])
        .filter(~_in_range(F.element_at("ranges", -1)))
        .select(
            *output_columns,
            F.size(F.filter("ranges", _in_range)).alias("removed_in_round"),
            (F.col("total").cast("double") / F.col("n").cast("double") / 100).alias(
                "usual_price"
            ),
        )
    )


def _moments(prices: DataFrame) -> DataFrame:
    weighted_cents = F.col("sales").cast(_WIDE_DECIMAL) * F.col("cents")
    moments = prices.groupBy("product", "ranges").agg(
        F.struct(F.min("cents").alias("low"), F.max("cents").alias("high")).alias(
            "range"
        ),
        F.sum("sales").cast(_WIDE_DECIMAL).alias("n"),
        F.sum(weighted_cents).alias("total"),
        F.sum(weighted_cents * F.col("cents")).alias("squares"),
    )
    return moments.withColumn("ranges", F.array_append("ranges", F.col("range"))).drop(
        "range"
    )


def _is_outlier(num_stddevs: int) -> Column:
    """Compare squared deviation and variance in integer arithmetic, so a price exactly at the threshold is kept.

    Falls back to doubles if the 38-digit decimals overflow.
    """
    scaled_deviation = "(n * cents - total)"
    scaled_variance = (
        "try_subtract(try_multiply(n, squares), try_multiply(total, total))"
    )
    exact_check = f"try_multiply({scaled_deviation}, {scaled_deviation} * (n - 1)) > try_multiply({scaled_variance}, n * {num_stddevs**2})"
    sum_squared_deviations = "greatest(squares - pow(total, 2) / n, 0)"
    approx_check = f"pow(double({scaled_deviation}) / n, 2) * (n - 1) > {num_stddevs**2} * {sum_squared_deviations}"
    return F.expr(f"coalesce({exact_check}, {approx_check})")


def _in_range(prices: Column) -> Column:
    return F.col("cents").between(prices["low"], prices["high"])


def product_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price statistics from the stored transactions."""
    return daily_prices(read_recorded(spark, data_dir, STORED_TRANSACTIONS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers in the stored transactions using five iterations of three-sigma clipping."""
    return find_price_outliers(read_recorded(spark, data_dir, STORED_TRANSACTIONS))
