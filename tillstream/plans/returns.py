"""Refund-to-purchase matching and net revenue reporting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import exact_sum
from tillstream.operators.columns import sale_day
from tillstream.operators.skew import (
    ROWS_PER_RANGE,
    with_running_aggregates,
    split_hot_keys,
)
from tillstream.schemas import MONEY, MONEY_TOTAL, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import STORED_TRANSACTIONS, read_recorded

_JOIN_KEYS = ["customerid", "productid", "currency"]
_GROUP_FIELDS = {"sale_day": "date", "currency": "string", "productcategory": "string"}

# A refund is attributed to its purchase's day and category, or keeps its own if `purchase_id` is null.
REFUND_LINKS = Table(
    "refund_links",
    {
        "transactionid": "string",
        "purchase_id": "string",
        **_GROUP_FIELDS,
        "productquantity": "int",
        "totalamount": MONEY,
    },
)


def link_refunds(
    transactions_df: DataFrame, stretch_rows: int = ROWS_PER_RANGE
) -> DataFrame:
    """As-of join each timestamped refund to the latest purchase with the same customer, product and currency.

    A window over both purchases and refunds forward-fills the latest purchase, which avoids joining
    each refund to every earlier purchase. Ties are broken by the highest transaction ID.
    """
    purchase = F.when(
        ~F.col("is_refund"),
        F.struct("transactiondatetime", "transactionid", "productcategory"),
    )
    sales_df = (
        _filter_timestamped(transactions_df)
        .filter("productquantity != 0")
        .withColumn("is_refund", F.col("productquantity") < 0)
    )
    has_join_keys = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _JOIN_KEYS))
    # A refund with a null join key cannot match, so it gets its own window partition.
    partition_key = F.to_json(
        F.when(has_join_keys, F.array(*_JOIN_KEYS)).otherwise(F.array("transactionid"))
    )
    order_cols = ["transactiondatetime", "is_refund", "transactionid"]
    projected_df = sales_df.filter(has_join_keys | F.col("is_refund")).select(
        partition_key.alias("line"),
        *order_cols,
        "currency",
        "productcategory",
        "productquantity",
        "totalamount",
    )

    regular_df, hot_df = split_hot_keys(projected_df, "line", order_cols, stretch_rows)
    filled_df = regular_df.withColumn(
        "purchase",
        F.max(purchase).over(Window.partitionBy("line").orderBy(*order_cols)),
    )
    if hot_df is not None:
        hot_filled_df = with_running_aggregates(
            hot_df,
            "line",
            order_cols,
            F.col("stretch"),
            {"purchase": (F.max, purchase)},
        )
        filled_df = filled_df.unionByName(hot_filled_df.drop("stretch"))

    def get_attributed_column(name: str) -> Column:
        return F.nvl2("purchase", F.col("purchase")[name], name)

    refunds_df = filled_df.filter("is_refund").withColumn(
        "purchase_id", F.col("purchase.transactionid")
    )
    attributed_cols = {
        "sale_day": get_attributed_column("transactiondatetime").cast("date"),
        "productcategory": get_attributed_column("productcategory"),
    }
    return REFUND_LINKS.conform(refunds_df.withColumns(attributed_cols))


def net_revenue(transactions_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Aggregate sales, returns and net revenue by sale day, currency and category."""
    purchases_df = (
        _filter_timestamped(transactions_df)
        .filter("productquantity > 0")
        .withColumn("sale_day", sale_day())
    )
    units = F.col("productquantity").cast("bigint")
    amount = F.col("totalamount")

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(exact_sum(value), F.lit(0).cast(MONEY_TOTAL))

    units_sold = F.sum(F.greatest(units, F.lit(0)))
    units_returned = F.sum(F.greatest(-units, F.lit(0)))
    return (
        purchases_df.unionByName(refunds_df, allowMissingColumns=True)
        .groupBy(*_GROUP_FIELDS)
        .agg(
            units_sold.alias("units_sold"),
            units_returned.alias("units_returned"),
            sum_or_zero(F.when(units > 0, amount)).alias("gross_revenue"),
            sum_or_zero(F.when(units < 0, F.abs(amount))).alias("refunded"),
            sum_or_zero(F.when(units > 0, amount).otherwise(-F.abs(amount))).alias(
                "net_revenue"
            ),
            F.try_divide(units_returned, units_sold).alias("return_rate"),
            F.count_if((units < 0) & F.isnull("purchase_id")).alias("unlinked_refunds"),
        )
    )


def _filter_timestamped(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.filter("transactiondatetime IS NOT NULL")


def net_revenue_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write refund-to-purchase links for the stored transactions, and return net revenue and return rates."""
    transactions_df = read_recorded(spark, data_dir, STORED_TRANSACTIONS)
    database = Targets.in_folder(spark).database
    database.replace(REFUND_LINKS, link_refunds(transactions_df))
    return net_revenue(transactions_df, database.read(REFUND_LINKS))
