"""Search index aggregations used by dashboards, computed in batch over all documents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.text import terms
from tillstream.sources.recorded import INDEXED_TRANSACTIONS, read_recorded

MAX_AMOUNT = 1e15


def term_facets(documents_df: DataFrame) -> DataFrame:
    """Count matching documents and distinct products per product name term and category.

    Documents are pre-aggregated by product name to avoid tokenizing the same name for every sale.
    """
    name_counts_df = (
        documents_df.filter("productname IS NOT NULL")
        .groupBy("productname", "productcategory", "productid")
        .count()
    )
    terms_df = name_counts_df.withColumn("term", F.explode(terms(F.col("productname"))))
    facets_df = terms_df.groupBy("term", "productcategory").agg(
        F.sum("count").alias("hits"), F.count_distinct("productid").alias("products")
    )
    return facets_df.withColumn(
        "term_hits", F.sum("hits").over(Window.partitionBy("term"))
    )


def histogram(documents_df: DataFrame, bucket_width: int = 100) -> DataFrame:
    """Bucket order values by currency and category. Refunds fall into negative buckets."""
    bucket_start = (F.floor(F.col("totalamount") / bucket_width) * bucket_width).alias(
        "bucket_start"
    )
    bucket_groups = documents_df.filter(F.abs("totalamount") < MAX_AMOUNT).groupBy(
        "currency", "productcategory", bucket_start
    )
    window = Window.partitionBy("currency", "productcategory")
    cumulative_share = F.sum("num_orders").over(window.orderBy("bucket_start")) / F.sum(
        "num_orders"
    ).over(window)
    totals_df = bucket_groups.agg(
        F.count("*").alias("num_orders"), F.sum("totalamount").alias("total_amount")
    )
    return totals_df.withColumn("cumulative_share", cumulative_share)


def search_term_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term facets for the stored index."""
    return term_facets(read_recorded(spark, data_dir, INDEXED_TRANSACTIONS))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of order values in the stored index."""
    return histogram(read_recorded(spark, data_dir, INDEXED_TRANSACTIONS))
