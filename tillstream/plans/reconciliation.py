"""Reconciliation checks between the archive and the targets, which are loaded independently.

Checks that only need counts or existence use a union and aggregation instead of a join. This takes
a single shuffle, and partial aggregation collapses heavily duplicated transactions before it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import cents, oversized
from tillstream.functions.times import HOUR, MILLISECOND, event_time, floor_time
from tillstream.operators.keyed import deduplicate_archive
from tillstream.operators.windows import period_start
from tillstream.schemas import FIELDS, MONEY, RELATIONAL_FIELDS, TIME
from tillstream.sources.recorded import (
    ARCHIVE,
    INDEXED_TRANSACTIONS,
    STORED_CATEGORY_WINDOWS,
    STORED_OVERALL_WINDOWS,
    STORED_TRANSACTIONS,
    read_recorded,
)


def find_key_conflicts(archive: DataFrame, table_df: DataFrame) -> DataFrame:
    """Return the IDs that would violate the table's primary key if the archive were appended as is.

    One variant means the message was only retried; multiple variants mean the payloads conflict.
    """
    archive = archive.filter("transactionid IS NOT NULL")
    ids_df = _union_by_name(
        deduplicate_archive(archive, "transactionid", "arrived_at"),
        archive.select(*FIELDS)
        .distinct()
        .selectExpr("transactionid", "true AS variant"),
        table_df.selectExpr("transactionid", "true AS stored"),
    )
    message_count = F.count("arrived_at")
    is_stored = F.count("stored") > 0
    conflicts_df = ids_df.groupBy("transactionid").agg(
        message_count.alias("messages"),
        is_stored.alias("already_stored"),
        F.when(is_stored, message_count).otherwise(message_count - 1).alias("refused"),
        F.count("variant").alias("variants"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    return conflicts_df.filter("refused > 0")


def find_mismatches(table_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return transactions that are missing from one store or whose values differ between the two."""
    joined_df = table_df.alias("t").join(
        index_df.alias("i"),
        F.col("t.transactionid") == F.col("i.transactionid"),
        "full",
    )
    differing_fields = (
        F.when(~_same_value(name), name)
        for name in RELATIONAL_FIELDS
        if name != "transactionid"
    )
    status = (
        F.when(F.isnull("i.transactionid"), "table_only")
        .when(F.isnull("t.transactionid"), "index_only")
        .otherwise("differs")
    )
    comparison_df = joined_df.select(
        F.coalesce("t.transactionid", "i.transactionid").alias("transactionid"),
        status.alias("status"),
        F.when(status == "differs", F.concat_ws(",", *differing_fields)).alias(
            "differing_fields"
        ),
        F.col("t.totalamount").alias("table_amount"),
        F.col("i.totalamount").alias("index_amount"),
    )
    return comparison_df.filter("differing_fields IS DISTINCT FROM ''")


def _same_value(name: str) -> Column:
    """Check null-safe equality of a table column and the index value converted to the table's type."""
    table_col = F.col(f"t.{name}")
    if RELATIONAL_FIELDS[name] == TIME:
        return floor_time(table_col, MILLISECOND).eqNullSafe(
            event_time(F.col("i.transactiondate"))
        )
    index_col = F.col(f"i.{name}")
    if RELATIONAL_FIELDS[name] == MONEY:
        return table_col.eqNullSafe(cents(index_col)) & ~oversized(index_col)
    return table_col.eqNullSafe(index_col)


def check_completeness(
    archive: DataFrame, table_df: DataFrame, index_df: DataFrame
) -> DataFrame:
    """Count the archived transactions missing from each store, by hour of first arrival."""
    ids_df = _union_by_name(
        archive.filter("transactionid IS NOT NULL").select(
            "transactionid", "arrived_at"
        ),
        table_df.selectExpr("transactionid", "true AS in_table"),
        index_df.selectExpr("transactionid", "true AS in_index"),
    )
    transactions_df = ids_df.groupBy("transactionid").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.max("in_table").isNull().alias("not_in_table"),
        F.max("in_index").isNull().alias("not_in_index"),
    )
    return (
        transactions_df.withColumn("arrival_hour", period_start("arrived_at", HOUR))
        .groupBy("arrival_hour")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("not_in_table").alias("missing_in_table"),
            F.count_if("not_in_index").alias("missing_in_index"),
            F.count_if(F.col("not_in_table") & F.col("not_in_index")).alias(
                "missing_in_both"
            ),
        )
    )


def audit_windows(
    category_df: DataFrame, overall_df: DataFrame, table_df: DataFrame
) -> DataFrame:
    """Compare order counts per window across the relational targets, including duplicate rows."""
    category_groups = category_df.groupBy("event_hour", "productcategory")
    counts_df = _union_by_name(
        overall_df.selectExpr("event_hour", "num_orders AS overall"),
        category_groups.agg(
            F.sum("num_orders").alias("in_category"),
            (F.count("*") > 1).alias("repeated"),
        ),
        table_df.select(
            period_start("transactiondatetime").alias("event_hour"),
            F.lit(True).alias("stored"),
        ),
    )
    windows_df = counts_df.groupBy("event_hour").agg(
        F.count("overall").alias("overall_rows"),
        F.zeroifnull(F.sum("overall")).alias("overall_orders"),
        F.zeroifnull(F.sum("in_category")).alias("category_orders"),
        F.count_if("repeated").alias("repeated_categories"),
        F.count("stored").alias("table_orders"),
    )
    return windows_df.selectExpr(
        "*",
        "overall_orders = category_orders AS tables_agree",
        "table_orders - overall_orders AS shortfall",
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def primary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary key conflicts between the recorded archive and the stored table."""
    return find_key_conflicts(
        read_recorded(spark, data_dir, ARCHIVE),
        read_recorded(spark, data_dir, STORED_TRANSACTIONS),
    )


def table_index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored table and the stored index."""
    return find_mismatches(
        *(
            read_recorded(spark, data_dir, table)
            for table in (STORED_TRANSACTIONS, INDEXED_TRANSACTIONS)
        )
    )


def store_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of archived transactions missing from the stored table and index."""
    tables = (ARCHIVE, STORED_TRANSACTIONS, INDEXED_TRANSACTIONS)
    return check_completeness(
        *(read_recorded(spark, data_dir, table) for table in tables)
    )


def window_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the two stored window tables against the stored transactions."""
    tables = (STORED_CATEGORY_WINDOWS, STORED_OVERALL_WINDOWS, STORED_TRANSACTIONS)
    return audit_windows(*(read_recorded(spark, data_dir, table) for table in tables))
