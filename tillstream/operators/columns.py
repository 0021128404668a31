"""Derived columns and optimizer barriers shared across transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import event_time


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown for filters on it.

    The optimizer pushes a filter below a projection by inlining the projected expression,
    which would parse each message several times. It cannot push the filter below a generator.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def repartition_for_reuse(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` so that several branches of a query plan can reuse one shuffle.

    Each branch would otherwise push its own filters and column pruning below the shuffle and recompute
    the input. Packing rows into a struct behind a generator keeps the exchange identical across branches.
    """
    packed = df.select(
        *keys,
        F.struct(*(name for name in df.columns if name not in keys)).alias("_row")
    )
    return packed.repartition(*keys).select(*keys, F.inline(F.array("_row")))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `transactiondate`; null if it cannot be parsed."""
    return with_column_barrier(df, "event_time", event_time(F.col("transactiondate")))


def with_valid_event_time(df: DataFrame) -> DataFrame:
    """Add `event_time` and drop rows whose date cannot be parsed."""
    return with_event_time(df).filter("event_time IS NOT NULL")


def sale_day() -> Column:
    """Return the date part of `transactiondatetime` as `sale_day`."""
    return F.col("transactiondatetime").cast("date").alias("sale_day")
