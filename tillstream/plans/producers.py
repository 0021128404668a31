"""Producer data quality checks: invalid totals, schema drift and inconsistent spellings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions import json_text
from tillstream.functions.money import finite, line_total
from tillstream.functions.routine import is_canonical_message
from tillstream.operators.columns import with_column_barrier
from tillstream.operators.decode import message_text
from tillstream.schemas import JSON_FIELDS, POSITION
from tillstream.sources.recorded import (
    ARCHIVE,
    MESSAGES,
    STORED_TRANSACTIONS,
    read_recorded,
)

GROUPING_FIELDS = ("productcategory", "productbrand", "currency", "paymentmethod")


def find_invalid_totals(archive: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Validate totals against price * quantity and return the 'uncheckable', 'missing_total' and 'mismatch' rows."""
    actual = finite(F.col("totalamount"))
    expected = finite(line_total(F.col("productprice"), F.col("productquantity")))
    finding = (
        F.when(expected.isNull(), "uncheckable")
        .when(actual.isNull(), "missing_total")
        .when(F.abs(actual - expected) > tolerance, "mismatch")
    )
    validated = archive.select(
        *POSITION,
        "transactionid",
        finding.alias("finding"),
        actual.alias("totalamount"),
        expected.alias("expected_amount"),
        finite(actual - expected).alias("difference"),
    )
    return validated.filter("finding IS NOT NULL").distinct()


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Return the message count and first and last arrival time for each top-level field and JSON type.

    Canonical messages all have the same fields, so they are counted together without parsing.
    """
    aggregations = [
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ]
    flagged = with_column_barrier(
        messages, "routine", is_canonical_message(message_text())
    )
    exploded = _explode_json_fields(
        flagged.withColumn(
            "text", F.when(~F.col("routine"), json_text.mark_strings(message_text()))
        )
    )
    observed_field = F.struct(
        json_text.unmark_string(F.col("key")).alias("member_name"), "json_type"
    )
    field_stats = exploded.groupBy(
        "routine", "key", json_text.json_type(F.col("value")).alias("json_type")
    ).agg(*aggregations)
    field_stats = field_stats.filter("routine OR key IS NOT NULL").select(
        F.inline(
            F.when(F.col("routine"), _declared_field_types()).otherwise(
                F.array(observed_field)
            )
        ),
        "messages",
        "first_arrival",
        "last_arrival",
    )
    return field_stats.groupBy("member_name", "json_type").agg(
        F.col("member_name").isin(*JSON_FIELDS).alias("declared"),
        F.sum("messages").alias("messages"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )


def _explode_json_fields(df: DataFrame) -> DataFrame:
    """Explode `text` (from `mark_strings`) into a `key`/`value` row per field, or one with nulls if it has none."""
    text, parsed = F.col("text"), F.col("parsed")
    field_map = json_text.content(parsed)
    # The parser preserves duplicate keys, so keep only the last occurrence of each.
    reversed_keys = F.reverse(F.map_keys(field_map))
    entries = F.map_entries(field_map)
    last_entries = F.filter(
        F.reverse(entries),
        lambda entry, index: F.array_position(reversed_keys, entry["key"]) == index + 1,
    )
    has_duplicates = F.size(F.array_distinct(F.map_keys(field_map))) < F.size(field_map)
    unique_entries = (
        F.when(~json_text.is_object(parsed, text), None)
        .when(has_duplicates, last_entries)
        .otherwise(entries)
    )
    return with_column_barrier(df, "parsed", json_text.parse_wrapped(text)).select(
        "*", F.inline_outer(unique_entries)
    )


def _declared_field_types() -> Column:
    field_types = (
        (name, "string" if dtype == "string" else "number")
        for name, dtype in JSON_FIELDS.items()
    )
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("member_name"), F.lit(json_type).alias("json_type")
            )
            for name, json_type in field_types
        )
    )


def find_spelling_variants(
    transactions: DataFrame, fields: Sequence[str] = GROUPING_FIELDS
) -> DataFrame:
    """Find values that differ from their most frequent spelling only in case or spaces, with order counts.

    Totals are grouped by exact string value, so each variant creates a separate group.
    """
    values = transactions.unpivot([], list(fields), "field_name", "spelling").filter(
        "spelling IS NOT NULL"
    )
    spelling_counts = values.groupBy("field_name", "spelling").agg(
        F.count("*").alias("num_orders")
    )
    variant_window = Window.partitionBy(
        "field_name", F.lower(F.replace("spelling", F.lit(" ")))
    )
    with_most_frequent = spelling_counts.withColumn(
        "usual", F.max(F.struct("num_orders", "spelling")).over(variant_window)
    )
    return with_most_frequent.filter("spelling != usual.spelling").selectExpr(
        *spelling_counts.columns,
        "usual.spelling AS usual_spelling",
        "usual.num_orders AS usual_orders",
    )


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched, missing and uncheckable totals in the recorded archive."""
    return find_invalid_totals(read_recorded(spark, data_dir, ARCHIVE))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types in the recorded topic to detect schema drift."""
    return profile_json_fields(read_recorded(spark, data_dir, MESSAGES))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of categories, brands, currencies and payment methods in the stored transactions."""
    return find_spelling_variants(read_recorded(spark, data_dir, STORED_TRANSACTIONS))
