"""Serialize typed sales to JSON, as topic messages or lines for a search server's bulk API."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import finite, line_total
from tillstream.functions.times import MESSAGE_TIME_FORMAT, RECORD_TIME_FORMAT
from tillstream.schemas import FIELDS, JSON_FIELDS, MONEY, RELATIONAL_FIELDS

_JSON_FIELD_BY_COLUMN = {
    member.lower(): member for member in (*JSON_FIELDS, "transactionDatetime")
}


def member_name(column: str) -> str:
    """Return a column's JSON field name, using the producers' casing for sales fields."""
    return _JSON_FIELD_BY_COLUMN.get(column, column)


def json_object(
    columns: Mapping[str, str], time_format: str = MESSAGE_TIME_FORMAT
) -> Column:
    """Serialize the columns as a single-line JSON object.

    Null fields are included. Non-finite doubles, which JSON cannot represent, are written as null.
    """
    members = [
        (finite(F.col(name)) if dtype == "double" else F.col(name)).alias(
            member_name(name)
        )
        for name, dtype in columns.items()
    ]
    options = {"ignoreNullFields": "false", "timestampNTZFormat": time_format}
    return F.to_json(F.struct(*members), options)


def bulk_action(
    index: str, document_id: Column, *extra_metadata: Column, verb: str = "index"
) -> Column:
    """Build the bulk API action line that precedes the document with this id."""
    metadata = F.struct(
        F.lit(index).alias("_index"), document_id.alias("_id"), *extra_metadata
    )
    return F.to_json(F.struct(metadata.alias(verb)))


def encode_record_messages(sales: DataFrame) -> DataFrame:
    """Add a message key and JSON value to decoded sales, with the event time in place of the date string."""
    value = json_object(RELATIONAL_FIELDS, RECORD_TIME_FORMAT)
    records = sales.withColumnRenamed("event_time", "transactiondatetime")
    return records.withColumns({"msg_key": F.col("transactionid"), "msg_value": value})


def encode_producer_messages(transactions: DataFrame) -> DataFrame:
    """Encode relational rows in the producer format, filling a missing total from price and quantity."""
    total = F.coalesce(
        "totalamount", line_total(F.col("productprice"), F.col("productquantity"))
    )
    sales = transactions.withColumns(
        {"totalamount": total, "transactiondate": F.col("transactiondatetime")}
    )
    value = json_object({**FIELDS, "productprice": MONEY, "totalamount": MONEY})
    return sales.select(
        F.col("transactionid").alias("msg_key"), value.alias("msg_value")
    )
