"""Map decoded sales to the schemas of the relational targets."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import cents
from tillstream.schemas import ARRIVAL, JSON_FIELDS, TIME

_SNAKE_CASE_NAMES = {
    member.lower(): re.sub("(?=[A-Z])", "_", member).lower() for member in JSON_FIELDS
}

SNAKE_CASE_FIELDS = {
    **{
        _SNAKE_CASE_NAMES[member.lower()]: dtype
        for member, dtype in JSON_FIELDS.items()
    },
    "transaction_date": TIME,
}


def to_relational_rows(sales: DataFrame) -> DataFrame:
    """Convert sales to the transaction table format: amounts rounded to cents and the date as a timestamp."""
    return sales.withColumns(
        {
            "productprice": cents(F.col("productprice")),
            "totalamount": cents(F.col("totalamount")),
            "transactiondatetime": F.col("event_time"),
        }
    )


def to_snake_case_rows(sales: DataFrame) -> DataFrame:
    """Rename sales columns to snake case, with the date as a timestamp and amounts unrounded."""
    return sales.withColumn("transactiondate", F.col("event_time")).withColumnsRenamed(
        _SNAKE_CASE_NAMES
    )


def with_default_arrival(df: DataFrame) -> DataFrame:
    """Add null arrival columns so that rows that did not come from the topic can be loaded into a keyed table."""
    return df.selectExpr(
        "*", *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in ARRIVAL.items())
    )
