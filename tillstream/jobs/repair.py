"""Repair rejected messages that have an unambiguous fix, so that they can be replayed.

Quoted plain numbers and integral quantities such as 2.0 are coerced to their numeric types. A timestamp may
use a space instead of the T, omit fractional seconds and include a time zone. No other repairs are attempted.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions import json_text
from tillstream.functions.money import finite
from tillstream.functions.times import event_time, lenient_event_time
from tillstream.operators.columns import with_column_barrier
from tillstream.operators.decode import (
    BAD_TIME,
    NUMERIC_JSON_FIELDS,
    WRONG_TYPE,
    parse_numbers,
    get_raw_number,
    get_rejected_messages,
)
from tillstream.operators.encode import json_object
from tillstream.schemas import (
    ARRIVAL,
    FIELDS,
    JSON_FIELDS,
    PAYLOAD_FIELDS,
    POSITION,
    TIME,
    Table,
    reject_table,
)
from tillstream.session import materialize
from tillstream.sinks.targets import Targets, write_all
from tillstream.sources.recorded import MESSAGES, read_recorded

_REPAIR_FLAGS = {"numbers_repaired": "boolean", "date_repaired": "boolean"}

# A recovered row's msg_value is a well-formed message, so any job can use this folder as its source.
RECOVERED = Table(
    "recovered",
    {**ARRIVAL, **PAYLOAD_FIELDS, **FIELDS, "transactiondate": TIME, **_REPAIR_FLAGS},
)
UNRECOVERABLE = reject_table("beyond_repair")


def repair_messages(rejects: DataFrame, targets: Targets) -> None:
    """Attempt to repair rejected rows, and write each to the recovered or unrecoverable table.

    Offsets processed by an earlier run are skipped, so this is safe to rerun as the reject table grows.
    """
    recovered, failed = (
        targets.files.read(table).select(*POSITION)
        for table in (RECOVERED, UNRECOVERABLE)
    )
    unprocessed = rejects.dropDuplicates(list(POSITION)).join(
        recovered.union(failed), list(POSITION), "left_anti"
    )
    attempts = materialize(_attempt_repair(unprocessed))
    write_all(
        None,
        (
            targets.files,
            RECOVERED,
            attempts.filter("recovered").withColumn("msg_value", json_object(FIELDS)),
        ),
        (targets.files, UNRECOVERABLE, attempts.filter("NOT recovered")),
    )


def _attempt_repair(rejects: DataFrame) -> DataFrame:
    payload = F.col("msg_value")
    text_fields = {
        field: dtype
        for field, dtype in JSON_FIELDS.items()
        if field not in NUMERIC_JSON_FIELDS
    }
    df = with_column_barrier(rejects, "text", json_text.parse(payload, text_fields))
    df = with_column_barrier(df, "numbers", parse_numbers(payload))

    raw_values = {
        field: get_raw_number(F.col("numbers"), field) for field in NUMERIC_JSON_FIELDS
    }
    raw_date = F.col("text.transactionDate")
    df = df.withColumns(
        {field.lower(): F.col("text")[field] for field in text_fields}
        | {
            field.lower(): _parse_lenient_number(raw_values[field], dtype)
            for field, dtype in NUMERIC_JSON_FIELDS.items()
        }
        | {"transactiondate": lenient_event_time(raw_date)}
    )
    numbers_valid = reduce(
        and_,
        (
            raw.isNull() | F.isnotnull(field.lower())
            for field, raw in raw_values.items()
        ),
    )
    status_columns = {
        "numbers_repaired": F.col("reason") == WRONG_TYPE,
        "date_repaired": event_time(raw_date).isNull(),
        "recovered": F.col("reason").isin(WRONG_TYPE, BAD_TIME)
        & numbers_valid
        & F.isnotnull("transactiondate"),
    }
    return df.withColumns(status_columns).drop("text", "numbers")


def _parse_lenient_number(raw_value: Column, dtype: str) -> Column:
    is_numeric = raw_value.rlike(rf"\A(-?\d|{json_text.STRING_MARKER}-?\d+(\.\d+)?\z)")
    number = finite(F.when(is_numeric, raw_value.try_cast("double")))
    return (
        F.when(number == F.rint(number), number.try_cast("int"))
        if dtype == "int"
        else number
    )


def repair_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair recorded messages that are malformed or lack a valid timestamp, and return the recovered rows."""
    targets = Targets.in_folder(spark)
    rejects = get_rejected_messages(read_recorded(spark, data_dir, MESSAGES))
    repair_messages(UNRECOVERABLE.conform(rejects), targets)
    numeric_columns = map(str.lower, NUMERIC_JSON_FIELDS)
    recovered = targets.files.read(RECOVERED).withColumnRenamed(
        "transactiondate", "transactiondatetime"
    )
    return recovered.select(
        *POSITION,
        "transactionid",
        *numeric_columns,
        "transactiondatetime",
        *_REPAIR_FLAGS,
    )
