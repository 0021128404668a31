"""Decode raw messages into typed sales, in both batch and streaming queries.

A message is well-formed if it is a single strict JSON object whose price and total are finite numbers
and whose quantity is a 32-bit integer; each may also be null or absent. Jobs add their own checks with
`validate_messages`, which tags each invalid message with the first reject reason that applies.
"""

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import json_text
from tillstream.functions.money import oversized
from tillstream.functions.routine import is_canonical_message
from tillstream.functions.times import CLOCK_TOLERANCE, interval
from tillstream.operators.columns import with_column_barrier, with_event_time
from tillstream.schemas import FIELDS, JSON_FIELDS, PAYLOAD_FIELDS

NO_VALUE = "no_value"
NOT_OBJECT = "not_object"
WRONG_TYPE = "wrong_type"
MISSING_FIELD = "missing_field"
NO_ID = "no_id"
BAD_TIME = "bad_time"
FUTURE_TIME = "future_time"
MONEY_OVERFLOW = "money_overflow"
REASONS = (
    NO_VALUE,
    NOT_OBJECT,
    WRONG_TYPE,
    MISSING_FIELD,
    NO_ID,
    BAD_TIME,
    FUTURE_TIME,
    MONEY_OVERFLOW,
)

NUMERIC_JSON_FIELDS = {
    member: dtype for member, dtype in JSON_FIELDS.items() if dtype != "string"
}


def decode(messages: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Add the parsed sale fields, `event_time` and, for malformed messages, a reject `reason`.

    `msg_value` may be a string or UTF-8 bytes. The fields of a malformed message are all null. Passing
    only the `fields` a job needs lets the parser skip the others; the numeric fields and the date are
    always parsed.
    """
    selected_fields = {*fields, "transactiondate"}
    members = {
        m: dtype
        for m, dtype in JSON_FIELDS.items()
        if m.lower() in selected_fields or m in NUMERIC_JSON_FIELDS
    }
    df = messages.withColumn("_typed", json_text.parse(message_text(), members))
    string_members = tuple(
        member for member in members if member not in NUMERIC_JSON_FIELDS
    )
    df = df.withColumns(
        {
            "_spelled": _reparse_ambiguous(),
            "_exact": _exact_string_fields(string_members),
        }
    )
    df = with_column_barrier(df, "reason", _malformed_reason())
    values = {member: f"_typed.{member}" for member in members}
    values |= {
        member: f"coalesce(_exact[{index}], _typed.{member})"
        for index, member in enumerate(string_members)
    }
    columns = (
        f"IF(reason IS NULL, {value}, NULL) AS {member.lower()}"
        for member, value in values.items()
    )
    return with_event_time(
        df.selectExpr("* EXCEPT (_typed, _spelled, _exact)", *columns)
    )


def message_text() -> Column:
    return F.col("msg_value").cast("string")


def parse_numbers(text: Column) -> Column:
    """Parse the numeric fields as raw JSON text; access them with `get_raw_number`."""
    members = {
        json_text.STRING_MARKER + member: "string" for member in NUMERIC_JSON_FIELDS
    }
    return json_text.parse_wrapped(json_text.mark_strings(text), members)


def get_raw_number(parsed: Column, member: str) -> Column:
    """Return a numeric field's raw JSON text, prefixed with `STRING_MARKER` if it was quoted."""
    return json_text.content(parsed)[json_text.STRING_MARKER + member]


@cache
def _reparse_ambiguous() -> Column:
    """Reparse only the few messages for which the typed parse is inconclusive."""
    text = message_text()
    return F.when(
        json_text.is_corrupt_record(F.col("_typed"))
        | ~json_text.ends_at_first_brace(text),
        parse_numbers(text),
    )


@cache
def _exact_string_fields(members: tuple[str, ...]) -> Column:
    """Reparse the rare messages where the parser may have reformatted a number, e.g. id 12345678.90 as 1.23456789E7."""
    needs_reparse = json_text.may_have_reformatted_numbers(
        *(F.col("_typed")[member] for member in members)
    )
    return F.when(
        needs_reparse, json_text.parse_preserving_numbers(message_text(), members)
    )


@cache
def _malformed_reason() -> Column:
    text, reparsed = message_text(), F.col("_spelled")
    return (
        F.when(text.isNull(), NO_VALUE)
        .when(
            reparsed.isNotNull()
            & ~json_text.is_object(reparsed, json_text.mark_strings(text)),
            NOT_OBJECT,
        )
        .when(reduce(or_, map(_is_invalid_number, NUMERIC_JSON_FIELDS)), WRONG_TYPE)
    )


def _is_invalid_number(member: str) -> Column:
    dtype = NUMERIC_JSON_FIELDS[member]
    raw_number = get_raw_number(F.col("_spelled"), member)
    is_parseable = (
        raw_number.rlike(r"\A-?\d+\z" if dtype == "int" else r"\A-?\d")
        & raw_number.try_cast(dtype).isNotNull()
    )
    return (raw_number.isNotNull() & ~is_parseable) | F.col("_typed")[member].isin(
        float("inf"), float("-inf")
    )


@cache
def first_fault(*demands: str) -> Column:
    """Return the first of the given reject reasons that applies to a decoded sale, or null."""
    checks = {
        MISSING_FIELD: _has_missing_field,
        NO_ID: lambda: F.isnull("transactionid"),
        BAD_TIME: lambda: F.isnull("event_time"),
        FUTURE_TIME: lambda: F.col("event_time")
        > F.col("arrived_at") + interval(CLOCK_TOLERANCE),
        MONEY_OVERFLOW: lambda: oversized(F.col("productprice"))
        | oversized(F.col("totalamount")),
    }
    failures = [F.when(checks[reason](), reason) for reason in demands]
    return F.coalesce(*failures, F.lit(None).cast("string"))


def _has_missing_field() -> Column:
    """Check for absent fields. A JSON null counts as present, so inspect the keys, but only if a field is null."""
    has_null_field = F.expr(" OR ".join(f"{field} IS NULL" for field in FIELDS))
    json_keys = F.json_object_keys(message_text())
    return has_null_field & (
        F.size(F.array_except(F.lit(list(JSON_FIELDS)), json_keys)) > 0
    )


def validate_messages(
    messages: DataFrame, *demands: str, fields: Iterable[str] = FIELDS
) -> DataFrame:
    """Decode messages and set `reason` on those that are malformed or fail a check in `demands`.

    Only rejected messages keep their raw key and value, so a cached batch does not store a sale twice.
    """
    decoded = decode(messages, fields).withColumnRenamed("reason", "_malformed")
    validated = with_column_barrier(
        decoded, "reason", F.coalesce("_malformed", first_fault(*demands))
    )
    payload = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in PAYLOAD_FIELDS
        if name in messages.columns
    }
    return validated.drop("_malformed").withColumns(payload)


def filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL")


def decode_timestamped_sales(messages: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Decode the given fields, keeping only well-formed messages that have an event time."""
    return (
        decode(messages, fields)
        .filter("event_time IS NOT NULL")
        .drop("reason", *PAYLOAD_FIELDS)
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that `decode_timestamped_sales` drops, with the reason. Canonical messages skip parsing."""
    return rejected(
        validate_messages(
            messages.filter(~is_canonical_message(message_text())), BAD_TIME, fields=()
        )
    )


def count_by_reject_reason(validated: DataFrame) -> DataFrame:
    """Count rejected messages per reason."""
    return rejected(validated).groupBy("reason").agg(F.count("*").alias("messages"))


def fail_on_reject(validated: DataFrame) -> DataFrame:
    """Pass rows through, but fail the query at the first rejected message, reporting its partition and offset."""
    error_message = F.format_string(
        "%s at partition %d, offset %d", "reason", "log_partition", "log_offset"
    )
    return validated.filter(
        F.when(F.isnull("reason"), True).otherwise(F.raise_error(error_message))
    )
