"""Test message decoding against Python's JSON parser. The corrupted messages are synthetic."""

import json
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import plain_python
from tests.builders import as_json, at, make_dataframe, make_log_records, sale, values
from tests.odd_shop import (
    MALFORMED_TEXTS,
    UNUSUAL_TEXTS,
    WRONGLY_TYPED_TEXTS,
    edge_case_sales,
)
from tillstream.functions.routine import is_canonical_message
from tillstream.jobs.intake import register_sales
from tillstream.operators import decode as decoding
from tillstream.operators.decode import (
    decode_timestamped_sales,
    decode,
    validate_messages,
    get_rejected_messages,
)
from tillstream.schemas import JSON_FIELDS
from tillstream.session import new_shared_path
from tillstream.sources.recorded import MESSAGES


def make_corrupted_texts(count: int) -> list[str]:
    """Generate fuzz inputs by applying up to three random edits to valid messages."""
    rng, texts = random.Random(1), []
    fragments = [
        *"{}[]\",:\\'. \n-+e09",
        "",
        "null",
        "true",
        '"x":1,',
        "\\u0041",
        "\u00e9",
        "/**/",
    ]
    for _ in range(count):
        text = rng.choice([as_json(sale()), rng.choice(UNUSUAL_TEXTS)])
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 2) :]
            )
        texts.append(text)
    return texts


TEXTS = [
    *MALFORMED_TEXTS,
    *WRONGLY_TYPED_TEXTS,
    *UNUSUAL_TEXTS,
    *(
        as_json(sale(), totalAmount=number)
        for number in ("1e999", "9" * 400, "1e-999", "-0")
    ),
    *map(as_json, edge_case_sales()),
    *make_corrupted_texts(20_000),
]


@pytest.fixture(scope="module")
def messages(spark):
    return make_dataframe(spark, MESSAGES, make_log_records(TEXTS)).repartition(4)


@pytest.fixture(scope="module")
def decoded(messages):
    return (
        decode(messages)
        .withColumn("routine", is_canonical_message(F.col("msg_value")))
        .collect()
    )


def test_rejection_reasons_match_strict_parser(decoded):
    assert {row.reason for row in decoded} == {
        None,
        "no_value",
        "not_object",
        "wrong_type",
    }
    assert [
        row.msg_value
        for row in decoded
        if row.reason != plain_python.malformed_reason(row.msg_value)
    ] == []


def test_decoded_fields_match_json_or_are_null_when_malformed(decoded):
    for row in decoded:
        payload = {} if row.reason else plain_python.parse_strict_object(row.msg_value)
        for name, data_type in JSON_FIELDS.items():
            expected = payload.get(name)
            actual = row[name.lower()]
            if data_type == "string" and not isinstance(expected, str | None):
                actual = json.loads(actual)
            assert actual == expected, row.msg_value
        assert row.event_time == plain_python.event_time(
            payload.get("transactionDate")
        ), row.msg_value


def test_canonical_messages_are_valid_and_complete(decoded):
    canonical_rows = [row for row in decoded if row.routine]
    assert len(canonical_rows) > 500
    for row in canonical_rows:
        payload = plain_python.parse_strict_object(row.msg_value)
        assert row.reason is None and row.event_time, row.msg_value
        assert list(payload) == list(JSON_FIELDS) and None not in payload.values()


def test_canonical_messages_require_valid_calendar_dates(spark):
    days = [f"2025-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    df = make_dataframe(
        spark,
        MESSAGES,
        make_log_records(
            sale(transactiondate=f"{day}T00:00:00.0", msg_key=day) for day in days
        ),
    )
    valid_days = [str(date(2025, 1, 1) + timedelta(day)) for day in range(365)]
    assert (
        values(df.filter(is_canonical_message(F.col("msg_value"))), "msg_key")
        == valid_days
    )


def test_every_message_is_either_timestamped_sale_or_rejected(messages):
    sales_df = decode_timestamped_sales(messages, ["transactionid"])
    rejected_df = get_rejected_messages(messages)
    assert values(
        sales_df.select("log_offset").union(rejected_df.select("log_offset"))
    ) == list(range(len(TEXTS)))


def test_field_pruning_preserves_rejection_reasons(messages, decoded):
    expected = sorted((row.log_offset, row.reason) for row in decoded)
    assert values(decode(messages, fields=()), "log_offset", "reason") == expected


def test_numbers_in_string_fields_keep_original_text(spark):
    numbers = [
        "12345678.90",
        "1e400",
        "-1E-400",
        "-0",
        "12345678901234567890.5",
        "12345678901234567891.5",
    ]
    nested = ['[1.50,{"a":2e0,"b":"3.0"}]', '{"x":[]}']
    strings = [
        "1.0",
        "0",
        "[1.50]",
        '"Infinity"',
        'a "1.0" \\',
        "two\n1.5",
        "long " * 20_000,
    ]
    texts = [as_json(sale(), transactionId=literal) for literal in numbers + nested]
    texts += [as_json(sale(text), productId="1.10") for text in strings]
    rows = (
        decode(make_dataframe(spark, MESSAGES, make_log_records(texts)))
        .orderBy("log_offset")
        .collect()
    )
    assert [row.transactionid for row in rows] == numbers + nested + strings
    assert {(row.productid, row.totalamount) for row in rows} == {
        ("sku-1", 10.0),
        ("1.10", 10.0),
    }


def test_messages_exceeding_parser_depth_or_length_limits_are_malformed(spark):
    def make_extra_fields(depth: int, num_digits: int, name_length: int) -> list[dict]:
        return [
            {"extra": "[" * depth + "]" * depth},
            {"extra": "1" * num_digits},
            {"n" * name_length: "1"},
        ]

    texts = [
        as_json(sale(), **extra)
        for extra in make_extra_fields(900, 1000, 40_000)
        + make_extra_fields(1100, 1100, 60_000)
    ]
    reasons = values(
        decode(make_dataframe(spark, MESSAGES, make_log_records(texts))),
        "log_offset",
        "reason",
    )
    assert reasons == list(enumerate([None] * 3 + ["not_object"] * 3))


def test_decodes_binary_message_values(spark):
    text = as_json(sale(), productName='"Th\u00e9i\u00e8re"')
    binary_df = make_dataframe(spark, MESSAGES, make_log_records([text])).withColumn(
        "msg_value", F.col("msg_value").cast("binary")
    )
    assert values(decode(binary_df), "productname", "reason") == [
        ("Th\u00e9i\u00e8re", None)
    ]


def test_validation_reports_first_failed_check(spark):
    cases = {
        as_json(sale(currency=None, totalamount=-1.0), extra="1"): None,
        as_json({"transactionid": None}, productQuantity="2.0"): "wrong_type",
        as_json(sale(None)).replace("currency", "Currency"): "missing_field",
        as_json(sale(None, transactiondate="soon")): "no_id",
        as_json(sale(transactiondate="soon", totalamount=1e8)): "bad_time",
        as_json(sale(time=at(10), totalamount=1e8)): "future_time",
        as_json(sale(productprice=99_999_999.995)): "money_overflow",
    }
    checks = decoding.REASONS[decoding.REASONS.index(decoding.MISSING_FIELD) :]
    validated_df = validate_messages(
        make_dataframe(spark, MESSAGES, make_log_records(cases)), *checks
    )
    assert values(validated_df, "log_offset", "reason") == list(
        enumerate(cases.values())
    )


def test_decoded_stream_can_be_queried_as_view(spark, topic):
    topic.send(sale("a"), "broken", sale("b"))
    register_sales(topic.source.stream(topic.consumer), "live_sales")
    writer = spark.sql(
        "SELECT transactionid FROM live_sales WHERE well_formed"
    ).writeStream.format("memory")
    writer.queryName("ids").trigger(availableNow=True).start(
        checkpointLocation=new_shared_path(spark)
    ).awaitTermination()
    assert values(spark.table("ids")) == ["a", "b"]
