"""Test that JSON output round-trips to the original values through a strict parser."""

import json
from collections import Counter
import math
from datetime import datetime
from operator import itemgetter

from tests import plain_python
from tests.plain_python import parse_strict_object, read_table_rows
from tillstream.jobs.printing import print_parsed_records
from tillstream.jobs.publishing import publish_stored_transactions, republish_job
from tillstream.plans.backfill import search_index_rebuild
from tillstream.schemas import ARRIVAL, JSON_FIELDS
from tillstream.sources.recorded import ARCHIVE, MESSAGES, STORED_TRANSACTIONS


def expected_decoded_value(value, data_type: str):
    """Return JSON text for a non-null, non-string value in a string field, otherwise the value itself."""
    needs_serialization = data_type == "string" and not isinstance(value, str | None)
    return json.dumps(value, separators=(",", ":")) if needs_serialization else value


def test_republished_records_match_source_messages(spark, odd_shop):
    published = republish_job(spark, odd_shop).collect()
    source_payloads = {
        (row["log_partition"], row["log_offset"]): parse_strict_object(row["msg_value"])
        for row in read_table_rows(odd_shop, MESSAGES)
        if not plain_python.malformed_reason(row["msg_value"])
    }
    assert sorted(row[:2] for row in published) == sorted(source_payloads)
    for row in published:
        expected = {
            name: expected_decoded_value(source_payloads[row[:2]].get(name), data_type)
            for name, data_type in JSON_FIELDS.items()
        }
        time = plain_python.event_time(expected.pop("transactionDate"))
        expected["transactionDatetime"] = time and time.isoformat(" ", "milliseconds")
        assert parse_strict_object(row.msg_value) == expected
        assert row[3:] == itemgetter(
            "transactionId", "transactionDatetime", "totalAmount"
        )(expected)


def test_printed_records_match_complete_messages(spark, odd_shop):
    texts = (row["msg_value"] for row in read_table_rows(odd_shop, MESSAGES))
    source_payloads = (
        parse_strict_object(text)
        for text in texts
        if not plain_python.malformed_reason(text)
    )
    complete_payloads = [
        payload for payload in source_payloads if payload.keys() >= JSON_FIELDS.keys()
    ]
    expected = [
        [
            expected_decoded_value(payload[name], data_type)
            for name, data_type in JSON_FIELDS.items()
        ]
        for payload in complete_payloads
    ]
    assert Counter(
        row[1:] for row in print_parsed_records(spark, odd_shop).collect()
    ) == Counter(map(tuple, expected))


def test_published_messages_decode_to_stored_transactions(spark, odd_shop):
    stored_by_id = {
        row["transactionid"]: row
        for row in read_table_rows(odd_shop, STORED_TRANSACTIONS)
    }
    messages = publish_stored_transactions(spark, odd_shop).collect()
    assert sorted(message.msg_key for message in messages) == sorted(stored_by_id)
    for message in messages:
        row = stored_by_id[message.msg_key]
        price, quantity, total = itemgetter(
            "productprice", "productquantity", "totalamount"
        )(row)
        if total is None and None not in (price, quantity):
            total = price * quantity
        time: datetime | None = row["transactiondatetime"]
        row |= {
            "productprice": price and float(price),
            "totalamount": total and float(total),
            "transactiondate": time and time.isoformat(timespec="microseconds"),
        }
        assert plain_python.malformed_reason(message.msg_value) is None
        assert parse_strict_object(message.msg_value) == {
            name: row[name.lower()] for name in JSON_FIELDS
        }
        assert message[2:] == (row["transactiondate"], row["totalamount"])


def test_bulk_index_lines_contain_latest_record_per_transaction(spark, odd_shop):
    rows = sorted(read_table_rows(odd_shop, ARCHIVE), key=itemgetter(*ARRIVAL))
    latest_by_id = {
        row["transactionid"]: row for row in rows if row["transactionid"] is not None
    }
    entries = search_index_rebuild(spark, odd_shop).collect()
    assert sorted(entry.transactionid for entry in entries) == sorted(latest_by_id)
    for entry in entries:
        row = latest_by_id[entry.transactionid]
        row |= {
            name: None
            for name, value in row.items()
            if isinstance(value, float) and not math.isfinite(value)
        }
        assert (entry.log_partition, entry.log_offset) == (
            row["log_partition"],
            row["log_offset"],
        )
        assert parse_strict_object(entry.action_line) == {
            "index": {"_index": "transactions", "_id": entry.transactionid}
        }
        assert parse_strict_object(entry.document_line) == {
            name: row[name.lower()] for name in JSON_FIELDS
        }
        assert not {"\n", "\r"} & set(entry.action_line + entry.document_line)
