"""Tests for the search sink's bulk protocol, using a fake search server."""

import io
import json
import urllib.error
import urllib.request
import uuid
from dataclasses import replace
from datetime import UTC
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.builders import make_dataframe, make_log_records, sale
from tillstream.plans.backfill import backfill_index
from tillstream.schemas import JSON_FIELDS, OVERALL_WINDOWS, TRANSACTION_INDEX
from tillstream.sinks.search import (
    NonRetryableRequestError,
    SearchSettings,
    SearchSink,
    call_server,
)
from tillstream.sources.recorded import ARCHIVE

settings = partial(SearchSettings, "https://search.invalid/", retry_wait_seconds=0)


def save_request(
    folder: Path, _: SearchSettings, method: str, path: str, body: bytes
) -> dict:
    (folder / f"{method}-{path}-{uuid.uuid4().hex}").write_bytes(body)
    return make_bulk_response(*[201] * (body.count(b"\n") // 2))


def make_bulk_response(*statuses: int) -> dict:
    return {"items": [{"index": {"status": status}} for status in statuses]}


def keep_documents(
    folder: Path, _: SearchSettings, method: str, path: str, body: bytes
) -> dict:
    """Store each document in a file, enforcing the server's versioning and `create` semantics."""
    lines = list(map(json.loads, body.splitlines()))
    items = []
    for action_line, document in zip(lines[::2], lines[1::2]):
        ((op_type, action),) = action_line.items()
        file = folder / action["_id"]
        version = action.get("version", 1)
        has_conflict = file.exists() and (
            op_type == "create" or json.loads(file.read_text())["version"] > version
        )
        if not has_conflict:
            file.write_text(json.dumps(document | {"version": version}))
        items.append({op_type: {"status": 409 if has_conflict else 201}})
    return {"items": items}


def read_indexed_amounts(folder: Path) -> dict[str, float]:
    return {
        file.name: json.loads(file.read_text())["totalAmount"]
        for file in folder.iterdir()
    }


class ScriptedServer:
    """Fake server that records requests and returns or raises the given responses in order."""

    def __init__(self, *responses):
        self.answers, self.requests = iter(responses), []

    def __call__(self, _: SearchSettings, method: str, path: str, body: bytes) -> dict:
        self.requests.append(body)
        if isinstance(result := next(self.answers), Exception):
            raise result
        return result


def test_executors_index_latest_record_per_id_with_external_version(spark, tmp_path):
    sales = make_log_records(
        [
            sale("a"),
            sale("a", productname="two\nlines", currency=None),
            sale(""),
            sale("x" * 600),
        ]
    )
    sink = SearchSink(
        settings(names={"transactions": "sales-v2"}), partial(save_request, tmp_path)
    )
    sink.write(TRANSACTION_INDEX, make_dataframe(spark, TRANSACTION_INDEX, sales))

    lines = [
        json.loads(line)
        for file in tmp_path.glob("POST-_bulk-*")
        for line in file.read_bytes().splitlines()
    ]
    sent_by_id = {
        document["transactionId"]: (action["index"], document)
        for action, document in zip(lines[::2], lines[1::2])
    }
    action, document = sent_by_id["a"]
    assert len(lines) == 6
    version = int(sales[1]["arrived_at"].replace(tzinfo=UTC).timestamp()) * 10**6 * 2048
    assert action == {
        "_index": "sales-v2",
        "_id": "a",
        "version": version,
        "version_type": "external_gte",
    }
    assert document == {name: sales[1][name.lower()] for name in JSON_FIELDS}
    assert all(0 < len(action["_id"]) <= 512 for action, _ in sent_by_id.values())


@pytest.mark.parametrize("partitions", [(1, 2), (2, 1)])
def test_highest_log_partition_breaks_arrival_ties_regardless_of_batch_order(
    spark, tmp_path, partitions
):
    sink = SearchSink(settings(), partial(keep_documents, tmp_path))
    for partition in partitions:
        records = make_log_records(
            [sale("a", totalamount=float(partition))], partition=partition
        )
        sink.write(TRANSACTION_INDEX, make_dataframe(spark, TRANSACTION_INDEX, records))
    assert read_indexed_amounts(tmp_path) == {"a": 2.0}


def test_backfill_creates_only_missing_documents(spark, targets, tmp_path):
    sink = SearchSink(settings(), partial(keep_documents, tmp_path))
    sales = make_log_records(
        [
            sale("held"),
            sale("held", totalamount=1.0),
            sale("lost"),
            sale("lost", totalamount=2.0),
        ]
    )
    sink.write(TRANSACTION_INDEX, make_dataframe(spark, TRANSACTION_INDEX, sales[:1]))
    backfill_index(make_dataframe(spark, ARCHIVE, sales), replace(targets, search=sink))
    assert read_indexed_amounts(tmp_path) == {"held": 10.0, "lost": 2.0}


def test_index_is_declared_once_with_date_mapped_as_text():
    server = ScriptedServer(
        NonRetryableRequestError("resource_already_exists_exception")
    )
    sink = SearchSink(settings(), server)
    for _ in range(2):
        sink.declare(TRANSACTION_INDEX)
    (mappings,) = (
        json.loads(request)["mappings"]["properties"] for request in server.requests
    )
    assert (
        list(mappings) == list(JSON_FIELDS)
        and mappings["transactionDate"]["type"] == "text"
    )


def test_bulk_requests_respect_document_and_byte_limits():
    server = ScriptedServer(
        make_bulk_response(201, 201),
        make_bulk_response(201),
        make_bulk_response(201),
        make_bulk_response(201),
    )
    SearchSink(settings(batch_documents=2, batch_bytes=5), server).send(
        [b"a", b"b", b"c", b"too long", b"d"]
    )
    assert server.requests == [b"ab", b"c", b"too long", b"d"]


def test_retries_only_documents_with_transient_errors():
    server = ScriptedServer(
        ConnectionResetError(),
        make_bulk_response(200, 429, 409, 503),
        make_bulk_response(201, 201),
    )
    SearchSink(settings(), server).send([b"a", b"b", b"c", b"d"])
    assert server.requests == [b"abcd", b"abcd", b"bd"]


def test_write_fails_when_retries_are_exhausted():
    server = ScriptedServer(*[make_bulk_response(429)] * 3)
    with pytest.raises(ConnectionError):
        SearchSink(settings(retries=2), server).send([b"a"])
    assert len(server.requests) == 3


def test_rejected_document_fails_write_without_retry():
    with pytest.raises(NonRetryableRequestError):
        SearchSink(settings(), ScriptedServer(make_bulk_response(400))).send([b"a"])


def test_rejects_table_without_key(spark):
    with pytest.raises(ValueError, match="not an index"):
        SearchSink(settings()).write(
            OVERALL_WINDOWS, make_dataframe(spark, OVERALL_WINDOWS, [])
        )


def test_request_has_expected_url_and_basic_auth(monkeypatch):
    urlopen = Mock(return_value=io.BytesIO(b"{}"))
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    # These are dummy test credentials.
    call_server(settings(user="a", password="b"), "POST", "_bulk", b"body")
    (request,) = urlopen.call_args.args
    assert (request.method, request.full_url) == (
        "POST",
        "https://search.invalid/_bulk",
    )
    assert request.get_header("Authorization") == "Basic YTpi"


@pytest.mark.parametrize(
    ("status", "raised"), [(401, NonRetryableRequestError), (503, OSError)]
)
def test_only_transient_http_errors_are_retryable(monkeypatch, status, raised):
    def raise_http_error(request, timeout):
        raise urllib.error.HTTPError(
            request.full_url, status, "refused", {}, io.BytesIO(b"reason")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    with pytest.raises(raised):
        call_server(settings(), "POST", "_bulk", b"body")
