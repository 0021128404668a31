"""Upserts into an Elasticsearch or OpenSearch index through the bulk API.

Spark builds the request lines and the executors post them. Document ids derive from the table key,
so writes are idempotent. For tables that keep the last arrival, arrival time and log partition are
encoded as an external version, so the server rejects stale updates. Messages that tie on both
arrive in offset order, so an equal version is allowed to overwrite a document.
"""

import base64
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import epoch_micros
from tillstream.operators.encode import bulk_action, json_object, member_name
from tillstream.operators.keyed import deduplicate_by_arrival
from tillstream.schemas import TIME, KeepPolicy, Table
from tillstream.sinks.retry import with_retries

MAX_ID_BYTES = 512
# Keyword values are limited to 32,766 bytes, and a character may take three bytes.
MAX_KEYWORD_CHARACTERS = 32_766 // 3

_BULK = "_bulk"
# Versions fit in 63 bits until 2112. Broker timestamps are in milliseconds, leaving room for two million partitions.
_VERSIONS_PER_MICROSECOND = 2048
# Strings support full-text search, plus exact-value aggregations through `<field>.keyword`.
_FIELD_TYPES = {
    "string": {
        "type": "text",
        "fields": {
            "keyword": {"type": "keyword", "ignore_above": MAX_KEYWORD_CHARACTERS}
        },
    },
    "int": {"type": "integer"},
    "bigint": {"type": "long"},
    "double": {"type": "double"},
    TIME: {"type": "date"},
}


@dataclass(frozen=True)
class SearchSettings:
    """Search server connection, bulk size and retry settings. `names` maps table names to index names."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_documents: int = 1000
    batch_bytes: int = 2 * 1024 * 1024
    retries: int = 5
    retry_wait_seconds: float = 1.0
    timeout_seconds: float = 60.0
    names: Mapping[str, str] = field(default_factory=dict)


class NonRetryableRequestError(RuntimeError):
    """The server rejected a request or document with a non-transient error."""


def call_server(settings: SearchSettings, method: str, path: str, body: bytes) -> dict:
    """Send one HTTP request and return the parsed JSON response."""
    headers = {
        "Content-Type": "application/x-ndjson" if path == _BULK else "application/json"
    }
    if settings.user:
        credentials = base64.b64encode(
            f"{settings.user}:{settings.password or ''}".encode()
        ).decode()
        headers["Authorization"] = f"Basic {credentials}"
    request = urllib.request.Request(
        f"{settings.url.rstrip('/')}/{path}", body, headers, method=method
    )
    try:
        with urllib.request.urlopen(
            request, timeout=settings.timeout_seconds
        ) as response:
            return json.load(response)
    except urllib.error.HTTPError as error:
        if _is_transient_status(error.code):
            raise
        raise NonRetryableRequestError(
            f"{method} {path} got status {error.code}: {error.read().decode()}"
        ) from error


@dataclass(frozen=True)
class SearchSink:
    """A search index sink. Pass a custom `call` to use another HTTP client or authentication scheme."""

    settings: SearchSettings
    call: Callable[[SearchSettings, str, str, bytes], dict] = call_server
    _declared: set[str] = field(default_factory=set, init=False, repr=False)

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        metadata = (
            [_version().alias("version"), F.lit("external_gte").alias("version_type")]
            if table.by_arrival
            else []
        )
        self._post(table, df, "index", *metadata)

    def fill(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        """Send all rows as `create` actions, so the server inserts only those not yet indexed."""
        self._post(table, df, "create")

    def _post(
        self, table: Table, df: DataFrame, op_type: str, *metadata: Column
    ) -> None:
        if (
            len(table.key) != 1
            or table.keep is KeepPolicy.FIRST_ARRIVAL
            or table.deletes
        ):
            raise ValueError(
                f"{table.name} is not an index: one key column whose latest row counts"
            )
        self.declare(table)
        documents_df = deduplicate_by_arrival(table.conform(df), table)
        action = bulk_action(
            self._index(table),
            _document_id(F.col(table.key[0])),
            *metadata,
            verb=op_type,
        )
        entry = F.concat(action, F.lit("\n"), json_object(table.columns), F.lit("\n"))
        documents_df.select(entry.cast("binary")).foreachPartition(
            lambda rows: self.send(row[0] for row in rows)
        )

    def declare(self, table: Table) -> None:
        """Create the index with an explicit mapping from the table schema, unless it exists.

        Dynamic mapping would infer a date type for the date string and reject every malformed value.
        """
        if table.name in self._declared:
            return
        properties = {
            member_name(name): _FIELD_TYPES[dtype]
            for name, dtype in table.columns.items()
        }
        body = json.dumps({"mappings": {"properties": properties}}).encode()
        try:
            self._retrying(
                lambda: self.call(self.settings, "PUT", self._index(table), body)
            )
        except NonRetryableRequestError as error:
            if "resource_already_exists_exception" not in str(error):
                raise
        self._declared.add(table.name)

    def send(self, entries: Iterable[bytes]) -> None:
        """Post entries, each an action line and a document line, in size-limited bulk requests."""
        for batch in _batch_requests(entries, self.settings):
            self._send_request(batch)

    def _send_request(self, pending: list[bytes]) -> None:
        def send_pending() -> None:
            items = self.call(self.settings, "POST", _BULK, b"".join(pending))["items"]
            pending[:] = [
                entry
                for entry, item in zip(pending, items, strict=True)
                if _should_retry(*item.values())
            ]
            if pending:
                raise ConnectionError(
                    f"the server was too busy for {len(pending)} documents"
                )

        self._retrying(send_pending)

    def _retrying(self, func: Callable[[], object]) -> None:
        with_retries(
            func,
            (OSError, HTTPException),
            self.settings.retries,
            self.settings.retry_wait_seconds,
        )

    def _index(self, table: Table) -> str:
        return self.settings.names.get(table.name, table.name)


def _document_id(key: Column) -> Column:
    """Use the key as the id, hashed if empty or too long for the server. The document keeps the original key."""
    is_valid_id = F.octet_length(key).between(1, MAX_ID_BYTES)
    return F.when(is_valid_id, key).otherwise(
        F.concat(F.lit("sha256:"), F.sha2(key, 256))
    )


def _version() -> Column:
    arrival_micros = F.greatest(epoch_micros(F.col("arrived_at")), F.lit(0))
    return arrival_micros * _VERSIONS_PER_MICROSECOND + F.greatest(
        "log_partition", F.lit(0)
    )


def _batch_requests(
    entries: Iterable[bytes], settings: SearchSettings
) -> Iterator[list[bytes]]:
    batch, size_bytes = [], 0
    for entry in entries:
        if batch and (
            len(batch) == settings.batch_documents
            or size_bytes + len(entry) > settings.batch_bytes
        ):
            yield batch
            batch, size_bytes = [], 0
        batch.append(entry)
        size_bytes += len(entry)
    if batch:
        yield batch


def _should_retry(result: Mapping) -> bool:
    """Return whether to retry a bulk item. A conflict counts as success, as the stored version takes precedence."""
    status = result["status"]
    if status < HTTPStatus.MULTIPLE_CHOICES or status == HTTPStatus.CONFLICT:
        return False
    if _is_transient_status(status):
        return True
    raise NonRetryableRequestError(
        f"document {result.get('_id')!r} refused: {result.get('error')}"
    )


def _is_transient_status(status: int) -> bool:
    return (
        status == HTTPStatus.TOO_MANY_REQUESTS
        or status >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
