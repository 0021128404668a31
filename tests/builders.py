"""Builders for small test inputs. All sales and customers in the tests are synthetic."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.schemas import JSON_FIELDS, MONEY, TIME, Table, ddl
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import EARLIEST, Consumer
from tillstream.sources.folder import FolderSource
from tillstream.streaming.runner import Job

NOON = datetime(2025, 3, 17, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(10, 2),
}


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def sale(transactionid: str | None = "t1", time: datetime = NOON, **fields) -> dict:
    """Build a valid sale with a total of 10.00, applying `fields` as overrides."""
    return {
        "transactionid": transactionid,
        "productid": "sku-1",
        "productname": "Plain kettle",
        "productcategory": "kitchen",
        "productprice": 5.0,
        "productquantity": 2,
        "productbrand": "Brewell",
        "currency": "EUR",
        "customerid": "customer-1",
        "transactiondate": time.isoformat(timespec="microseconds"),
        "paymentmethod": "card",
        "totalamount": 10.0,
    } | fields


def as_json(fields: Mapping, **spelled: str) -> str:
    """Serialize a sale in the producers' JSON format. `spelled` adds or overrides fields with raw JSON text."""
    members = {
        name: json.dumps(fields[name.lower()])
        for name in JSON_FIELDS
        if name.lower() in fields
    } | spelled
    return (
        "{" + ", ".join(f'"{name}": {value}' for name, value in members.items()) + "}"
    )


def make_log_records(
    items: Iterable[Mapping | str | None], first_offset: int = 0, partition: int = 0
) -> list[dict]:
    """Give sales or raw payloads offsets and arrival times a second apart, for use as messages or archive rows."""
    rows = []
    for offset, item in enumerate(items, first_offset):
        metadata = {
            "log_partition": partition,
            "log_offset": offset,
            "arrived_at": at(seconds=offset % 86_400),
        }
        is_sale = isinstance(item, Mapping)
        rows.append(
            metadata
            | ({"msg_value": as_json(item), **item} if is_sale else {"msg_value": item})
        )
    return rows


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame with the table's write schema from mappings or tuples. Missing columns are null."""
    columns = table.written_columns
    records = (
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(columns, records), ddl(columns))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) in ascending order as tuples, or as scalars for a single column."""
    subset = df.select(*(columns or df.columns))
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in subset.coalesce(1).orderBy(*subset.columns).collect()
    ]


class PipelineHarness:
    """Simulates a topic or an archive with an input folder, a single consumer and its targets."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: Table, targets: Targets
    ):
        self.folder = folder / "input"
        self.folder.mkdir(parents=True)
        self.source = FolderSource(spark, str(self.folder), table)
        self.consumer = Consumer(
            "test", str(folder / "checkpoint"), EARLIEST, interval=None
        )
        self.targets = targets
        self._sent = 0

    def send(self, *items: Mapping | str | None, partition: int = 0) -> None:
        self.add(make_log_records(items, self._sent, partition))

    def add(self, rows: list[dict]) -> None:
        """Atomically add the rows to the input folder as one Parquet file."""
        staging_path = self.folder / f"_{self._sent}"
        pq.write_table(make_arrow_table(self.source.table.columns, rows), staging_path)
        staging_path.rename(self.folder / f"{self._sent}.parquet")
        self._sent += len(rows)

    def run(self, job: Job, **target_overrides) -> StreamingQuery:
        """Start the job from its checkpoint and wait until it has processed all available input."""
        query = job(
            self.source, self.consumer, replace(self.targets, **target_overrides)
        )
        query.awaitTermination()
        return query


class UnreachableSink:
    """A sink that simulates an outage by raising `ConnectionError` on every write."""

    def write(self, table: Table, df: DataFrame, write_id: str | None = None) -> None:
        raise ConnectionError(f"{table.name} is unreachable")
