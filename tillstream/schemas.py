"""Schemas for sales messages and for tables shared across jobs.

The library never infers schemas: every read and write goes through a `Table`.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from enum import Enum, auto
from typing import Self

from pyspark.sql import DataFrame

# Sales message fields, with the names and order that producers use.
JSON_FIELDS = {
    "transactionId": "string",
    "productId": "string",
    "productName": "string",
    "productCategory": "string",
    "productPrice": "double",
    "productQuantity": "int",
    "productBrand": "string",
    "currency": "string",
    "customerId": "string",
    "transactionDate": "string",
    "paymentMethod": "string",
    "totalAmount": "double",
}
FIELDS = {name.lower(): dtype for name, dtype in JSON_FIELDS.items()}

TIME = "timestamp_ntz"
MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(38,2)"

# Partition and offset identify a message. The arrival columns, in this order, are its sort key.
POSITION = {"log_partition": "bigint", "log_offset": "bigint"}
ARRIVAL = {"arrived_at": TIME, **POSITION}
PAYLOAD_FIELDS = {"msg_key": "string", "msg_value": "string"}
ORDER_TOTALS = {"num_orders": "bigint", "total_amount": "double"}

RELATIONAL_FIELDS = {
    "transactionid": "string",
    "productid": "string",
    "productname": "string",
    "productcategory": "string",
    "productprice": MONEY,
    "productquantity": "int",
    "productbrand": "string",
    "currency": "string",
    "customerid": "string",
    "transactiondatetime": TIME,
    "paymentmethod": "string",
    "totalamount": MONEY,
}


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or target does not match the table's declared schema."""


class KeepPolicy(Enum):
    """Deduplication policy that determines which row a keyed table keeps for each key.

    Rows loaded without arrival metadata are treated as the earliest arrivals.
    """

    LAST_WRITE = auto()
    FIRST_ARRIVAL = auto()
    LAST_ARRIVAL = auto()


@dataclass(frozen=True)
class Table:
    """A storage-independent definition of a table, index or topic.

    Writes are upserts if `key` is set and appends otherwise. Only the first key column must be
    non-null. If `deletes` is set, written rows include a `deleted` tombstone flag that removes
    their key. If `seldom_written` is set, a folder store checks for empty batches and skips them.
    """

    name: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    keep: KeepPolicy = KeepPolicy.LAST_WRITE
    deletes: bool = False
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    seldom_written: bool = False

    def to_json(self) -> str:
        return json.dumps(asdict(self) | {"keep": self.keep.name})

    @classmethod
    def from_json(cls, text: str) -> Self:
        kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in json.loads(text).items()
        }
        return cls(**kwargs | {"keep": KeepPolicy[kwargs["keep"]]})

    @property
    def by_arrival(self) -> bool:
        return self.keep is not KeepPolicy.LAST_WRITE

    @property
    def written_columns(self) -> dict[str, str]:
        """The table's columns plus the metadata columns a store needs to merge rows."""
        arrival_cols = ARRIVAL if self.by_arrival else {}
        tombstone_cols = {"deleted": "boolean"} if self.deletes else {}
        return {**self.columns, **arrival_cols, **tombstone_cols}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select `written_columns` in order, raising `SchemaMismatch` if any is missing or has the wrong type."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
            for name, dtype in self.written_columns.items()
            if actual_types.get(name) != dtype
        ]
        if errors:
            raise SchemaMismatch(f"rows do not fit {self.name}: {'; '.join(errors)}")
        return df.selectExpr(*self.written_columns)


def ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def reject_table(name: str) -> Table:
    """Define a dead-letter table that stores raw rejected messages with the rejection reason."""
    return Table(
        name, {**ARRIVAL, "reason": "string", **PAYLOAD_FIELDS}, seldom_written=True
    )


TRANSACTION_TABLE = Table(
    "transaction", RELATIONAL_FIELDS, ("transactionid",), KeepPolicy.FIRST_ARRIVAL
)
TRANSACTION_INDEX = Table(
    "transactions", FIELDS, ("transactionid",), KeepPolicy.LAST_ARRIVAL
)

# Despite its name, event_hour is the start of a 5-minute window.
CATEGORY_WINDOWS = Table(
    "order_by_product",
    {"event_hour": TIME, "productcategory": "string", **ORDER_TOTALS},
)
OVERALL_WINDOWS = Table("order_by_window", {"event_hour": TIME, **ORDER_TOTALS})
