"""Synthetic edge-case rows for every recorded table, including intentionally malformed messages."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import NOON, make_arrow_table, as_json, at, make_log_records, sale
from tillstream.schemas import FIELDS, Table
from tillstream.sources import recorded

# Falls in New York's daylight saving gap, which must not affect timezone-naive timestamps.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)

EDGE_CASE_DATES = (
    "2025-03-17T12:00:00.5",
    "2025-03-17T12:04:59.999999",
    "2024-02-29T23:59:59.999",
    "1969-12-31T23:59:59.999999",
    "1900-01-01T00:00:00.0",
    "2025-03-17T12:00:00",
    "2025-03-17 12:00:00.123456",
    "2025-03-17T12:00:00.123456Z",
    "2025-03-17T00:10:00+05:30",
    "2025-03-17T23:50:00.5-00:30",
    "2025-03-17T12:00:00.1234567",
    "2025-03-17T12:00:00.123\n",
    "2025-02-29T12:00:00.000000",
    "17-03-2025T12:00:00.000000",
    "",
)
MALFORMED_TEXTS = (
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    "plain text",
    "[]",
    f"[{as_json(sale())}]",
    as_json(sale())[:-1],
    as_json(sale()) + "}",
    as_json(sale()) + " trailing",
    as_json(sale()) * 2,
    f"{as_json(sale())},{as_json(sale())}",
    as_json(sale())[:-1] + ",}",
    as_json(sale()).replace('"', "'"),
    as_json(sale(), totalAmount="NaN"),
    as_json(sale(), totalAmount="-Infinity"),
    as_json(sale(), productQuantity="02"),
    as_json(sale(), productName='"raw\ttab"'),
)
WRONGLY_TYPED_TEXTS = (
    *(
        as_json(sale("typo"), productQuantity=text)
        for text in ("2.0", "2.5", '"2"', '" 2"', "2147483648", "true")
    ),
    *(
        as_json(sale("typo"), productPrice=text)
        for text in ('"5.0"', '"-5"', '"5e0"', '"NaN"', '""', "[5]", "{}")
    ),
)
UNUSUAL_TEXTS = (
    "{}",
    f" \n{as_json(sale('spaced'))}\r\n",
    as_json(sale("nested"), extra='{"totalAmount": "x", "list": [1, {"a": "}"}]}'),
    as_json(
        sale("untyped"),
        productId="17",
        productName='{"a":[1,true]}',
        productBrand="false",
    ),
    as_json(sale("extreme"), productQuantity="-2147483648", totalAmount="1E2"),
    as_json(sale("misspelled")).replace("totalAmount", "totalamount"),
    as_json(sale("escaped")).replace("currency", "curr\\u0065ncy"),
    '{"totalAmount": "first", "currency": 1, ' + as_json(sale("repeated"))[1:],
    as_json(sale("nulled"))[:-1] + ', "totalAmount": null}',
    '{"seal": "1", "_damage": "x", "": 1, "a\\"b": null, "transactionId": "reserved"}',
)


def edge_case_sales() -> list[dict]:
    categories = (None, "", "null", "Kitchen", "kitchen ", "caf\u00e9", "cafe\u0301")
    amounts = (1.005, -1.005, 0.0, -10.0, 99_999_999.994, 99_999_999.995, 3e9, None)
    return [
        dict.fromkeys(FIELDS),
        *(sale(f"lacks-{field}") | {field: None} for field in FIELDS),
        *(
            sale(f"date-{i}", transactiondate=date)
            for i, date in enumerate(EDGE_CASE_DATES)
        ),
        *(
            sale(f"filed-{i}", at(6), productcategory=name)
            for i, name in enumerate(categories)
        ),
        *(
            sale(f"paid-{i}", at(11 + 5 * i), totalamount=amount)
            for i, amount in enumerate(amounts)
        ),
        *(
            sale(name, at(3), productid=name)
            for name in ("", "A", "a", "a ", "\uff5e", "\U0001f600")
        ),
        sale(
            "long",
            DST_GAP_TIME,
            productname='"Quoted"\tname\nwith \\ and } ' + "word " * 4000,
        ),
        sale("too-large-first", productprice=1e9),
        sale("too-large-first"),
        *(
            sale("returning", totalamount=amount)
            for amount in (1.0, 1.0, 2.0, 1.0, None, None)
        ),
        sale("moved", at(70), productcategory="emptied"),
        sale("moved", at(80)),
        sale("undated-later", at(90)),
        sale("undated-later", transactiondate=None),
        *[sale("storm", at(100))] * 300,
        *(
            sale(f"burst-{second}", at(120, second), customerid="rapid")
            for second in (0, 1, 1, 2, 299.999, 300, 301)
        ),
        *(
            sale(f"visit-{second}", at(130, second), customerid="patient")
            for second in (0, 1800, 3600.001)
        ),
        sale("fast-clock", at(300)),
        sale("behind-fast-clock", at(200)),
    ]


def edge_case_rows() -> dict[Table, list[dict]]:
    """Return the rows to append to each table. Their offsets cross a block boundary above the 32-bit range."""
    sales = make_log_records(edge_case_sales(), 2**33 - 100, partition=90)
    tied_sales = [
        make_log_records(
            [sale("tied", totalamount=float(partition))], partition=partition
        )[0]
        for partition in (92, 91)
    ]
    raw_messages = make_log_records(
        [*UNUSUAL_TEXTS, *WRONGLY_TYPED_TEXTS, *MALFORMED_TEXTS], partition=93
    )
    non_finite_sales = [
        sale("inf", at(400), totalamount=math.inf),
        sale("nan", at(405), totalamount=math.nan),
    ]
    commit = {
        "consumer_group": "odd/group=%" * 40,
        "log_partition": 93,
        "committed_at": at(seconds=5),
    }
    window = {"event_hour": datetime(2020, 1, 1), "num_orders": 3}
    return {
        recorded.MESSAGES: [
            *sales,
            *tied_sales,
            *raw_messages,
            *make_log_records([None], partition=94),
        ],
        recorded.ARCHIVE: [
            *sales[:98],
            *sales[103:],
            *sales[5:9],
            *[sales[7]] * 50,
            *tied_sales,
            *make_log_records(non_finite_sales, 0, 95),
        ],
        recorded.STORED_TRANSACTIONS: _stored_rows(),
        recorded.INDEXED_TRANSACTIONS: [
            *{row["transactionid"]: row for row in sales[2:]}.values(),
            *non_finite_sales,
        ],
        recorded.OFFSET_COMMITS: [
            *(commit | {"next_offset": offset} for offset in (3, 3, 4)),
            commit | {"next_offset": 900, "committed_at": at(-5)},
            commit | {"consumer_group": "", "next_offset": 0},
            commit | {"log_partition": 99, "next_offset": 1},
        ],
        recorded.STORED_CATEGORY_WINDOWS: [
            window,
            window | {"total_amount": -1.0},
            window | {"productcategory": ""},
        ],
        recorded.STORED_OVERALL_WINDOWS: [
            window,
            window,
            {"event_hour": NOON, "num_orders": 0},
        ],
    }


def stored(
    transactionid: str, time: datetime | None = NOON, price: str = "5", **fields
) -> dict:
    """Build a row for the relational transaction table."""
    decimal_fields = {"productprice": Decimal(price), "totalamount": Decimal(10)}
    return sale(transactionid) | decimal_fields | {"transactiondatetime": time} | fields


def _stored_rows() -> list[dict]:
    prices = ["5"] * 30 + ["5.01"] * 30 + ["6", "50", "99999999.99"]
    return [
        {"transactionid": "only-an-id"},
        stored("paid-0", at(11), totalamount=Decimal("1.01")),
        stored("paid-6", at(41), totalamount=None),
        stored("date-1", at(4, 59.999999)),
        stored(
            "returning",
            DST_GAP_TIME,
            "99999999.99",
            productquantity=2**31 - 1,
            totalamount=None,
        ),
        stored("bought", datetime(1969, 12, 31, 23, 59), currency="ZERO"),
        stored(
            "refunded",
            datetime(1969, 12, 31, 23, 59),
            currency="ZERO",
            totalamount=Decimal(-10),
        ),
        *(
            stored(name, at(3), productid=name, productcategory=name)
            for name in ("", "A", "a", "\uff5e", "\U0001f600")
        ),
        *(
            stored(f"priced-{n}", at(n), price, productid="clipped", currency=None)
            for n, price in enumerate(prices)
        ),
    ]


def write_edge_case_dataset(sample_dir: Path, output_dir: Path) -> None:
    for table, rows in edge_case_rows().items():
        filename = f"{table.name}.parquet"
        pq.write_table(
            make_arrow_table(
                table.columns, pq.read_table(sample_dir / filename).to_pylist() + rows
            ),
            output_dir / filename,
        )
