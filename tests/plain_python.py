"""Pure Python reference for parsing and validating a message, used to verify the Spark expressions."""

import json
import math
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tillstream.schemas import Table


def read_table_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def parse_strict_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def malformed_reason(text: str | None) -> str | None:
    if text is None:
        return "no_value"
    payload = parse_strict_object(text)
    if payload is None:
        return "not_object"
    amounts = [
        payload[name]
        for name in ("productPrice", "totalAmount")
        if payload.get(name) is not None
    ]
    quantity = payload.get("productQuantity")
    amounts_valid = all(
        type(amount) in (int, float) and math.isfinite(float(str(amount)))
        for amount in amounts
    )
    quantity_valid = quantity is None or (
        type(quantity) is int and -(2**31) <= quantity < 2**31
    )
    return None if amounts_valid and quantity_valid else "wrong_type"


def event_time(text) -> datetime | None:
    timestamp_pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}"
    if not isinstance(text, str) or not re.fullmatch(timestamp_pattern, text, re.ASCII):
        return None
    try:
        return datetime.fromisoformat(text[:23])
    except ValueError:
        return None


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")
