"""Regex fast path that recognises valid messages without parsing them.

Nearly all messages come from one producer library and share a canonical format. Matching that format
is much cheaper than parsing, which helps when only the anomalies are needed. A message that does not
match may still be valid and must be parsed to find out.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import JSON_FIELDS

# Matches every calendar day except 29 February.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_DATE_PATTERN = rf'"[1-9]\d{{3}}-(?:{_MONTH_DAY_PATTERN})T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{1,6}}"'

# Matches strings without escape sequences, and numbers too short to overflow their type.
_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]*+"',
    "double": r"-?(?:0|[1-9]\d{0,19}+)(?:\.\d{1,20}+)?",
    "int": r"-?(?:0|[1-9]\d{0,8}+)",
}
_MEMBER_PATTERNS = (
    f'"{name}": ?{_DATE_PATTERN if name == "transactionDate" else _VALUE_PATTERNS[data_type]}'
    for name, data_type in JSON_FIELDS.items()
)
_CANONICAL_MESSAGE_PATTERN = rf"\A\{{{', ?'.join(_MEMBER_PATTERNS)}\}}\z"


def is_canonical_message(text: Column) -> Column:
    """Check whether a message matches the canonical format.

    A match guarantees well-formed JSON with a valid timestamp and exactly the declared fields, all non-null.
    """
    return F.coalesce(text.rlike(_CANONICAL_MESSAGE_PATTERN), F.lit(False))
