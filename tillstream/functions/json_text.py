"""Strict JSON parsing built on `from_json`, running entirely in the JVM.

`from_json` stops after the first value and ignores trailing content. Where that could matter, the
text is parsed as the middle element of a three-element array whose outer elements are sentinels
holding the text's hash in a `seal` field. Both sentinels keep their positions only if the text is
exactly one JSON value, and a message cannot forge them without containing its own hash.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import ddl

STRING_MARKER = " "

_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
# Matches the start of a field read as a string if the parser may have reformatted a number in it.
_REFORMATTED_PATTERN = r'(?md)^(?:-?\d++\.\d++(?:E-?\d++)?$|0$|"-?Infinity|[\[{])'
_CORRUPT_RECORD_COLUMN = "_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse the given fields from the first JSON value. Fields with a type mismatch are null."""
    return F.from_json(
        text, ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}), _STRICT_JSON_OPTIONS
    )


def is_corrupt_record(parsed: Column) -> Column:
    """Check whether the parser found a syntax error or a type mismatch."""
    return parsed[_CORRUPT_RECORD_COLUMN].isNotNull()


def may_have_reformatted_numbers(*fields: Column) -> Column:
    """Check whether any of these fields, read as strings, may contain a number the parser reformatted."""
    return F.concat_ws("\n", *fields).rlike(_REFORMATTED_PATTERN)


def parse_preserving_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Extract fields from a valid JSON object as a string array, preserving the original number formatting.

    Each number passes through the parser as a string, delimited by two copies of the text's hash.
    """
    marker, quote = F.concat(F.lit("#"), _hash(text), F.lit("#")), F.lit('"')
    quoted = F.regexp_replace(
        text,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit('$1"'), marker, F.lit("$2"), marker, quote),
    )
    parsed = F.array(parse(quoted, dict.fromkeys(fields, "string")))
    values = F.flatten(
        F.transform(
            parsed, lambda record: F.array(*(record[field] for field in fields))
        )
    )
    return F.transform(
        values,
        lambda value: F.regexp_replace(
            value, F.concat(F.lit('"?'), marker, F.lit('"?')), ""
        ),
    )


def ends_at_first_brace(text: Column) -> Column:
    """Check whether the text ends at its first closing brace.

    This cheaply rules out trailing content for most flat objects.
    """
    return F.octet_length(F.substring_index(text, "}", 1)) + 1 == F.octet_length(text)


def parse_wrapped(text: Column, fields: Mapping[str, str] | None = None) -> Column:
    """Wrap the text in sentinels and parse it into the given fields, or into a string map of all fields.

    Read the result with `is_object` and `content`.
    """
    element_type = (
        f"struct<{ddl({**fields, 'seal': 'string'})}>"
        if fields
        else "map<string, string>"
    )
    sentinel = F.concat(F.lit('{"seal":"'), _hash(text), F.lit('"}'))
    document = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return parse(document, {"items": f"array<{element_type}>"})


def content(wrapped: Column) -> Column:
    return F.get(wrapped["items"], 1)


def is_object(wrapped: Column, text: Column) -> Column:
    """Check whether `text` is one strict JSON object with no leading or trailing content. Never null."""
    opening_hash, closing_hash = (
        F.get(wrapped["items"], index)["seal"] for index in (0, 2)
    )
    is_intact = (
        opening_hash.eqNullSafe(_hash(text))
        & opening_hash.eqNullSafe(closing_hash)
        & ~is_corrupt_record(wrapped)
    )
    return is_intact & content(wrapped).isNotNull()


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with `STRING_MARKER`.

    The marker distinguishes 2 from "2", which are otherwise identical when read as strings. After a
    closing quote it is just whitespace, so it does not affect whether the JSON is valid.
    """
    return F.replace(text, F.lit('"'), F.lit('"' + STRING_MARKER))


def unmark_string(marked: Column) -> Column:
    """Restore the original value of a string parsed from marked JSON."""
    return F.replace(F.substr(marked, F.lit(2)), F.lit('"' + STRING_MARKER), F.lit('"'))


def json_type(value: Column) -> Column:
    """Return the JSON type of a field read as a string from marked JSON."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
