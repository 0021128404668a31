"""Timezone-naive timestamp helpers. Sales timestamps are UTC; nothing here depends on the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.schemas import TIME

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maximum allowed clock skew: how far a till's clock may run ahead of the broker's.
CLOCK_TOLERANCE = timedelta(seconds=15)

# Timestamp formats for producer messages and republished records.
MESSAGE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}\.\d{{1,6}}\z"
_LENIENT_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}[T ]{_TIME_PATTERN}(?:\.\d{{1,6}})?)(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
_LENGTH_TO_MILLISECONDS = len("2025-03-04T09:15:02.123")


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL {format_duration(duration)}")


def elapsed(start: Column, end: Column, unit: timedelta = MILLISECOND) -> Column:
    """Return the number of whole units from `start` to `end`, truncated towards zero."""
    return F.call_function("div", end - start, interval(unit))


def epoch_micros(timestamp: Column) -> Column:
    return elapsed(timestamp_literal(EPOCH), timestamp, MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_literal(EPOCH) + micros * interval(MICROSECOND)


def event_time(text: Column) -> Column:
    """Parse an event time, truncated to milliseconds. Return null unless it is in the strict producer format."""
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), _parse_to_milliseconds(text))


def lenient_event_time(text: Column) -> Column:
    """Parse an event time leniently and convert it to UTC.

    Unlike `event_time`, this accepts a space separator, missing fractional seconds, and a `Z` or UTC offset.
    """
    local_time = _parse_to_milliseconds(
        F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 1)
    )
    utc_offset = F.nullif(
        F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 2), F.lit("")
    )
    utc_time = local_time - F.coalesce(utc_offset, F.lit("00:00")).cast(
        "interval hour to minute"
    )
    return F.when(
        utc_time.between(
            timestamp_literal(datetime.min), timestamp_literal(datetime.max)
        ),
        utc_time,
    )


def floor_time(timestamp: Column, window_size: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window."""
    remainder_micros = F.pmod(
        epoch_micros(timestamp), F.lit(window_size // MICROSECOND)
    )
    return timestamp - remainder_micros * interval(MICROSECOND)


def _parse_to_milliseconds(text: Column) -> Column:
    return F.substring(text, 1, _LENGTH_TO_MILLISECONDS).try_cast(TIME)
