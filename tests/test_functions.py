import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.builders import make_dataframe
from tests.odd_shop import DST_GAP_TIME
from tillstream.functions.money import cents, finite, oversized
from tillstream.functions.text import terms
from tillstream.functions.times import event_time, floor_time, lenient_event_time
from tillstream.operators.windows import to_watermark_time, from_watermark_time
from tillstream.schemas import TIME, Table


def apply_column_function(spark, function, data_type: str, inputs) -> list:
    df = make_dataframe(
        spark,
        Table("inputs", {"value": data_type}),
        ({"value": value} for value in inputs),
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, data_type: str, cases: dict) -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, data_type, cases),
                strict=True,
            )
        )
        == cases
    )


def test_event_time_truncates_to_milliseconds_and_requires_strict_format(spark):
    cases = {
        "2025-03-04T09:15:02.123999": datetime(2025, 3, 4, 9, 15, 2, 123_000),
        "2025-03-09T02:30:00.0": DST_GAP_TIME,
        "1582-10-10T00:00:00.5": datetime(1582, 10, 10, 0, 0, 0, 500_000),
        "2025-03-04T09:15:02": None,
        "2025-03-04T24:00:00.0": None,
        "2025-03-04T23:59:60.0": None,
        "2025-02-30T09:15:02.1": None,
        "0000-01-01T00:00:00.0": None,
        " 2025-03-04T09:15:02.1": None,
        None: None,
    }
    assert_maps(spark, event_time, "string", cases)


def test_lenient_event_time_converts_to_utc_and_rejects_unsupported_input(spark):
    cases = {
        "2025-03-04 09:15:02": datetime(2025, 3, 4, 9, 15, 2),
        "2025-03-04T09:15:02.9999Z": datetime(2025, 3, 4, 9, 15, 2, 999_000),
        "2025-03-04T00:15:02+05:30": datetime(2025, 3, 3, 18, 45, 2),
        "2025-03-04T09:15:02-00:30": datetime(2025, 3, 4, 9, 45, 2),
        "0001-01-01T00:00:00+01:00": None,
        "2025-03-04T09:15:02+0530": None,
        "2025-03-04T09:15": None,
        "04-03-2025 09:15:02": None,
    }
    assert_maps(spark, lenient_event_time, "string", cases)


def test_floor_time_is_epoch_aligned_before_and_after_1970(spark):
    cases = {
        datetime(2025, 3, 9, 2, 34, 59, 999_999): DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 55),
        None: None,
    }
    assert_maps(spark, lambda time: floor_time(time, timedelta(minutes=5)), TIME, cases)


def test_watermark_time_conversion_round_trips(spark):
    times = [datetime.min, DST_GAP_TIME, datetime.max]
    assert (
        apply_column_function(
            spark,
            lambda time: from_watermark_time(to_watermark_time(time)),
            TIME,
            times,
        )
        == times
    )


def test_cents_rounds_shortest_decimal_repr_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.004,
        *(rng.randrange(-(10**10), 10**10) / 1000 for _ in range(5000)),
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert apply_column_function(spark, cents, "double", amounts) == expected


def test_oversized_detects_ten_digit_overflow_after_rounding(spark):
    cases = {
        99_999_999.994: False,
        99_999_999.995: True,
        -1e8: True,
        math.inf: True,
        math.nan: True,
        None: False,
    }
    assert_maps(spark, oversized, "double", cases)


def test_non_finite_numbers_become_null(spark):
    assert_maps(
        spark, finite, "double", {1e308: 1e308, -math.inf: None, math.nan: None}
    )


def test_terms_returns_distinct_alphanumeric_tokens(spark):
    cases = {
        "Tea-pot 2L, TEA_cup": ["tea", "pot", "2l", "cup"],
        "CAF\u00c9\t\u8336": ["caf\u00e9", "\u8336"],
        "!": [],
    }
    assert_maps(spark, terms, "string", cases)
