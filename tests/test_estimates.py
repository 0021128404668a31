"""Test that approximate aggregations match exact results within their documented error bounds."""

import math
from collections import Counter

import pytest

from tests.comparison import run_sql
from tests.plain_python import read_table_rows
from tillstream.definitions import with_decoded_tables
from tillstream.plans.customers import approx_distinct_customers
from tillstream.plans.revenue import approx_amount_percentiles
from tillstream.sources.recorded import ARCHIVE
from tillstream.streaming.health import approx_arrival_delays
from tillstream.streaming.leaders import WATCHED_FIELDS, approx_frequent_values


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_shop, samples) -> str:
    return odd_shop if request.param == "odd" else str(samples / "sf0.1")


def get_exact_results(statement: str, data_dir: str) -> dict:
    """Run an SQL statement and return its last column, keyed by the other columns."""
    return {
        row[:-1]: row[-1]
        for row in run_sql(with_decoded_tables(statement), data_dir).fetchall()
    }


def assert_within_rank_error(estimates: dict[float, float], numbers: list) -> None:
    numbers, count = sorted(map(float, numbers)), len(numbers)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - 0.005) * count)
        max_rank = math.ceil((quantile + 0.005) * count) + 1
        assert (
            numbers[max(min_rank, 1) - 1]
            <= estimate
            <= numbers[min(max_rank, count) - 1]
        )


def test_amount_percentiles(spark, data_dir):
    amounts = get_exact_results(
        """SELECT transactiondatetime::DATE, currency, productcategory, list(totalamount) FROM stored_transactions
        WHERE transactiondatetime IS NOT NULL AND totalamount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row in approx_amount_percentiles(spark, data_dir).collect():
        group = amounts.pop(row[:3])
        assert row.num_orders == len(group)
        assert_within_rank_error({0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, group)
    assert not amounts


def test_arrival_delay_percentiles(spark, data_dir):
    delays = get_exact_results(
        """SELECT time_bucket(INTERVAL 1 HOUR, arrived_at), list(epoch_us(arrived_at) // 1000 - epoch_ms(event_time))
        FROM messages WHERE event_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row in approx_arrival_delays(spark, data_dir).collect():
        group = delays.pop(row[:1])
        assert (row.messages, row.max_delay_ms) == (len(group), max(group))
        assert_within_rank_error(
            {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}, group
        )
    assert not delays


def test_distinct_customers(spark, data_dir):
    customer_ids = get_exact_results(
        """SELECT grain, CASE WHEN grain != 'all' THEN date_trunc(grain, event_time)::TIMESTAMP END,
               productcategory, list(customerid)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM archive)
        WHERE customerid != '' AND event_time IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    for row in approx_distinct_customers(spark, data_dir).collect():
        group = customer_ids.pop(row[:3])
        assert row.messages == len(group)
        assert row.customers == pytest.approx(len(set(group)), rel=0.05, abs=1)
    assert not customer_ids


def test_frequent_values(spark, data_dir):
    sales = read_table_rows(data_dir, ARCHIVE)
    estimates = approx_frequent_values(spark, data_dir).collect()
    for field in WATCHED_FIELDS:
        counts = Counter(row[field] for row in sales if row[field] is not None)
        rows, total = [
            row for row in estimates if row.field_name == field
        ], counts.total()
        assert {row.field_value for row in rows} >= {
            value for value in counts if counts[value] >= total / 100
        }
        for row in rows:
            assert row.field_rows == total and counts[row.field_value] >= total / 200
            assert row.estimated_rows == pytest.approx(
                counts[row.field_value], abs=total / 200
            )
