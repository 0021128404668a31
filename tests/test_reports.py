"""Test batch report edge cases on small inputs with hand-calculated expected results."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import NOON, at, make_dataframe, make_log_records, sale, values
from tests.odd_shop import stored
from tillstream.plans import (
    lateness,
    offsets,
    prices,
    producers,
    reconciliation,
    returns,
)
from tillstream.sources.recorded import (
    ARCHIVE,
    INDEXED_TRANSACTIONS,
    MESSAGES,
    OFFSET_COMMITS,
    STORED_TRANSACTIONS,
)


@pytest.fixture(scope="module")
def race(spark):
    """Build sales that arrive just before and after an event with five minutes of clock skew closes a window."""
    sales = [
        sale("nearly", at(5, 14.999), arrived_at=at(5)),
        sale("in time"),
        sale("closing", at(5, 15)),
    ]
    sales_after_close = [
        sale("late", at(4, 59.999), totalamount=3.0),
        sale("next window", at(5)),
    ]
    rows = make_log_records(
        [*sales, *(record | {"arrived_at": at(5)} for record in sales_after_close)]
    )
    return make_dataframe(
        spark,
        ARCHIVE,
        [*rows, rows[3], *make_log_records([sale("other partition")], 9, partition=1)],
    )


def test_sale_is_late_once_partition_watermark_reaches_window_end(race):
    assert values(
        lateness.late_sales(race), "transactionid", "watermark", "missed_by_ms"
    ) == [("late", at(5), 0)]
    totals = [(NOON, "kitchen", 2, 20.0, 1, 3.0), (at(5), "kitchen", 3, 30.0, 0, None)]
    assert values(lateness.on_time_totals(race)) == totals


def test_longer_watermark_delay_drops_fewer_sales(race):
    expected = [(14, 2, 2 / 6, 13.0, 1), (15, 1, 1 / 6, 3.0, 1), (16, 0, 0.0, None, 0)]
    assert values(lateness.compute_delay_losses(race, [14, 15, 16])) == expected


def test_clock_skew_accounts_for_dropped_sale_and_early_window_close(race):
    assert values(lateness.find_clock_skew(race)) == [(0, 2, at(0, 2), 313_000, 1, 3.0)]
    expected_delays = [
        (0, NOON, at(0, 2), -298_000),
        (0, at(5), None, None),
        (1, NOON, None, None),
    ]
    assert values(lateness.compute_window_close_delays(race)) == expected_delays


def test_consumer_lag_includes_arrivals_at_commit_time_and_is_non_negative(spark):
    commits = [
        ("before", 0, 0, at(-1)),
        ("behind", 0, 1, at(0, 2)),
        ("beyond", 0, 9, at(1)),
    ] * 2
    lag_df = offsets.compute_consumer_lag(
        make_dataframe(spark, OFFSET_COMMITS, commits),
        make_dataframe(spark, MESSAGES, make_log_records("abcd")),
    )
    expected = [
        ("before", None, None, 0),
        ("behind", 3, 2, 1000),
        ("beyond", 4, 0, None),
    ]
    assert (
        values(lag_df, "consumer_group", "end_offset", "lag_offsets", "lag_ms")
        == expected
    )


def test_partition_balance_counts_shared_keys_excluding_nulls(spark):
    keys = [(0, "a"), (0, "b"), (0, "b"), (0, None), (1, "a"), (1, None), (1, None)]
    messages_df = make_dataframe(
        spark,
        MESSAGES,
        [{"log_partition": n, "msg_key": key, "msg_value": "é"} for n, key in keys],
    )
    assert values(offsets.compute_partition_balance(messages_df)) == [
        (0, 4, 8, 2, 1, "b", 2),
        (1, 3, 6, 1, 1, "a", 1),
    ]


def test_extreme_price_masks_smaller_outlier_only_in_first_iteration(spark):
    rows = [
        stored(str(n), price=price)
        for n, price in enumerate(["5"] * 20 + ["50", "50000"])
    ]
    outliers_df = prices.find_price_outliers(
        make_dataframe(spark, STORED_TRANSACTIONS, rows)
    )
    assert values(outliers_df, "productprice", "removed_in_round", "usual_price") == [
        (50, 2, 5.0),
        (50000, 1, 5.0),
    ]


def test_json_profile_uses_type_of_last_duplicate_key(spark):
    texts = [
        '{"currency": 1, "currency": "1"}',
        '{"currency": "EUR", "Currency": {"a": null}}',
        "[1]",
        "{}",
        None,
    ]
    profile_df = producers.profile_json_fields(
        make_dataframe(spark, MESSAGES, make_log_records(texts))
    )
    assert values(profile_df) == [
        ("Currency", "object", False, 1, at(0, 1), at(0, 1)),
        ("currency", "string", True, 2, NOON, at(0, 1)),
    ]


def test_spelling_variants_differ_from_most_common_form_only_by_case_or_spaces(spark):
    names = ["home care", "home care", "HomeCare", "home-care", None]
    df = make_dataframe(
        spark,
        STORED_TRANSACTIONS,
        [stored(str(n), productcategory=name) for n, name in enumerate(names)],
    )
    assert values(producers.find_spelling_variants(df)) == [
        ("productcategory", "HomeCare", 1, "home care", 2)
    ]


def test_reconciliation_rounds_index_amounts_before_comparing_to_table(spark):
    table_df = make_dataframe(
        spark, STORED_TRANSACTIONS, map(stored, ["same", "other", "in table"])
    )
    documents = [
        sale("same", totalamount=9.995),
        sale("other", totalamount=10.005, currency=None),
        sale("in index"),
    ]
    mismatches_df = reconciliation.find_mismatches(
        table_df, make_dataframe(spark, INDEXED_TRANSACTIONS, documents)
    )
    assert values(mismatches_df, "transactionid", "status", "differing_fields") == [
        ("in index", "index_only", None),
        ("in table", "table_only", None),
        ("other", "differs", "currency,totalamount"),
    ]


def test_refund_links_to_latest_purchase_as_of_refund_time(spark):
    yesterday = NOON - timedelta(days=1)
    refund = {"productquantity": -1, "totalamount": Decimal(-4)}
    rows = [
        stored("older", yesterday - timedelta(hours=1)),
        stored("tied-a", yesterday),
        stored("tied-b", yesterday, productcategory=None),
        stored("back", **refund),
        stored("later", at(1)),
        stored("at once", at(1), **refund),
        stored("anonymous purchase", customerid=None),
        stored("anonymous refund", customerid=None, **refund),
        stored("ignored", productquantity=0),
        stored("undated", None),
    ]
    transactions_df = make_dataframe(spark, STORED_TRANSACTIONS, rows)
    links_df = returns.link_refunds(transactions_df)
    expected = [("anonymous refund", None), ("at once", "later"), ("back", "tied-b")]
    assert values(links_df, "transactionid", "purchase_id") == expected
    assert values(returns.net_revenue(transactions_df, links_df).drop("currency")) == [
        (yesterday.date(), None, 2, 1, 10, 4, 6, 0.5, 0),
        (yesterday.date(), "kitchen", 4, 0, 20, 0, 20, 0.0, 0),
        (NOON.date(), "kitchen", 4, 2, 20, 8, 12, 0.5, 1),
    ]


def test_refunds_for_skewed_customer_are_linked_across_range_boundaries(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", "8")
    rows = [
        stored(f"{n:03}", at(n), productquantity=-1 if n % 100 else 1)
        for n in range(300)
    ]
    links_df = returns.link_refunds(
        make_dataframe(spark, STORED_TRANSACTIONS, rows), stretch_rows=1
    )
    expected = [(f"{n:03}", f"{n // 100}00") for n in range(300) if n % 100]
    assert values(links_df, "transactionid", "purchase_id") == expected
