"""Tests for query plan shapes and for large or skewed data code paths, triggered with low thresholds."""

import random
import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.builders import make_dataframe, make_log_records, sale, values
from tests.comparison import assert_matches_sql
from tillstream.catalog import queries
from tillstream.definitions import sql_definition
from tillstream.operators import skew
from tillstream.operators.positions import except_positions, pack_positions
from tillstream.plans.history import versions
from tillstream.plans.offsets import find_offset_gaps
from tillstream.schemas import POSITION, Table
from tillstream.sources.recorded import ARCHIVE

STEPS = Table("steps", {"key": "string", "step": "bigint", "amount": "bigint"})
ROWS = 3000


@pytest.fixture(scope="module")
def steps(spark) -> DataFrame:
    """Return a skewed DataFrame in which about half of the rows share one key."""
    rng = random.Random(1)
    keys = (rng.choice(["hot", f"key-{rng.randrange(300)}"]) for _ in range(ROWS))
    return make_dataframe(
        spark,
        STEPS,
        (
            (key, n, rng.choice([None, rng.randrange(n + 1)]))
            for n, key in enumerate(keys)
        ),
    )


@pytest.fixture(autouse=True)
def eight_tasks(configure):
    """Use eight shuffle partitions; with fewer, a key with half of the rows would not be detected as hot."""
    configure("spark.sql.shuffle.partitions", "8")


@pytest.fixture
def nothing_fits_broadcast(configure, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_blockwise_running_aggregates_match_window_function(steps):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    measures = {"greatest": (F.max, F.col("amount")), "total": (F.sum, F.col("amount"))}
    expected_df = steps.withColumns(
        {
            name: aggregate(value).over(preceding_window)
            for name, (aggregate, value) in measures.items()
        }
    )
    actual_df = skew.with_running_aggregates(
        steps, "key", ["step"], F.expr("step DIV 7"), measures
    )
    assert values(actual_df, *expected_df.columns) == values(expected_df)


def test_hot_key_is_split_into_balanced_ranges(steps):
    regular_df, hot_df = skew.split_hot_keys(steps, "key", ["step"], stretch_rows=400)
    range_sizes = values(hot_df.groupBy("stretch").count(), "count")
    assert values(hot_df.select("key").distinct()) == ["hot"]
    assert max(range_sizes) < 500 and sum(range_sizes) + regular_df.count() == ROWS


def test_with_previous_matches_lag_across_hot_key_range_boundaries(steps):
    expected_df = steps.withColumn(
        "previous",
        F.lag(F.struct("amount")).over(Window.partitionBy("key").orderBy("step")),
    )
    actual_df = skew.with_previous(steps, "key", ["step"], ["amount"], stretch_rows=1)
    assert values(actual_df, *expected_df.columns) == values(expected_df)


def test_hot_transaction_versions_are_numbered_across_range_boundaries(spark):
    rng = random.Random(1)
    amounts = (
        [rng.choice([1.0, 1.0, 2.0, None]) for _ in range(200)]
        + [3.0] * 400
        + [1.0] * 100
    )
    records = make_log_records(
        [sale("other"), *(sale("hot", totalamount=amount) for amount in amounts)]
    )
    archive_df = make_dataframe(spark, ARCHIVE, records + records[::3])
    assert values(versions(archive_df, stretch_rows=1)) == values(versions(archive_df))


def test_offset_ranges_span_block_boundaries(spark):
    offsets = [0, 1, 2, 2, 3, 3, 3, 4, 4, 5, 6, 6, 20, 20]
    archive_df = make_dataframe(
        spark,
        ARCHIVE,
        ({"log_partition": 0, "log_offset": offset} for offset in offsets),
    )
    assert values(find_offset_gaps(archive_df, block_offsets=3)) == [
        (0, 2, 4, "repeated", 3, 4),
        (0, 6, 6, "repeated", 1, 1),
        (0, 7, 19, "missing", 13, 0),
        (0, 20, 20, "repeated", 1, 1),
    ]


def test_except_positions_removes_exactly_the_packed_positions(spark):
    all_positions = [
        (partition, 2**40 + offset) for partition in (0, 1) for offset in range(-70, 70)
    ]
    excluded = random.Random(1).sample(all_positions, 140)
    all_df, excluded_df = (
        make_dataframe(spark, Table("positions", POSITION), positions)
        for positions in (all_positions, excluded)
    )
    assert values(
        except_positions(all_df, pack_positions(excluded_df)), *POSITION
    ) == sorted({*all_positions} - {*excluded})


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_salts_hot_key_across_partitions(steps, how, capsys):
    lookup_df = (
        steps.filter("key NOT LIKE '%7'")
        .selectExpr("key", "length(key) AS letters")
        .distinct()
    )
    joined_df = skew.join_lookup(steps, lookup_df, ["key"], how)
    assert values(joined_df) == values(steps.join(lookup_df, "key", how))
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < ROWS / 4
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "name",
    ["late_transactions", "strict_load", "resume_from_group_offsets", "price_outliers"],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_shop, name):
    query = queries()[name]
    assert_matches_sql(query(spark, odd_shop), sql_definition(query), odd_shop)


@pytest.mark.parametrize(
    "name",
    [
        "archive_offset_gaps",
        "consumer_group_lag",
        "customer_retention",
        "on_time_window_totals",
        "products_bought_next",
        "revenue_breakdown",
        "store_completeness",
        "window_closing_delays",
    ],
)
def test_reports_stay_distributed_and_prune_large_text_columns(
    spark, odd_shop, name, capsys
):
    plan = get_query_plan(queries()[name](spark, odd_shop), capsys)
    forbidden_terms = (
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
        "Python",
        "productname",
        "msg_value",
    )
    assert [term for term in forbidden_terms if term in plan] == []


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("consumer_group_lag", 3, 7),
        ("watermark_delay_losses", 1, 5),
        ("on_time_window_totals", 1, 4),
        ("fast_clock_losses", 1, 4),
        ("archive_offset_gaps", 1, 4),
    ],
)
def test_ordered_scans_read_and_shuffle_input_once(
    spark, odd_shop, capsys, name, scans, shuffles
):
    """The shuffle limit includes two shuffles of only one row per block."""
    result_df = queries()[name](spark, odd_shop)
    result_df.collect()
    result_df.explain()
    executed_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        executed_plan.count("FileScan") == scans and "ReusedExchange" in executed_plan
    )
    assert len(re.findall(r"- Exchange ", executed_plan)) <= shuffles


def test_filtering_decoded_messages_does_not_reparse_json(spark, odd_shop, capsys):
    sales_df = queries()["decode_messages"](spark, odd_shop)
    filtered_df = sales_df.filter(
        "well_formed AND totalamount > 0 AND transactiondatetime IS NOT NULL"
    )
    assert (
        get_query_plan(filtered_df, capsys).count("from_json")
        == get_query_plan(sales_df, capsys).count("from_json")
        == 3
    )
