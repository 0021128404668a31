"""Evaluate the models on held-out data and against simple baselines."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from tests.builders import at, make_dataframe, make_log_records, sale, values
from tests.comparison import assert_same_rows, run_sql
from tests.odd_shop import stored
from tests.plain_python import malformed_reason, read_table_rows
from tillstream.definitions import with_decoded_tables
from tillstream.models import anomalies, categories, forecast, recommendations, segments
from tillstream.sources.recorded import (
    ARCHIVE,
    MESSAGES,
    STORED_TRANSACTIONS,
    read_recorded,
)

TRAINING_TIME = datetime(2025, 2, 20)


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_shop, samples) -> str:
    return odd_shop if request.param == "odd" else str(samples / "sf0.1")


def most_frequent(counts: Counter):
    return min(counts, key=lambda value: (-counts[value], value))


def test_category_accuracy_is_comparable_to_product_name_baseline(
    spark, data_dir, targets
):
    counts_by_name = defaultdict(Counter)
    overall_counts = Counter()
    held_out = {}
    for row in read_table_rows(data_dir, STORED_TRANSACTIONS):
        category = row["productcategory"]
        if (
            category is not None
            and (row["transactiondatetime"] or datetime.max) < categories.TRAINING_END
        ):
            counts_by_name[row["productname"]][category] += 1
            overall_counts[category] += 1
        else:
            held_out[row["transactionid"]] = row["productname"]
    counts_by_name[None] = overall_counts

    rows = categories.evaluate_categories(
        read_recorded(spark, data_dir, STORED_TRANSACTIONS), targets.files
    ).collect()
    assert sorted(row.transactionid for row in rows) == sorted(held_out)
    assert {row.predicted_category for row in rows} <= set(overall_counts)
    labelled = [row for row in rows if row.productcategory is not None]
    baseline_predictions = [
        most_frequent(counts_by_name.get(held_out[row.transactionid], overall_counts))
        for row in labelled
    ]
    model_accuracy = np.mean(
        [row.predicted_category == row.productcategory for row in labelled]
    )
    baseline_accuracy = np.mean(
        [
            prediction == row.productcategory
            for prediction, row in zip(baseline_predictions, labelled)
        ]
    )
    assert model_accuracy >= baseline_accuracy - 0.05
    assert values(targets.files.read(categories.CATEGORY_ACCURACY)) == [
        pytest.approx((len(labelled), model_accuracy, baseline_accuracy))
    ]


def test_unseen_product_is_classified_by_name_tokens(spark, targets):
    training = [
        ("Red kite", "toys"),
        ("Blue kite", "toys"),
        *[("Steel pan", "kitchen")] * 3,
    ]
    rows = [
        stored("known", TRAINING_TIME, productname=name, productcategory=category)
        for name, category in training
    ]
    rows += [
        stored("new", productname="Green KITE", productcategory=None),
        {"transactionid": "unknown"},
    ]
    predictions_df = categories.evaluate_categories(
        make_dataframe(spark, STORED_TRANSACTIONS, rows), targets.files
    )
    assert values(predictions_df) == [
        ("new", None, "toys"),
        ("unknown", None, "kitchen"),
    ]


def test_forecast_rmse_is_comparable_to_hourly_mean_baseline(spark, data_dir, targets):
    rows = forecast.backtest(
        read_recorded(spark, data_dir, ARCHIVE), targets.files
    ).collect()
    counts_sql = """
        WITH hours AS (
            SELECT productcategory, time_bucket(INTERVAL 1 HOUR, event_time) AS sold, count(*) AS orders,
                   sold >= '2025-03-03' AND sold < '2025-03-15' AS trained
            FROM replayed WHERE transactionid IS NOT NULL GROUP BY productcategory, sold
        )
        SELECT productcategory, hour_start, sum(if(sold = hour_start, orders, 0))::BIGINT,
               sum(if(trained AND hour(sold) = hour(hour_start), orders, 0)) / 12
        FROM hours, range(TIMESTAMP '2025-03-15', TIMESTAMP '2025-03-17', INTERVAL 1 HOUR) AS horizon(hour_start)
        GROUP BY ALL HAVING bool_or(trained)"""
    assert_same_rows(
        (row[:4] for row in rows),
        run_sql(with_decoded_tables(counts_sql), data_dir).fetchall(),
    )

    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    rmses = tuple(
        math.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, baseline)
    )
    assert predicted.min() >= 0 and rmses[0] <= 1.05 * rmses[1]
    assert values(targets.files.read(forecast.FORECAST_ERRORS)) == [
        pytest.approx(rmses)
    ]


def test_forecast_captures_sharp_daily_peak(spark, targets):
    sales = [
        sale(time=datetime(2025, 3, day, 9)) for day in range(3, 15) for _ in range(100)
    ]
    rows = forecast.backtest(
        make_dataframe(spark, ARCHIVE, make_log_records(sales)), targets.files
    ).collect()
    assert all(
        row.predicted_orders == pytest.approx(100 * (row.hour_start.hour == 9), abs=1)
        for row in rows
    )


def test_forecast_ignores_rows_outside_training_period(spark, odd_shop, targets):
    archive_df = read_recorded(spark, odd_shop, ARCHIVE)
    training_df = archive_df.filter(
        "transactiondate BETWEEN '2025-03-03' AND '2025-03-15'"
    )
    forecasts = (
        forecast.backtest(df, targets.files).drop("actual_orders").collect()
        for df in (archive_df, training_df)
    )
    assert_same_rows(*forecasts)


def test_recommendations_exclude_past_purchases_with_hit_rate_comparable_to_best_sellers(
    spark, data_dir, targets
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for row in read_table_rows(data_dir, STORED_TRANSACTIONS):
        customer, product, time = (
            row["customerid"],
            row["productid"],
            row["transactiondatetime"],
        )
        if None not in (customer, product, time) and (row["productquantity"] or 0) > 0:
            (
                train_purchases
                if time < recommendations.TRAINING_END
                else test_purchases
            )[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended_by_customer = defaultdict(list)
    transactions_df = read_recorded(spark, data_dir, STORED_TRANSACTIONS)
    for row in sorted(
        recommendations.recommend(transactions_df, targets.files).collect()
    ):
        recommended_by_customer[row.customerid].append(row)
    model_hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        rows, candidates = recommended_by_customer.pop(customer, []), [
            product for product in best_sellers if product not in products
        ]
        recommended_ids = {row.productid for row in rows}
        assert [row.place for row in rows] == list(range(1, len(candidates[:5]) + 1))
        assert len(recommended_ids) == len(rows) and recommended_ids <= set(candidates)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        model_hits += bool(test_purchases[customer] & recommended_ids)
        baseline_hits += bool(test_purchases[customer] & set(candidates[:5]))
    assert not recommended_by_customer
    assert baseline_hits < 200 or model_hits >= 0.9 * baseline_hits
    assert values(targets.files.read(recommendations.RECOMMENDATION_HITS)) == [
        (model_hits, baseline_hits)
    ]


def test_recommends_remaining_products_when_customer_bought_nearly_all(
    spark, targets, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_BLOCK", 3)
    purchases = [("collector", number) for number in range(18)] + [
        ("other", 18),
        ("other", 19),
    ]
    rows = [
        stored(str(number), TRAINING_TIME, customerid=name, productid=f"p{number}")
        for name, number in purchases
    ]
    rows.append(stored("after training", customerid="other", productid="unreleased"))
    recommendations_df = recommendations.recommend(
        make_dataframe(spark, STORED_TRANSACTIONS, rows), targets.files
    )
    assert values(
        recommendations_df.filter("customerid = 'collector'"), "productid"
    ) == ["p18", "p19"]


def test_segment_inertia_is_no_worse_than_single_feature_splits(spark, data_dir):
    rows = sorted(segments.customer_segments(spark, data_dir).collect())
    features_sql = """
        SELECT customerid, ln(1 + count(*)), ln(1 + avg(productquantity)),
               ln(1 + max(max(transactiondatetime::DATE)) OVER () - max(transactiondatetime::DATE))
        FROM stored_transactions
        WHERE customerid IS NOT NULL AND transactiondatetime IS NOT NULL AND productquantity > 0 GROUP BY customerid"""
    assert_same_rows(
        (row[:4] for row in rows), run_sql(features_sql, data_dir).fetchall()
    )

    def compute_inertia(clusters) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    clusters = [points[labels == segment] for segment in range(5)]
    nearest_cluster = np.argmin(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters],
        axis=0,
    )
    splits = (
        np.array_split(points[np.argsort(feature, kind="stable")], 5)
        for feature in points.T
    )
    assert np.mean(nearest_cluster == labels) >= 0.95
    assert compute_inertia(clusters) <= min(map(compute_inertia, splits))


def test_new_customers_are_assigned_to_saved_centroids(spark, targets):
    rows = [
        stored(name, customerid=name, productquantity=quantity)
        for name, quantity in (("small", 1), ("large", 100))
    ]
    training_features_df = segments.compute_customer_features(
        make_dataframe(spark, STORED_TRANSACTIONS, rows)
    )
    segments.fit_segments(training_features_df, targets.files)
    rows.append(stored("new", customerid="new", productquantity=90))
    all_features_df = segments.compute_customer_features(
        make_dataframe(spark, STORED_TRANSACTIONS, rows)
    )
    assignments = dict(
        values(
            segments.assign_segments(all_features_df, targets.files),
            "customerid",
            "segment",
        )
    )
    assert assignments["new"] == assignments["large"] != assignments["small"]


def test_each_anomaly_type_raises_score_and_is_identified(spark, targets):
    history = [
        stored(str(n), at(n), str(5 + n % 3 / 4), productquantity=1 + n % 3)
        for n in range(60)
    ]
    anomalies.learn_norms(make_dataframe(spark, STORED_TRANSACTIONS, history), targets)
    sales = [
        sale("usual"),
        sale("unknown", productid="new", customerid=None, productquantity=None),
        sale("price", productprice=500.0),
        sale("quantity", productquantity=80),
        sale("amount", totalamount=-900.0),
        sale("currency", currency="XTS"),
    ]
    rows = anomalies.score_sales(
        make_dataframe(spark, ARCHIVE, make_log_records(sales)),
        anomalies.Baselines(targets.files),
    ).collect()
    flagged = {row.transactionid: row.main_sign for row in rows if row.score > 2}
    assert len(rows) == len(sales) and flagged == {
        signal: signal for signal in ("price", "quantity", "amount", "currency")
    }


def test_baseline_broadcast_size_is_checked_once_across_batches(
    spark, topic, targets, monkeypatch
):
    anomalies.learn_norms(
        make_dataframe(spark, STORED_TRANSACTIONS, [stored("a")]), targets
    )
    size_checks = []
    monkeypatch.setattr(
        anomalies, "fits_broadcast", lambda df: size_checks.append(df) or True
    )
    topic.source = replace(topic.source, files_per_batch=1)
    for transaction_id in "abc":
        topic.send(sale(transaction_id))
    assert (
        len(topic.run(anomalies.start_scoring).recentProgress) == 3
        and len(size_checks) == 2
    )


def test_every_well_formed_message_gets_a_finite_score(spark, odd_shop):
    scored = anomalies.unusual_transaction_scores(spark, odd_shop).collect()
    messages = [
        row
        for row in read_table_rows(odd_shop, MESSAGES)
        if not malformed_reason(row["msg_value"])
    ]
    assert sorted(row[:2] for row in scored) == sorted(
        (row["log_partition"], row["log_offset"]) for row in messages
    )
    assert all(0 <= row.score < math.inf for row in scored)


def test_injected_anomalies_score_higher_than_most_normal_sales(
    spark, samples, targets
):
    data_dir = str(samples / "sf0.01")
    anomalies.learn_norms(read_recorded(spark, data_dir, STORED_TRANSACTIONS), targets)
    sales_df = read_recorded(spark, data_dir, ARCHIVE).filter(
        "transactiondate LIKE '2025-03-10%' AND totalamount > 0"
    )
    inflated_df = sales_df.withColumns(
        {name: sales_df[name] * 100 for name in ("productprice", "totalamount")}
    )
    baselines = anomalies.Baselines(targets.files)
    normal_scores, anomaly_scores = (
        values(anomalies.score_sales(df, baselines), "score")
        for df in (sales_df, inflated_df)
    )
    assert np.quantile(anomaly_scores, 0.1) > np.quantile(normal_scores, 0.95)
