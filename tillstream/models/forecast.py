"""Forecast hourly orders per category from daily seasonality and a weekend effect.

Seasonality is modelled by harmonic regression. Over whole days the least-squares coefficients reduce to sums,
so a single aggregation fits all categories, and hours without orders need no zero-filling.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, HOUR, interval, timestamp_literal
from tillstream.models.evaluation import report_scores
from tillstream.operators.columns import with_valid_event_time
from tillstream.operators.keyed import join_null_safe, deduplicate_archive
from tillstream.operators.windows import period_start
from tillstream.schemas import Table
from tillstream.session import materialize
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import ARCHIVE, read_recorded

TRAINING_START = date(2025, 3, 3)
TRAINING_DAYS = 12
FORECAST_DAYS = 2

# Twelve harmonics can represent any 24-hour profile; those the data does not support are shrunk to zero.
HARMONICS = 12
# Approximate number of orders at which a weekday or weekend level outweighs the overall level.
LEVEL_PRIOR_WEIGHT = 20

DEMAND_MODEL = Table(
    "demand_model",
    {
        "productcategory": "string",
        "weekday_level": "double",
        "weekend_level": "double",
        "waves": "array<struct<cosine:double,sine:double>>",
    },
)
FORECAST_ERRORS = Table(
    "forecast_errors", {"model_rmse": "double", "baseline_rmse": "double"}
)

_ANGLE = "hour(hour_start) * pi() / 12"
_IS_WEEKEND = "weekday(hour_start) >= 5"


def hourly_orders(archive: DataFrame) -> DataFrame:
    """Count deduplicated orders per category and hour. Hours without orders are omitted."""
    sales = with_valid_event_time(archive.filter("transactionid IS NOT NULL"))
    orders = deduplicate_archive(
        sales, "productcategory", period_start("event_time", HOUR).alias("hour_start")
    )
    return orders.groupBy("productcategory", "hour_start").agg(
        F.count("*").alias("orders")
    )


def fit_demand(hourly_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Fit a model per category on the given days, then refit with outliers such as flash sales capped."""
    weekend_days = sum((start + timedelta(day)).weekday() >= 5 for day in range(days))
    expected = expected_orders()
    initial_fit = join_null_safe(
        hourly_counts, _fit(hourly_counts, days, weekend_days), ["productcategory"]
    )
    return _fit(
        initial_fit.withColumn(
            "orders", F.least("orders", 1.5 * expected + 4 * F.sqrt(expected) + 1)
        ),
        days,
        weekend_days,
    )


def _fit(hourly_counts: DataFrame, days: int, weekend_days: int) -> DataFrame:
    # The highest harmonic is at the Nyquist frequency (it alternates hourly), so its coefficient is halved.
    scales = {k: 2 if k < HARMONICS else 1 for k in range(1, HARMONICS + 1)}
    harmonics = ", ".join(
        f"struct({scale} * sum(orders * cos({k} * {_ANGLE})) / sum(orders) AS cosine,"
        f" {scale} * sum(orders * sin({k} * {_ANGLE})) / sum(orders) AS sine)"
        for k, scale in scales.items()
    )
    sums = hourly_counts.groupBy("productcategory").agg(
        F.sum("orders").alias("total"),
        F.expr(f"sum(IF({_IS_WEEKEND}, orders, 0))").alias("on_weekends"),
        F.expr(f"array({harmonics})").alias("waves"),
    )
    total = F.col("total")
    weekend_orders = F.col("on_weekends")

    def estimate_level(orders: Column, segment_days: int) -> Column:
        return (
            total
            / (24 * days)
            * (orders + LEVEL_PRIOR_WEIGHT)
            / (total * segment_days / days + LEVEL_PRIOR_WEIGHT)
        )

    def shrink(harmonic: Column) -> Column:
        """Shrink a harmonic towards zero. Noise power rarely exceeds 8 / total, so only the excess counts as signal."""
        power = harmonic["cosine"] ** 2 + harmonic["sine"] ** 2
        noise_floor = 8 / total
        factor = 1 - noise_floor / F.greatest(power, noise_floor)
        return F.struct(
            (harmonic["cosine"] * factor).alias("cosine"),
            (harmonic["sine"] * factor).alias("sine"),
        )

    return sums.select(
        "productcategory",
        estimate_level(total - weekend_orders, days - weekend_days).alias(
            "weekday_level"
        ),
        estimate_level(weekend_orders, weekend_days).alias("weekend_level"),
        F.transform("waves", shrink).alias("waves"),
    )


def expected_orders() -> Column:
    """Return a model row's predicted orders for `hour_start`, clipped at zero."""
    harmonics = f"transform(waves, (w, i) -> w.cosine * cos((i + 1) * {_ANGLE}) + w.sine * sin((i + 1) * {_ANGLE}))"
    seasonality = f"aggregate({harmonics}, 1D, (total, wave) -> total + wave)"
    return F.expr(
        f"IF({_IS_WEEKEND}, weekend_level, weekday_level) * greatest({seasonality}, 0D)"
    )


def backtest(
    archive: DataFrame,
    model_store: FolderStore,
    start: date = TRAINING_START,
    training_days: int = TRAINING_DAYS,
    forecast_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Fit and save a model on the training window, forecast the following days and save the RMSE.

    The baseline is the mean order count per category and hour of day over the training window.
    """
    start_time = datetime.combine(start, datetime.min.time())
    cutoff = start_time + training_days * DAY
    last_hour = cutoff + forecast_days * DAY - HOUR
    hour_start = F.col("hour_start")
    join_keys = ["productcategory", "hour_start"]
    # Valid ISO dates sort lexicographically, and a string range predicate lets the scan prune other days.
    in_range = F.col("transactiondate").between(
        start.isoformat(), (last_hour + HOUR).date().isoformat()
    )
    hourly_counts = materialize(hourly_orders(archive.filter(in_range)))
    training = hourly_counts.filter(hour_start < timestamp_literal(cutoff))
    model_store.replace(DEMAND_MODEL, fit_demand(training, start, training_days))

    horizon = F.sequence(
        timestamp_literal(cutoff), timestamp_literal(last_hour), interval(HOUR)
    )
    predicted = model_store.read(DEMAND_MODEL).withColumn(
        "hour_start", F.explode(horizon)
    )
    predicted = predicted.select(
        *join_keys,
        F.hour(hour_start).alias("hour"),
        expected_orders().alias("predicted_orders"),
    )
    totals = training.groupBy("productcategory", F.hour(hour_start).alias("hour")).agg(
        F.sum("orders").alias("trained")
    )
    joined = join_null_safe(
        join_null_safe(predicted, hourly_counts, join_keys, "left"),
        totals,
        ["productcategory", "hour"],
        "left",
    )
    forecast = joined.select(
        *join_keys,
        F.zeroifnull("orders").alias("actual_orders"),
        (F.zeroifnull("trained") / training_days).alias("baseline_orders"),
        "predicted_orders",
    )
    metrics = {"model_rmse": "predicted_orders", "baseline_rmse": "baseline_orders"}
    rmse = (
        F.sqrt(F.avg((F.col(column) - F.col("actual_orders")) ** 2)).alias(name)
        for name, column in metrics.items()
    )
    report_scores(model_store, FORECAST_ERRORS, forecast.agg(*rmse))
    return forecast


def hourly_order_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on twelve days of the recorded archive and forecast the next two days."""
    return backtest(
        read_recorded(spark, data_dir, ARCHIVE), Targets.in_folder(spark).files
    )
