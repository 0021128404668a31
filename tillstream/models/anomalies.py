"""Anomaly scoring of streaming sales for fraud review.

Four signals are each measured in standard deviations: price against the product baseline, quantity
against the global baseline, amount against the customer baseline, and use of a currency that is rare
for the customer. The score is their Euclidean norm; about 4 or more warrants review. Price baselines
use quantiles, which are robust to mistyped prices in the history.
"""

from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sketches import approx_percentiles
from tillstream.operators.decode import filter_valid, decode
from tillstream.operators.skew import fits_broadcast, join_lookup
from tillstream.schemas import POSITION, Table
from tillstream.session import in_parallel
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.sources.consumer import Consumer, Source
from tillstream.sources.recorded import MESSAGES, STORED_TRANSACTIONS, read_recorded
from tillstream.streaming.runner import run_backlog, start_stream

# Values are compared on a log scale, with the standard deviation floored at roughly a 15% discount.
MIN_SPREAD = 0.15
# Customer baselines are smoothed towards the global baseline with a prior worth this many purchases.
CUSTOMER_PRIOR_WEIGHT = 5
# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349

SHOP_NORMS = Table(
    "shop_norms",
    dict.fromkeys(
        ("usual_quantity", "quantity_spread", "usual_amount", "amount_variance"),
        "double",
    ),
)
PRICE_NORMS = Table(
    "price_norms",
    {
        "productid": "string",
        "currency": "string",
        "usual_price": "double",
        "price_spread": "double",
    },
)
CUSTOMER_NORMS = Table(
    "customer_norms",
    {
        "customerid": "string",
        "purchases": "bigint",
        "amounts": "double",
        "squared_amounts": "double",
        "home_currency": "string",
        "home_purchases": "bigint",
    },
)
SCORED_SALES = Table(
    "scored_sales",
    {
        **POSITION,
        "transactionid": "string",
        "customerid": "string",
        "score": "double",
        "main_sign": "string",
    },
)


def learn_norms(transactions: DataFrame, targets: Targets) -> None:
    """Compute and save the global, per-product and per-customer baselines."""
    sales = _normalize_sales(transactions)
    global_stats = sales.selectExpr(
        "avg(quantity) AS usual_quantity",
        "stddev_pop(quantity) AS quantity_spread",
        "avg(amount) AS usual_amount",
        "var_pop(amount) AS amount_variance",
    )
    quartiles = approx_percentiles(
        "price", {"low": 0.25, "usual_price": 0.5, "high": 0.75}
    )
    price_stats = (
        sales.dropna(subset=["productid", "currency", "price"])
        .groupBy("productid", "currency")
        .agg(*quartiles)
    )
    price_stats = price_stats.withColumn(
        "price_spread", (F.col("high") - F.col("low")) / IQR_PER_STDDEV
    )
    currency_totals = (
        sales.dropna(subset=["customerid", "currency", "amount"])
        .groupBy("customerid", "currency")
        .agg(
            F.count("*").alias("purchases"),
            F.sum("amount").alias("amounts"),
            F.sum(F.col("amount") ** 2).alias("squares"),
        )
    )
    customer_stats = currency_totals.groupBy("customerid").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("amounts").alias("amounts"),
        F.sum("squares").alias("squared_amounts"),
        F.max(F.struct("purchases", "currency"))["currency"].alias("home_currency"),
        F.max("purchases").alias("home_purchases"),
    )
    baselines = (
        (SHOP_NORMS, global_stats),
        (PRICE_NORMS, price_stats),
        (CUSTOMER_NORMS, customer_stats),
    )
    in_parallel(
        transactions.sparkSession,
        *(partial(targets.files.replace, table, df) for table, df in baselines),
    )


class Baselines:
    """Snapshot of the saved baselines. Broadcast eligibility is checked once and reused across micro-batches."""

    def __init__(self, model_store: FolderStore):
        self._shop = {
            name: model_store.read(SHOP_NORMS).select(name).scalar()
            for name in SHOP_NORMS.columns
        }
        lookups = {
            ("productid", "currency"): model_store.read(PRICE_NORMS),
            ("customerid",): model_store.read(CUSTOMER_NORMS),
        }
        self._lookups = [
            (lookup, join_keys, fits_broadcast(lookup))
            for join_keys, lookup in lookups.items()
        ]

    def beside(self, sales: DataFrame) -> DataFrame:
        for lookup, join_keys, can_broadcast in self._lookups:
            sales = join_lookup(sales, lookup, join_keys, "left", can_broadcast)
        return sales.withColumns(self._shop)


def score_sales(sales: DataFrame, baselines: Baselines) -> DataFrame:
    """Add the anomaly `score` and its strongest signal, `main_sign`. A signal missing its value or baseline is 0."""
    enriched = baselines.beside(_normalize_sales(sales))

    smoothed_count = F.zeroifnull("purchases") + CUSTOMER_PRIOR_WEIGHT
    global_mean_sq = F.col("amount_variance") + F.col("usual_amount") ** 2
    customer_mean = (
        F.zeroifnull("amounts") + CUSTOMER_PRIOR_WEIGHT * F.col("usual_amount")
    ) / smoothed_count
    customer_mean_sq = (
        F.zeroifnull("squared_amounts") + CUSTOMER_PRIOR_WEIGHT * global_mean_sq
    ) / smoothed_count
    foreign_currency_prob = (F.col("purchases") - F.col("home_purchases") + 1) / (
        F.col("purchases") + 2
    )
    signals = {
        "price": _abs_z_score(
            F.col("price"), F.col("usual_price"), F.col("price_spread")
        ),
        "quantity": _abs_z_score(
            F.col("quantity"), F.col("usual_quantity"), F.col("quantity_spread")
        ),
        "amount": _abs_z_score(
            F.col("amount"),
            customer_mean,
            F.sqrt(F.abs(customer_mean_sq - customer_mean**2)),
        ),
        "currency": F.when(
            F.col("currency") != F.col("home_currency"),
            F.sqrt(-2 * F.log(foreign_currency_prob)),
        ),
    }
    enriched = enriched.withColumns(
        {f"{name}_sign": F.zeroifnull(signal) for name, signal in signals.items()}
    )
    signal_structs = (
        F.struct(F.col(f"{name}_sign").alias("size"), F.lit(name).alias("name"))
        for name in signals
    )
    score = F.sqrt(sum(F.col(f"{name}_sign") ** 2 for name in signals))
    return enriched.withColumns(
        {
            "score": score,
            "main_sign": F.when(score > 0, F.greatest(*signal_structs)["name"]),
        }
    )


def _normalize_sales(sales: DataFrame) -> DataFrame:
    """Log-scale price, quantity and amount, using absolute values to handle refunds, and uppercase the currency."""
    columns = {
        "price": "productprice",
        "quantity": "productquantity",
        "amount": "totalamount",
    }
    log_values = {
        name: F.log1p(F.abs(F.col(column).cast("double")))
        for name, column in columns.items()
    }
    return sales.withColumns(log_values | {"currency": F.upper("currency")})


def _abs_z_score(value: Column, expected: Column, stddev: Column) -> Column:
    return F.abs(value - expected) / F.greatest(stddev, F.lit(MIN_SPREAD))


def start_scoring(
    messages: Source, consumer: Consumer, targets: Targets
) -> StreamingQuery:
    """Start a stream that scores each valid message. Retrained baselines take effect from the next micro-batch."""
    if not targets.files.version(SHOP_NORMS):
        raise ValueError(
            f"there are no norms in {targets.files.root}; learn them first"
        )

    load_baselines = lru_cache(maxsize=1)(lambda *versions: Baselines(targets.files))

    def write_batch(batch: DataFrame, write_id: str) -> None:
        baselines = load_baselines(
            *map(targets.files.version, (SHOP_NORMS, PRICE_NORMS, CUSTOMER_NORMS))
        )
        targets.database.write(SCORED_SALES, score_sales(batch, baselines), write_id)

    fields = [
        "transactionid",
        "customerid",
        "productid",
        "currency",
        "productprice",
        "productquantity",
        "totalamount",
    ]
    sales = filter_valid(decode(messages.stream(consumer), fields)).select(
        *POSITION, *fields
    )
    return start_stream(sales, consumer, write_batch)


def unusual_transaction_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baselines on the stored transactions and score every sale on the recorded topic."""
    targets = Targets.in_folder(spark)
    learn_norms(read_recorded(spark, data_dir, STORED_TRANSACTIONS), targets)
    run_backlog(start_scoring, spark, data_dir, MESSAGES, targets, in_batches=True)
    return targets.database.read(SCORED_SALES)
