"""Recommend the products that each customer is most likely to buy next.

A product's score is the customer's preference for its category times its popularity within it.
Products are ranked by popularity within each scope (the `shelf` column): one scope per category,
plus a global scope that covers the categories the customer never bought from. Scores never increase
with rank, so the exact top N is found by scanning only N more ranks than the customer has purchased
products in each scope. Cost scales with purchases, not with customers times products.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.times import timestamp_literal
from tillstream.models.evaluation import report_scores
from tillstream.operators.keyed import top_n_per_key
from tillstream.operators.skew import (
    split_into_ranges,
    join_lookup,
    with_running_aggregates,
)
from tillstream.schemas import Table
from tillstream.session import materialize
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import STORED_TRANSACTIONS, read_recorded

TRAINING_END = datetime(2025, 2, 27)

# Smooth each customer's preferences toward the global distribution with this many pseudo-purchases.
PREFERENCE_PRIOR_WEIGHT = 5

SHELVES = Table(
    "shelves",
    {
        "shelf": "string",
        "rank": "bigint",
        "productid": "string",
        "shelf_share": "double",
        "shop_share": "double",
    },
)
RECOMMENDATION_HITS = Table(
    "recommendation_hits", {"model_hits": "bigint", "baseline_hits": "bigint"}
)

_GLOBAL_SCOPE = "shop"
_RANKS_PER_BLOCK = 4096
_CUSTOMER_PRODUCT_KEY = ["customerid", "productid"]


def get_customer_products(purchases: DataFrame) -> DataFrame:
    """Return one row per customer and purchased product."""
    return purchases.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.max("productcategory").alias("productcategory")
    )


def rank_products_by_popularity(customer_products: DataFrame) -> DataFrame:
    """Rank each product by buyer count, both globally and within its most frequent category."""
    products = (
        customer_products.groupBy("productid", "productcategory")
        .count()
        .groupBy("productid")
        .agg(
            F.sum("count").alias("buyers"),
            F.max(F.struct("count", "productcategory"))["productcategory"].alias(
                "category"
            ),
        )
    )
    scopes = F.array(
        F.lit(_GLOBAL_SCOPE), F.concat_ws(":", F.lit("category"), "category")
    )
    order = [F.desc("buyers"), "productid"]
    scoped = split_into_ranges(
        products.withColumn("shelf", F.explode(scopes)), ["shelf", *order]
    )
    ranked = with_running_aggregates(
        scoped, "shelf", order, F.col("stretch"), {"ahead": (F.sum, F.lit(1))}
    )
    totals = scoped.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    return ranked.join(totals, "shelf").withColumns(
        {
            "rank": F.zeroifnull("ahead") + 1,
            "shelf_share": F.col("buyers") / F.col("shelf_buyers"),
            "shop_share": F.col("buyers") / totals.agg(F.max("shelf_buyers")).scalar(),
        }
    )


def generate_candidates(
    customer_products: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return unpurchased products that include each customer's `top_n` by score and by `shop_rank`."""
    is_global_scope = F.col("shelf") == _GLOBAL_SCOPE
    preferences = (
        join_lookup(customer_products, rankings, ["productid"])
        .groupBy("customerid", "shelf")
        .agg(F.count("*").alias("on_shelf"))
    )
    preferences = preferences.withColumn(
        "in_all", F.max("on_shelf").over(Window.partitionBy("customerid"))
    )
    candidate_ranks = _explode_ranks(preferences, F.col("on_shelf") + top_n)
    category_score = F.when(is_global_scope, 0).otherwise(
        F.col("on_shelf") * F.col("shelf_share")
    )
    score = (category_score + PREFERENCE_PRIOR_WEIGHT * F.col("shop_share")) / (
        F.col("in_all") + PREFERENCE_PRIOR_WEIGHT
    )
    scored = (
        join_lookup(candidate_ranks, rankings, ["shelf", "rank"])
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(
            F.max(score).alias("score"),
            F.max(F.when(is_global_scope, F.col("rank"))).alias("shop_rank"),
        )
    )
    return scored.join(customer_products, _CUSTOMER_PRODUCT_KEY, "left_anti")


def _explode_ranks(preferences: DataFrame, max_rank: Column) -> DataFrame:
    """Emit one row per `rank` from 1 to `max_rank`.

    A shared account may have bought most of the catalog, so ranks are repartitioned in blocks to avoid skew.
    """
    first_rank = F.col("first_rank")
    blocks = preferences.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
    )
    ranks = F.sequence(first_rank, F.least(max_rank, first_rank + _RANKS_PER_BLOCK - 1))
    return (
        blocks.repartition("customerid", "shelf", first_rank)
        .withColumn("rank", F.explode(ranks))
        .drop("first_rank")
    )


def recommend(
    transactions: DataFrame,
    model_store: FolderStore,
    training_end: datetime = TRAINING_END,
    top_n: int = 5,
) -> DataFrame:
    """Train and save a model on the purchases before `training_end`, and return its recommendations.

    Also saves holdout hit counts: how many customers later bought a recommended product, and how
    many bought one from the best-seller baseline.
    """
    purchases = transactions.dropna(subset=_CUSTOMER_PRODUCT_KEY).filter(
        "productquantity > 0"
    )
    is_training = F.col("transactiondatetime") < timestamp_literal(training_end)
    customer_products = materialize(
        get_customer_products(purchases.filter(is_training))
    )
    model_store.replace(SHELVES, rank_products_by_popularity(customer_products))
    candidates = materialize(
        generate_candidates(customer_products, model_store.read(SHELVES), top_n)
    )

    recommendations = top_n_per_key(
        candidates, ["customerid"], [F.desc("score"), "productid"], top_n
    )
    best_sellers = top_n_per_key(
        candidates.filter("shop_rank IS NOT NULL"), ["customerid"], ["shop_rank"], top_n
    )
    combined = recommendations.withColumn("by_model", F.lit(True)).union(
        best_sellers.withColumn("by_model", F.lit(False))
    )
    hits = combined.join(
        get_customer_products(purchases.filter(~is_training)),
        _CUSTOMER_PRODUCT_KEY,
        "left_semi",
    ).select("customerid", "by_model")
    report = hits.distinct().selectExpr(
        "count_if(by_model) AS model_hits", "count_if(NOT by_model) AS baseline_hits"
    )
    report_scores(model_store, RECOMMENDATION_HITS, report)
    return recommendations.select("customerid", "place", "productid", "score")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per customer, trained on the older stored transactions."""
    return recommend(
        read_recorded(spark, data_dir, STORED_TRANSACTIONS),
        Targets.in_folder(spark).files,
    )
