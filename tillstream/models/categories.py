"""Naive Bayes classifier that predicts a sale's category from product name, brand and price.

The model is a table of weights per feature and category. Training is an aggregation and inference is
a join, so the model scales with the catalogue.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.text import terms
from tillstream.functions.times import timestamp_literal
from tillstream.models.evaluation import report_scores
from tillstream.operators.skew import join_lookup
from tillstream.schemas import Table
from tillstream.session import materialize
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import STORED_TRANSACTIONS, read_recorded

TRAINING_END = datetime(2025, 2, 27)

# Each category is smoothed with this fraction of the overall feature counts, so that a misspelled
# category with only a few rows does not become the prediction for those products.
SMOOTHING_FRACTION = 0.02

CATEGORY_MODEL = Table(
    "category_model",
    {
        "feature": "string",
        "category": "string",
        "share": "double",
        "weight": "double",
        "cost_per_feature": "double",
    },
)
CATEGORY_ACCURACY = Table(
    "category_accuracy",
    {
        "labelled_rows": "bigint",
        "model_accuracy": "double",
        "baseline_accuracy": "double",
    },
)

_BIAS_FEATURE = "sale"


def fit_category_model(transactions: DataFrame) -> DataFrame:
    """Fit the model on rows with a non-null category.

    Only observed (feature, category) pairs are stored. The bias feature, present in every sale,
    holds each category's log prior and the normalisation penalty it incurs per known feature.
    """
    labelled = transactions.filter("productcategory IS NOT NULL")
    input_counts = labelled.groupBy(
        _model_inputs(), F.col("productcategory").alias("category")
    ).count()
    counts = input_counts.withColumn("feature", F.explode(_features())).groupBy(
        "feature", "category"
    )
    counts = counts.agg(F.sum("count").alias("sales"))
    sales = F.col("sales")
    share = sales / F.sum(sales).over(Window.partitionBy("feature"))
    log_weight = F.log1p(share / SMOOTHING_FRACTION)
    is_bias = F.col("feature") == _BIAS_FEATURE
    return counts.select(
        "feature",
        "category",
        share.alias("share"),
        F.when(is_bias, F.log(sales)).otherwise(log_weight).alias("weight"),
        F.when(is_bias, log_weight).alias("cost_per_feature"),
    )


def predict_categories(transactions: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`. Each distinct combination of name, brand and price band is scored only once."""
    sales = transactions.select("*", _model_inputs())
    features = (
        sales.select("offer").distinct().withColumn("feature", F.explode(_features()))
    )
    sums = (F.sum(name).alias(name) for name in ("share", "weight", "cost_per_feature"))
    matches = (
        join_lookup(features, model, ["feature"])
        .groupBy("offer", "category")
        .agg(*sums)
    )
    # Each feature's shares sum to one, so the total counts the features known to the model. Subtract the bias.
    num_known = F.rint(F.sum("share").over(Window.partitionBy("offer"))) - 1
    scores = matches.withColumn(
        "cost", F.round(num_known * F.col("cost_per_feature") - F.col("weight"), 9)
    )
    predictions = scores.groupBy("offer").agg(
        F.min(F.struct("cost", "category"))["category"].alias("predicted_category")
    )
    return join_lookup(sales, materialize(predictions), ["offer"], "left").drop("offer")


def compute_accuracy(training: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute accuracy for the model and for a baseline of each product name's most frequent training category."""
    label_counts = (
        training.filter("productcategory IS NOT NULL")
        .groupBy("productname", "productcategory")
        .count()
    )
    mode = F.min(F.struct(-F.col("count"), "productcategory"))["productcategory"].alias(
        "by_name"
    )
    global_mode = (
        label_counts.groupBy("productcategory")
        .agg(F.sum("count").alias("count"))
        .agg(mode)
        .scalar()
    )
    labelled = predictions.filter("productcategory IS NOT NULL")
    labelled = labelled.groupBy(
        "productname", "productcategory", "predicted_category"
    ).count()

    def accuracy(predicted: Column) -> Column:
        return F.sum(
            F.when(predicted == F.col("productcategory"), F.col("count")).otherwise(0)
        ) / F.sum("count")

    with_baseline = labelled.join(
        label_counts.groupBy("productname").agg(mode), "productname", "left"
    )
    return with_baseline.withColumn("baseline", F.coalesce("by_name", global_mode)).agg(
        F.zeroifnull(F.sum("count")).alias("labelled_rows"),
        accuracy(F.col("predicted_category")).alias("model_accuracy"),
        accuracy(F.col("baseline")).alias("baseline_accuracy"),
    )


def _model_inputs() -> Column:
    """Return a struct of all model inputs, with prices bucketed into log2 bands."""
    band = F.floor(F.log2(F.abs("productprice") + 1)).alias("price_band")
    return F.struct("productname", "productbrand", band).alias("offer")


def _features() -> Column:
    word_features = F.transform(
        terms(F.coalesce("offer.productname", F.lit(""))),
        lambda word: F.concat(F.lit("word:"), word),
    )
    field_features = F.array(
        F.lit(_BIAS_FEATURE),
        F.concat(F.lit("name:"), "offer.productname"),
        F.concat(F.lit("brand:"), F.lower("offer.productbrand")),
        F.concat(F.lit("price:"), F.col("offer.price_band").cast("string")),
    )
    return F.concat(F.array_compact(field_features), word_features)


def evaluate_categories(
    transactions: DataFrame,
    model_store: FolderStore,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train and save a model on labelled sales before `training_end`, then predict all remaining rows."""
    before_end = F.coalesce(
        F.col("transactiondatetime") < timestamp_literal(training_end), F.lit(False)
    )
    is_training = F.isnotnull("productcategory") & before_end
    training = transactions.filter(is_training)
    model_store.replace(CATEGORY_MODEL, fit_category_model(training))
    predictions = predict_categories(
        transactions.filter(~is_training), model_store.read(CATEGORY_MODEL)
    )
    report_scores(
        model_store, CATEGORY_ACCURACY, compute_accuracy(training, predictions)
    )
    return predictions.select("transactionid", "productcategory", "predicted_category")


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the older stored transactions and predict the category of the remaining rows."""
    return evaluate_categories(
        read_recorded(spark, data_dir, STORED_TRANSACTIONS),
        Targets.in_folder(spark).files,
    )
