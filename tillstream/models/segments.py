"""Customer segmentation using k-means on purchase frequency, volume and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.columns import sale_day
from tillstream.schemas import Table
from tillstream.session import materialize
from tillstream.sinks.folder import FolderStore
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import STORED_TRANSACTIONS, read_recorded

FEATURES = ("frequency", "volume", "recency")
SEGMENT_CENTRES = Table(
    "segment_centres", {"segment": "int", **dict.fromkeys(FEATURES, "double")}
)


def compute_customer_features(transactions: DataFrame) -> DataFrame:
    """Compute each customer's log-scaled purchase count, mean quantity and days since the last purchase."""
    purchases = transactions.dropna(
        subset=["customerid", "transactiondatetime"]
    ).filter("productquantity > 0")
    customers = materialize(
        purchases.groupBy("customerid").agg(
            F.log1p(F.count("*")).alias("frequency"),
            F.log1p(F.avg("productquantity")).alias("volume"),
            F.max(sale_day()).alias("last_day"),
        )
    )
    reference_date = customers.agg(F.max("last_day")).scalar()
    return customers.withColumn(
        "recency", F.log1p(F.datediff(reference_date, "last_day"))
    ).drop("last_day")


def fit_segments(
    features: DataFrame, model_store: FolderStore, num_segments: int = 5
) -> None:
    """Fit and save `num_segments` cluster centres, or fewer if there are fewer distinct feature vectors."""
    # Features derive from small integers, so many customers share the same feature vector.
    points = materialize(
        features.groupBy(*FEATURES).agg(F.count("*").alias("customers"))
    )
    centres = points.select(*FEATURES).take(num_segments + 1)
    if len(centres) > num_segments:
        # The fit fails with fewer than k initial centres, and an initialization step may find only one.
        k_means = KMeans(
            k=num_segments,
            weightCol="customers",
            initSteps=num_segments - 1,
            maxIter=50,
            tol=0.01,
            seed=0,
        )
        centres = k_means.fit(
            points.withColumn("features", array_to_vector(F.array(*FEATURES)))
        ).clusterCenters()
    sorted_centres = F.lit(sorted(list(map(float, centre)) for centre in centres)).cast(
        "array<array<double>>"
    )
    indexed_centres = features.sparkSession.tvf.posexplode(sorted_centres).toDF(
        "segment", "centre"
    )
    coordinates = {name: F.col("centre")[index] for index, name in enumerate(FEATURES)}
    model_store.replace(SEGMENT_CENTRES, indexed_centres.withColumns(coordinates))


def assign_segments(features: DataFrame, model_store: FolderStore) -> DataFrame:
    """Assign each customer, including those unseen in training, to the nearest saved cluster centre."""
    distances = [
        F.struct(
            sum((F.col(name) - centre[name]) ** 2 for name in FEATURES).alias(
                "distance"
            ),
            F.lit(centre.segment).alias("segment"),
        )
        for centre in model_store.read(SEGMENT_CENTRES).collect()
    ]
    nearest = (
        F.array_min(F.array(*distances))["segment"]
        if distances
        else F.lit(None).cast("int")
    )
    return features.withColumn("segment", nearest)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit segments on the stored transactions, and return each customer's features and segment."""
    features = compute_customer_features(
        read_recorded(spark, data_dir, STORED_TRANSACTIONS)
    )
    model_store = Targets.in_folder(spark).files
    fit_segments(features, model_store)
    return assign_segments(features, model_store)
