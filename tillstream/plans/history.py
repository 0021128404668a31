"""SCD Type 2 history: every transaction version and its validity period, including those overwritten by upserts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.skew import ROWS_PER_RANGE, split_hot_keys
from tillstream.schemas import ARRIVAL, FIELDS, POSITION, TIME, Table
from tillstream.sinks.targets import Targets
from tillstream.sources.recorded import ARCHIVE, read_recorded

_VALUE_FIELDS = {
    name: dtype for name, dtype in FIELDS.items() if name != "transactionid"
}
_VALIDITY_FIELDS = {
    "transactionid": "string",
    "version_no": "int",
    "valid_from": TIME,
    "valid_to": TIME,
    "sends": "bigint",
}

TRANSACTION_HISTORY = Table(
    "transaction_history", {**_VALIDITY_FIELDS, **_VALUE_FIELDS}
)


def versions(archive: DataFrame, stretch_rows: int = ROWS_PER_RANGE) -> DataFrame:
    """Return one row per transaction version. Retries increment `sends`; any field change starts a new version."""
    sale = F.struct(*_VALUE_FIELDS).alias("sale")
    messages = archive.filter("transactionid IS NOT NULL").select(
        "transactionid", *ARRIVAL, sale
    )
    regular_rows, hot_key_rows = split_hot_keys(
        messages, "transactionid", list(ARRIVAL), stretch_rows
    )
    history = _number_versions(regular_rows, "transactionid")
    if hot_key_rows is not None:
        history = history.unionByName(
            _merge_range_versions(
                _number_versions(hot_key_rows, "transactionid", "stretch")
            )
        )
    return history.select(*_VALIDITY_FIELDS, "sale.*")


def _number_versions(df: DataFrame, *key_columns: str) -> DataFrame:
    """Assign version numbers within each key. All steps share one shuffle and one sort."""
    arrival_window = Window.partitionBy(*key_columns).orderBy(*ARRIVAL)
    position = F.struct(*POSITION)
    flagged = df.withColumns(
        {
            "send_no": F.dense_rank().over(arrival_window),
            "is_last": F.lead(position).over(arrival_window).isNull(),
            "is_change": ~F.col("sale").eqNullSafe(F.lag("sale").over(arrival_window)),
        }
    )
    # Temporarily keep each key's last row, even if unchanged, to determine where its last version ends.
    next_is_change = F.lead("is_change").over(arrival_window)
    last_send_no = F.coalesce(
        F.lead("send_no").over(arrival_window) - next_is_change.cast("int"),
        F.col("send_no"),
    )
    versioned = flagged.filter("is_change OR is_last").select(
        *key_columns,
        "sale",
        "is_change",
        F.row_number().over(arrival_window).alias("version_no"),
        F.col("arrived_at").alias("valid_from"),
        F.when(next_is_change, F.lead("arrived_at").over(arrival_window)).alias(
            "valid_to"
        ),
        (last_send_no - F.col("send_no") + 1).cast("bigint").alias("sends"),
    )
    return versioned.filter("is_change").drop("is_change")


def _merge_range_versions(range_versions: DataFrame) -> DataFrame:
    """Renumber versions across each hot key's ranges and merge those that span a range boundary."""
    range_summaries = range_versions.groupBy("transactionid", "stretch").agg(
        F.count("*").alias("versions"),
        F.min("valid_from").alias("begins_at"),
        F.min_by("sale", "version_no").alias("first_sale"),
        F.max_by("sale", "version_no").alias("last_sale"),
    )
    range_window = Window.partitionBy("transactionid").orderBy("stretch")
    is_continuation = (
        F.col("first_sale")
        .eqNullSafe(F.lag("last_sale").over(range_window))
        .cast("int")
    )
    boundaries = range_summaries.withColumn(
        "started", F.col("versions") - is_continuation
    ).select(
        "transactionid",
        "stretch",
        (F.sum("started").over(range_window) - F.col("versions")).alias(
            "versions_before"
        ),
        F.lead("begins_at").over(range_window).alias("ends_at"),
    )
    version_no = (
        (F.col("versions_before") + F.col("version_no")).cast("int").alias("version_no")
    )
    return (
        range_versions.join(boundaries, ["transactionid", "stretch"])
        .groupBy("transactionid", version_no)
        .agg(
            F.min_by("sale", "stretch").alias("sale"),
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "ends_at"), "stretch").alias("valid_to"),
            F.sum("sends").alias("sends"),
        )
    )


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history table from the recorded archive and return each version's main columns."""
    database = Targets.in_folder(spark).database
    database.replace(
        TRANSACTION_HISTORY, versions(read_recorded(spark, data_dir, ARCHIVE))
    )
    return database.read(TRANSACTION_HISTORY).select(
        *_VALIDITY_FIELDS, "productcategory", "transactiondate", "totalamount"
    )
