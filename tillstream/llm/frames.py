"""Shared DataFrame helpers for corpus operators: document keys, materialization and size-limited Arrow batches.

Results are computed on narrow rows and joined back to the texts at the end. Both sides of a join that
may have a hot key are materialized first, giving the plan shape Spark needs to split skewed partitions.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillstream.session import materialize

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]
WHITE_SPACE = " \t\n\x0b\f\r"
BATCH_BYTES = 2 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory, and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and a non-null `text`. The hash distinguishes rows that share an id."""
    return docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns)))


def enrich_documents(
    docs: DataFrame, annotations: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join `annotations` by document key, and set a column for each field that `build_struct` returns.

    `build_struct` receives the matching annotation row as a struct, or null if there is no match.
    """
    temp_col = unused_column_name(docs)
    return with_struct_fields(
        _join_as_struct(temp_col, docs, annotations, "left"),
        build_struct(F.col(temp_col)),
    ).drop(temp_col)


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key appears in `doc_keys`."""
    return _join_as_struct(unused_column_name(docs), docs, doc_keys, "semi")


def _join_as_struct(
    alias: str, docs: DataFrame, right_df: DataFrame, how: str
) -> DataFrame:
    condition = F.col("doc_id").eqNullSafe(F.col(alias)["doc_id"]) & (
        F.xxhash64("text") == F.col(alias)["text_hash"]
    )
    return docs.join(right_df.select(F.struct("*").alias(alias)), condition, how)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add or replace a column for each of its fields."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to size-limited batches."""
    _limit_batch_size(spark)

    def run(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # The UDF is deterministic; marking it otherwise only stops the optimizer from re-evaluating it for each use.
    return F.arrow_udf(run, from_arrow_type(return_type)).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Run `mapInArrow` over size-limited batches."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Sequence[np.ndarray]], schema: str
) -> DataFrame:
    """Map each row to zero or more rows. `func` takes the row's values and returns one array per output column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if results := [
                func(*row)
                for row in zip(*(column.to_pylist() for column in batch.columns))
            ]:
                yield record_batch(schema, *map(np.concatenate, zip(*results)))

    return map_batches(df, run, schema)


def record_batch(schema: str, *columns) -> pa.RecordBatch:
    """Build a record batch, taking the column names from a flat DDL schema such as "a long, b int"."""
    return pa.record_batch(
        list(columns), names=[field.split()[0] for field in schema.split(",")]
    )


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since intermediate arrays are many times a batch's size."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
