"""Skew-resistant joins and window operations that stay parallel when one key holds most rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.columns import repartition_for_reuse
from tillstream.session import materialize

BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_RANGE = 20_000

# Salts and ranges are hash-partitioned, so the load is balanced only if there are several per task.
_SPLITS_PER_TASK = 4
_HOT_KEY_SAMPLE_ROWS = 200
_MERGE_FUNCTIONS = {
    F.max: F.greatest,
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
}


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a stored table is small enough to broadcast. Measures rows, as compressed file size is misleading."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    use_broadcast: bool | None = None,
) -> DataFrame:
    """Perform an inner or left join to a stored lookup table, tolerating any key skew in `df`.

    A table too large to broadcast uses a salted join. Its rows are replicated only for the salts
    that occur, so a hot key is spread over all tasks while a rare one costs nothing extra.
    This reads `df` twice, so it must be deterministic. Callers that join the same table
    repeatedly can pass the result of `fits_broadcast` as `use_broadcast`.
    """
    if fits_broadcast(lookup) if use_broadcast is None else use_broadcast:
        return df.join(F.broadcast(lookup), list(key), how)
    salted = df.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(*df.columns),
            F.lit(_SPLITS_PER_TASK * _num_shuffle_partitions(df)),
        ),
    )
    salted_lookup = salted.select(*key, "_salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "_salt"], how).drop("_salt")


def repartition_by_block(df: DataFrame, key: str, block: Column) -> DataFrame:
    """Add `block` and repartition so that `with_running_aggregates` and per-block aggregations share one shuffle.

    Rows with a null key or block are dropped first; otherwise one branch would infer that filter and
    prevent exchange reuse.
    """
    with_block = df.withColumn("block", block).filter(
        F.isnotnull(key) & F.isnotnull("block")
    )
    return repartition_for_reuse(with_block, key, "block")


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    block: Column,
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add running aggregates over the preceding rows of the same key; null for a key's first row.

    `measures` maps each new column to `F.max` or `F.sum` and its input. A plain window would send
    a whole key to one task. Here a task gets one `block` plus a single row that aggregates all
    preceding blocks. `block` must be non-decreasing in `order`. `df` is read twice, so it should
    come from `repartition_by_block` or `split_into_ranges`.
    """
    df = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(key, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_aggregates = df.groupBy(key, "_block").agg(
        *(agg(value).alias(name) for name, (agg, value) in measures.items())
    )
    prefix_aggregates = block_aggregates.withColumns(
        {name: agg(name).over(preceding_blocks) for name, (agg, _) in measures.items()}
    )
    running_aggregates = {
        name: _MERGE_FUNCTIONS[agg](F.col(name), agg(value).over(preceding_rows))
        for name, (agg, value) in measures.items()
    }
    return (
        df.join(prefix_aggregates, [key, "_block"])
        .withColumns(running_aggregates)
        .drop("_block")
    )


def split_into_ranges(
    df: DataFrame, order: Sequence[str | Column], num_ranges: int | None = None
) -> DataFrame:
    """Range-partition rows by `order` and add the partition id as `stretch`.

    Range boundaries come from a sample, so the result is materialized to keep them stable.
    """
    ranges = (
        df.repartitionByRange(num_ranges, *order)
        if num_ranges
        else df.repartitionByRange(*order)
    )
    return materialize(ranges.withColumn("stretch", F.spark_partition_id()))


def split_hot_keys(
    df: DataFrame, key: str, order: Sequence[str], stretch_rows: int = ROWS_PER_RANGE
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the rows of regular keys from those of hot keys too large for one task, if any.

    Hot keys are range-partitioned by `order`, with the range id in `stretch`; callers process each
    range and then reconcile the boundaries. `key` must not be null. Rows that tie in `order` must be
    exact duplicates; range partitioning cannot separate them, so they are deduplicated for hot keys.
    Sampling only decides which keys are split, so results do not depend on it.
    """
    # A hot key has more rows than the per-task average, so there are fewer hot keys than tasks.
    total_rows = df.count()
    hot_threshold = max(stretch_rows, total_rows // _num_shuffle_partitions(df))
    if total_rows <= hot_threshold:
        return df, None

    fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / hot_threshold)
    sample_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = dict(
        sample_counts.filter(F.col("count") > hot_threshold * fraction).collect()
    )
    if not hot_key_counts:
        return df, None

    is_hot = F.col(key).isin(*hot_key_counts)
    num_ranges = (
        int(
            sum(hot_key_counts.values())
            / fraction
            / max(stretch_rows, hot_threshold // _SPLITS_PER_TASK)
        )
        + 1
    )
    return df.filter(~is_hot), split_into_ranges(
        df.filter(is_hot).distinct(), [key, *order], num_ranges
    )


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    stretch_rows: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add `previous`, a struct of the given columns from the key's preceding row, as a skew-resistant `lag`."""
    values = F.struct(*columns)
    regular_rows, hot_rows = split_hot_keys(df, key, order, stretch_rows)
    result = regular_rows.withColumn(
        "previous", F.lag(values).over(Window.partitionBy(key).orderBy(*order))
    )
    if hot_rows is None:
        return result
    last_per_range = hot_rows.groupBy(key, "stretch").agg(
        F.max_by(values, F.struct(*order)).alias("previous")
    )
    boundary_values = last_per_range.withColumn(
        "previous", F.lag("previous").over(Window.partitionBy(key).orderBy("stretch"))
    )
    previous = F.coalesce(
        F.lag(values).over(Window.partitionBy(key, "stretch").orderBy(*order)),
        F.col("previous"),
    )
    return result.unionByName(
        hot_rows.join(boundary_values, [key, "stretch"])
        .withColumn("previous", previous)
        .drop("stretch")
    )


def _num_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
