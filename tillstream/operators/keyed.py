"""Deduplication, ranking and joins by key. Map-side aggregation keeps a hot key from overloading a task."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.schemas import ARRIVAL, POSITION, KeepPolicy, Table

FILTER_WORDS = 2**19


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Iterable[str] = ARRIVAL
) -> DataFrame:
    """Return the first row per key in the given order. Nulls sort first."""
    return _one_per_key(df, key, order, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Iterable[str] = ARRIVAL
) -> DataFrame:
    """Return the last row per key in the given order. Nulls sort first."""
    return _one_per_key(df, key, order, F.max_by)


def _one_per_key(
    df: DataFrame, key: Sequence[str], order: Iterable[str], agg_func
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(agg_func(values, F.struct(*order)).alias("row"))
    return deduplicated.selectExpr(
        *(name if name in key else f"row.{name}" for name in df.columns)
    )


def deduplicate_with_bloom_filter(
    df: DataFrame,
    key: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    candidate_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply `deduplicate`, which keeps one row per key, shuffling only the possible duplicates.

    The hashes of duplicate keys are packed into a Bloom filter of bounded size, and only matching rows
    are deduplicated. A false positive is shuffled unnecessarily but does not affect the result. `df` is
    scanned three times, once for its keys alone, so it should be materialized. If only a few known keys
    can have duplicates, pass them as `candidate_keys` to skip the key scan.
    """
    key_hash = F.xxhash64(*key).alias("hash")
    hashes = (
        df.groupBy(key_hash).count().filter("count > 1")
        if candidate_keys is None
        else candidate_keys.select(key_hash)
    )
    word, mask = _bloom_word_and_mask(F.col("hash"))
    bloom_filter = hashes.groupBy(word.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )

    word, mask = _bloom_word_and_mask(F.xxhash64(*key))
    # With plain equality, one join would infer a not-null filter, and the two would not share a broadcast.
    might_contain = (F.col("_word") == word) & F.col("_bits").bitwiseAND(
        mask
    ).eqNullSafe(mask)
    unique_rows, possible_duplicates = (
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(deduplicate(possible_duplicates))


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the index of a hash's 64-bit word in the Bloom filter, and the mask of its three bits."""
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return key_hash.bitwiseAND(FILTER_WORDS - 1), first.bitwiseOR(second).bitwiseOR(
        third
    )


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ranked in `place`. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return left.join(right.select(*key).distinct(), list(key), "left_semi")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join key."""
    right = right.withColumnsRenamed({name: f"_right_{name}" for name in key})
    joined = left.join(
        right, [F.col(name).eqNullSafe(F.col(f"_right_{name}")) for name in key], how
    )
    return joined.drop(*(f"_right_{name}" for name in key))


def deduplicate_by_arrival(df: DataFrame, table: Table) -> DataFrame:
    """Keep the first or last arrival per key, following the table's keep policy. Other policies are a no-op."""
    if table.keep is KeepPolicy.FIRST_ARRIVAL:
        return first_per_key(df, table.key)
    if table.keep is KeepPolicy.LAST_ARRIVAL:
        return last_per_key(df, table.key)
    return df


def deduplicate_archive(archive: DataFrame, *columns: str | Column) -> DataFrame:
    """Select each message's log position and the given columns, dropping duplicates written by the export.

    Duplicates are identical in every column, so only the required columns are shuffled.
    """
    return archive.select(*POSITION, *columns).distinct()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once. Run the result in update mode.

    A streaming `dropDuplicates` would shuffle every duplicate of a row to the same task. This
    aggregation combines duplicates map-side, and a row is new if its first batch is also its latest.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
