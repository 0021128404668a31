"""Sets of log positions, stored as one 64-bit bitmap per row because offsets are dense."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_OFFSETS = 65_536


def offset_block(block_size: int = BLOCK_OFFSETS) -> Column:
    """Return the offset's block index, used to split a log partition that must be processed in order."""
    return F.expr(f"log_offset DIV {block_size}")


def end_offsets(df: DataFrame) -> DataFrame:
    """Return each log partition's exclusive end offset as `next_offset`."""
    return df.groupBy("log_partition").agg(
        (F.max("log_offset") + 1).alias("next_offset")
    )


def from_offsets(start_offsets: Mapping[int, int]) -> Column:
    """Match rows at or after their log partition's start offset, if any. Supports Parquet predicate pushdown."""
    predicates = (
        f"(log_partition != {partition}L OR log_offset >= {offset}L)"
        for partition, offset in start_offsets.items()
    )
    return F.expr(" AND ".join(predicates) or "true")


def pack_positions(df: DataFrame) -> DataFrame:
    """Pack the rows' log positions into bitmaps."""
    return df.groupBy("log_partition", _word().alias("word")).agg(
        F.bit_or(_offset_bit_mask()).alias("bits")
    )


def except_positions(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the rows whose log position is not in the `positions` bitmaps."""
    joined = df.withColumn("word", _word()).join(
        positions, ["log_partition", "word"], "left"
    )
    return joined.filter(
        F.coalesce("bits", F.lit(0)).bitwiseAND(_offset_bit_mask()) == 0
    ).drop("word", "bits")


def _word() -> Column:
    return F.shiftright("log_offset", 6)


def _offset_bit_mask() -> Column:
    return F.expr("shiftleft(1L, CAST(log_offset & 63 AS INT))")
