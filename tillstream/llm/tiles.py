"""Skew-tolerant pairwise comparison within hash buckets.

An oversized bucket is split into blocks, and each pair of blocks forms a *tile* processed by one task.
Each pair of members is compared in exactly one tile. A normal-sized bucket is one block and one tile.

Members of the same *clique* are known to match and need no comparison. A bucket's largest clique gets
dedicated blocks that are paired only with the remaining blocks, so its cost is linear in its size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import map_batches, store

BLOCK_ROWS = 512
_SAMPLED_ROWS_PER_BLOCK = 16


def compare_in_tiles(
    nodes: DataFrame,
    assign_buckets: Callable[[DataFrame], DataFrame],
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_rows: int = BLOCK_ROWS,
    clique_column: str | None = None,
) -> DataFrame:
    """Apply `compare` to batches of complete tiles, sorted by the `tile` and `node` columns.

    `assign_buckets` maps nodes to bucket members with at least the columns `node` and `bucket`. The
    `side` column is 0 in a single-block tile and -1 or 1 in a two-block tile, so a pair belongs to a tile
    when its sides sum to 0. Members with the same non-null `clique_column` value are not guaranteed
    to be compared. Sampling only affects how buckets are split, never the result.
    """
    clique = F.col(clique_column) if clique_column else F.lit(None).cast("long")
    fraction = min(1.0, _SAMPLED_ROWS_PER_BLOCK / block_rows)
    oversized = _oversized_buckets(
        assign_buckets(nodes.sample(fraction, seed=0)), clique, fraction * block_rows
    )
    members = assign_buckets(nodes).join(store(oversized), "bucket", "left")

    blocks = F.coalesce("blocks", F.lit(1))
    clique_blocks = F.coalesce("clique_blocks", F.lit(0))
    in_largest_clique = clique == F.col("largest_clique")
    node_hash = F.xxhash64("node")
    other_block = F.col("other")
    node_block = F.when(
        in_largest_clique, blocks + F.pmod(node_hash, clique_blocks)
    ).otherwise(F.pmod(node_hash, blocks))
    num_paired_blocks = F.when(in_largest_clique, blocks).otherwise(
        blocks + clique_blocks
    )
    tile = F.xxhash64(
        "bucket", F.least(node_block, other_block), F.greatest(node_block, other_block)
    )
    tiled = (
        members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_paired_blocks - 1))
        )
        .withColumns(
            {"tile": tile, "side": F.signum(node_block - other_block).cast("byte")}
        )
        .drop(*oversized.columns, "other")
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "node")
    return map_batches(
        sorted_tiles,
        lambda batches: map(compare, _align_batches_to_tiles(batches)),
        schema,
    )


def _oversized_buckets(
    sampled: DataFrame, clique: Column, rows_per_block: float
) -> DataFrame:
    """Return each multi-block `bucket`, its `largest_clique`, and block counts for that clique and the other rows."""
    row_count = F.col("count")
    clique_counts = sampled.groupBy("bucket", clique.alias("clique")).count()
    largest = F.max(F.when(F.isnotnull("clique"), F.struct(row_count, "clique")))
    buckets = clique_counts.groupBy("bucket").agg(
        F.sum(row_count).alias("count"), largest.alias("largest")
    )
    clique_size = F.coalesce("largest.count", F.lit(0))
    return buckets.filter(row_count > rows_per_block).select(
        "bucket",
        F.col("largest.clique").alias("largest_clique"),
        F.ceil(clique_size / rows_per_block).alias("clique_blocks"),
        F.greatest(F.ceil((row_count - clique_size) / rows_per_block), F.lit(1)).alias(
            "blocks"
        ),
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-batch on tile boundaries, buffering each batch's last tile since it may continue in the next."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        pending = rows.slice(last_tile_start)
    if pending is not None:
        yield pending
