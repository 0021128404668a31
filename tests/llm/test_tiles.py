from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from tillstream.llm.tiles import compare_in_tiles


def tile_single_bucket(spark, num_nodes: int, strangers: int) -> list:
    """Return tile assignments for one bucket where all but the first `strangers` nodes form a clique."""
    nodes = spark.range(num_nodes).select(
        F.col("id").alias("node"), F.when(F.col("id") >= strangers, -1).alias("clique")
    )
    return compare_in_tiles(
        nodes,
        lambda df: df.withColumn("bucket", F.lit(0)),
        lambda members: members.select(["tile", "node", "side"]),
        "tile long, node long, side byte",
        block_rows=16,
        clique_column="clique",
    ).collect()


def test_tiles_cover_non_clique_pairs_once_without_redundant_clique_replication(spark):
    rows = tile_single_bucket(spark, 1000, strangers=20)
    tiles = defaultdict(list)
    for row in sorted(rows):
        tiles[row.tile].append(row)
    pair_counts = Counter(
        (a.node, b.node)
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if a.side + b.side == 0
    )
    assert pair_counts == {
        (left, right): 1 for left in range(20) for right in range(left + 1, 1000)
    }
    assert set(Counter(row.node for row in rows if row.node >= 20).values()) == {2}
    assert max(map(len, tiles.values())) <= 4 * 16
