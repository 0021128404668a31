import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.brute_force import min_reachable_ids
from tests.llm.corpora import table
from tillstream.llm.components import UnionFind, connected_components
from tillstream.llm.frames import record_batch
from tillstream.llm.tiles import compare_in_tiles

MEMBERS_SCHEMA = "tile long, node long, side byte"


def test_union_find_root_is_smallest_node_in_component():
    left, right = np.random.default_rng(0).integers(0, 200, (2, 150))
    union_find = UnionFind(200)
    edges = {*zip(left, right), *zip(right, left)}
    union_find.link(left[:70], right[:70])
    union_find.link(left[70:], right[70:])
    assert union_find.root.tolist() == min_reachable_ids(
        list(range(200)), lambda a, b: (a, b) in edges
    )


def test_labels_chains_stars_and_cycles_with_smallest_node(spark):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (1000, 1000),
        (501, 500),
        (500, 501),
    ]
    roots = dict(
        connected_components(
            table(spark, edges, node=pa.int64(), other=pa.int64())
        ).collect()
    )
    assert roots == dict.fromkeys(chain, -20) | dict.fromkeys(
        [900, *range(100, 400)], 100
    ) | {500: 500, 501: 500}


def test_skewed_bucket_is_split_into_small_tiles_covering_each_pair_once(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    members = compare_in_tiles(
        spark.range(130).toDF("node"),
        lambda nodes: nodes.withColumn("bucket", F.floor(F.col("node") / 120)),
        lambda batch: record_batch(
            MEMBERS_SCHEMA, batch["tile"], batch["node"], batch["side"]
        ),
        MEMBERS_SCHEMA,
        block_rows=16,
    ).collect()
    pairs = [
        sorted([a.node, b.node])
        for a, b in combinations(members, 2)
        if a.tile == b.tile and a.side + b.side == 0
    ]
    assert sorted(pairs) == [
        [a, b] for a, b in combinations(range(130), 2) if a // 120 == b // 120
    ]
    assert max(Counter(member.tile for member in members).values()) < 50
