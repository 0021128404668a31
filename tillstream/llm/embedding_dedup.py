"""Find near-duplicate embeddings with lattice LSH and verify them by cosine similarity.

Identical vectors collapse into one node, and a large, dense cluster is treated as a clique without pairwise
comparison. Any other pair of nodes may collide in several cells but is counted only in the first, so tasks
can emit link counts and spanning-forest edges instead of every pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import padded_matrix
from tillstream.llm.components import UnionFind, label_components
from tillstream.llm.frames import make_batch_udf, map_batches, record_batch, store
from tillstream.llm.hubs import SAMPLE_ROWS, Hubs
from tillstream.llm.lattice import LatticeTables, visits
from tillstream.llm.tiles import BLOCK_ROWS, compare_in_tiles

_VECTOR_HASH_COLUMNS = ["high", "low"]
_MATCHES_SCHEMA = "node long, other long, links long"
_CELLS_PER_PASS = 16


def similar_vector_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.99,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `min_cosine`, computed in double precision.

    Pairs below the threshold are never linked. A pair at the threshold is found with probability `recall`,
    and closer pairs with higher probability. For each input row, returns `vec_id`, `n_links` (the number of
    other rows linked to it), `component_id` (the minimum id in its component) and `kept` (whether that is its
    own id). Dense clusters are detected in a sample of at most `SAMPLE_ROWS` vectors; all vectors are
    hashed into the LSH tables.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Shorter vectors are zero-padded. Links depend only on the vectors, so duplicate rows link to each
    other, and rows with a null id are linked but never kept. Other input columns are ignored, and an
    empty input produces an empty result.
    """
    vector = F.col("embedding")
    vec_id = F.col("vec_id")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    hashes = F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    valid_vectors = embeddings.filter(is_valid).select(vec_id, vector, *hashes)

    distinct = valid_vectors.groupBy(*_VECTOR_HASH_COLUMNS, vector).agg(
        F.min(vec_id).alias("least_id"), F.count("*").alias("copies")
    )
    nodes = store(distinct.withColumn("node", F.monotonically_increasing_id()))
    node_count, dim = nodes.agg(F.count("*"), F.max(F.size(vector))).first()
    tables = LatticeTables(node_count, dim or 1, min_cosine, recall)
    nodes = store(
        nodes.withColumn(
            "clique", _assign_hub(nodes, node_count, tables.width, min_cosine)
        )
    )
    matches = reduce(
        DataFrame.union,
        _find_matches_by_pass(nodes, tables, min_cosine, block_rows),
        _link_clique_members(nodes),
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    labelled = nodes.join(label_components(nodes, matches), "node").join(
        link_counts, "node", "left"
    )
    node_results = store(
        labelled.select(*_VECTOR_HASH_COLUMNS, n_links.alias("n_links"), "component_id")
    )
    valid_results = valid_vectors.join(node_results, _VECTOR_HASH_COLUMNS).select(
        vec_id, "n_links", "component_id"
    )
    results = valid_results.union(
        embeddings.filter(~is_valid).select(vec_id, F.lit(0), vec_id)
    )
    return results.withColumn(
        "kept", F.coalesce(vec_id == F.col("component_id"), F.lit(False))
    )


def _assign_hub(
    nodes: DataFrame, node_count: int, dim: int, min_cosine: float
) -> Column:
    """Return each node's hub id, or null. Hub ids are negative, so edges can use them without node id conflicts."""
    sample = (
        nodes.select("embedding")
        .sample(SAMPLE_ROWS / max(node_count, SAMPLE_ROWS), seed=0)
        .limit(SAMPLE_ROWS)
    )
    hubs = Hubs(_unit_vectors(sample.toArrow()[0].combine_chunks(), dim), min_cosine)

    def find_hubs(embeddings: pa.Array) -> pa.Array:
        hub_ids = hubs.of(_unit_vectors(embeddings, dim))
        return pa.array(-hub_ids, mask=hub_ids == 0)

    return make_batch_udf(nodes.sparkSession, find_hubs, pa.int64())("embedding")


def _link_clique_members(nodes: DataFrame) -> DataFrame:
    """Link each clique member to its hub, and count its links to the other members."""
    members = nodes.filter(F.isnotnull("clique"))
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("rows"))
    with_sizes = members.join(F.broadcast(clique_sizes), "clique")
    return with_sizes.select(
        "node",
        F.col("clique").alias("other"),
        (F.col("rows") - F.col("copies")).alias("links"),
    )


def _find_matches_by_pass(
    nodes: DataFrame, tables: LatticeTables, min_cosine: float, block_rows: int
) -> Iterator[DataFrame]:
    """Yield matches a few tables at a time to bound disk usage, since a vector is shuffled to each of its cells."""
    tables_per_pass = max(1, _CELLS_PER_PASS // tables.cells_per_table)
    compare = partial(_compare_members, tables, min_cosine)
    for start in range(0, tables.tables, tables_per_pass):
        assign_cells = partial(
            _assign_cells, tables, range(tables.tables)[start : start + tables_per_pass]
        )
        yield store(
            compare_in_tiles(
                nodes, assign_cells, compare, _MATCHES_SCHEMA, block_rows, "clique"
            )
        )


def _assign_cells(tables: LatticeTables, chosen: range, nodes: DataFrame) -> DataFrame:
    """Explode each node into one row per cell for each table in `chosen`."""

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _unit_vectors(batch["embedding"], tables.width)
            for table in chosen:
                cells = tables.cells(unit_vectors, table)
                keys = pa.ListArray.from_arrays(
                    np.arange(0, cells.size + 1, cells.shape[1]), cells.ravel()
                )
                yield batch.append_column(
                    "table", pa.repeat(table, len(batch))
                ).append_column("cells", keys)

    nodes = nodes.select("node", "copies", "clique", "embedding")
    hashed = map_batches(
        nodes, with_cells, f"{nodes.schema.toDDL()}, table long, cells array<long>"
    )
    members = hashed.select(
        *nodes.columns, "table", F.posexplode("cells").alias("probe", "cell")
    )
    return members.withColumn("bucket", F.xxhash64("table", "cell")).drop("cell")


def _scaled_vectors_and_norms(
    embeddings: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their L2 norms, scaled by a power of two to avoid overflow or underflow when squaring."""
    vectors = padded_matrix(embeddings, dim).astype(float)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors**2).sum(axis=1))


def _unit_vectors(embeddings: pa.Array, dim: int) -> np.ndarray:
    vectors, norms = _scaled_vectors_and_norms(embeddings, dim)
    return vectors / norms[:, None]


def _compare_members(
    tables: LatticeTables, min_cosine: float, members: pa.RecordBatch
) -> pa.RecordBatch:
    columns = ("node", "copies", "table", "probe", "tile", "side")
    nodes, copies, table, probe, tile, side = (
        members[name].to_numpy() for name in columns
    )
    cliques = members["clique"].fill_null(members["node"]).to_numpy()
    vectors, norms = _scaled_vectors_and_norms(members["embedding"], tables.width)
    forest = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for start, stop in pairwise(
        [0, *np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile)]
    ):
        indexed_rows = start + np.flatnonzero(probe[start:stop] == 0)
        query_rows = slice(start, stop)
        is_similar = (
            vectors[indexed_rows]
            @ vectors[query_rows].T
            / np.outer(norms[indexed_rows], norms[query_rows])
            >= min_cosine
        )
        is_candidate = (side[indexed_rows, None] == -side[query_rows]) & (
            cliques[indexed_rows, None] != cliques[query_rows]
        )
        indexed, query = np.nonzero(is_similar & is_candidate)
        if len(indexed):
            unit_vectors = vectors[query_rows] / norms[query_rows, None]
            pairs = _deduplicate_candidate_pairs(
                tables,
                table[start],
                unit_vectors,
                nodes[query_rows],
                indexed_rows[indexed] - start,
                query,
            )
            indexed, query = (start + indices for indices in pairs)
            np.add.at(n_links, indexed, copies[query])
            np.add.at(n_links, query, copies[indexed])
            forest.link(indexed, query)
    return record_batch(
        _MATCHES_SCHEMA,
        *(values[n_links > 0] for values in (nodes, nodes[forest.root], n_links)),
    )


def _deduplicate_candidate_pairs(
    tables: LatticeTables,
    table: int,
    unit_vectors: np.ndarray,
    nodes: np.ndarray,
    indexed: np.ndarray,
    query: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier table.

    If a pair collides in both directions in this table, keep the one where `indexed` has the smaller node id.
    """
    for earlier_table in range(table):
        cells = tables.cells(unit_vectors, earlier_table)
        is_unseen = ~(
            visits(cells[query], cells[indexed]) | visits(cells[indexed], cells[query])
        )
        indexed = indexed[is_unseen]
        query = query[is_unseen]
        if not len(indexed):
            return indexed, query
    cells = tables.cells(unit_vectors, table)
    is_canonical = (nodes[indexed] < nodes[query]) | ~visits(
        cells[indexed], cells[query]
    )
    return indexed[is_canonical], query[is_canonical]
