"""Exact top-k search by integer inner product, pruned with MaxScore (Turtle and Flood, 1995).

Each vector component is a term, and a shard's values for it are the term's postings. Every pair of
query block and shard is searched in a task of bounded size, and the per-shard top hits are merged.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import padded_matrix
from tillstream.llm.frames import store

# With squared norms below this, every inner product fits in a signed 64-bit integer.
_MAX_SQUARED_LENGTH = 9.2e18
# Fraction of the top-k threshold that non-essential terms may contribute. Any value up to 1 is exact,
# but with dense vectors a value of 1 leaves too many candidates to probe.
_NON_ESSENTIAL_SHARE = 0.5
_QUERIES_AT_ONCE = 256
_FIRST_POSTINGS = 64
_POSTINGS_AT_ONCE = 4096
_NO_SCORE = np.iinfo(np.int64).min
_HIT_COLUMNS = ("query_id", "vec_id", "score", "copies")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` as `floor(scale * x)`, returning `vec_id` and integer `weights`.

    Drops null vectors, vectors with a null or non-finite component, and vectors whose squared norm
    would overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = (
        F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
        < _MAX_SQUARED_LENGTH
    )
    return embeddings.filter(is_valid).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("weights")
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 5, block_rows: int = 32_768
) -> DataFrame:
    """Return each query's top `k` vectors by inner product as `query_id, rank, vec_id, score`.

    Both inputs use the output schema of `quantize`. Vectors with the query's own id are excluded, and
    ties go to the smaller id. Shorter vectors are zero-padded. Rows with a null id are ignored.
    Duplicate candidate rows each get a rank, while queries with the same id share one ranking. The
    result is empty if there are no queries or no candidates.
    """
    queries = _deduplicate_vectors(queries)
    vectors = _deduplicate_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(vectors.count() / block_rows), math.ceil(parallelism / n_blocks)
    )

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.hash("vec_id", "weights"), F.lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    query_blocks = queries.withColumn("block", hash_bucket(n_blocks)).withColumn(
        "shard", explode_buckets(n_shards)
    )
    vector_shards = vectors.withColumn("shard", hash_bucket(n_shards)).withColumn(
        "block", explode_buckets(n_blocks)
    )
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        vector_shards.groupBy("block", "shard")
    )
    hits = cogrouped.applyInArrow(
        partial(_search_shard, k), ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    exploded_hits = hits.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    )
    return exploded_hits.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class MaxScore:
    """Top-k search for a batch of queries over one shard, whose postings must be sorted by vector id."""

    def __init__(self, queries: np.ndarray, postings: np.ndarray, k: int):
        self._queries, self._postings = queries, postings
        upper_bounds = np.maximum(
            queries * postings.max(axis=1, initial=0),
            queries * postings.min(axis=1, initial=0),
        )
        self._weakest_first = np.argsort(upper_bounds, axis=1)
        self._strength = np.argsort(self._weakest_first, axis=1)
        # Column n holds the maximum score contribution of a query's n lowest-impact terms.
        self._reach = np.insert(
            np.cumsum(np.sort(upper_bounds, axis=1), axis=1), 0, 0, axis=1
        )
        self.scores = np.full((len(queries), k), _NO_SCORE)
        self.places = np.zeros((len(queries), k), int)
        self.fully_scored = 0

    def run(self, query_ids: np.ndarray, vec_ids: np.ndarray) -> None:
        start = 0
        while start < len(vec_ids):
            stop = start + min(max(start, _FIRST_POSTINGS), _POSTINGS_AT_ONCE)
            query_idx, vec_idx, scores = self._probe(*self._traverse(start, stop))
            ids_differ = query_ids[query_idx] != vec_ids[vec_idx]
            self._keep_best(
                query_idx[ids_differ],
                vec_idx[ids_differ],
                scores[ids_differ].astype(np.int64),
            )
            start = stop

    def _traverse(self, start: int, stop: int) -> tuple[np.ndarray, ...]:
        """Score a range of postings on the essential terms and return candidates that can still reach the top k."""
        threshold = self.scores[:, -1:]
        n_non_essential = (self._reach[:, 1:] <= threshold * _NON_ESSENTIAL_SHARE).sum(
            axis=1, keepdims=True
        )
        scores = (
            np.where(self._strength >= n_non_essential, self._queries, 0)
            @ self._postings[:, start:stop]
        )
        query_idx, vec_idx = np.nonzero(
            scores
            > threshold - np.take_along_axis(self._reach, n_non_essential, axis=1)
        )
        return (
            query_idx,
            vec_idx + start,
            scores[query_idx, vec_idx],
            n_non_essential[query_idx, 0],
        )

    def _probe(
        self,
        query_idx: np.ndarray,
        vec_idx: np.ndarray,
        scores: np.ndarray,
        n_unscored: np.ndarray,
    ) -> list[np.ndarray]:
        """Add non-essential terms, highest impact first, pruning candidates that cannot reach the top k."""
        active = np.flatnonzero(n_unscored)
        while len(active):
            n_unscored[active] -= 1
            rows = query_idx[active]
            n_remaining = n_unscored[active]
            terms = self._weakest_first[rows, n_remaining]
            scores[active] += (
                self._queries[rows, terms] * self._postings[terms, vec_idx[active]]
            )
            active = active[
                (n_remaining > 0)
                & (
                    scores[active] + self._reach[rows, n_remaining]
                    > self.scores[rows, -1]
                )
            ]
        self.fully_scored += np.count_nonzero(n_unscored == 0)
        return [values[n_unscored == 0] for values in (query_idx, vec_idx, scores)]

    def _keep_best(
        self, query_idx: np.ndarray, vec_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        n_queries, k = self.scores.shape
        query_idx = np.append(np.repeat(np.arange(n_queries), k), query_idx)
        vec_idx = np.append(self.places, vec_idx)
        scores = np.append(self.scores, scores)
        order = np.lexsort((vec_idx, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], np.arange(n_queries))[:, None]
            + np.arange(k)
        ]
        self.places, self.scores = vec_idx[top_k], scores[top_k]


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(F.col("vec_id").cast("long"), "weights").dropna()
    return store(
        non_null.groupBy("vec_id", "weights").agg(F.count("*").alias("copies"))
    )


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if queries.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        copies = shard["copies"].to_numpy()
        query_matrix, postings = _exact_matrices(
            queries["weights"].combine_chunks(), shard["weights"].combine_chunks()
        )
        for start in range(0, len(query_matrix), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            search = MaxScore(query_matrix[batch], postings, k)
            search.run(query_ids[batch], vec_ids)
            is_hit = search.scores != _NO_SCORE
            vec_idx = search.places[is_hit]
            hits.append(
                [
                    query_ids[batch][np.nonzero(is_hit)[0]],
                    vec_ids[vec_idx],
                    search.scores[is_hit],
                    copies[vec_idx],
                ]
            )
    return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)


def _exact_matrices(
    queries: pa.Array, vectors: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build query and posting matrices as doubles for speed, or as Python integers if doubles would lose precision."""
    width = int(
        max(
            1, *(lists.value_lengths().to_numpy().max() for lists in (queries, vectors))
        )
    )
    query_matrix = padded_matrix(queries, width)
    vector_matrix = padded_matrix(vectors, width)
    dtype = (
        float
        if width * int(np.abs(query_matrix).max()) * int(np.abs(vector_matrix).max())
        < 2**52
        else object
    )
    return query_matrix.astype(dtype), vector_matrix.T.astype(dtype, order="C")
