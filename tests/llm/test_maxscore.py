import math

import numpy as np

from tests.comparison import assert_same_rows
from tests.llm.brute_force import top_k_inner_products
from tests.llm.corpora import embeddings, with_clashing_columns
from tillstream.llm.maxscore import MaxScore, quantize, top_inner_products


def search(df, query_stride: int, **options) -> list:
    vectors = quantize(df)
    return top_inner_products(
        vectors.filter(vectors.vec_id % query_stride == 0), vectors, **options
    ).collect()


def test_pruning_skips_most_candidates_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    queries = np.floor(32 * rng.normal(size=(40, 64)))
    postings = np.floor(32 * rng.normal(size=(64, 20_000)))
    searcher = MaxScore(queries, postings, 5)
    searcher.run(np.full(40, -1), np.arange(20_000))
    assert (
        searcher.places
        == np.argsort(-(queries @ postings), axis=1, kind="stable")[:, :5]
    ).all()
    assert searcher.fully_scored < 0.02 * 40 * 20_000


def test_ties_and_edge_cases_match_brute_force_across_blocks_and_shards(spark):
    coarse_vecs = np.random.default_rng(1).integers(-2, 3, (900, 4)) / 200
    rows = [
        *enumerate(coarse_vecs.tolist()),
        (901, [0.02] * 4),
        (901, [0.02] * 4),
        (None, [9.0] * 4),
        (-5, [-0.3, 0.1]),
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [0.0] * 5 + [0.5],
    ]
    rows += [(1000 + 5 * n, vector) for n, vector in enumerate(edge_cases)]
    result = search(with_clashing_columns(embeddings(spark, rows)), 5, block_rows=150)
    assert_same_rows(result, top_k_inner_products(rows, 5, 5))


def test_scores_are_exact_beyond_double_precision_with_fewer_than_k_candidates(spark):
    rows = [
        (0, [4e6 + 1 / 256, 1 / 256]),
        (1, [4e6 + 1 / 256, 0.0]),
        (2, [4e6 + 1 / 256, 1 / 256]),
        (3, [-4e6, 0.0]),
    ]
    assert_same_rows(
        search(embeddings(spark, [*rows, (4, [1e30, 0.0])]), 1),
        top_k_inner_products(rows, 1, 5),
    )


def test_empty_or_single_row_input_returns_no_rows(spark):
    assert (
        search(embeddings(spark, []), 1)
        == search(embeddings(spark, [(0, [1.0])]), 1)
        == []
    )
