import math

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import cosine_groups
from tests.llm.corpora import embeddings, with_clashing_columns
from tillstream.llm.embedding_dedup import similar_vector_groups
from tillstream.llm.hubs import Hubs
from tillstream.llm.lattice import (
    LatticeTables,
    nearest_points,
    shortest_vectors,
    visits,
)


def make_pairs_with_cosine(cosine: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = np.random.default_rng(5).normal(size=(2, count, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    orthogonal -= (orthogonal * base).sum(axis=1, keepdims=True) * base
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_points_decode_to_the_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (2000, 8))
    minimal_vectors = shortest_vectors()
    nearest = nearest_points(points)
    assert len(minimal_vectors) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ minimal_vectors.T <= 1).all()


@pytest.mark.parametrize("count", [100, 50_000, 10**7, 10**10])
def test_lsh_tables_have_high_recall_and_few_false_positives_at_every_scale(count):
    tables, (first, second) = LatticeTables(
        count, 64, 0.9, 0.99
    ), make_pairs_with_cosine(0.9, 500)
    is_candidate = np.zeros(500, bool)
    false_positive_rates = []
    for table in range(tables.tables):
        a = tables.cells(first, table)
        b = tables.cells(second, table)
        is_candidate |= visits(a, b) | visits(b, a)
        false_positive_rates.append(np.mean(a[1:, 0] == a[:-1, 0]))
    assert is_candidate.mean() >= 0.96
    assert np.mean(false_positive_rates) <= 1000 / count + 1e-4


def test_dense_cluster_and_edge_cases_match_brute_force_with_clashing_columns(
    spark, monkeypatch
):
    monkeypatch.setattr("tillstream.llm.embedding_dedup._CELLS_PER_PASS", 1)
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(150, 64))
    chain = [[math.cos(0.25 * n), math.sin(0.25 * n)] for n in range(6)]
    vectors = [
        *rng.normal(size=(200, 64)).tolist(),
        *cluster.tolist(),
        *cluster[:20].tolist(),
        *chain[::-1],
    ]
    vectors += [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan],
        [math.nan],
        [math.inf],
        [-math.inf, 1.0],
    ]
    rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8]), (None, None)]
    rows += [(9, [-1.0]), (-1, [3e100, 0.0, 0.0])]
    groups = similar_vector_groups(
        with_clashing_columns(embeddings(spark, rows)), block_rows=32
    )
    assert_same_rows(groups.collect(), cosine_groups(rows))


def test_all_pairs_in_a_clique_meet_similarity_threshold():
    angles = np.linspace(0, 2, 500)
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    clique_ids = Hubs(arc[::3], 0.9).of(arc)
    assert clique_ids.max() > 1 and (clique_ids == 0).any()
    assert (
        0.9
        <= (arc @ arc.T)[(clique_ids[:, None] == clique_ids) & (clique_ids > 0)].min()
        < 0.905
    )


def test_cliques_preserve_edges_to_non_members_and_other_cliques(spark):
    rng = np.random.default_rng(2)
    centroids = np.repeat(np.vstack(make_pairs_with_cosine(0.88, 1)), 100, axis=0)
    clusters = centroids + rng.normal(size=(200, 64)) * rng.uniform(
        0.001, 0.04, (200, 1)
    )
    rows = list(enumerate([*clusters.tolist(), *clusters[::9].tolist()]))
    groups = similar_vector_groups(
        embeddings(spark, rows), recall=1 - 1e-9, block_rows=32
    )
    assert_same_rows(groups.collect(), cosine_groups(rows))


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    (base, above), (_, below) = make_pairs_with_cosine(
        0.900001, 600
    ), make_pairs_with_cosine(0.899999, 600)
    rows = list(
        enumerate(
            np.vstack([base[:300], above[:300], base[300:], below[300:]]).tolist()
        )
    )
    degrees = dict(
        similar_vector_groups(embeddings(spark, rows))
        .select("vec_id", "n_links")
        .collect()
    )
    assert (
        0.96 * 600 <= sum(degrees[n] for n in range(600)) and max(degrees.values()) == 1
    )
    assert not any(degrees[n] for n in range(600, 1200))


def test_empty_input_returns_no_rows(spark):
    assert similar_vector_groups(embeddings(spark, [])).collect() == []
