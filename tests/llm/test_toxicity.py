import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    table,
    with_clashing_columns,
)
from tillstream.llm.block_max import BlockMaxIndex, SparseVector
from tillstream.llm.terms import term_frequencies
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

# Made-up words that stand in for insults.
INSULTS = ["grumbo", "snarvik", "blorth", "zizzlewit"]


def sparse(dense: np.ndarray) -> SparseVector:
    return SparseVector(np.flatnonzero(dense), dense[dense > 0])


def make_post(seed: int) -> str:
    """Generate a synthetic post that is toxic when the seed is a multiple of 8."""
    insults = random.Random(seed).choices(INSULTS, k=2) if seed % 8 == 0 else []
    return " ".join([random_text(seed, 60, vocabulary=300), *insults])


def labels(spark, rows: list[tuple]):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    posts = (
        [(n, make_post(n)) for n in range(700)]
        + [(8, make_post(8))]
        + edge_case_rows(1000, "harmless")
    )
    label_rows = [(n, int(n % 8 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    label_rows += [(n, 0) for n in range(1000, 1006)]
    return fit_toxicity_model(
        with_clashing_columns(documents(spark, posts)),
        with_clashing_columns(labels(spark, label_rows)),
    )


def test_term_frequencies_count_vocabulary_words_and_stems():
    texts = pa.array(
        [
            text.encode()
            for text in ["Ox, ox! Oxen", "", "grümbo GRÜMBOS grüm grün", "nothing"]
        ]
    )
    frequencies = term_frequencies(texts, ["ox", "grüm", "grüm-", "grümbo-", "absent"])
    assert list(zip(frequencies.rows, frequencies.terms, frequencies.counts)) == [
        (0, 0, 2),
        (2, 1, 1),
        (2, 2, 2),
        (2, 3, 1),
    ]


def test_index_finds_exact_neighbours_and_prunes_most_blocks():
    rng = np.random.default_rng(0)
    dense = rng.random((4000, 60)) * (rng.random((4000, 60)) < 0.05)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = BlockMaxIndex(list(map(sparse, dense[50:])), 60, block_rows=16)
    blocks_scanned = 0
    for query in dense[:50]:
        neighbours = index.nearest(sparse(query), 5)
        similarities = dense[50:] @ query
        assert (
            neighbours.rows.tolist()
            == np.argsort(-similarities, kind="stable")[:5].tolist()
        )
        assert neighbours.similarities == pytest.approx(similarities[neighbours.rows])
        blocks_scanned += neighbours.blocks_opened
    assert blocks_scanned < 0.2 * 50 * len(dense) / 16


def test_index_breaks_ties_by_row_order_and_excludes_zero_similarity():
    index = BlockMaxIndex(
        [sparse(np.eye(3)[n % 2]) for n in range(40)], 3, block_rows=2
    )
    assert index.nearest(sparse(np.eye(3)[1]), 3).rows.tolist() == [1, 3, 5]
    assert index.nearest(sparse(np.eye(3)[2]), 3).rows.tolist() == []


def test_held_out_posts_get_calibrated_scores_and_evidence(spark, model):
    scored = score_toxicity(
        documents(spark, [(n, make_post(n)) for n in range(2000, 2400)]), model
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 8 == 0) for row in scored)
    assert np.mean([row.score for row in scored]) == pytest.approx(1 / 8, abs=0.02)
    evidence = next(row.evidence for row in scored if row.doc_id == 2000)
    assert len(evidence) == 15 and all(
        example.toxic and example.doc_id % 8 == 0 for example in evidence
    )


def test_vocabulary_includes_repeated_insults_but_excludes_single_post_and_incidental_terms(
    spark,
):
    toxic_texts = [f"{random_text(n, 30, 100)} grumbo grumbo" for n in range(2)] + [
        " ".join(["snarvik"] * 50)
    ]
    toxic_texts += [f"{random_text(n, 3000, 100)} aside" for n in range(4)]
    posts = list(
        enumerate(toxic_texts + [random_text(n, 60, 100) for n in range(10, 210)])
    )
    labels_df = labels(spark, [(n, int(n < len(toxic_texts))) for n, _ in posts])
    terms = fit_toxicity_model(documents(spark, posts), labels_df).space.vocabulary
    assert {"grumbo", "snarvik", "aside"} & set(terms) == {"grumbo"}


def test_document_frequencies_include_unlabelled_documents(model):
    doc_frequency = sum("grumbo" in make_post(n) for n in [*range(700), 8])
    idf = model.space.rarity[model.space.vocabulary.index("grumbo")]
    assert idf == pytest.approx(
        1 + np.log((1 + 701 + len(edge_case_rows(0, ""))) / (1 + doc_frequency))
    )


def test_scoring_handles_edge_cases_and_preserves_clashing_columns(spark, model):
    rows = edge_case_rows(0, "GRUMBOS, snarvik!")
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert len(scored) == len(rows) and {row.weights for row in scored} == {"mine"}
    assert all(
        0 < row.score < 1 and (row.score >= 0.3) == ("snarvik" in (row.text or ""))
        for row in scored
    )
    assert all(row.evidence == [] for row in scored if not row.text)


def test_model_fitted_on_empty_input_returns_constant_score(spark):
    empty_model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
    assert score_toxicity(documents(spark, [(1, "grumbo")]), empty_model).first()[
        2:
    ] == (pytest.approx(0.1), [])
