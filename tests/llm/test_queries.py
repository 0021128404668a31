"""Validate queries on a recorded corpus against SQL, brute-force references, or held-out data."""

import math
import zlib

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.test_packing import assert_valid_packing
from tillstream.definitions import read_query_sql
from tillstream.llm import queries


@pytest.fixture(scope="module")
def texts(corpus_rows) -> list[tuple]:
    return [(doc["doc_id"], doc["text"]) for doc in corpus_rows["documents"]]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup_report,
        queries.substring_dedup_report,
        queries.nearest_embeddings,
        queries.archive_round_trip,
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_matches_sql(query(spark, corpus_dir), read_query_sql(query), corpus_dir)


def test_token_digests_match_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = brute_force.library_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in texts:
        token_ids = brute_force.reference_token_ids(queries.WORD_TOKENIZER, text)
        digests = map(
            brute_force.sha256,
            (
                brute_force.packed(token_ids),
                tokenizer.decode(token_ids, skip_special_tokens=False),
            ),
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, corpus_dir).collect(), expected)


def test_near_duplicate_documents_match_brute_force(spark, corpus_dir, texts):
    expected = [
        (doc_id, f"{bits:016x}", label)
        for doc_id, bits, label in brute_force.simhash_groups(texts)
    ]
    assert_same_rows(
        queries.near_duplicate_documents(spark, corpus_dir).collect(), expected
    )


def test_near_duplicate_embeddings_match_brute_force(spark, corpus_dir, corpus_rows):
    expected = brute_force.cosine_groups(
        [(row["vec_id"], row["embedding"]) for row in corpus_rows["embeddings"]]
    )
    assert_same_rows(
        queries.near_duplicate_embeddings(spark, corpus_dir).collect(), expected
    )


def test_packing_preserves_all_tokens_and_is_near_optimal(spark, corpus_dir, texts):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert_same_rows(
        [piece[:5] for piece in pieces],
        brute_force.pieces(texts, queries.TRAINING_TOKENIZER),
    )
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert (
        len(assert_valid_packing(pieces, queries.SEQUENCE_CAPACITY))
        <= min_sequences + 1
    )


def test_language_prediction_accuracy_on_held_out_documents(
    spark, corpus_dir, corpus_rows
):
    languages = {doc["doc_id"]: doc.get("lang") for doc in corpus_rows["documents"]}
    predictions = queries.language_predictions(spark, corpus_dir).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, is_held_out(doc_id)) for doc_id in languages],
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id]
        for row in predictions
        if row.held_out and languages[row.doc_id]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0
    assert sum(row.lang_pred == "und" for row in predictions) == 4


def test_toxicity_precision_and_recall_on_held_out_documents(spark, samples):
    labels = pq.read_table(samples / "sf0.1" / "labels.parquet").to_pylist()
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(samples / "sf0.1")).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.3)
        for doc_id, row in scores.items()
    )
    held_out = [
        (label["toxic"], scores[label["doc_id"]])
        for label in labels
        if is_held_out(label["doc_id"])
    ]
    true_positives = sum(toxic and row.predicted for toxic, row in held_out)
    assert true_positives >= 0.95 * sum(toxic for toxic, _ in held_out) > 0
    assert true_positives >= 0.95 * sum(row.predicted for _, row in held_out)
    assert sum((row.score - toxic) ** 2 for toxic, row in held_out) < 0.01 * len(
        held_out
    )
